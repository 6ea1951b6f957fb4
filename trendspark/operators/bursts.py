"""Two-period counts, burst detection and detection quality.

Both periods come from one scan: a single ``groupBy(keyword)`` with two
conditional counts replaces the full outer join of two count maps, and an
absent keyword reads as 0 by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark import config
from trendspark.functions.bursts import (
    burst_score,
    resolve_method,
    resolve_threshold,
    score_by_method,
)
from trendspark.operators.joins import bounded_broadcast
from trendspark.operators.ordering import rank_by, top_k_rows
from trendspark.session import cut_lineage


def cur_prev_counts(
    events: DataFrame,
    prev_start: int = 0,
    split: int = config.HALF_YEAR_TICK,
    cur_end: int = config.YEAR_END_TICK,
) -> DataFrame:
    """Per keyword: cur = rows with split < ts <= cur_end, prev = prev_start < ts <= split.

    Only keywords with cur > 0 or prev > 0 appear.  The outer time bounds are
    pushed into the scan.
    """
    ts = F.col("ts")
    scoped = events.where((ts > F.lit(prev_start)) & (ts <= F.lit(cur_end)))
    return scoped.groupBy("keyword").agg(
        F.count_if(ts > F.lit(split)).cast("bigint").alias("cur"),
        F.count_if(ts <= F.lit(split)).cast("bigint").alias("prev"),
    )


def scored(cur_prev: DataFrame, method: str) -> DataFrame:
    return cur_prev.withColumn("score", burst_score(method, F.col("cur"), F.col("prev")))


def detect_bursts(
    cur_prev: DataFrame,
    method: str = "ratio",
    threshold: float | None = None,
    top_k: int | None = None,
) -> DataFrame:
    """Keywords whose score is strictly above the threshold, strongest first.

    ``rank`` is 1.. by score desc, keyword asc.  ``threshold=None`` takes the
    method's default; ``top_k`` keeps the first ones (negative is an error).
    """
    resolve_method(method)
    thr = resolve_threshold(method, threshold)
    if top_k is not None and top_k < 0:
        raise ValueError("top_k must not be negative")
    hits = scored(cur_prev, method).where(F.col("score") > F.lit(thr))
    order = [F.col("score").desc(), F.col("keyword").asc()]
    if top_k is not None:
        ranked = top_k_rows(hits, order, top_k)
    else:
        ranked = rank_by(hits, order)
    return ranked.select("rank", "keyword", "score", "cur", "prev")


def burst_flags(cur_prev: DataFrame, threshold: float = config.BURST_THRESHOLD) -> DataFrame:
    """Detection-row burst fields for keywords of the current period.

    The kept ratio burst is the score when strictly above the threshold, else
    0.0; the flag is ``kept >= threshold``.
    """
    ratio = burst_score("ratio", F.col("cur"), F.col("prev"))
    kept = F.when(ratio > F.lit(threshold), ratio).otherwise(F.lit(0.0))
    return cur_prev.where(F.col("cur") > 0).select(
        "keyword",
        F.round(ratio, 3).alias("bs_ratio"),
        (F.col("cur") - F.col("prev")).cast("bigint").alias("bs_diff"),
        (kept >= F.lit(threshold)).alias("is_burst"),
    )


def truth_set(burst_truth: DataFrame) -> DataFrame:
    """Keywords with at least one 'burst' label (one row each)."""
    return burst_truth.where(F.col("kind") == "burst").select("keyword").distinct()


def label_agreement(burst_truth: DataFrame) -> DataFrame:
    """Per labelled keyword: annotators, burst and steady votes, and whether all agree.

    Repeated (annotator, keyword, kind) rows count once.  ``agreed`` is false
    when one annotator says burst and another steady: such keywords are in
    the truth set (any burst label counts) but are the uncertain part of it.
    """
    votes = burst_truth.select("keyword", "annotator", "kind").distinct()
    per_kw = votes.groupBy("keyword").agg(
        F.count_distinct("annotator").cast("bigint").alias("annotators"),
        F.count_if(F.col("kind") == "burst").cast("bigint").alias("burst_votes"),
        F.count_if(F.col("kind") == "steady").cast("bigint").alias("steady_votes"),
    )
    return per_kw.withColumn(
        "agreed", (F.col("burst_votes") == 0) | (F.col("steady_votes") == 0)
    )


def _marked(cur_prev: DataFrame, truth: DataFrame) -> DataFrame:
    """Scored keywords and truth keywords in one table, written once.

    keyword, cur, prev (null for truth keywords that were not scored),
    in_truth.  The set sizes and the detection counts are all read from this
    one row-per-keyword table, so the events are scanned and counted once.
    """
    joined = cur_prev.select("keyword", "cur", "prev").join(
        truth.select("keyword", F.lit(True).alias("in_truth")), "keyword", "full_outer"
    )
    return cut_lineage(
        joined.select(
            "keyword", "cur", "prev", F.coalesce("in_truth", F.lit(False)).alias("in_truth")
        )
    )


def _method_scores(marked: DataFrame) -> DataFrame:
    """One row per (scored keyword, method): method, score, in_truth."""
    scored_rows = marked.where(F.col("cur").isNotNull())
    return scored_rows.select(
        "in_truth",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("method"),
                        burst_score(m, F.col("cur"), F.col("prev")).alias("score"),
                    )
                    for m in ("ratio", "difference")
                ]
            )
        ).alias("m"),
    ).select("m.method", "m.score", "in_truth")


def _outcomes(flag: Column) -> list[Column]:
    return [
        F.count_if(flag).cast("bigint").alias("tp"),
        F.count_if(~flag).cast("bigint").alias("fp"),
    ]


def _sweep_counts(marked: DataFrame, grid: DataFrame) -> DataFrame:
    """Per grid row: detections (score > threshold) in truth and outside truth.

    No keyword is paired with a threshold.  Scores are counted map-side, one row
    per distinct (method, score).  Each method's thresholds form one sorted
    array; a score exceeds exactly the first ``j`` of them.  The counts at
    threshold i are then the sums over all cells with j > i, of which there are
    no more than thresholds.  Grid rows without detections get zeros.
    """
    per_score = (
        _method_scores(marked).groupBy("method", "score").agg(*_outcomes(F.col("in_truth")))
    )
    sorted_grid = grid.groupBy("method").agg(
        F.array_sort(F.collect_set("threshold")).alias("thresholds")
    )
    above = F.size(F.filter("thresholds", lambda t: t < F.col("score")))
    reached = per_score.join(bounded_broadcast(sorted_grid), "method").select(
        "method", above.alias("j"), "tp", "fp"
    )
    thresholds = sorted_grid.select("method", F.posexplode("thresholds").alias("i", "threshold"))
    zero = F.lit(0).cast("bigint")
    every = thresholds.select(
        "method", (F.col("i") + 1).alias("j"), zero.alias("tp"), zero.alias("fp")
    )
    cells = reached.unionByName(every).groupBy("method", "j").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp")
    )
    down = (
        Window.partitionBy("method")
        .orderBy(F.col("j").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = cells.select(
        "method",
        (F.col("j") - 1).alias("i"),
        F.sum("tp").over(down).cast("bigint").alias("true_positives"),
        F.sum("fp").over(down).cast("bigint").alias("false_positives"),
    )
    return (
        grid.select("method", "threshold")
        .join(thresholds.join(counted, ["method", "i"]).drop("i"), ["method", "threshold"], "left")
        .fillna(0, ["true_positives", "false_positives"])
    )


def _set_sizes(marked: DataFrame) -> tuple[int, int, int]:
    """|truth|, |scored keywords not in truth|, |scored union truth| as Python ints."""
    sizes = marked.agg(
        F.count_if(F.col("in_truth")).alias("truth"),
        F.count_if(~F.col("in_truth")).alias("background"),
        F.count(F.lit(1)).alias("union"),
    ).first()
    return int(sizes["truth"]), int(sizes["background"]), int(sizes["union"])


def sweep_thresholds(cur_prev: DataFrame, truth: DataFrame, grid: DataFrame) -> DataFrame:
    """Detection and false-positive rates per grid row.

    detection_rate = TP / |truth| (0.0 if empty); false_positive_rate =
    FP / (|union| - |truth|) (0.0 if that is not positive).
    """
    marked = _marked(cur_prev, truth)
    n_truth, _, n_union = _set_sizes(marked)
    negatives = n_union - n_truth
    counts = _sweep_counts(marked, grid)
    return counts.select(
        "method",
        "threshold",
        "true_positives",
        "false_positives",
        (F.col("true_positives") / F.lit(n_truth) if n_truth > 0 else F.lit(0.0))
        .cast("double")
        .alias("detection_rate"),
        (F.col("false_positives") / F.lit(negatives) if negatives > 0 else F.lit(0.0))
        .cast("double")
        .alias("false_positive_rate"),
    )


def sweep_thresholds_clamped(cur_prev: DataFrame, truth: DataFrame, grid: DataFrame) -> DataFrame:
    """Sweep whose rates divide by at least one: TP/max(|truth|,1), FP/max(|background|,1)."""
    marked = _marked(cur_prev, truth)
    n_truth, n_background, _ = _set_sizes(marked)
    counts = _sweep_counts(marked, grid)
    return counts.select(
        "method",
        "threshold",
        "true_positives",
        "false_positives",
        (F.col("true_positives") / F.lit(max(n_truth, 1))).cast("double").alias("detection_rate"),
        (F.col("false_positives") / F.lit(max(n_background, 1)))
        .cast("double")
        .alias("false_positive_rate"),
    )


def confusion_sets(
    cur_prev: DataFrame, truth: DataFrame, threshold: float, method: str = "ratio"
) -> DataFrame:
    """Per keyword detected or in truth: true_positive, false_positive or missed.

    Detected keywords and the truth set meet in one full outer join: the
    semi join (hits), anti join (false alarms) and reverse anti join (missed)
    in a single pass.
    """
    detected = (
        scored(cur_prev, method)
        .where(F.col("score") > F.lit(float(threshold)))
        .select("keyword", F.lit(True).alias("detected"))
    )
    joined = detected.join(truth.withColumn("in_truth", F.lit(True)), "keyword", "full_outer")
    return joined.select(
        "keyword",
        F.when(F.col("detected") & F.col("in_truth"), F.lit("true_positive"))
        .when(F.col("detected"), F.lit("false_positive"))
        .otherwise(F.lit("missed"))
        .alias("outcome"),
    )


def burst_days(daily: DataFrame, days: int = 7, threshold: float = 2.0) -> DataFrame:
    """Days on which a keyword bursts (keyword, day, score, own), from counts (keyword, day, n).

    A day bursts if the ``days`` up to it hold more than ``threshold`` times the
    events of the ``days`` before those.  Each count is added to the days whose
    windows hold it, so days without events are covered as well.  Only days
    with both windows inside the data are judged.  ``own`` counts the day's events.
    """
    n, ago = F.col("n"), F.col("ago")
    reached = daily.select(
        "keyword", "day", "n", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ago")
    )
    scored = (
        reached.groupBy("keyword", F.date_add("day", ago).alias("day"))
        .agg(
            F.sum(F.when(ago < days, n).otherwise(0)).alias("cur"),
            F.sum(F.when(ago >= days, n).otherwise(0)).alias("prev"),
            F.sum(F.when(ago == 0, n).otherwise(0)).alias("own"),
        )
        .select("keyword", "day", (F.col("cur") / F.greatest("prev", F.lit(1))).alias("score"), "own")
        .where(F.col("score") > threshold)
    )
    span = daily.agg(F.date_add(F.min("day"), 2 * days - 1).alias("from"), F.max("day").alias("to"))
    return scored.join(F.broadcast(span), F.col("day").between(F.col("from"), F.col("to"))).drop("from", "to")


def burst_episodes(daily: DataFrame, days: int = 7, threshold: float = 2.0) -> DataFrame:
    """Longest runs of burst days per keyword, from counts (keyword, day, n); see ``burst_days``."""
    nth = F.row_number().over(Window.partitionBy("keyword").orderBy("day"))
    return (
        burst_days(daily, days, threshold)
        .withColumn("run", F.date_sub("day", nth))
        .groupBy("keyword", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.min_by("day", F.struct(-F.col("score"), "day")).alias("peak_day"),
            F.max("score").alias("peak_score"),
            F.sum("own").alias("events"),
        )
        .drop("run")
    )


def burst_aftermath(daily: DataFrame, days: int = 7, span: int = 28) -> DataFrame:
    """Each burst's demand before it and in the second month after it began, from counts (keyword, day, n).

    ``before`` sums the ``span`` days that end ``days`` before the burst, clear of the
    windows that found it; ``after`` the ``span`` days from ``span`` days after its start on.
    A burst is lasting if ``after`` is more than 1.3 times ``before``, else
    passing, and unknown where either span reaches beyond the data.
    """
    start, day = F.col("start_day"), F.col("day")
    first, last = F.date_sub(start, span + days - 1), F.date_add(start, 2 * span - 1)
    near = burst_episodes(daily, days).select("keyword", "start_day").join(daily, "keyword")
    counted = (
        near.where(day.between(first, last))
        .groupBy("keyword", "start_day")
        .agg(
            F.coalesce(F.sum(F.when(day <= F.date_sub(start, days), F.col("n"))), F.lit(0)).alias("before"),
            F.coalesce(F.sum(F.when(day >= F.date_add(start, span), F.col("n"))), F.lit(0)).alias("after"),
        )
    )
    # the one row of bounds matches the bursts whose spans lie inside the data
    known = daily.agg(
        F.date_add(F.min("day"), span + days - 1).alias("from"), F.date_sub(F.max("day"), 2 * span - 1).alias("to")
    )
    outcome = (
        F.when(F.col("from").isNull(), "unknown")
        .when(10 * F.col("after") > 13 * F.col("before"), "lasting")
        .otherwise("passing")
    )
    return counted.join(F.broadcast(known), start.between(F.col("from"), F.col("to")), "left").select(
        "keyword", "start_day", "before", "after", outcome.alias("outcome")
    )
