"""Half-versus-half trend detection for keyword lists, many requests at once.

For every request the keyword list is merged into one event stream: a
keyword whose monthly file has a valid value contributes its pseudo-clock events ("Real CSV"),
any other keyword the stream events whose keyword matches it ignoring case
("Synthetic").  The stream is ordered by tick; on equal ticks real events come
before synthetic ones, then the list order of the keyword decides.  The first
``floor(N / 2)`` events form the previous half, the rest the current half;
each half is counted in the trailing window ending at its own last event.

Scale: events are never copied per request.  The events of every source are
counted once per tick and indexed (``tick_index``).  A request then costs some
twenty looked-up rows per keyword: to find the tick of its middle event, and to
count each keyword up to the ends of both windows.  That tick is split by count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.bursts import score_by_method
from trendspark.functions.lifecycle import lifecycle_label
from trendspark.functions.text import keyword_slug
from trendspark.operators.requests import request_items, resolved_parameters
from trendspark.operators.scoring import detection_defaults, score_keywords
from trendspark.operators.tick_index import TickIndex
from trendspark.session import cut_lineage, stored
from trendspark.sources import trend_lines as tl

DEFAULT_K = 5
REAL, SYNTHETIC = "Real CSV", "Synthetic"


@dataclass
class Detection:
    """Detection output of a batch of requests.

    params:  one row per request with at least one keyword: request_id, weeks,
             window, method (as typed), method_norm, threshold_used, k (effective),
             keywords (array, list order), total_events
    rows:    one row per request and keyword of the current half: request_id,
             position, keyword, freq, prev, label, bs_ratio, bs_diff, is_burst,
             access, access_label, data_source, in_top_k
    bursts:  request_id, rank, keyword, score (rounded to 3 places)
    sources: request_id, item_no, keyword, data_source (every kept keyword)
    """

    params: DataFrame
    rows: DataFrame
    bursts: DataFrame
    sources: DataFrame


def kept_items(requests: DataFrame) -> DataFrame:
    """request_id, item_no, keyword: list items, a keyword repeated in any case kept once."""
    items = request_items(requests)
    first = items.groupBy("request_id", F.lower(F.col("keyword")).alias("_lk")).agg(
        F.min_by(F.struct("item_no", "keyword"), F.col("item_no")).alias("_first")
    )
    return first.select("request_id", "_first.item_no", "_first.keyword", "_lk")


def _sources(items: DataFrame, lines: DataFrame) -> DataFrame:
    files = tl.valid_lines(lines).select("file_name").distinct()
    slugged = items.withColumn("file_name", keyword_slug(F.col("keyword")))
    real = slugged.join(files, "file_name", "left_semi").withColumn("src", F.lit(0))
    synthetic = slugged.join(files, "file_name", "left_anti").withColumn("src", F.lit(1))
    key = F.struct("src", F.when(F.col("src") == 0, F.col("file_name")).otherwise(F.col("_lk")).alias("name"))
    return real.unionByName(synthetic).withColumn("key", key)


def _cells(sources: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """key, ts, n: the events of every source that is asked for, once each."""
    real = sources.where(F.col("src") == 0).select("file_name", "key").distinct()
    asked = lines.join(real, "file_name", "left_semi")
    # the clock gives every event its own tick
    pseudo = tl.pseudo_clock(tl.valid_lines(asked)).select("file_name", "ts")
    real_cells = pseudo.join(real, "file_name").select("key", "ts", F.lit(1).cast("bigint").alias("n"))
    wanted = sources.where(F.col("src") == 1).select("_lk", "key").distinct()
    stream = (
        events.select(F.lower(F.col("keyword")).alias("_lk"), "ts")
        .groupBy("_lk", "ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return real_cells.unionByName(stream.join(wanted, "_lk").select("key", "ts", "n"))


def _half_counts(sources: DataFrame, index: TickIndex, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per request and keyword, cur and prev window counts; and per request totals."""
    items = sources.join(index.totals, "key").select(
        "request_id", "item_no", "keyword", "src", "key", "total", "last_tick"
    )
    items = stored(items, "request-items")
    totals = items.groupBy("request_id").agg(
        F.sum("total").cast("bigint").alias("total_events"), F.max("last_tick").alias("t_cur")
    )
    info = totals.join(windows, "request_id").withColumn("half", F.floor(F.col("total_events") / 2))
    asked = info.where("half > 0").select(F.col("request_id").alias("group"), F.col("half").alias("n"))
    members = items.select(F.col("request_id").alias("group"), "key")
    cut = index.tick_of(asked, members).select(F.col("group").alias("request_id"), F.col("tick").alias("b_ts"))
    info = stored(info.join(cut, "request_id", "left"), "request-halves")

    # the current half may begin inside its window; without a previous half all events are current
    b, w = F.col("b_ts"), F.col("window")
    window_start = F.col("t_cur") - w
    questions = items.join(info, "request_id").withColumn("id", F.struct("request_id", "item_no"))
    counted = index.count_until(
        questions,
        {
            "at_cut": F.coalesce(b, F.lit(index.low - 1)),
            "before_cut": F.coalesce(b - 1, F.lit(index.low - 1)),
            "before_prev": F.coalesce(b - w, F.lit(index.low - 1)),
            "before_cur": F.greatest(F.coalesce(b, window_start), window_start),
        },
    )
    # events of the tick that holds the cut, in list order: the first of them belong to the previous half
    here = F.col("at_cut") - F.col("before_cut")
    of_request = Window.partitionBy("request_id")
    in_order = of_request.orderBy("src", "item_no").rowsBetween(Window.unboundedPreceding, 0)
    due = F.col("half") - F.sum("before_cut").over(of_request)
    earlier = F.sum(here).over(in_order) - here
    taken = F.greatest(F.lit(0), F.least(here, due - earlier))
    halves = counted.withColumn("here", here).withColumn("taken", taken)
    prev = F.when(b.isNotNull(), F.col("before_cut") - F.col("before_prev") + F.col("taken")).otherwise(0)
    rest = F.when(b > window_start, F.col("here") - F.col("taken")).otherwise(0)
    cur = F.col("total") - F.col("before_cur") + rest
    counts = halves.select(
        "request_id", "item_no", "keyword", "src", cur.cast("bigint").alias("cur"), prev.cast("bigint").alias("prev")
    )
    return counts, totals.select("request_id", "total_events")


def detect(
    requests: DataFrame, lines: DataFrame, events: DataFrame, factors: DataFrame
) -> Detection:
    """Run the detection for every request of ``requests``.

    ``requests``: request_id, keywords, weeks, k, method, threshold;
    ``lines``: raw monthly-file lines; ``events``: stream events with a
    keyword (keyword, ts); ``factors``: the accessibility lookup table.
    """
    items = kept_items(requests)
    n_items = items.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list(F.struct("item_no", "keyword"))).alias("_kw"),
    )
    resolved = resolved_parameters(requests).join(
        requests.select("request_id", "k", "method"), "request_id"
    )
    params = resolved.join(n_items, "request_id").select(
        "request_id",
        "weeks",
        "window",
        "method",
        "method_norm",
        "threshold_used",
        F.least(F.coalesce(F.col("k"), F.lit(DEFAULT_K)), F.col("n_items")).cast("int").alias("k"),
        F.transform("_kw", lambda s: s["keyword"]).alias("keywords"),
    )
    sources = cut_lineage(_sources(items, lines))
    index = TickIndex.build(_cells(sources, lines, events))
    counts, totals = _half_counts(sources, index, params.select("request_id", "window"))
    params = params.join(totals, "request_id", "left").withColumn(
        "total_events", F.coalesce(F.col("total_events"), F.lit(0)).cast("bigint")
    )

    p = params.select("request_id", "method_norm", "threshold_used", "k")
    scored = counts.where((F.col("cur") > 0) | (F.col("prev") > 0)).join(p, "request_id")
    score = score_by_method(F.col("method_norm"), F.col("cur"), F.col("prev"))
    scored = scored.withColumn("score", score).withColumn(
        "detected", F.col("score") > F.col("threshold_used")
    )
    kept = F.when(F.col("detected"), F.col("score")).otherwise(F.lit(0.0))
    current = scored.where(F.col("cur") > 0).select(
        "*",
        kept.alias("burst"),
        (kept >= F.col("threshold_used")).alias("is_burst"),
    )
    current = current.withColumn(
        "trend", lifecycle_label(F.col("cur"), F.col("prev"), F.col("burst"))
    )
    access = detection_defaults(score_keywords(current, factors))
    by_freq = Window.partitionBy("request_id").orderBy(F.col("cur").desc(), F.col("keyword").asc())
    ranked = access.withColumn("position", F.row_number().over(by_freq))
    rows = ranked.select(
        "request_id",
        F.col("position").cast("int"),
        "keyword",
        F.col("cur").alias("freq"),
        "prev",
        F.col("trend").alias("label"),
        F.round(F.col("cur") / F.greatest(F.col("prev"), F.lit(1)), 3).alias("bs_ratio"),
        (F.col("cur") - F.col("prev")).cast("bigint").alias("bs_diff"),
        "is_burst",
        F.round(F.round("s", 4), 3).alias("access"),
        F.col("label").alias("access_label"),
        F.when(F.col("src") == 0, F.lit(REAL)).otherwise(F.lit(SYNTHETIC)).alias("data_source"),
        (F.col("position") <= F.col("k")).alias("in_top_k"),
    )
    by_score = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("keyword").asc())
    bursts = (
        scored.where("detected")
        .withColumn("rank", F.row_number().over(by_score).cast("int"))
        .select("request_id", "rank", "keyword", F.round("score", 3).alias("score"))
    )
    src = sources.select(
        "request_id",
        "item_no",
        "keyword",
        F.when(F.col("src") == 0, F.lit(REAL)).otherwise(F.lit(SYNTHETIC)).alias("data_source"),
    )
    return Detection(params, rows, bursts, src)


def json_documents(det: Detection) -> DataFrame:
    """One JSON document per request: parameters, totals, source lists, rows, top-k, bursts."""
    rows = det.rows.groupBy("request_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "position",
                    "keyword",
                    "freq",
                    "prev",
                    "label",
                    "bs_ratio",
                    "bs_diff",
                    F.col("is_burst").alias("isBurst"),
                    "access",
                    "access_label",
                    "data_source",
                )
            )
        ).alias("_rows")
    )
    bursts = det.bursts.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "keyword", "score"))).alias("_bursts")
    )
    srcs = det.sources.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("item_no", "keyword", "data_source"))).alias("_src")
    )
    doc = det.params.join(rows, "request_id", "left").join(bursts, "request_id", "left").join(
        srcs, "request_id", "left"
    )

    def listed(name: str):
        """The collected array, or an empty one of the same type for a request without rows."""
        kind = doc.schema[name].dataType.simpleString()
        return F.coalesce(F.col(name), F.array().cast(kind))

    results = F.transform(
        listed("_rows"),
        lambda r: F.struct(
            r["keyword"].alias("keyword"),
            r["freq"].alias("freq"),
            r["prev"].alias("prev"),
            r["label"].alias("label"),
            r["bs_ratio"].alias("bs_ratio"),
            r["bs_diff"].alias("bs_diff"),
            r["isBurst"].alias("isBurst"),
            r["access"].alias("access"),
            r["access_label"].alias("access_label"),
            r["data_source"].alias("data_source"),
        ),
    )
    top = F.transform(
        F.filter(listed("_rows"), lambda r: r["position"] <= F.col("k")),
        lambda r: F.struct(r["keyword"].alias("keyword"), r["freq"].alias("freq")),
    )
    body = F.struct(
        F.col("keywords"),
        F.col("weeks").alias("window_weeks"),
        F.col("k"),
        F.col("method"),
        F.col("threshold_used").alias("threshold"),
        F.col("total_events"),
        F.transform(
            F.filter(listed("_src"), lambda s: s["data_source"] == F.lit(REAL)),
            lambda s: s["keyword"],
        ).alias("csv_keywords"),
        F.transform(
            F.filter(listed("_src"), lambda s: s["data_source"] == F.lit(SYNTHETIC)),
            lambda s: s["keyword"],
        ).alias("synthetic_keywords"),
        results.alias("results"),
        top.alias("top_k"),
        F.transform(
            listed("_bursts"),
            lambda b: F.struct(b["keyword"].alias("keyword"), b["score"].alias("score")),
        ).alias("bursts"),
    )
    return doc.select("request_id", F.to_json(body).alias("document"))
