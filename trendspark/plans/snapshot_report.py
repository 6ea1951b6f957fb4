"""The per-snapshot trend report: the whole periodic pipeline as one plan.

For every snapshot of the trailing window: the top k keywords by count, each
keyword's ratio burst score against the previous snapshot (kept only above
the burst threshold), its lifecycle label, and its accessibility score and
label; rows are finally ordered inside the snapshot by accessibility score,
ties by count rank.  Every step is a column expression or a join on the
small top-k rows, so the plan costs the snapshot change points plus k rows
per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark import config
from trendspark.functions import bursts as bf
from trendspark.functions.lifecycle import trend_label
from trendspark.operators import scoring, snapshots


def trend_columns(top: DataFrame, factors: DataFrame) -> DataFrame:
    """Add burst_score, trend, ``s``, label and accessibility_score to top keywords (keyword, cur, prev)."""
    b = bf.ratio_score(F.col("cur"), F.col("prev"))
    top = top.select(
        "*",
        F.when(b > F.lit(config.BURST_THRESHOLD), F.round(b, 3))
        .otherwise(F.lit(0.0))
        .alias("burst_score"),
        trend_label(F.col("cur"), F.col("prev")).alias("trend"),
    )
    return scoring.score_keywords(top, factors).withColumn("accessibility_score", F.round("s", 4))


def snapshot_trend_rows(snaps: snapshots.Snapshots, factors: DataFrame, k: int) -> DataFrame:
    """The report rows: top-k by frequency, then ranked by accessibility score."""
    top = snapshots.top_k_live(snaps, k).withColumnRenamed("rank", "cur_rank")
    ranked = snapshots.rank_within_snapshot(
        trend_columns(top, factors), [F.col("s").desc(), F.col("cur_rank").asc()], "rank"
    )
    return ranked.select(
        "step",
        "snapshot_index",
        F.col("rank").cast("int"),
        "keyword",
        F.col("cur").alias("frequency"),
        "burst_score",
        F.col("trend").alias("label"),
        "accessibility_score",
        F.col("label").alias("accessibility_label"),
    )
