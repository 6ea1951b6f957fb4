"""Approximate aggregates: heavy hitters with a count-error bound, distinct counts per day.

Both use Spark's own sketches, which combine map-side: frequent items
(``approx_top_k``) and HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The frequent-items sketch errs by at most this many rows per row counted and item tracked.
SKETCH_ERROR = 3.5
MOST_TRACKED = 1_000_000


def heavy_hitters(
    events: DataFrame, report: float = 0.001, floor: float = 0.0005, error: float = 0.0005
) -> DataFrame:
    """Keywords with est_count, containing every keyword with true count >= report*N,
    none below floor*N, each est within error*N.

    The sketch tracks so many keywords that it errs by a quarter of the gap left
    by the three limits; rows are kept when the estimate reaches the middle of
    the admissible band.
    """
    if not 0 < floor < report:
        raise ValueError("need 0 < floor < report")
    wanted = math.ceil(1 / floor)
    tracked = max(wanted, math.ceil(4 * SKETCH_ERROR / min(error, report - floor)))
    if tracked > MOST_TRACKED:
        raise ValueError("the limits are too close together for the sketch")
    top = events.where(F.col("keyword").isNotNull()).agg(
        F.expr(f"approx_top_k(keyword, {wanted}, {tracked})").alias("top"), F.count("*").alias("n")
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit((floor + report) / 2))
        .select(F.col("t.item").alias("keyword"), F.col("t.count").cast("bigint").alias("est_count"))
    )


def distinct_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """day (UTC date of event_time), est_distinct keyword strings (HLL++, relative sd ``rsd``)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("event_time")) / 86400).cast("int"))
    return events.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("keyword", rsd=rsd).cast("bigint").alias("est_distinct")
    )
