"""Least-squares slope of per-key series.

A series is a set of (key, x, y) points.  The slope is Spark's ``regr_slope``,
a grouped aggregate with a map-side partial step, so a key's points never
need to meet in one task.  Fewer than two points, or all x equal, give 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares_slope(points: DataFrame, key: str, x: str = "x", y: str = "y") -> DataFrame:
    """Per key: n (points) and slope of y over x (0.0 when it is undefined)."""
    fits = points.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
    )
    slope = F.when(F.col("n") >= 2, F.coalesce(F.col("slope"), F.lit(0.0))).otherwise(F.lit(0.0))
    return fits.select(key, "n", slope.alias("slope"))
