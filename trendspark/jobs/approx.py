"""Jobs: approximate heavy hitters of the stream and distinct keywords per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import sketches
from trendspark.sources.tables import counted_events


def approx_top_k_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords holding at least 0.1% of the stream, with counts off by at most 0.05%."""
    return sketches.heavy_hitters(counted_events(spark, data_dir).select("keyword"))


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct keyword strings per UTC day."""
    return sketches.distinct_per_day(counted_events(spark, data_dir).select("keyword", "event_time"))
