"""Declared schemas and typed readers of the raw tables.

Every reader passes its schema to ``spark.read`` so nothing is inferred and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEYWORD_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

TREND_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("c1", T.StringType()),
        T.StructField("c2", T.StringType()),
    ]
)

FACTOR_SCORES = T.StructType(
    [T.StructField("keyword", T.StringType())]
    + [
        T.StructField(c, T.IntegerType())
        for c in (
            "wheelchair_friendly",
            "adaptive_wearability",
            "size_inclusive",
            "sensory_friendly",
            "price_accessibility",
        )
    ]
)

KEYWORD_COUNTS = T.StructType(
    [
        T.StructField("week", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)

BURST_TRUTH = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("annotator", T.StringType()),
    ]
)

SWEEP_GRID = T.StructType(
    [T.StructField("method", T.StringType()), T.StructField("threshold", T.DoubleType())]
)

DETECT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("weeks", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

KEYWORD_CATEGORIES = T.StructType(
    [T.StructField("keyword", T.StringType()), T.StructField("category", T.StringType())]
)

REQUEST_ARCHIVE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("keywords", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "keyword_events": KEYWORD_EVENTS,
    "trend_lines": TREND_LINES,
    "factor_scores": FACTOR_SCORES,
    "keyword_counts": KEYWORD_COUNTS,
    "burst_truth": BURST_TRUTH,
    "sweep_grid": SWEEP_GRID,
    "detect_requests": DETECT_REQUESTS,
    "keyword_categories": KEYWORD_CATEGORIES,
    "request_archive": REQUEST_ARCHIVE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def keyword_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyword_events")


def counted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that count: every delivered row with a keyword (repeats included)."""
    return keyword_events(spark, data_dir).where("keyword IS NOT NULL")
