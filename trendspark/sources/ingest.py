"""Validation and deduplication of raw keyword events into a clean event table.

A row is unusable when its keyword is null or blank after trimming white
space (the no-break space included); such rows go to a quarantine table with a
reason.  A redelivered event repeats its event_id with a later seq; of the
usable rows one per event_id is kept, the one with the smallest seq.  The
choice is a ``min_by`` aggregate keyed by event_id, planned with map-side
partial aggregation, so copies are removed before most of the shuffle.

Each load writes a new version of both tables: what was there, plus the new
rows.  A rerun on the same input yields the same tables, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.functions.text import keyword_key, strip_ws

NULL_KEYWORD = "null keyword"
BLANK_KEYWORD = "blank keyword"
EVENT_COLUMNS = ("event_id", "seq", "ts", "keyword", "event_time", "arrival_time", "source")


def quarantine_reason(keyword) -> F.Column:
    return F.when(keyword.isNull(), F.lit(NULL_KEYWORD)).when(
        strip_ws(keyword) == F.lit(""), F.lit(BLANK_KEYWORD)
    )


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with ``reason``)."""
    reason = quarantine_reason(F.col("keyword"))
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def first_deliveries(good: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the smallest seq."""
    cols = [c for c in good.columns if c != "event_id"]
    kept = good.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_r"))
    return kept.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the finished versions (folders v<number>-<id>) under ``root``, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    paths = [str(st.getPath().toString()) for st in fs.listStatus(folder)]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(p for p in paths if "/v" in p and fs.exists(done(f"{p}/_SUCCESS")))


def add_rows(new: DataFrame, root: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``merge`` of the table at ``root`` and the new rows as its next version; read it.

    Older versions stay as they are, so readers are not disturbed and a run that
    dies half way leaves the table at its last finished version.
    """
    spark = new.sparkSession
    versions = finished_versions(spark, root)
    if versions:
        new = spark.read.schema(new.schema).parquet(versions[-1]).unionByName(new)
    path = f"{root}/v{len(versions):09d}-{uuid.uuid4().hex[:8]}"
    merge(new).write.mode("errorifexists").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def ingest_events(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Add raw events to the clean table and the quarantine table under ``out_dir``; return both.

    Loading the same rows again leaves both tables as they are.
    """
    good, bad = split_events(raw)
    clean = add_rows(
        good.select(*EVENT_COLUMNS),
        f"{out_dir}/events",
        lambda rows: first_deliveries(rows).select(*EVENT_COLUMNS),
    )
    quarantined = add_rows(bad, f"{out_dir}/quarantine", lambda rows: rows.dropDuplicates(["seq"]))
    return clean, quarantined


def spelling_groups(events: DataFrame) -> DataFrame:
    """Per folded keyword with two or more raw spellings: key, variant, events, variants.

    Events are counted per (key, spelling) with a map-side partial aggregate,
    so a hot keyword costs one row per partition; the number of spellings per
    key is a window over those few count rows.
    """
    key = keyword_key(F.col("keyword"))
    per_spelling = (
        events.where(F.col("keyword").isNotNull())
        .select(key.alias("key"), F.col("keyword").alias("variant"))
        .where(F.col("key") != F.lit(""))
        .groupBy("key", "variant")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("key")).cast("bigint")
    return per_spelling.withColumn("variants", n).where(F.col("variants") > 1)
