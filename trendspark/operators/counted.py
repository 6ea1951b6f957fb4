"""Counted rows (one row standing for ``cnt`` events) and merged streams.

Counted rows are aggregated as weights wherever possible (``sum(cnt)``).  When
individual events are needed, ``expand_counted`` expands them in two steps so
that a row with a huge count neither builds one huge array nor stays in one
task: the count is first cut into chunks (one row per chunk), the chunks are
spread round-robin over the cluster, and each chunk then expands on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.ordering import with_position

EXPAND_CHUNK = 4096


def expand_counted(
    counted: DataFrame,
    cnt: str = "cnt",
    chunk: int = EXPAND_CHUNK,
    spread: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """One row per counted event for rows with ``cnt > 0`` (other columns kept, cnt dropped).

    ``spread`` is the number of partitions the chunks are dealt over
    (default: the session's shuffle partitions).  ``number`` names a column for
    the copy's number within its row, from 1.
    """
    keep = [c for c in counted.columns if c != cnt]
    pos = counted.where(F.col(cnt) > 0)
    chunks = pos.select(
        *keep,
        F.col(cnt).cast("bigint").alias("_n"),
        F.explode(
            F.sequence(
                F.lit(0).cast("bigint"), F.floor((F.col(cnt) - 1) / F.lit(chunk)).cast("bigint")
            )
        ).alias("_c"),
    )
    parts = spread or int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    dealt = chunks.repartition(parts)
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_c") * F.lit(chunk))
    copies = dealt.select(
        *keep, "_c", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_i")
    )
    numbered = [(F.col("_c") * F.lit(chunk) + F.col("_i")).alias(number)] if number else []
    return copies.select(*keep, *numbered)


def merge_streams(events: DataFrame, counted: DataFrame, week_ticks: int) -> DataFrame:
    """Merge stream events (source 1) and expanded counted rows (source 2) by week.

    Source 1 ticks become weeks ``ceil(ts / week_ticks)`` and keep arrival
    order (seq); source 2 copies are ordered by keyword within a week (copies
    of a row are interchangeable).  The global position is the distributed
    ``with_position`` over (ts, source_no, seq, keyword, copy number); the last
    lets the copies of one large count spread over many partitions.
    """
    one = events.select(
        F.ceil(F.col("ts") / F.lit(week_ticks)).cast("bigint").alias("ts"),
        F.lit(1).alias("source_no"),
        F.col("seq").alias("_o"),
        "keyword",
        F.lit(0).cast("bigint").alias("_copy"),
    )
    two = expand_counted(counted.select("week", "keyword", "cnt"), number="_copy").select(
        F.col("week").cast("bigint").alias("ts"),
        F.lit(2).alias("source_no"),
        F.lit(0).cast("bigint").alias("_o"),
        "keyword",
        "_copy",
    )
    merged, _ = with_position(one.unionByName(two), ["ts", "source_no", "_o", "keyword", "_copy"])
    return merged.select(
        "position", "ts", F.col("source_no").cast("int").alias("source_no"), "keyword"
    )
