"""Snapshot counts stored by blocks of snapshots, to read the counts at a few of them.

The counts of all snapshots together are as large as snapshots times keywords.
Stored here are only stretches: a keyword's count with the first and last
snapshot for which it holds.  Blocks come in several spans, from
``SNAPSHOT_BLOCK`` snapshots up to a whole folder, and a stretch lies whole in the
shortest block that holds it.  So the table grows with the changes of the counts,
not with the snapshots, and the counts at one snapshot need one block of each
span.  Blocks lie in folders of ``FOLDER`` snapshots and sorted within files, so a
reader skips the other folders and row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.operators.snapshots import SNAPSHOT_BLOCK, Snapshots, cut_at_borders
from trendspark.session import fresh_dir

#: Snapshots in one folder of blocks.
FOLDER = 1024 * SNAPSHOT_BLOCK


#: How many blocks of one span make up a block of the next.
WIDER = 16


def block_spans(size: int) -> list[int]:
    """Snapshots in a block of each span, up to a folder of ``size`` snapshots."""
    spans = [SNAPSHOT_BLOCK]
    while spans[-1] * WIDER < size:
        spans.append(spans[-1] * WIDER)
    return spans if spans[-1] == size else [*spans, size]


@dataclass
class SnapshotBlocks:
    """A stored table of stretches (keyword, first, last, count, span, block, folder) with ``size`` snapshots a folder."""

    rows: DataFrame
    size: int

    def counts_at(self, snapshots: Sequence[int]) -> DataFrame:
        """snapshot_index, keyword, count at the given few snapshots; reads only their blocks.

        A snapshot that doesn't exist gives no rows.
        """
        blocks = [
            (F.col("span") == span) & F.col("block").isin(sorted({s // span for s in snapshots}))
            for span in block_spans(self.size)
        ]
        own = self.rows.where(F.col("folder").isin(sorted({s // self.size for s in snapshots})) & reduce(or_, blocks))
        given = F.array(*[F.lit(s) for s in sorted(set(snapshots))]).cast("array<bigint>")
        inside = F.filter(given, lambda s: s.between(F.col("first"), F.col("last")))
        return own.select(F.explode(inside).alias("snapshot_index"), "keyword", "count")

    def with_counts(self, wanted: DataFrame) -> DataFrame:
        """``wanted`` (snapshot_index, keyword and others) with each keyword's count at its snapshot.

        The count is 0 where the keyword is not in the window, or a column is null.
        """
        at = F.col("snapshot_index")
        keys = ["snapshot_index", "keyword"]
        spans = [F.struct(F.lit(n).alias("span"), F.floor(at / n).alias("block")) for n in block_spans(self.size)]
        asked = wanted.select(*keys).distinct().withColumn("folder", F.floor(at / self.size))
        probes = asked.select("*", F.explode(F.array(*spans)).alias("at")).select(*keys, "folder", "at.*")
        # stretches of a keyword don't overlap, so at most one of the blocks has its count
        found = probes.join(self.rows, ["folder", "span", "block", "keyword"]).where(at.between(F.col("first"), F.col("last")))
        counted = wanted.join(found.select(*keys, "count"), keys, "left")
        return counted.select(*wanted.columns, F.coalesce("count", F.lit(0)).alias("count"))


def stored_blocks(snaps: Snapshots, size: int = FOLDER) -> SnapshotBlocks:
    """Write the counts of all snapshots by blocks, in folders of ``size`` snapshots (a multiple of the block)."""
    live = snaps.changes.where("c > 0").select(
        "keyword",
        F.col("snapshot_index").alias("first"),
        (F.col("next_index") - 1).alias("last"),
        F.col("c").alias("count"),
    )
    first, last = F.col("first"), F.col("last")
    whole = [F.when(F.floor(first / n) == F.floor(last / n), F.lit(n)) for n in block_spans(size)]
    parts = cut_at_borders(live, size, "folder").withColumn("span", F.coalesce(*whole))
    parts = parts.withColumn("block", F.floor(first / F.col("span")))
    path = fresh_dir(live.sparkSession, "snapshot-blocks")
    order = ("folder", "span", "block", "keyword", "first")
    laid_out = parts.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out.write.mode("errorifexists").partitionBy("folder").parquet(path)
    return SnapshotBlocks(live.sparkSession.read.schema(parts.schema).parquet(path), size)


def last_snapshot_before(snaps: Snapshots, ticks: DataFrame) -> DataFrame:
    """tick, snapshot_index: the last snapshot with a step below each tick of ``ticks``, null if none."""
    taken = snaps.steps.groupBy((F.col("step") + 1).alias("tick")).agg(F.max("snapshot_index").alias("s"))
    asked = ticks.select("tick").distinct().withColumn("s", F.lit(None).cast("bigint"))
    # one row per distinct tick: bounded by the calendar, not by the events
    each = taken.unionByName(asked).groupBy("tick").agg(F.max("s").alias("s"))
    latest = F.max("s").over(Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, 0))
    return each.select("tick", latest.alias("snapshot_index"))
