"""Global stream order without a single-task window.

``row_number() OVER (ORDER BY ts, seq)`` with no PARTITION BY moves every row
into one task.  ``with_position`` instead

1. range-partitions the rows on the order keys (balanced by sampling, so a
   hot tick or keyword is split across partitions),
2. sorts within each partition and numbers rows with
   ``monotonically_increasing_id`` (partition index in the upper bits, row
   number within the partition in the lower 33 bits),
3. stores the numbered rows as a table, so every later pass sees the same
   numbers, also after an executor is lost, and reads only its columns,
4. counts rows per partition (one row per partition, bounded by the partition
   count) and turns the prefix sums into a literal offset array.

The position is then ``offset[partition] + row number in partition``: exact,
0-based and dense.  Cost: one shuffle of the projected rows plus one
table write; everything stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.session import stored

_ROW_BITS = 33
_ROWID = "__rowid"


def _range_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a 0-based dense position in ``order``; also return the row count.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be reproducible.
    """
    parts = _range_partitions(df, num_partitions)
    ordered = stored(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_ROWID, F.monotonically_increasing_id()),
        "stream-order",
    )
    part = F.shiftright(F.col(_ROWID), _ROW_BITS)
    per_part = ordered.groupBy(part.alias("p")).count().collect()
    counts = {int(r["p"]): int(r["count"]) for r in per_part}
    total = sum(counts.values())
    if not counts:
        return ordered.withColumn(name, F.lit(None).cast("bigint")).drop(_ROWID), 0
    offsets, run = [], 0
    for p in range(max(counts) + 1):
        offsets.append(run)
        run += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    local = F.col(_ROWID) - F.shiftleft(part, _ROW_BITS)
    return ordered.withColumn(name, offset + local).drop(_ROWID), total


def stream_position(events: DataFrame, name: str = "position") -> tuple[DataFrame, int]:
    """Position of every event in stream order: tick ascending, then arrival (seq)."""
    return with_position(events, ["ts", "seq"], name=name)


def every_nth(positioned: DataFrame, n: int, position: str = "position") -> DataFrame:
    """Rows whose position is a positive multiple of ``n``."""
    if n <= 0:
        raise ValueError("n must be positive")
    p = F.col(position)
    return positioned.where((p > 0) & (p % F.lit(n) == 0))


def rank_by(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """1-based dense row rank over the whole DataFrame in ``order`` (distributed)."""
    ranked, _ = with_position(df, order, name=name)
    return ranked.withColumn(name, (F.col(name) + 1).cast("int"))


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank; ``k <= 0`` gives none.

    Planned as ``TakeOrderedAndProject`` (per-partition top-k, then a merge of
    at most k rows per partition), so no full sort happens.
    """
    if k <= 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("int"))
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
