"""Late arrivals: events that arrive behind the stream's event-time high-water mark.

The high-water mark of an event is the greatest event time among all events
that arrived before it (smaller ``seq``).  A running maximum over the whole
stream would be a window without PARTITION BY, i.e. one task.  Instead the
arrival order is cut into blocks of at most ``block`` sequence numbers
(``seq`` is unique, so a block never holds more rows than that):

1. per block, the block's maximum event time (map-side partial aggregate;
   one row per block);
2. per block, the maximum over all *earlier* blocks: a running max over the
   small block table only;
3. per event, the running maximum of earlier events inside its own block
   (window partitioned by block, so blocks run in parallel and none exceeds
   ``block`` rows), combined with step 2 by an equi-join on the block id.

The block table has (max seq - min seq) / block rows; AQE turns the join into
a broadcast join only when its measured size is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def with_high_water_mark(
    events: DataFrame,
    time_col: str = "event_time",
    order_col: str = "seq",
    name: str = "high",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the greatest ``time_col`` of rows earlier in ``order_col`` (null for the first)."""
    if block <= 0:
        raise ValueError("block must be positive")
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    rows = events.withColumn("__block", blk)
    per_block = rows.groupBy("__block").agg(F.max(time_col).alias("__block_max"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(
        "__block", F.max("__block_max").over(earlier).alias("__before")
    )
    inside = (
        Window.partitionBy("__block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("__inside", F.max(time_col).over(inside))
    joined = rows.join(before, "__block", "left")
    # greatest() skips nulls: null only when no earlier row exists at all
    high = F.greatest(F.col("__before"), F.col("__inside"))
    return joined.withColumn(name, high).drop("__block", "__before", "__inside")


def late_events(
    events: DataFrame,
    delay_seconds: int,
    time_col: str = "event_time",
    order_col: str = "seq",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Rows whose time is more than ``delay_seconds`` behind the high-water mark before them.

    Adds ``high`` and ``lateness_seconds`` (high minus the row's time, as a double).
    """
    marked = with_high_water_mark(events, time_col, order_col, "high", block)
    late = marked.where(
        F.col("high").isNotNull()
        & (F.col(time_col) < F.col("high") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
    )
    gap = (F.unix_micros(F.col("high")) - F.unix_micros(F.col(time_col))).cast("double") / 1e6
    return late.withColumn("lateness_seconds", gap)
