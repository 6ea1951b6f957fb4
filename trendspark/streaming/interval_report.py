"""The trend report at fixed intervals of ticks, kept current from the event stream.

A snapshot stands at every multiple of the interval.  The stream is reduced to
counts per keyword and interval, which is all that windows of whole intervals
need.  A micro-batch changes the snapshots whose windows its events fall into,
however late they are, and adds those up to the newest tick.  Only these
snapshots are computed again; readers take the newest version of each.  Counts
and report rows are stored by ranges of snapshots, and a micro-batch opens only
the ranges it changes, so its work does not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark import config
from trendspark.plans.snapshot_report import trend_columns
from trendspark.streaming.jobs import StreamRun, event_stream, finish, persisted
from trendspark.streaming.sinks import BATCH, BatchLog, RangedLog

#: Snapshots whose counts and report rows are stored together.
SLOTS_PER_RANGE = 32

CELLS = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)
TICK = T.StructType([T.StructField("tick", T.LongType())])
REPORT = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("burst_score", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("accessibility_score", T.DoubleType()),
        T.StructField("accessibility_label", T.StringType()),
    ]
)


def interval_cells(events: DataFrame, interval: int) -> DataFrame:
    """(keyword, slot, n, last): events per keyword and interval, and their greatest tick.

    Slot m ends at tick m * interval, which belongs to it.  Events without a
    keyword or tick are skipped.
    """
    slot = F.ceil(F.col("ts") / F.lit(interval)).cast("bigint").alias("slot")
    return (
        events.where(F.col("keyword").isNotNull() & F.col("ts").isNotNull())
        .groupBy("keyword", slot)
        .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("keyword", "slot").agg(F.sum("n").alias("n"), F.max("last").alias("last"))


def changed_slots(own: DataFrame, before: int | None, interval: int, span: int) -> tuple[list[int], int | None]:
    """The snapshots that a batch's cells change or add, and the newest tick; bounded by the calendar.

    ``before`` is the newest tick of earlier batches.
    """
    rows = own.groupBy("slot").agg(F.max("last")).collect()
    if not rows:
        return [], before
    now = max(r[1] for r in rows) if before is None else max(before, *(r[1] for r in rows))
    slots = {slot + i for slot, _ in rows for i in range(span + 1)}
    if before is not None:
        slots |= set(range(before // interval + 1, now // interval + 1))
    return sorted(s for s in slots if s <= now // interval), now


def interval_report(
    cells: DataFrame, slots: list[int], factors: DataFrame, interval: int, span: int, k: int
) -> DataFrame:
    """The report rows of the snapshots in ``slots``: the k keywords with the most events in ``span`` slots.

    Each cell counts for the ``span`` snapshots from its own on, and as previous
    count for those one later.
    """
    away = F.posexplode(F.sequence(F.col("slot"), F.col("slot") + F.lit(span))).alias("age", "slot")
    counts = (
        cells.select("keyword", "n", away)
        .join(F.broadcast(cells.sparkSession.createDataFrame([(s,) for s in slots], "slot long")), "slot", "left_semi")
        .groupBy("slot", "keyword")
        .agg(
            F.sum(F.when(F.col("age") < span, F.col("n")).otherwise(F.lit(0))).alias("cur"),
            F.sum(F.when(F.col("age") > 0, F.col("n")).otherwise(F.lit(0))).alias("prev"),
        )
        .where("cur > 0")
    )
    snapshot = Window.partitionBy("slot")
    most = snapshot.orderBy(F.col("cur").desc(), "keyword")
    top = counts.withColumn("cur_rank", F.row_number().over(most)).where(F.col("cur_rank") <= k)
    best = snapshot.orderBy(F.col("accessibility_score").desc(), "cur_rank")
    return trend_columns(top, factors).select(
        (F.col("slot") * F.lit(interval)).alias("step"),
        F.row_number().over(best).cast("int").alias("rank"),
        "keyword",
        F.col("cur").alias("frequency"),
        "burst_score",
        F.col("trend").alias("label"),
        "accessibility_score",
        F.col("label").alias("accessibility_label"),
    )


def newest_versions(report: DataFrame) -> DataFrame:
    """The rows that the latest batch wrote for each snapshot."""
    latest = F.max(BATCH).over(Window.partitionBy("step"))
    return report.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest")


class ReportTables:
    """The stored counts, the newest tick and the report rows of one stream."""

    def __init__(self, spark: SparkSession, run: StreamRun, factors: DataFrame, window: int, interval: int, k: int):
        self.interval, self.span, self.k, self.factors = interval, window // interval, k, factors
        self.cells = RangedLog(spark, run.output("interval_cells"), "slot", SLOTS_PER_RANGE, CELLS)
        steps = SLOTS_PER_RANGE * interval
        self.rows = RangedLog(spark, run.output("interval_report"), "step", steps, REPORT)
        self.newest = BatchLog(spark, run.output("newest_tick"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a micro-batch and write the snapshots it changes."""
        own = interval_cells(batch, self.interval)
        last = self.newest.newest(TICK, before=batch_id).first()
        slots, now = changed_slots(own, last and last["tick"], self.interval, self.span)
        if not slots and now is None:
            return
        self.cells.write(own, batch_id, merge_cells)
        needed = sorted({slot - i for slot in slots for i in range(self.span + 1)})
        if slots:
            cells = self.cells.read(needed)
            rows = interval_report(cells, slots, self.factors, self.interval, self.span, self.k)
            self.rows.write(rows.persist(), batch_id, lambda old: newest_versions(old).drop(BATCH))
            rows.unpersist()
        self.newest.write(batch.sparkSession.createDataFrame([(now,)], TICK), batch_id)

    def report(self) -> DataFrame:
        return newest_versions(self.rows.read()).drop(BATCH)


def interval_report_stream(
    spark: SparkSession,
    run: StreamRun,
    factors: DataFrame,
    window: int = config.SNAPSHOT_WINDOW,
    interval: int = config.SNAPSHOT_INTERVAL,
    k: int = config.SNAPSHOT_TOP_K,
) -> DataFrame:
    """Consume what has arrived, correct the report table, and return the report as it stands.

    ``window`` must be a multiple of ``interval``.  A replayed batch finds its
    cells and its report rows stored and changes nothing.
    """
    if interval <= 0 or window <= 0 or window % interval:
        raise ValueError("the window must be a positive multiple of the interval")
    tables = ReportTables(spark, run, factors, window, interval, k)
    step = persisted(tables.add)

    query = (
        event_stream(spark, run)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", run.checkpoint("interval_report"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    return tables.report()
