"""Daily keyword counts that are published once and never change, with an account of late events.

Arrival dates are the steps of the stream.  After each, a day is closed if it ended
at least a grace time before the newest event so far.  Its counts are then
appended to the published table.  Events that arrive for a closed day on a later date
are left out and kept in a side table, so that counted and left-out events together
are all events.

A micro-batch may hold several arrival dates or a part of one: what is closed
depends on dates alone.  Counts of open days are stored by ranges of days, and a
micro-batch opens only the ranges of the days it closes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendspark.sources.tables import KEYWORD_EVENTS
from trendspark.streaming.jobs import StreamRun, event_stream, finish, persisted
from trendspark.streaming.sinks import BATCH, BatchLog, RangedLog

DAY = 86_400
DAYS_PER_RANGE = 32


def _fields(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


PARTS = _fields(day_no=T.LongType(), keyword=T.StringType(), count=T.LongType())
#: The newest arrival date, the newest event (in seconds) of the dates before it, and of all.
MARKS = _fields(date_no=T.LongType(), earlier=T.LongType(), newest=T.LongType())


def day_no(ts: F.Column) -> F.Column:
    """Days since 1970 of a timestamp's UTC date."""
    return F.floor(F.unix_seconds(ts) / DAY)


def add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day_no", "keyword").agg(F.sum("count").alias("count"))


class FinalDays:
    """The tables of one stream: counts of open days, published days, and rows left out."""

    def __init__(self, spark: SparkSession, run: StreamRun, grace_seconds: int = 3600):
        self.spark, self.grace = spark, grace_seconds
        self.parts = RangedLog(spark, run.output("day_parts"), "day_no", DAYS_PER_RANGE, PARTS)
        self.published = BatchLog(spark, run.output("final_days"))
        self.left_out = BatchLog(spark, run.output("left_out"))
        self.marks = BatchLog(spark, run.output("marks"))

    def closed_by(self, high: int | None) -> int | None:
        """The last day that is closed once an event of that second was counted."""
        return None if high is None else (high - self.grace) // DAY - 1

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a micro-batch, leave out what is too late, and publish the days that it closes."""
        dates = batch.where("keyword is not null").groupBy(day_no(F.col("arrival_time")).alias("date_no"))
        own = sorted(dates.agg(F.max(F.unix_seconds("event_time")).alias("high")).collect())
        if not own:
            return
        last = self.marks.newest(MARKS, before=batch_id).first()
        # the newest event before each arrival date; a date that an earlier batch began goes on
        so_far = list(accumulate((r["high"] for r in own), max, initial=last["newest"] if last else -(2**62)))
        before = {r["date_no"]: high for r, high in zip(own, so_far, strict=False)}
        if last and last["date_no"] in before:
            before[last["date_no"]] = last["earlier"]
        closed = [(date, self.closed_by(high)) for date, high in before.items()]
        limits = F.broadcast(self.spark.createDataFrame(closed, "date_no long, closed long"))

        rows = batch.where("keyword is not null").withColumn("day_no", day_no(F.col("event_time")))
        rows = rows.withColumn("date_no", day_no(F.col("arrival_time"))).join(limits, "date_no")
        late = F.col("day_no") <= F.col("closed")
        self.left_out.write(rows.where(late).select(*KEYWORD_EVENTS.fieldNames()), batch_id)
        counts = rows.where(~late).groupBy("day_no", "keyword").agg(F.count("*").alias("count"))
        self.parts.write(counts, batch_id, add_up)

        # rows of the newest date may still come, so it closes nothing yet
        newest = own[-1]["date_no"]
        first, end = self.closed_by(last["earlier"]) if last else None, self.closed_by(before[newest])
        self.published.write(add_up(self.open_days(first, end)), batch_id)
        mark = (newest, before[newest], so_far[-1])
        self.marks.write(self.spark.createDataFrame([mark], MARKS), batch_id)

    def open_days(self, after: int | None, until: int | None = None) -> DataFrame:
        """Counts of the days after one, up to another, from the ranges that hold them."""
        days = [r * DAYS_PER_RANGE for r in self.parts.ranges()]
        days = [d for d in days if (after is None or d + DAYS_PER_RANGE > after) and (until is None or d <= until)]
        parts = self.parts.read(days)
        if after is not None:
            parts = parts.where(F.col("day_no") > after)
        return parts if until is None else parts.where(F.col("day_no") <= until)

    def counts(self) -> DataFrame:
        """(day, keyword, count, left_out) with every day closed."""
        last = self.marks.newest(MARKS).first()
        rest = add_up(self.open_days(self.closed_by(last["earlier"]) if last else None))
        counted = self.published.read(PARTS).drop(BATCH).unionByName(rest).withColumn("late", F.lit(0))
        late = self.left_out.read(KEYWORD_EVENTS).groupBy(day_no(F.col("event_time")).alias("day_no"), "keyword")
        every = counted.unionByName(late.agg(F.lit(0).cast("long").alias("count"), F.count("*").alias("late")))
        return every.groupBy(F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "keyword").agg(
            F.sum("count").alias("count"), F.sum("late").alias("left_out")
        )


def final_day_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Consume what has arrived, and return every day's counts and left-out events."""
    tables = FinalDays(spark, run)
    query = (
        event_stream(spark, run)
        .writeStream.foreachBatch(persisted(tables.add))
        .option("checkpointLocation", run.checkpoint("final_days"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    return tables.counts()
