"""A table of event counts per (day, keyword), maintained by merging arrival batches.

Each batch is one UTC arrival date.  It adds its events to the row of (UTC date
of event time, keyword), creating the row when missing, and sets ``last_batch``
to the batch date when that is later.

Storage: a merge writes only what its batches change, as rows (day, keyword,
count, batch).  Readers add these changes up.  Nearly all events arrive on their own
day, so all changes together are hardly larger than the table, and no merge
rewrites old days.  The changes of all pending batches are computed in one job and
then published one batch after the other, in order, each as a folder that is
complete once it has its ``_SUCCESS`` file.  A run that dies half way keeps the
batches it published, and the next one goes on after them.  From time to time the
small folders are merged into one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGES = "day date, keyword string, count bigint, batch date"
#: Folders that gather before they are merged.
COMPACT_EVERY = 100


def utc_date(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


class DailyCountTable:
    """(day, keyword) -> count and last_batch, as the sum of every merged batch's changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _finished(self) -> tuple[str, list[str]]:
        """The last batch date that was merged into one folder, and the folders to read."""
        fs, root = self._files(), self._path(self.root)
        folders = [f.getPath() for f in fs.listStatus(root)] if fs.exists(root) else []
        done = sorted(f.getName() for f in folders if fs.exists(self._path(f"{f}/_SUCCESS")))
        merged = max((f for f in done if f.startswith("upto-")), default="")
        last = merged[5:15]
        later = [f for f in done if f.startswith("day-") and f[4:14] > last]
        return last, [f"{self.root}/{f}" for f in ([merged] if merged else []) + later]

    def changes(self) -> DataFrame:
        """What each merged batch changed: day, keyword, count, batch."""
        _, done = self._finished()
        if not done:
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(*done)

    def counts(self) -> DataFrame:
        """The table: day, keyword, count, last_batch."""
        return self.changes().groupBy("day", "keyword").agg(
            F.sum("count").cast("bigint").alias("count"), F.max("batch").alias("last_batch")
        )

    def merged_batches(self) -> list[dt.date]:
        """Batch dates already merged (one per arrival day: small)."""
        return sorted(r[0] for r in self.changes().select("batch").distinct().collect())

    def merge(self, rows: DataFrame, batches: list[dt.date]) -> bool:
        """Merge the given batches of ``rows`` (day, keyword, batch) one by one; skip merged ones.

        Returns whether anything was written.  Batches come in order: one that
        is older than folders already merged into one is an error.
        """
        pending = sorted(set(batches) - set(self.merged_batches()))
        if not pending:
            return False
        if str(pending[0]) <= self._finished()[0]:
            raise ValueError(f"later batches than {pending[0]} are already merged into one folder")
        added = rows.where(F.col("batch").isin(pending)).groupBy("day", "keyword", "batch").count()
        staged = f"{self.root}/_staged-{uuid.uuid4().hex}"
        folder = F.col("batch").cast("string").alias("of")
        added.select("day", "keyword", "count", "batch", folder).repartition("of").write.partitionBy("of").parquet(staged)
        for batch in pending:
            self.publish(f"{staged}/of={batch}", batch)
        _, done = self._finished()
        if len(done) > COMPACT_EVERY:
            self.changes().write.mode("errorifexists").parquet(f"{self.root}/upto-{pending[-1]}-{uuid.uuid4().hex}")
        return True

    def publish(self, staged: str, batch: dt.date) -> None:
        """Make the staged changes of one batch part of the table."""
        fs, target = self._files(), f"{self.root}/day-{batch}-{uuid.uuid4().hex}"
        if fs.rename(self._path(staged), self._path(target)):
            fs.create(self._path(f"{target}/_SUCCESS")).close()


def batch_rows(events: DataFrame) -> DataFrame:
    """Events with a keyword as (day, keyword, batch): event date and arrival date, both UTC."""
    return events.where(F.col("keyword").isNotNull()).select(
        utc_date(F.col("event_time")).alias("day"),
        "keyword",
        utc_date(F.col("arrival_time")).alias("batch"),
    )


def arrival_batches(rows: DataFrame) -> list[dt.date]:
    """The distinct arrival dates, in order (one value per day: small)."""
    return sorted(r[0] for r in rows.select("batch").distinct().collect())


def merge_arrivals(table: DailyCountTable, events: DataFrame) -> DataFrame:
    """Merge every arrival day of ``events`` that the table lacks; return the table.

    A daily run reads only the days after the last merged one: the range on
    arrival_time reaches the Parquet scan.
    """
    merged = table.merged_batches()
    if merged:
        start = (merged[-1] - dt.date(1970, 1, 1)).days * 86400
        events = events.where(F.col("arrival_time") >= F.timestamp_seconds(F.lit(start)))
    rows = batch_rows(events)
    table.merge(rows, arrival_batches(rows))
    return table.counts()
