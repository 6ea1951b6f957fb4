"""A random order of a whole corpus in equal shards, by a two-pass external shuffle.

The first pass scatters rows into buckets by a seeded hash of all their columns, so that
each bucket fits in memory.  The second pass loads one bucket at a time,
shuffles it (Fisher-Yates) and writes it.  The buckets in a row are the global
order, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Tasks of the second pass; each shuffles its buckets one after the other.
MOST_TASKS = 20_000


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 11,
    bucket_bytes: int = 32_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with its shard (from 0) and its slot in it (gapless from 0).

    The same rows and seed give the same order, also when a task runs again.
    Rows are placed by all their columns, so copies of a text and rows with equal
    or null ids scatter.  Fully equal rows share a bucket and may swap places.
    Columns of ``docs`` named shard or slot are replaced; all others are kept.
    Fewer rows than shards leave the last shards short by one, thus empty.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    rows, buckets = size[0], max(1, -(-size[1] // bucket_bytes))
    tasks = min(buckets, MOST_TASKS)
    key = F.xxhash64("*")
    packed = docs.select(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)).alias("bucket"), key.alias("key"), F.struct("*").alias("row"))
    # whole buckets to a task, about equally many
    task = F.pmod("bucket", F.lit(tasks)).cast("int")
    counts = docs.select(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)).alias("bucket")).groupBy(task.alias("task")).count()
    # one row per task
    order = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("offset"))

    scattered = packed.repartitionById(int(tasks), task).sortWithinPartitions("bucket", "key")
    schema = StructType([packed.schema["bucket"], packed.schema["row"], StructField("place", LongType())])
    shuffled = scattered.mapInArrow(lambda batches: shuffled_buckets(batches, seed), schema).withColumn("task", task)
    place = F.col("offset") + F.col("place")
    placed = shuffled.join(F.broadcast(offsets), "task").withColumn("place", place)
    shard = F.expr(f"((place + 1) * {shards} - 1) div {max(rows, 1)}")
    placed = placed.withColumn("shard", shard.cast("int"))
    slot = F.expr(f"place - (shard * {rows}L) div {shards}")
    return placed.select("row.*", "shard", slot.alias("slot"))


def shuffled_buckets(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Each bucket's rows in random order, numbered from 0 through all buckets; rows come sorted by bucket."""
    held: list[pa.RecordBatch] = []
    done = 0

    def shuffled() -> Iterator[pa.RecordBatch]:
        nonlocal done
        bucket = held[0].column("bucket")[0].as_py()
        rows = pa.Table.from_batches(held).select(["bucket", "row"])
        held.clear()
        order = np.random.default_rng([seed, bucket]).permutation(rows.num_rows)
        for start in range(0, rows.num_rows, 1000):
            part = rows.take(pa.array(order[start : start + 1000])).combine_chunks()
            places = pa.array(np.arange(done + start, done + start + part.num_rows))
            yield from part.append_column("place", places).to_batches()
        done += rows.num_rows

    for batch in batches:
        ids = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            if held and held[0].column("bucket")[0].as_py() != ids[start]:
                yield from shuffled()
            held.append(batch.slice(start, end - start))
    if held:
        yield from shuffled()


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled rows as Parquet files in one folder per shard, each file in slot order."""
    shuffled = shuffle_into_shards(docs, **options)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
