"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shuffle.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns the documents it keeps, with their columns; the last adds shard and
slot.  ``folder`` holds the tables labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from trendspark.llm.queries import table
from trendspark.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.5, by a model learned from all labels."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, "text") < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target shares; a document taken twice is there twice."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in random order, in 16 shards of equal size."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
