"""The operators applied to whole tables: each function takes (spark, folder).

Tables are Parquet files named after them: documents (doc_id, text, lang,
source, n_chars), benchmark (item_id, text), labels (doc_id, quality, toxic)
and embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from trendspark.llm import (
    centroids,
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    repetition,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from trendspark.session import fresh_dir

#: Texts of more tokens do not fit the training context.
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edits."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition figures of each document, and whether it is kept."""
    return repetition.judge_repetition(table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys or other secrets."""
    return secret_scan.find_secrets(table(spark, folder, "documents"))


def word_vocabulary(tokenizers: str | None) -> str:
    """The word-end BPE vocabulary in a folder of vocabulary files; by default TOKENIZER_DIR names it."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's tokens under the word-end BPE vocabulary, and whether they exceed the context."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), word_vocabulary(tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labels; the rest is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(toxicity.fold("doc_id") == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards, write them, and return where each one went."""
    path = fresh_dir(spark, "shards")
    docs = table(spark, folder, "documents")
    sharding.write_shards(docs, path, shards=16)
    text = F.coalesce("text", F.lit(""))
    # an empty table leaves no file to read the schema from
    schema = StructType([*docs.schema, StructField("shard", IntegerType()), StructField("slot", LongType())])
    return spark.read.schema(schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go when all are packed into as few training contexts as possible."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, word_vocabulary(tokenizers), CONTEXT_TOKENS, keep_ids=False)
    return packing.pack(pieces, CONTEXT_TOKENS)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, and how close its vectors lie to their centroid."""
    return centroids.cluster_report(table(spark, folder, "embeddings"))
