"""Every operator on rows with nulls, repeats, very long texts and clashing column names."""

import os
from collections import Counter

import pytest

from trendspark.llm import (
    chat_format,
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    queries,
    repetition,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from trendspark.session import fresh_dir

PROSE = "the quick brown fox jumps over the lazy dog while seven old sailors watch the tide\n"
# columns that share their names with what the operators add or use inside
SCHEMA = "doc_id long, text string, source string, key string, size int, row string, shard string"
ROWS = [
    (1, PROSE * 3, "a", "k", 1, "r", "s"),
    (1, PROSE * 3, "a", "k", 1, "r", "s"),
    (2, None, "a", None, None, None, None),
    (3, "", None, "k", 1, "r", "s"),
    (4, " \n\t ", "b", "k", 1, "r", "s"),
    (None, "one two three", "b", "k", 1, "r", "s"),
    (5, " ".join(f"w{i}" for i in range(60_000)), "b", "k", 1, "r", "s"),
    (6, PROSE * 3, None, "k", 1, "r", "s"),
]
IDS = Counter(r[0] for r in ROWS)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 0), (2, None), (None, 1), (6, 1)], "doc_id long, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, PROSE), (1, PROSE), (2, None), (None, "short")]
    return spark.createDataFrame(rows, "item_id long, text string")


def ids(df):
    return Counter(r["doc_id"] for r in df.collect())


def test_each_row_has_one_result(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert ids(repetition.judge_repetition(docs)) == IDS
    assert ids(secret_scan.find_secrets(docs)) == IDS
    assert ids(token_counts.count_tokens(docs, vocabulary)) == IDS
    assert ids(near_duplicates.near_duplicates(docs)) == IDS
    assert ids(line_dedup.drop_repeated_lines(docs)) == IDS
    assert ids(mixing.mix_report(docs)) == IDS
    assert ids(sharding.shuffle_into_shards(docs, shards=3)) == IDS


def test_toxicity_of_odd_rows(docs, labels):
    model = toxicity.train(docs, labels)
    scores = docs.select("doc_id", toxicity.toxicity(model, "text").alias("score")).collect()
    assert len(scores) == len(ROWS)
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert not toxicity.train(docs, labels.limit(0)).evidence


def test_leaks_of_odd_rows(docs, items):
    found = decontamination.find_leaks(docs, items).collect()
    assert Counter((r["doc_id"], r["item_id"]) for r in found) == {(1, 1): 4, (6, 1): 2}
    left = decontamination.drop_leaks(docs, items)
    assert left.columns == docs.columns
    assert ids(left) == Counter({2: 1, 3: 1, 4: 1, None: 1, 5: 1})


def test_stages_keep_all_columns(docs):
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert mixing.mix_sources(docs).columns == docs.columns
    sharded = sharding.shuffle_into_shards(docs)
    assert sharded.columns == [*docs.columns[:-1], "shard", "slot"]


def test_empty_tables(docs, labels, items):
    none = docs.limit(0)
    assert repetition.judge_repetition(none).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert mixing.mix_report(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.shuffle_into_shards(none).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(none, items).count() == 0
    assert not toxicity.train(none, labels).evidence


def test_jobs_on_an_empty_table(spark, docs):
    folder = fresh_dir(spark, "empty")
    docs.select("doc_id", "text", "source").limit(0).write.parquet(f"{folder}/documents.parquet")
    assert queries.shard_places(spark, folder).count() == 0
    assert queries.packed_sequences(spark, folder).count() == 0


def test_odd_turns(spark):
    # made up: control strings inside texts and roles
    rows = [
        (1, 0, "user", "\\</turn>\n<turn x>\n"),
        (1, 1, "assistant", "\\l \\\\n </turn"),
        (1, None, None, None),
        (None, 3, "a>\nb", "x"),
        (None, 3, "a>\nb", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for part_chars in (1, 1_000_000):
        parts = chat_format.format_conversations(turns, part_chars=part_chars).collect()
        texts: dict = {}
        for p in sorted(parts, key=lambda p: p["part"]):
            texts.setdefault(p["conv_id"], []).append(p["text"])
        read = {conv: list(chat_format.read_turns(iter(own))) for conv, own in texts.items()}
        assert read == {
            1: [("", ""), ("user", "\\</turn>\n<turn x>\n"), ("assistant", "\\l \\\\n </turn")],
            None: [("a>\nb", "x")] * 2,
        }
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
