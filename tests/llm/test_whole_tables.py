"""Operators whose rules hold over a whole table: repeats, shares and shards."""

import itertools
import random

import numpy as np
import pytest

from trendspark.llm import line_dedup, mixing, sharding
from trendspark.llm.line_dedup import line_units
from trendspark.session import fresh_dir


def test_later_passages_go_and_first_ones_stay(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na \nb\nc\nd\ny"),  # all four lines again, one with a space
        (3, "a\nb"),  # too short for a window
        (4, "q\nq\nq\nq\nq"),  # repeats itself
        (5, "\n\n\n\n"),  # windows without text don't count
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {1: (rows[0][1], 0), 2: ("x\ny", 4), 3: ("a\nb", 0), 4: ("q", 4), 5: ("\n\n\n\n", 0)}


def test_passages_within_lines_are_kept_once(spark):
    passage = "The tide came in at nine. Two boats were tied to the pier. Nobody had seen the third one leave."
    letters = random.Random(4)
    words = " ".join("".join(letters.choices("aeionrstld", k=5)) for _ in range(80))  # a sentence without an end
    rows = [
        (1, f"One day it rained. {passage} Then it stopped."),
        (2, f"Something else. {passage} And more.\nNext line."),
        (3, f"alpha {words} beta"),
        (4, f"gamma delta {words} epsilon"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left[1] == (rows[0][1], 0)
    assert left[2] == ("Something else. And more.\nNext line.", 0)
    assert left[3] == (rows[2][1], 0)
    assert left[4][0].startswith("gamma delta")
    assert left[4][0].endswith("epsilon")
    assert len(left[4][0].split()) < 40


def test_titles_and_initials_stay(spark):
    rows = [
        (1, "In 1987 Prof. Dr. J. R. R. Miller spoke."),
        (2, "Yesterday Prof. Dr. J. R. R. Jones spoke."),
        (3, "1. First. 2. Second. 3. Third."),
        (4, "1. First. 2. Second. 3. Third. 4. Fourth."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(line_dedup.drop_repeated_lines(docs).select("doc_id", "text").collect()) == rows


def plainly_unrepeated(texts):
    """The texts in order without windows of three units that stand earlier, by looking each one up."""
    seen, left = set(), []
    for text in texts:
        lines = text.split("\n")
        units = [(i, line[a:b], len(list(line_units(line))) == 1) for i, line in enumerate(lines) for a, b in line_units(line)]
        gone = set()
        for at in range(len(units) - 2):
            own = units[at : at + 3]
            window = tuple(u.strip() for _, u, _ in own)
            long = sum(len(u.split()) for u in window) >= line_dedup.LEAST_WORDS
            if any(window) and (long or all(whole for *_, whole in own)):
                gone |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        kept = {}
        for n, (i, unit, _) in enumerate(units):
            kept.setdefault(i, []).append((unit, n in gone))
        new = []
        for i, line in enumerate(lines):
            parts = [u for u, cut in kept[i] if not cut]
            if len(parts) == len(kept[i]):
                new.append(line)
            elif parts:
                new.append("".join(parts).rstrip())
        left.append("\n".join(new))
    return left


@pytest.mark.parametrize("at_once", [40, line_dedup.WINDOWS_AT_ONCE])
def test_repeats_equal_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(line_dedup, "WINDOWS_AT_ONCE", at_once)
    draw = random.Random(11)
    sentences = ["The tide came in late.", "Nobody saw the boats.", "Rain fell on the pier.", "Who left?", "A. B. said so.", ""]
    texts = []
    for _ in range(60):
        lines = [" ".join(draw.choices(sentences, k=draw.randint(0, 5))) for _ in range(draw.randint(1, 5))]
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == plainly_unrepeated(texts)


def test_a_footer_of_every_text_does_not_fill_one_bucket():
    n = 5_000
    own = {
        "id": np.arange(n),
        "key": np.random.default_rng(5).integers(-(2**63), 2**63 - 1, n),
        "at": np.zeros(n, np.int32),
        "h1": np.full(n, 99),
        "h2": np.full(n, 1, np.int32),
    }
    firsts, later = (b.to_pandas() for b in line_dedup.packed_by_bucket(own, 64))
    assert firsts["id"].map(list).tolist() == [[0]]
    assert later["id"].map(len).sum() == n - 1
    assert later["id"].map(len).max() < 4 * n / 64


def test_mix_meets_its_targets(spark):
    sources = {"a": 3000, "b": 100, "c": 800, None: 500}
    ids = itertools.count()
    rows = [(next(ids), "w " * (1 + i % 9), s) for s, n in sources.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs).toPandas()
    by = report.merge(docs.toPandas()[["doc_id", "source"]]).groupby("source", dropna=False)
    size, target, taken = by["size"].sum(), by["target"].first(), by["taken"].sum()
    assert abs(target.sum() - 1.5 * size.sum()) < 1e-6 * size.sum()
    assert (target <= 2 * size + 1e-9).all()
    assert ((taken - target).abs() <= 9).all()
    # what is below its cap has its weight's share: a and the null source weigh 3
    open_ = target[target < 2 * size - 1e-9]
    weights = {"a": 3, "b": 1, "c": 2}
    levels = [t / weights.get(s, 3) for s, t in open_.items()]
    assert max(levels) - min(levels) < 1e-6 * max(levels)
    assert report["copies"].isin([0, 1, 2]).all()
    again = mixing.mix_sources(docs)
    assert again.count() == report["copies"].sum()


def test_shards_are_equal_random_and_repeatable(spark):
    docs = spark.range(1003).selectExpr("id as doc_id", "repeat('x', 50) as text")
    path = fresh_dir(spark, "shards")
    sharding.write_shards(docs, path, shards=16, bucket_bytes=5000)
    first = spark.read.parquet(path).toPandas()
    sizes = first.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert sizes["size"].isin([62, 63]).all()
    assert (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["nunique"]).all()
    assert sorted(first["doc_id"]) == list(range(1003))
    second = sharding.shuffle_into_shards(docs.repartition(5), 16, bucket_bytes=5000).toPandas()
    order = lambda df: df.astype({"shard": int}).sort_values(["shard", "slot"])["doc_id"].tolist()
    assert order(first) == order(second) != sorted(order(first))
    assert sharding.shuffle_into_shards(docs.limit(3), 16).count() == 3


def test_rows_without_an_id_scatter(spark):
    docs = spark.range(2000).selectExpr("cast(null as long) as doc_id", "concat('text ', id) as text")
    placed = sharding.shuffle_into_shards(docs, 4, bucket_bytes=2000).toPandas()
    number = placed["text"].str[5:].astype(int)
    assert sorted(number) == list(range(2000))
    assert placed.groupby("shard").size().tolist() == [500] * 4
    assert abs(number[placed["shard"] == 0].mean() - 1000) < 100
