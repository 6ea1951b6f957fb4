"""Packing, prefix tries and clusters against plain sequential versions on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendspark.llm import centroids, packing, prefix_trie

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(spark, lengths, **options):
    rows = [(i, n, "x", 1) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "id long, length long, sequence_id string, item int")
    result = packing.pack(pieces, **options).toPandas()
    assert sorted(result["id"]) == list(range(len(lengths)))
    placed = result.dropna(subset="sequence_id").sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all()
    return result, placed["sequence_id"].nunique(), ends.max()


def one_by_one(lengths, capacity):
    """How many sequences a sequential best fit needs, longest piece first."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        room = min(fits, default=capacity)
        if fits:
            gaps.remove(room)
        gaps.append(room - n)
    return len(gaps)


def test_pieces_fill_their_sequences(spark):
    draw = random.Random(5)
    lengths = [draw.choice([3, 17, 64, 100, draw.randint(1, 100)]) for _ in range(2000)]
    _, used, longest = packed(spark, lengths, capacity=100)
    assert longest <= 100
    assert used <= 1.01 * one_by_one(lengths, 100)


def test_odd_lengths(spark):
    result, used, _ = packed(spark, [None, 0, 10, 10, 6, 4, 4], capacity=10)
    assert used == 4
    assert result["sequence_id"].isna().sum() == 2
    assert packed(spark, [1], capacity=10)[1] == 1
    assert packing.pack(spark.createDataFrame([], "length long"), 10).count() == 0
    with pytest.raises(ValueError):
        packed(spark, [11], capacity=10)


def test_tokens_are_those_of_the_library(spark):
    # made up: letters that change when lowered or composed, special strings, and white space of all kinds
    texts = [
        "Don't STOP<|endoftext|>me_now 12,345.6",
        "ΑΣ ΣΑΣ İstanbul éä ﬁ ß",
        "a\x1cb\x85c　d\x00e ​﻿",
        "",
        None,
        "ab" * 3000,
        "<|startoftext|> <|endoftext |>",
        "x " * 500,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.token_pieces(docs, VOCABULARY, capacity=100, end_id=0).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        ids = [n for r in own for n in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == list(range(0, len(ids), 100))
        assert all(r["length"] == 100 for r in own[:-1])


def plain_trie(conversations):
    """What ``prefix_trie`` returns, from a dictionary of turn lists."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    totals = defaultdict(lambda: [0, 0, 0])
    rows = Counter()
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], totals[node]
        size = len(node[-1][1].encode()) if node else 0
        leaves, saved = below[1] or 1, below[2] + (len(own) - 1) * size
        if node:
            totals[node[:-1]] = [a + b for a, b in zip(totals[node[:-1]], (1, leaves, saved), strict=True)]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[own[0], len(node), parent, len(own), below[0], leaves, saved, digest] += 1
    return rows


def test_trie_of_shared_beginnings(spark):
    draw = random.Random(8)
    # made up: few different turns, so that beginnings are shared; a third of the conversations are equal
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "hi", "né"])) for _ in range(draw.randint(0, 6))] for c in range(200)}
    conversations |= {c: [("u", "hello")] * 4 for c in range(200, 300)}
    rows = [(c, i, *turn, 7) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "u", "x", 7)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = Counter(tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect())
    assert found == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, "b"), (1, 0, "a", None), (1, 0, "a", None), (-3, 5, "", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = Counter(tuple(r) for r in prefix_trie.prefix_trie(turns).collect())
    assert found == plain_trie({1: [("", "b"), ("a", ""), ("a", "")], -3: [("", "b")]})


def test_queue_spills_and_keeps_its_order():
    draw = random.Random(2)
    queue, waiting = prefix_trie.SpillingQueue(width=2, limit=20), Counter()
    for now in range(300):
        for _ in range(draw.randint(0, 8)):
            item = (now + draw.randint(0, 60), draw.randint(0, 3))
            queue.push(item)
            waiting[item] += 1
        due = Counter((now, *rest) for rest in queue.pop_equal((now,)))
        assert due == Counter({k: n for k, n in waiting.items() if k[0] == now})
    assert len(queue.runs) > 3


def test_tree_finds_the_nearest_centroid_and_breaks_ties():
    draw = np.random.default_rng(3)
    points, vectors = draw.integers(-3, 4, (300, 3)), draw.integers(-4, 5, (2000, 3))
    found, distance = centroids.VantageTree.build(points).nearest(vectors)
    apart = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert (found == apart.argmin(axis=1)).all()
    assert (distance == apart.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(9)
    good = [(i, [draw.choice([-1.5, 0.25, 2.0]), draw.random()]) for i in range(400)]
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None]), (1003, [float("nan"), 1.0]), (1004, [float("inf"), 1.0])]
    schema = "vec_id long, embedding array<float>, cluster string"
    table = spark.createDataFrame([(*r, "x") for r in [*good, good[0], *odd]], schema)
    report = centroids.cluster_report(table, k=5, rounds=4, dims=2).collect()

    own = [*good, good[0]]
    vectors = np.floor(np.array([v for _, v in own], np.float32).astype(float) * 1024).astype(int)
    rank = [(hashlib.sha256(f"3:{i}".encode()).hexdigest(), n) for n, (i, _) in enumerate(own)]
    centres = vectors[[n for _, n in sorted(rank)[:5]]]
    for step in range(5):
        apart = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < 4:
            used = np.unique(nearest)
            centres[used] = [vectors[nearest == c].sum(axis=0) // (nearest == c).sum() for c in used]
    expected = Counter(zip([i for i, _ in own], nearest, apart.min(axis=1), strict=True))
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in report) == expected
    assert {r["inertia"] for r in report} == {apart.min(axis=1).sum()}
    assert centroids.cluster_report(table.limit(0)).count() == 0
