"""The trie of all conversation prefixes: which beginnings are shared, and what sharing saves.

A node is a distinct sequence of first turns.  Totals of subtrees are found by
time-forward processing: nodes are sorted deepest level first, and each sends its
totals to its parent through a priority queue that spills to disk.  Few nodes
are in more conversations than the square root of their number.  These make up the
top of the trie.  The subtrees below are dealt out as shards and are processed side by
side; then the top goes on from the totals of their roots.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import struct
import tempfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.chat_format import rows_of
from trendspark.operators.joins import bounded_broadcast
from trendspark.session import stored

ROWS_PER_BATCH = 10_000
#: Messages that a priority queue holds in memory.
HELD_MESSAGES = 500_000
KEY, PARENT = ["k1", "k2"], ["p1", "p2"]


def batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of integers and strings in batches."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = [list(c) for c in zip(*held, strict=True)]
        held.clear()
        kinds = [pa.string() if any(isinstance(v, str) for v in c) else pa.int64() for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield batch()
    if held:
        yield batch()


def longs(names: list[str]) -> str:
    return ", ".join(f"{n} long" for n in names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(k1, k2, p1, p2, depth, conv_id, size, last): the nodes on every conversation's way down.

    A node's key is a 128-bit digest of its turns; p1 and p2 are its parent's.
    """
    names = [*KEY, *PARENT, "depth", "conv_id", "size", "last"]

    def path(conv: int, rows: Iterator[dict]) -> Iterator[tuple]:
        digest = hashlib.blake2b(b"", digest_size=16).digest()
        node = (*struct.unpack("<2q", digest), 0, 0, 0, conv, 0)
        for depth, r in enumerate((r for r in rows if r["real"]), 1):
            yield (*node, 0)
            role, text = r["role"].encode("utf-8", "replace"), r["text"].encode("utf-8", "replace")
            digest = hashlib.blake2b(digest + struct.pack("<q", len(role)) + role + text, digest_size=16).digest()
            node = (*struct.unpack("<2q", digest), *node[:2], depth, conv, len(text))
        yield (*node, 1)

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = groupby(rows_of(parts), lambda r: r["conv_id"])
        return batches((node for conv, own in rows for node in path(conv, own)), names)

    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
        F.lit(True).alias("real"),
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        none = F.lit(None).cast("long").alias("turn")
        rows = rows.unionByName(ids.select("conv_id", none, empty.alias("role"), empty.alias("text"), F.lit(False).alias("real")))
    rows = rows.where("conv_id is not null").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(work, longs(names))


class SpillingQueue:
    """A priority queue of tuples of ``width`` integers; what exceeds ``limit`` waits in sorted temporary files."""

    def __init__(self, width: int, limit: int = HELD_MESSAGES):
        self.record, self.limit = struct.Struct(f"<{width}q"), limit
        self.heap: list[tuple] = []
        self.runs: list[Iterator[tuple]] = []

    def push(self, item: tuple, run: int = -1) -> None:
        heapq.heappush(self.heap, (*item, run))
        if len(self.heap) > self.limit + len(self.runs):
            self.spill()

    def spill(self) -> None:
        """Write the later half of the items in memory to a file; the heads of older files stay."""
        self.heap.sort()
        half = self.heap[self.limit // 2 :]
        late = [item[:-1] for item in half if item[-1] < 0]
        self.heap = self.heap[: self.limit // 2] + [item for item in half if item[-1] >= 0]
        file = tempfile.TemporaryFile()  # removed by the system when closed
        for item in late:
            file.write(self.record.pack(*item))
        file.seek(0)
        self.runs.append(self.read(file))
        self.refill(len(self.runs) - 1)

    def read(self, file) -> Iterator[tuple]:
        with file:
            while chunk := file.read(self.record.size * 1000):
                yield from self.record.iter_unpack(chunk)

    def refill(self, run: int) -> None:
        """Put the next item of a file into the heap."""
        if (item := next(self.runs[run], None)) is not None:
            heapq.heappush(self.heap, (*item, run))

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Take out all items that begin with ``key``, which no item precedes."""
        while self.heap and self.heap[0][: len(key)] == key:
            *item, run = heapq.heappop(self.heap)
            if run >= 0:
                self.refill(run)
            yield tuple(item[len(key) :])


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with n_children, n_leaves and saved summed over the subtrees within each partition.

    These three columns start with what came from outside, and ``saved`` also with the node's own.
    """
    names = [*KEY, *PARENT, "depth", "conv_id", "n_convs", "shard", "n_children", "n_leaves", "saved"]

    def totals(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        queue = SpillingQueue(width=5)
        for r in rows_of(parts):
            children, leaves, saved = r["n_children"], r["n_leaves"], r["saved"]
            for below, more in queue.pop_equal((-r["depth"], r["k1"], r["k2"])):
                children, leaves, saved = children + 1, leaves + below, saved + more
            leaves = leaves or 1
            queue.push((1 - r["depth"], r["p1"], r["p2"], leaves, saved))
            yield (*(r[n] for n in names[:-3]), children, leaves, saved)

    ordered = nodes.select(names).sortWithinPartitions(F.col("depth").desc(), *KEY)
    return ordered.mapInArrow(lambda parts: batches(totals(parts), names), longs(names))


def end_digests(paths: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) of the conversations that end at a node: their ids in order, joined by commas."""

    def listed(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in parts:
            for key, own in groupby(part.to_pylist(), lambda r: (r["k1"], r["k2"])):
                ids = [r["conv_id"] for r in own]
                yield (*key, ids[0], ",".join(map(str, ids)))

    def digests(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, own in groupby(rows_of(parts), lambda r: (r["k1"], r["k2"])):
            digest, comma = hashlib.sha256(), ""
            for r in own:
                digest.update((comma + r["ids"]).encode())
                comma = ","
            yield (*key, digest.hexdigest())

    # a node where very many conversations end is sorted and listed by many tasks; one hashes the lists
    order = [*KEY, "conv_id"]
    ends = paths.where("last = 1").select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    lists = ends.mapInArrow(lambda p: batches(listed(p), [*order, "ids"]), f"{longs(order)}, ids string")
    whole = lists.repartition(*KEY).sortWithinPartitions(*order)
    return whole.mapInArrow(lambda p: batches(digests(p), [*KEY, "ends_sha256"]), f"{longs(KEY)}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    * conv_id: the smallest conversation that begins so; with depth, the number of
      turns, it names the node
    * parent_conv_id: that of the beginning without its last turn; null at depth 0
    * n_convs: conversations that begin so; n_children: distinct next turns
    * n_leaves: distinct whole conversations from here on that no other continues
    * saved_bytes: UTF-8 bytes of text that need not be read again if equal
      beginnings are read once, over all nodes from here on
    * ends_sha256: digest of the ids of the conversations that end here

    Turns are ordered by turn (null first), role and text.  Null roles and texts
    count as empty, repeated rows are repeated turns, and rows without a conv_id
    are left out.  ``conversations`` may name conversations that have no turns.
    Other columns are ignored.  Empty tables give no rows.  A conversation passes
    through one task turn by turn.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    largest = [F.max(c).alias(c) for c in (*PARENT, "depth", "size")]
    nodes = paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *largest)
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "nodes")
    root = nodes.where("depth = 0").first()
    many = math.isqrt(root["n_convs"]) if root else 0
    is_top = (F.col("depth") == 0) | (F.col("n_convs") > many)
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves")]

    # the first node of every conversation below the top is the root of its shard
    top = nodes.where(is_top)
    keys = bounded_broadcast(top.select(*KEY))
    parents = bounded_broadcast(top.select(F.col("k1").alias("p1"), F.col("k2").alias("p2")))
    roots = paths.where("depth > 0").join(parents, PARENT, "left_semi").join(keys, KEY, "left_anti")
    shards = roots.select("conv_id", F.col("k1").alias("shard"))
    below = nodes.where(~is_top).join(shards, "conv_id").select("*", *zeros).repartition("shard")
    below = stored(subtree_totals(below), "subtrees")

    is_root = F.col("k1") == F.col("shard")
    sent = below.where(is_root).groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
    sent = sent.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("more"))
    none = F.lit(0).cast("long")
    above = top.join(sent, KEY, "left").select(
        *KEY, *PARENT, "depth", "conv_id", "n_convs", none.alias("shard"),
        F.coalesce("n_children", none).alias("n_children"),
        F.coalesce("n_leaves", none).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more", none)).alias("saved"),
    )
    above = stored(subtree_totals(above.repartition(1)), "top")

    # parents at the top may have very many children, and are few; others have few
    named = lambda df: df.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    high = below.where(is_root).unionByName(above.where("depth > 0")).join(bounded_broadcast(named(above)), PARENT)
    low = below.where(~is_root).join(named(below), PARENT)
    first = above.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    every = high.unionByName(low).unionByName(first).join(end_digests(paths), KEY, "left")
    return every.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
