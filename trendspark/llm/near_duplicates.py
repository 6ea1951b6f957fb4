"""Near-duplicate texts: a similarity join on word n-grams by MinHash banding.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least the threshold.  The steps:

1. Equal texts collapse into one node, so copies are never compared.
2. Each node gets a MinHash signature, cut into bands.  Nodes that agree on a
   band share a bucket; bands and rows follow from the wanted recall.
3. Each node gets one home: a block of bounded size within its largest bucket.
   Two blocks meet if any bucket has members of both.
4. Where blocks meet, one task compares all their members on the full shingle
   sets.  A pair of texts meets once, as each text has one home.  The task
   returns the number of links of each text and a spanning tree, not the pairs.
5. Linked nodes form classes (connected components).

All pairs of a group are compared, but only inside tasks.  The rows made grow
with the texts times the blocks that their group fills.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.session import cut_lineage

SPACES = "[\\x20\\x09-\\x0D]+"
#: What a text adds to its block besides its shingles; this bounds the number of short texts.
TEXT_WEIGHT = 100
#: Shingles that are compared at once.
COLUMNS = 4096


def bands_for(threshold: float, recall: float, most_hashes: int = 96) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds pairs at the threshold with that recall."""
    found = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            found = (bands, rows)
    return found


def text_key(text_col: str) -> Column:
    """16 bytes that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))


def word_hashes(text_col: str) -> Column:
    """64-bit hashes of a text's words, in order."""
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), SPACES)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text of fewer words is one shingle; one without words has the shingle 0.
    """
    flat = np.asarray(words.flatten()).astype(np.int64).view(np.uint64)
    lengths = np.asarray(words.value_lengths().fill_null(0)).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths - size + 1, 1)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) - np.repeat(first - starts, counts)  # first word of each shingle
    end = np.repeat(starts + lengths, counts)
    mixed = np.zeros(len(at), np.uint64)
    padded = np.concatenate((flat, np.zeros(size + 1, np.uint64)))
    for k in range(size):
        inside = at + k < end
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[np.where(inside, at + k, 0)], 0)
        mixed ^= mixed >> np.uint64(29)
    return mixed, counts


def signatures(nodes: DataFrame, size: int, hashes: int, seed: int) -> DataFrame:
    """(key, signature, weight): the least value of each hash function over the text's shingles, and its size."""
    random = np.random.default_rng(seed)
    factors = random.integers(1, 2**63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)

    def work(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                mixed, counts = shingles(part.column("words"), size)
                offsets = np.cumsum(counts) - counts
                least = np.empty((part.num_rows, hashes), np.int32)
                for k, factor in enumerate(factors):
                    top = np.minimum.reduceat(mixed * factor, offsets) >> np.uint64(32)
                    least[:, k] = top.astype(np.uint32).view(np.int32)
                values = pa.array(least.ravel())
                rows = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * hashes, values)
                weights = pa.array(counts + TEXT_WEIGHT)
                yield pa.RecordBatch.from_arrays([part.column("key"), rows, weights], ["key", "signature", "weight"])

    return nodes.mapInArrow(work, "key binary, signature array<int>, weight long")


def shingle_sets(nodes: DataFrame, size: int) -> DataFrame:
    """(key, shingles): each text's distinct shingles."""

    def work(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                mixed, counts = shingles(part.column("words"), size)
                sets = [np.unique(s).view(np.int64) for s in np.split(mixed, np.cumsum(counts)[:-1])]
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                rows = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([part.column("key"), rows], ["key", "shingles"])

    return nodes.mapInArrow(work, "key binary, shingles array<bigint>")


def meetings(members: DataFrame, block_weight: int) -> DataFrame:
    """(one, two, home, key): the texts to compare where the blocks one and two meet.

    ``members`` has the columns bucket, key and weight.  A text's home is a
    block of its largest bucket, so similar texts mostly share theirs.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("weight").alias("total")).where("size > 1")
    shared = cut_lineage(members.drop("weight").join(sizes, "bucket"))
    largest = shared.groupBy("key").agg(F.max(F.struct("size", "bucket", "total")).alias("of"))
    block = F.pmod(F.xxhash64("key"), F.ceil(F.col("of.total") / block_weight))
    homes = largest.select("key", F.xxhash64("of.bucket", block).alias("home"))
    placed = shared.select("bucket", "key").join(homes, "key")
    beside = placed.select("bucket", F.col("home").alias("other")).distinct()
    met = placed.join(beside, "bucket").select(
        F.least("home", "other").alias("one"), F.greatest("home", "other").alias("two"), "home", "key"
    )
    met = cut_lineage(met.distinct())
    several = met.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return met.join(several, ["one", "two"])


def alike(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets resemble each other, of all pairs between ``first`` and ``second`` (positions)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, having = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = having > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        holds = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds[first] @ holds[second].T
    common = common.astype(np.float64)
    near = np.zeros((len(sets), len(sets)), bool)
    near[np.ix_(first, second)] = common / (sizes[first][:, None] + sizes[second] - common) >= threshold
    near |= near.T
    np.fill_diagonal(near, False)
    return near


def spanning_roots(near: np.ndarray) -> np.ndarray:
    """For each node the first node that it is linked to, directly or through others."""
    root = np.full(len(near), -1)
    for start in range(len(near)):
        front = np.array([start] if root[start] < 0 else [], np.int64)
        while len(front):
            root[front] = start
            front = np.flatnonzero(near[front].any(axis=0) & (root < 0))
    return root


def links_within(met: DataFrame, threshold: float) -> DataFrame:
    """(key, root, links) of each text with links, per meeting.

    ``met`` has the columns one, two, home, key and shingles.  Texts with the
    same root are in one class.
    """

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        one, two, home = (rows.column(c).to_numpy() for c in ("one", "two", "home"))
        flat = rows.column("shingles").combine_chunks()
        lengths = np.asarray(flat.value_lengths())
        sets = np.split(np.asarray(flat.flatten()), np.cumsum(lengths)[:-1])
        near = alike(sets, np.flatnonzero(home == one), np.flatnonzero(home == two), threshold)
        degree = near.sum(axis=1)
        linked = np.flatnonzero(degree)
        keys = rows.column("key").combine_chunks()
        roots = keys.take(pa.array(spanning_roots(near)[linked]))
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(linked)), roots, pa.array(degree[linked])], ["key", "root", "links"]
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            one, two = batch.column("one").to_numpy(), batch.column("two").to_numpy()
            changes = np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1
            cuts = [0, *changes, len(one)] if len(one) else []
            for start, end in zip(cuts, cuts[1:], strict=False):
                if held and last != (one[start], two[start]):
                    yield links(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = (one[start], two[start])
        if held:
            yield links(held)

    dealt = met.repartition("one", "two").sortWithinPartitions("one", "two")
    return dealt.mapInArrow(work, "key binary, root binary, links long")


def components(links: DataFrame) -> DataFrame:
    """(key, class): the least key that each linked node reaches.

    Every round takes the least class among the neighbours, then the class of
    that class, so long chains shorten by half.  Rounds go on until none
    changes; each is written before the next.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    now = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("key"), F.least("a", "b").alias("class"))
    now = cut_lineage(now)
    while True:
        beside = now.select(F.col("key").alias("b"), "class")
        near = both.join(beside, "b").groupBy(F.col("a").alias("key")).agg(F.min("class").alias("near"))
        lower = now.join(near, "key").select("key", F.col("class").alias("was"), F.least("class", "near").alias("to"))
        beyond = now.select(F.col("key").alias("to"), F.col("class").alias("beyond"))
        after = lower.join(beyond, "to").select("key", "was", F.least("to", "beyond").alias("class"))
        after = cut_lineage(after)
        now = after.select("key", "class")
        if after.where(F.col("class") != F.col("was")).isEmpty():
            return now


def text_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    size: int = 5,
    recall: float = 0.998,
    seed: int = 7,
    block_weight: int = 250_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct text: key, first_id, copies, links and class.

    ``first_id`` is the least id with that text, ``links`` the number of other
    texts it was found similar to, and ``class`` the key that names its class.
    ``block_weight`` bounds the shingles that one side of a comparison holds.
    """
    bands, rows = bands_for(threshold, recall)
    keyed = docs.select(
        text_key(text_col).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    signs = signatures(keyed.select("key", word_hashes("text").alias("words")), size, bands * rows, seed)
    signs = cut_lineage(signs.dropDuplicates(["key"]))
    copies = keyed.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))

    band = lambda k: F.xxhash64(k, F.slice("signature", k * rows + 1, rows))
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band)
    met = cut_lineage(meetings(signs.select("key", "weight", F.explode(buckets).alias("bucket")), block_weight))
    # one document stands for each text: its least id
    chosen = copies.join(met, "key", "left_semi").select("key", F.coalesce("first_id", F.lit(-1)).alias("id"))
    chosen = keyed.withColumn("id", F.coalesce("id", F.lit(-1))).join(chosen, ["key", "id"], "left_semi")
    sets = shingle_sets(chosen.select("key", word_hashes("text").alias("words")), size)
    found = cut_lineage(links_within(met.join(sets.dropDuplicates(["key"]), "key"), threshold))
    degree = found.groupBy("key").agg(F.sum("links").alias("links"))
    tree = found.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b"))
    linked = components(tree).join(degree, "key")
    return copies.join(linked, "key", "left").select(
        "key", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("class", "key").alias("class")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, class_id, n_links, n_copies) of every row.

    ``class_id`` is the least id in the row's class, ``n_copies`` the number of
    other rows with the same text, and ``n_links`` those plus the similar texts
    that the search found.  Null texts count as empty, and texts
    without words are alike.  Repeated rows are copies of each other.  Null ids
    are kept; a class has a null ``class_id`` only if all its ids are null.
    Other columns are ignored.  See ``text_classes`` for the options.
    """
    classes = cut_lineage(text_classes(docs, id_col=id_col, text_col=text_col, **options))
    names = classes.groupBy("class").agg(F.min("first_id").alias("class_id"))
    named = classes.join(names, "class").select("key", "class_id", "links", "copies")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("key"))
    return rows.join(named, "key").select(
        F.col("id").alias(id_col),
        "class_id",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one left of each class: the one with the least id.

    All columns are kept, whatever their names.  Of rows that repeat that id and
    text, one stays.
    """
    classes = text_classes(docs, id_col=id_col, text_col=text_col, **options)
    no_id = F.lit(2**63 - 1)
    kept = classes.groupBy("class").agg(F.min(F.struct(F.coalesce("first_id", no_id).alias("id"), "key")).alias("kept"))
    packed = docs.select(
        text_key(text_col).alias("key"), F.coalesce(F.col(id_col).cast("long"), no_id).alias("id"), F.struct("*").alias("row")
    )
    left = packed.join(kept.select("kept.*"), ["key", "id"], "left_semi")
    one = Window.partitionBy("key", "id").orderBy(F.xxhash64("row"))
    return left.withColumn("nth", F.row_number().over(one)).where("nth = 1").select("row.*")
