"""Passages that occur more than once in a corpus, kept once.

A text is cut into units: its lines, these into sentences, and long sentences
into pieces that end between certain letters, so that equal passages are cut alike
wherever they stand.  Every three consecutive units form a window.  Windows are
hashed and counted over the whole corpus.  The first occurrence of a repeated
window, by document id and position, stays.  Later ones go: their units are
merged into spans and cut out.  A unit that goes always has an equal unit at an
earlier place, so each distinct unit is left at least once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.arrow import ROWS_PER_BATCH, texts
from trendspark.session import cut_lineage

#: A stop after fewer than three letters ends no sentence: initials, titles and list numbers have one too.
SENTENCE_END = re.compile(r"""(?:(?<=\w\w\w)\.|[!?…])["'”’»)\]]*[ \t]+|[。！？]""")
#: A window that is not made of whole lines counts from so many words on.
LEAST_WORDS = 12
#: Sentences of more characters are cut, on average about every eighth word.
LONG_SENTENCE = 100
LETTERS = [chr(c) for c in range(ord("0"), 0x3000) if chr(c).isalnum()]
PIECE_END = re.compile(
    f"(?<=[{''.join(c for c in LETTERS if ord(c) % 3 == 1)}])[ \\t]+(?=[{''.join(c for c in LETTERS if ord(c) % 3 == 0)}])"
)
#: Texts are spread over at least so many buckets, of at most about so many bytes of text.
LEAST_BUCKETS, BUCKET_BYTES = 256, 32_000_000
#: A task compares about so many windows with each other before it sends them on.
WINDOWS_AT_ONCE = 1_000_000
#: What tells a window's place (its text's id and hash, its unit's number), and its content.
PLACE, HASH = ("id", "key", "at"), ("h1", "h2")


def line_units(line: str) -> Iterator[tuple[int, int]]:
    """The units (start, end) of one line; together they cover it."""
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    if not ends or ends[-1] < len(line):
        ends.append(len(line))
    for start, end in pairwise([0, *ends]):
        if end - start > LONG_SENTENCE:
            for m in PIECE_END.finditer(line, start, end):
                yield start, m.end()
                start = m.end()
        yield start, end


def hashed_windows(own: list[str], size: int) -> tuple[np.ndarray, ...]:
    """(text, at, h1, h2) of each window that counts: its text's number, place and 96 bits of hash."""
    units, whole = [], []
    for t in own:
        cut = [(line, list(line_units(line))) for line in t.split("\n")]
        units.append([line[a:b].strip(" \t\r\v\f") for line, spans in cut for a, b in spans])
        whole += [len(spans) == 1 for _, spans in cut for _ in spans]
    lengths = np.array([len(u) for u in units])
    flat = [u.encode("utf-8", "replace").decode() for of_text in units for u in of_text]
    text = np.repeat(np.arange(len(units)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = pd.util.hash_array(np.array(flat, object), categorize=False)
    seen = np.array([bool(u) for u in flat])
    words, whole = np.array([len(u.split()) for u in flat]), np.array(whole)
    first = np.flatnonzero(at + size <= lengths[text])
    one, two, visible = np.zeros(len(first), np.uint64), np.zeros(len(first), np.uint64), np.zeros(len(first), bool)
    lines, length = np.ones(len(first), bool), np.zeros(len(first), int)
    for k in range(size):
        one = (one ^ hashes[first + k]) * np.uint64(0x9E3779B97F4A7C15)
        one ^= one >> np.uint64(29)
        two = (two + hashes[first + k]) * np.uint64(0xC2B2AE3D27D4EB4F)
        two ^= two >> np.uint64(31)
        visible |= seen[first + k]
        lines &= whole[first + k]
        length += words[first + k]
    visible &= lines | (length >= LEAST_WORDS)
    first, one, two = first[visible], one[visible], two[visible]
    return text[first], at[first].astype(np.int32), one.view(np.int64), (two >> np.uint64(32)).astype(np.uint32).view(np.int32)


def first_and_later(own: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each window's first place (id, key, at) among these, and rows of its later places.

    Equal places count once.
    """
    order = np.argsort(own["h1"])
    equal = own["h1"][order][1:] == own["h1"][order][:-1]
    shared = np.zeros(len(order), bool)
    shared[1:] |= equal
    shared[:-1] |= equal
    rest = order[shared]
    rest = rest[np.lexsort([own[c][rest] for c in ("at", "key", "id", "h2", "h1")])]
    new = np.ones(len(rest), bool)
    new[1:] = (own["h1"][rest][1:] != own["h1"][rest][:-1]) | (own["h2"][rest][1:] != own["h2"][rest][:-1])
    first = rest[np.maximum.accumulate(np.where(new, np.arange(len(rest)), 0))]
    later = np.zeros(len(rest), bool)
    for c in PLACE:
        later |= own[c][rest] != own[c][first]
    return np.concatenate([order[~shared], rest[new]]), rest[later]


def joined_arrays(parts: list[tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
    """The parts' arrays of places and hashes, each column as one array."""
    return {c: np.concatenate(arrays) for c, arrays in zip((*PLACE, *HASH), zip(*parts, strict=True), strict=True)}


def packed_by_bucket(own: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows, many to a row: first places by the bucket of their hash, later ones without a hash.

    A later place is settled, whatever stands elsewhere, so it needs no company:
    it goes to a bucket by its text.  So of a window that stands in very many
    texts only one place per call meets the others in its bucket.
    """
    firsts, later = first_and_later(own)
    by_hash = own["h1"][firsts].view(np.uint64) % np.uint64(buckets)
    by_text = (own["id"][later] ^ own["key"][later]).view(np.uint64) % np.uint64(buckets)
    for rows, bucket, hashed in ((firsts, by_hash, True), (later, by_text, False)):
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        offsets = pa.array([*starts, len(order)], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(own[c][rows[order]])) for c in PLACE]
        if hashed:
            lists += [pa.ListArray.from_arrays(offsets, pa.array(own[c][rows[order]])) for c in HASH]
        else:
            lists += [pa.nulls(len(used), pa.list_(t)) for t in (pa.int64(), pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), *lists], ["bucket", *PLACE, *HASH])


def later_windows(bucket: pa.Table) -> pa.Table:
    """(id, key, at) of the windows in a bucket that stand at an earlier place too."""
    hashed = bucket.filter(pc.is_valid(bucket.column("h1")))
    settled = bucket.filter(pc.is_null(bucket.column("h1")))
    own = {c: pc.list_flatten(hashed.column(c)).to_numpy() for c in (*PLACE, *HASH)}
    later = first_and_later(own)[1]
    return pa.table({c: np.concatenate([own[c][later], pc.list_flatten(settled.column(c)).to_numpy()]) for c in PLACE})


def without_spans(text: str, spans: list[int]) -> tuple[str, int]:
    """The text without the spans (first, last, first, last ...) of units, and how many lines went whole."""
    gone = {i for first, last in zip(spans[::2], spans[1::2], strict=True) for i in range(first, last + 1)}
    left, removed, at = [], 0, 0
    for line in text.split("\n"):
        units = list(line_units(line))
        kept = [line[a:b] for i, (a, b) in enumerate(units, at) if i not in gone]
        at += len(units)
        if len(kept) == len(units):
            left.append(line)
        elif kept:
            left.append("".join(kept).rstrip())
        else:
            removed += 1
    return "\n".join(left), removed


def repeated_spans(rows: DataFrame, size: int) -> DataFrame:
    """(id, key, spans): the covered spans of units that repeat earlier windows, as first, last, first, last ...

    ``rows`` has the columns id, key (of the text) and text.  A window counts
    if at least one of its units has a visible character, and if it consists of
    whole lines or has ``LEAST_WORDS`` words; units are compared without white
    space at their ends.
    """

    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(LEAST_BUCKETS, -(-total // BUCKET_BYTES))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                text, at, h1, h2 = hashed_windows(list(texts(part, "text")), size)
                ids, keys = (part.column(c).to_numpy()[text] for c in ("id", "key"))
                held.append((ids, keys, at, h1, h2))
                count += len(at)
                if count >= WINDOWS_AT_ONCE:
                    yield from packed_by_bucket(joined_arrays(held), buckets)
                    held, count = [], 0
        if count:
            yield from packed_by_bucket(joined_arrays(held), buckets)

    # in a fixed order, a task that runs again after a loss sends every place to the same bucket as before
    ordered = rows.where("text is not null").sortWithinPartitions("id", "key")
    # many windows to a row: they take less room and are sorted without Spark's cost per row
    packed = ordered.mapInArrow(
        work, "bucket long, id array<long>, key array<long>, at array<int>, h1 array<long>, h2 array<int>"
    )
    later = packed.groupBy("bucket").applyInArrow(later_windows, "id long, key long, at int").distinct()
    by_text = Window.partitionBy("id", "key").orderBy("at")
    gap = F.coalesce(F.col("at") - F.lag("at").over(by_text) > size, F.lit(True))
    spans = F.array_sort(F.collect_list(F.struct("first", "last")))
    return cut_lineage(
        later.withColumn("gap", gap.cast("int"))
        .withColumn("span", F.sum("gap").over(by_text))
        .groupBy("id", "key", "span")
        .agg(F.min("at").alias("first"), (F.max("at") + size - 1).alias("last"))
        .groupBy("id", "key")
        .agg(F.flatten(F.transform(spans, lambda s: F.array(s["first"], s["last"]))).alias("spans"))
    )


def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """``without_spans`` of each text; null where there are no spans."""
    found = [(None, 0) if s is None else without_spans(t, list(s)) for t, s in zip(texts, spans, strict=True)]
    return pd.DataFrame(found, columns=["text", "n_removed"])


def drop_repeated_lines(
    docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text, n_lines, n_removed) of every row, without its repeated passages.

    ``n_removed`` counts the lines that went whole; others may have lost some
    sentences.  A null text stays null with 0 lines; an empty one is one empty
    line.  Texts of fewer than ``size`` units stay as they are.  Rows with the
    same id and text count as one and are treated alike.  Null ids come last in
    the order.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64(text_col).alias("key"),
        F.col(text_col).alias("text"),
    )
    joined = rows.join(repeated_spans(rows.select("id", "key", "text"), size), ["id", "key"], "left")
    searched = F.when(F.col("spans").isNotNull(), F.col("text"))
    cut = joined.withColumn("cut", F.pandas_udf(cut_out, "text string, n_removed long")(searched, F.col("spans")))
    return cut.select(
        F.col("doc").alias(id_col),
        F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias(text_col),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).cast("long").alias("n_lines"),
        F.coalesce("cut.n_removed", F.lit(0)).cast("long").alias("n_removed"),
    )
