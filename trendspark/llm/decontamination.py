"""Benchmark items inside documents, found with a bounded number of edits.

By the pigeonhole principle, a passage within k edits of a test item holds at
least one of the item's k + 1 pieces unchanged.  All pieces of all items are
searched at once by an automaton.  Around each hit, Myers' bit-parallel
algorithm measures the edit distance between the item and the document.

The items are the query set.  They go to the tasks in blocks of bounded size,
and each block is held against every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrow import texts


@dataclass(frozen=True)
class Matching:
    """How items are searched.  Lengths count characters after ``plain``."""

    edit_share: float = 0.05  # allowed edits per character of the item
    exact_below: int = 30  # shorter items must occur unedited and between word borders
    block_chars: int = 2_000_000  # of items that go to the tasks together


def plain(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """The item cut into ``edits + 1`` pieces of nearly equal length, with their starts."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield start, item[start:end]


def least_distance(item: str, text: str) -> int:
    """Fewest edits between the item and any passage of the text (Myers 1999).

    Bit i of the two vectors says whether the distance grows or falls from the
    item's first i characters to its first i + 1.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full  # a passage may start anywhere
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        best = min(best, distance)
    return best


class Searcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int | None, str]], rule: Matching):
        self.exact_below = rule.exact_below
        self.items = [(i, t, int(len(t) * rule.edit_share) if len(t) >= rule.exact_below else 0) for i, t in items]
        where: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, edits) in enumerate(self.items):
            for start, piece in pieces(item, edits):
                where.setdefault(piece, []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        if where:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Edits by item number, for each item within its budget."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items:
            return found
        text = plain(text)
        for end, (length, places) in self.automaton.iter(text):
            for n, start in places:
                begin = end + 1 - length - start  # of the item, if nothing before was edited
                if found.get(n) == 0 or (n, begin) in tried:
                    continue
                tried.add((n, begin))
                _, item, edits = self.items[n]
                if len(item) < self.exact_below:
                    around = text[max(0, begin - 1) : begin] + text[end + 1 : end + 2]
                    if not any(map(str.isalnum, around)):
                        found[n] = 0
                    continue
                edited = least_distance(item, text[max(0, begin - edits) : begin + len(item) + edits])
                if edited <= edits:
                    found[n] = min(edited, found.get(n, edited))
        return found


def item_blocks(
    items: DataFrame, rule: Matching, item_col: str, text_col: str
) -> Iterator[list[tuple[int | None, str]]]:
    """The searchable items (id, plain text) in blocks of about ``rule.block_chars`` characters."""
    wanted = items.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text <> ''")
    size = wanted.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // rule.block_chars)
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        read = [(r["id"], plain(r["text"])) for r in own.toLocalIterator()]
        yield [(i, text) for i, text in read if text]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: Matching = Matching(),
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, item id, edits) for every document row and item that it holds.

    Null and empty texts hold nothing, and null or blank items are not
    searched.  Repeated rows and repeated items are all returned; null ids are
    kept.  Other columns are ignored.  Without items or matches the result is
    empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` long, `{item_col}` long, edits int"

    def search(block: list[tuple[int | None, str]]) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(block, rule)
            for batch in batches:
                found = [
                    (doc.as_py(), block[n][0], edits)
                    for doc, text in zip(batch.column("id"), texts(batch, "text"), strict=True)
                    for n, edits in searcher.find(text).items()
                ]
                columns = zip(*found, strict=True) if found else ((), (), ())
                types = (pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [id_col, item_col, "edits"]
                )

        return rows.mapInArrow(work, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, rule, item_col, text_col):
        result = result.unionAll(search(block))
    return result


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: Matching = Matching(),
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds none of the items."""
    for block in item_blocks(items, rule, item_col, text_col):
        docs = docs.where(~holds_any(block, rule)(F.col(text_col)))
    return docs


def holds_any(block: list[tuple[int | None, str]], rule: Matching):
    """A function from a text column to whether it holds an item of the block."""

    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        searcher = Searcher(block, rule)
        for batch in batches:
            yield pd.Series([bool(searcher.find(text or "")) for text in batch], dtype=bool)

    return holds
