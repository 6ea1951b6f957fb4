"""Packing texts into training sequences of equal capacity, by best fit in bulk.

Texts become token ids.  Those longer than a sequence are cut, and all pieces are
placed so that few sequences are needed.  A sequential best fit takes the longest
piece first and puts it into the tightest gap.  Here each round does that for many
pieces at once: pieces and gaps are range-sorted by size, and a sweep over each
range gives every gap the longest free piece that fits.  What the ranges leave
over is matched across them by rank.  Then the gaps shrink, and the next round
goes on with the rest.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendspark.llm.arrow import texts
from trendspark.llm.token_counts import NOT_SPACE, SPACE, byte_letters
from trendspark.session import fresh_dir, stored

#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Texts tokenized together, and rows swept together.
TEXTS_AT_ONCE, SWEPT_ROWS = 200, 500_000


class WordIds(dict):
    """The token ids of words, as little-endian 32-bit numbers; a word is encoded when first looked up.

    The vocabulary is one that drops white space, so words are encoded apart.
    """

    def __init__(self, tokenizer: Tokenizer, split: str, special: list[str]):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.split = regex.compile(split)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.letters = dict(enumerate(byte_letters()))

    def piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            plain = piece.isascii() and piece.isprintable()
            letters = piece if plain else piece.encode().decode("latin-1").translate(self.letters)
            tokens = [t.id for t in self.model.tokenize(letters)]
            ids = self.pieces[piece] = pack_ids(f"<{len(tokens)}I", *tokens)
        return ids

    def __missing__(self, word: str) -> bytes:
        low = word if word.isascii() else unicodedata.normalize("NFC", word)
        # letter by letter, as the vocabulary's normalizer does it: a final sigma stays as it is
        low = "".join(map(str.lower, low)) if "Σ" in low else low.lower()
        if low.isalpha():
            ids = self.piece(low)
        elif self.special.fullmatch(word):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = b"".join(map(self.piece, self.split.findall(low)))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<" in text:
            text = self.special.sub(r" \g<0> ", text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        return b"".join(map(self.__getitem__, SPACE.split(text) if NOT_SPACE.search(text) else text.split()))


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, ids): every text's tokens, cut into pieces of ``capacity``.

    ``end_id`` follows each text, so a null or empty one has a single token.
    ``start`` counts the text's ids before the piece, and ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.  Without ``keep_ids``
    the column ids is left out.  ``vocabulary`` is a JSON file of the
    ``tokenizers`` library for word-end BPE models (NFC, lower case, white space
    dropped), read on the driver.  Repeated rows and null ids are returned as
    they come; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    split = next(s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
    special = [t["content"] for t in spec["added_tokens"]]
    # the dictionary is sent empty; a Python worker keeps its words there, and finds them again in later tasks
    shared = docs.sparkSession.sparkContext.broadcast((Tokenizer.from_file(vocabulary), {}))
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity
    fields = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    fields.append(("ids_crc32", pa.int64()))
    if keep_ids:
        fields.append(("ids", pa.list_(pa.int64())))
    schema = pa.schema(fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, kept = shared.value
        if "words" not in kept:
            kept["words"] = WordIds(tokenizer, split, special)
        words = kept["words"]
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = []
                for doc, text in zip(part.column("id").to_pylist(), texts(part, "text"), strict=True):
                    coded = words.encode(text) + end
                    for n, at in enumerate(range(0, len(coded), width)):
                        own = coded[at : at + width]
                        row = (doc, n, at // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<u4")) if keep_ids else row)
                columns = zip(*rows, strict=True)
                arrays = [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ids = ", ids array<long>" if keep_ids else ""
    cut = rows.mapInArrow(work, f"id long, piece int, start long, length long, ids_crc32 long{ids}")
    return cut.withColumnRenamed("id", id_col)


def sweep(is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match gaps to pieces, both in one ascending order of size: (pieces, gaps, levels).

    Every gap takes the nearest free piece before it, as a closing bracket takes
    the nearest open one.  ``levels`` has each row's bracket depth; a piece and the
    gap that takes it share one, also if they lie in different ranges.
    """
    depth = np.cumsum(np.where(is_gap, -1, 1))
    levels = depth + is_gap
    order = np.argsort(levels, kind="stable")
    a, b = order[:-1], order[1:]
    pair = (levels[a] == levels[b]) & ~is_gap[a] & is_gap[b]
    return a[pair], b[pair], levels


def match_in_ranges(rows: DataFrame) -> DataFrame:
    """Sweep (item, length, sequence, room) range by range; pieces have no sequence yet, gaps no item.

    A piece that found a gap gets its sequence and the room it leaves there.
    Other rows stay as they are and get a part (its ranges in ascending order) and a level.
    """
    columns = ["item", "length", "sequence", "room"]
    schema = "item long, length long, sequence long, room long, part long, level long"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def swept() -> pa.RecordBatch:
            nonlocal part
            part += 1
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            is_gap = np.asarray(table.column("item").is_null())
            own = {c: np.asarray(table.column(c).fill_null(0)) for c in columns}
            piece, gap, levels = sweep(is_gap)
            room = own["room"][gap] - own["length"][piece]
            free = np.ones(len(is_gap), bool)
            free[piece] = free[gap] = False
            n = len(piece)
            none = np.concatenate([np.zeros(n, bool), is_gap[free]])
            open_ = np.concatenate([np.zeros(n, bool), ~is_gap[free]])
            placed = np.arange(n + free.sum()) < n
            join = lambda a, b: np.concatenate([a, b])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(join(own["item"][piece], own["item"][free]), mask=none),
                    pa.array(join(own["length"][piece], own["length"][free]), mask=none),
                    pa.array(join(own["sequence"][gap], own["sequence"][free]), mask=open_),
                    pa.array(join(room, own["room"][free]), mask=open_),
                    pa.array(np.full(len(placed), part), mask=placed),
                    pa.array(join(levels[piece], levels[free]), mask=placed),
                ],
                names=[*columns, "part", "level"],
            )

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SWEPT_ROWS:
                yield swept()
        if held:
            yield swept()

    order = [F.coalesce("length", "room"), F.col("sequence").isNotNull(), F.coalesce("item", "sequence")]
    return rows.select(columns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(work, schema)


def match_across_ranges(swept: DataFrame) -> DataFrame:
    """Match what the ranges of ``match_in_ranges`` left over: (item, length, sequence, room)."""
    columns = ["item", "length", "sequence", "room"]
    left = swept.where("part is not null")
    # one row per range: their depths add up to the depth of the whole order
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    net = F.sum(F.when(F.col("item").isNull(), -1).otherwise(1))
    depths = left.groupBy("part").agg(net.alias("net"))
    depths = depths.select("part", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("depth"))
    level = (F.col("level") + F.col("depth")).alias("level")
    by_level = Window.partitionBy("level").orderBy("part", F.col("item").isNotNull())
    beside = left.join(depths, "part").select(*columns, "part", level).select(
        *columns,
        F.lead("sequence").over(by_level).alias("next_sequence"),
        F.lead("room").over(by_level).alias("next_room"),
        F.lag("item").over(by_level).alias("last_item"),
    )
    met = F.col("item").isNotNull() & F.col("next_sequence").isNotNull()
    taken = F.col("item").isNull() & F.col("last_item").isNotNull()
    matched = beside.where(~taken).select(
        "item",
        "length",
        F.when(met, F.col("next_sequence")).otherwise(F.col("sequence")).alias("sequence"),
        F.when(met, F.col("next_room") - F.col("length")).otherwise(F.col("room")).alias("room"),
    )
    return swept.where("part is null").select(columns).unionByName(matched)


def pack(pieces: DataFrame, capacity: int = 2048, band: float = 0.25, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence holds each, and where it starts there.

    Offsets in a sequence are gapless from 0, longer pieces first.  A round
    places pieces of at least ``band`` times the longest one left: a larger
    share takes more rounds and wastes less room.  A gap counts as several if it
    can hold several of the longest.  New sequences open only for pieces longer than
    every gap, as many as their tokens fill.  Pieces of no length (null or 0)
    need no room and get nulls; one longer than ``capacity`` is an error.
    Columns of ``pieces`` named sequence_id or offset are replaced, all others kept.
    Equal pieces are told apart, and an empty table gives no rows.
    """
    spark = pieces.sparkSession
    own = pieces.drop("sequence_id", "offset")
    items = stored(
        own.select(F.monotonically_increasing_id().alias("item"), F.col(length_col).cast("long").alias("length"), F.struct("*").alias("row")),
        "pieces",
    )
    # pieces that fill a sequence have one each, numbered below zero
    sized = F.col("length").between(1, capacity - 1)
    state = items.where(sized).select("item", "length", F.lit(None).cast("long").alias("sequence"), F.lit(None).cast("long").alias("room"))
    if items.where(F.col("length") > capacity).take(1):
        raise ValueError(f"a piece is longer than {capacity}")
    rounds: list[str] = []
    opened = 0
    while True:
        todo = state.where("sequence is null")
        gaps = state.where("sequence is not null").groupBy("sequence").agg(F.sum("room").alias("room"))
        # as many rows as there are lengths, whatever the number of pieces
        sizes = todo.groupBy("length").agg(F.count("*").alias("n"))
        widest = gaps.agg(F.max("room").alias("length"), F.lit(None).cast("long").alias("n"))
        figures = sizes.unionByName(widest).collect()
        left = {r["length"]: r["n"] for r in figures if r["n"] is not None}
        if not left:
            break
        longest, shortest = max(left), min(left)
        least = max(shortest, int(band * longest))
        gap = next(r["length"] for r in figures if r["n"] is None) or 0
        unfit = sum(length * n for length, n in left.items() if length > max(gap, least - 1))
        new = -(-unfit // capacity)
        fresh = spark.range(opened, opened + new).select(F.col("id").alias("sequence"), F.lit(capacity).cast("long").alias("room"))
        opened += new
        # a gap for several pieces is split evenly; the last part has the remainder
        parts = F.greatest(F.lit(1), F.floor(F.col("room") / longest))
        share = F.floor(F.col("room") / F.col("parts"))
        split = gaps.where(F.col("room") >= shortest).unionByName(fresh).withColumn("parts", parts)
        split = split.withColumn("at", F.explode(F.sequence(F.lit(1), "parts"))).select(
            F.lit(None).cast("long").alias("item"),
            F.lit(None).cast("long").alias("length"),
            "sequence",
            F.when(F.col("at") < F.col("parts"), share)
            .otherwise(F.col("room") - share * (F.col("parts") - 1))
            .cast("long")
            .alias("room"),
        )
        active = F.coalesce("length", "room") >= least
        rows = todo.unionByName(split)
        swept = stored(match_in_ranges(rows.where(active)), "swept")
        path = fresh_dir(spark, "packed")
        match_across_ranges(swept).unionByName(rows.where(~active)).write.parquet(path)
        rounds.append(path)
        state = spark.read.schema("item long, length long, sequence long, room long").parquet(path)

    full = items.where(F.col("length") == capacity).select("item", "length", (-1 - F.col("item")).alias("sequence"))
    if rounds:
        placed = spark.read.schema("item long, length long, sequence long").parquet(*rounds)
        full = full.unionByName(placed.where("item is not null and sequence is not null"))
    in_order = Window.partitionBy("sequence").orderBy(F.col("length").desc(), "item")
    places = full.select("item", F.col("sequence").alias("sequence_id"), (F.sum("length").over(in_order) - F.col("length")).alias("offset"))
    return items.join(places, "item", "left").select("row.*", "sequence_id", "offset")
