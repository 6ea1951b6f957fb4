"""Conversations as training text, with the parts marked that a model learns to write.

Turns are rendered by a compiled template.  Texts that hold the template's own
control strings are escaped, and ``read_turns`` gets every turn back exactly.
A long conversation is written in several parts, so that no task holds it whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.chat_template import compile_template

TURNS = """\
{% for message in messages %}<turn {{ inline(message.role) }}>
{% if message.role == "assistant" %}{% generation %}{{ escape(message.text) }}{% endgeneration %}\
{% else %}{{ escape(message.text) }}{% endif %}</turn>
{% endfor %}"""

#: Escapes: what a backslash and the letter after it stand for.
ESCAPES = {"\\": "\\", "l": "<", "g": ">", "n": "\n"}
LETTERS = {c: "\\" + letter for letter, c in ESCAPES.items()}
CONTROL = re.compile(r"\\|<(?=turn |/turn>)")
INLINE = re.compile(r"[\\<>\n]")
ESCAPED = re.compile(r"\\(.)")
END = "</turn>\n"


def escape(text: str) -> str:
    """The text without control strings."""
    return CONTROL.sub(lambda m: LETTERS[m[0]], text)


def inline(text: str) -> str:
    """The text without control strings, line ends and angle brackets."""
    return INLINE.sub(lambda m: LETTERS[m[0]], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: ESCAPES[m[1]], text)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def batches_of(rows: Iterator[tuple], schema: pa.Schema, chars: int) -> Iterator[pa.RecordBatch]:
    """Rows (whose third value is a text) in batches of about so many characters."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[2]) + 100
        if size >= chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def format_conversations(turns: DataFrame, template: str = TURNS, part_chars: int = 1_000_000) -> DataFrame:
    """(conv_id, part, text, learned) from rows (conv_id, turn, role, text).

    The texts of a conversation's parts, in order, are its formatted text;
    ``learned`` lists the spans (start, end) of a part, in code points, that a
    model learns to write.  Null roles and texts count as empty, null turns come
    first, and equal turns are ordered by role and text.  Repeated rows are
    repeated turns.  Rows with a null conv_id form one conversation.  Other
    columns are ignored, and an empty table gives no rows.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("part", pa.int32()),
            ("text", pa.string()),
            ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ]
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "inline": inline})

        def parts() -> Iterator[tuple]:
            for conv, messages in groupby(rows_of(batches), lambda r: r["conv_id"]):
                part, texts, spans, size = 0, [], [], 0
                for text, learned in render({"messages": messages}):
                    if learned and text:
                        spans.append({"start": size, "end": size + len(text)})
                    texts.append(text)
                    size += len(text)
                    if size >= part_chars:
                        yield conv, part, "".join(texts), spans
                        part, texts, spans, size = part + 1, [], [], 0
                if texts or not part:
                    yield conv, part, "".join(texts), spans

        return batches_of(parts(), schema, part_chars)

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        work, "conv_id long, part int, text string, learned array<struct<start:int,end:int>>"
    )


def read_turns(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of a conversation formatted by ``TURNS``."""
    held = ""
    for part in parts:
        held += part
        *turns, held = held.split(END)
        for turn in turns:
            header, _, text = turn.removeprefix("<turn ").partition(">\n")
            yield unescape(header), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation.

    n_turns; turns_sha256 of role, line end, text, line end for every turn;
    loss_chars and loss_sha256 of the unescaped text in learned spans; and
    formatted_chars.  Lengths count code points.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, parts in groupby(rows_of(batches), lambda r: r["conv_id"]):
                said, learned = hashlib.sha256(), hashlib.sha256()
                counts = {"loss": 0, "all": 0}

                def watched() -> Iterator[str]:
                    for part in parts:
                        counts["all"] += len(part["text"])
                        for span in part["learned"]:
                            text = unescape(part["text"][span["start"] : span["end"]])
                            counts["loss"] += len(text)
                            learned.update(text.encode())
                        yield part["text"]

                n = 0
                for role, text in read_turns(watched()):
                    said.update(f"{role}\n{text}\n".encode())
                    n += 1
                yield conv, n, said.hexdigest(), counts["loss"], learned.hexdigest(), counts["all"]

        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return batches_of(digests(), pa.schema(list(zip(names, types, strict=True))), 1_000_000)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        work,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )
