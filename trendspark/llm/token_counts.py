"""Token counts of texts under a byte-pair vocabulary, by merging ragged arrays.

Texts are cut into pre-tokens, and only pre-tokens that a task has not met
before are encoded.  Those of one batch lie side by side in one numpy array.
In each step, every pre-token's lowest-ranked pair is merged at all its places
at once; when no pair is left, the symbols that survive are its tokens.

The vocabulary file is the JSON format of the ``tokenizers`` library for
word-end BPE models (NFC, lower case, white space dropped).  Special strings
inside a text count as one token each, as that library has it by default.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrow import map_batches, texts

#: Distinct words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
NO_RANK = np.iinfo(np.int64).max
#: White space of the vocabulary's normalizer; str.split() also cuts at these four.
NOT_SPACE = regex.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")


@dataclass
class Vocabulary:
    """Arrays that encode pre-tokens: symbols of bytes, and merges sorted by their pair."""

    inner: np.ndarray  # symbol of each byte inside a pre-token
    final: np.ndarray  # symbol of each byte at its end
    pairs: np.ndarray  # left symbol * size + right symbol, ascending
    ranks: np.ndarray
    merged: np.ndarray  # by rank
    size: int
    pieces: str
    special: list[str]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        letters = byte_letters()
        size = max(vocab.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        split = next(
            s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"
        )
        return cls(
            inner=np.array([vocab[c] for c in letters], np.int64),
            final=np.array([vocab[c + end] for c in letters], np.int64),
            pairs=pairs[order],
            ranks=order.astype(np.int64),
            merged=np.array([vocab[a + b] for a, b in merges], np.int64),
            size=size,
            pieces=split,
            special=[t["content"] for t in spec["added_tokens"]],
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def symbols_left(pieces: list[bytes], vocab: Vocabulary) -> np.ndarray:
    """Tokens of each non-empty pre-token."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    counts = lengths.copy()
    ends = np.cumsum(lengths)
    raw = np.frombuffer(b"".join(pieces), np.uint8)
    symbols = vocab.inner[raw]
    symbols[ends - 1] = vocab.final[raw[ends - 1]]
    alive = np.arange(len(pieces))  # pre-tokens that may still hold a pair
    while len(alive):
        ends = np.cumsum(lengths)
        ranks = np.full(len(symbols), NO_RANK)
        ranks[:-1] = vocab.rank(symbols[:-1], symbols[1:])
        ranks[ends - 1] = NO_RANK  # a pair never spans two pre-tokens
        lowest = np.minimum.reduceat(ranks, ends - lengths)
        more = lowest != NO_RANK
        here = np.repeat(more, lengths)
        symbols, ranks = symbols[here], ranks[here]
        alive, lengths, lowest = alive[more], lengths[more], lowest[more]
        if not len(alive):
            break
        hit = ranks == np.repeat(lowest, lengths)
        # in a run like "aaaa" the pairs overlap: every second one from the left counts
        index = np.arange(len(hit))
        fresh = hit & ~np.concatenate(([False], hit[:-1]))
        hit &= (index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0
        symbols[hit] = vocab.merged[ranks[hit]]
        kept = ~np.concatenate(([False], hit[:-1]))
        lengths = np.add.reduceat(kept.astype(np.int64), np.cumsum(lengths) - lengths)
        symbols = symbols[kept]
        counts[alive] = lengths
    return counts


class TokenCounter:
    """Counts tokens of texts and remembers the counts of words."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.known: dict[str, int] = {}
        self.pieces = regex.compile(vocab.pieces)
        self.special = regex.compile("|".join(map(regex.escape, vocab.special)) or r"(?!)")

    def learn(self, words: set[str]) -> None:
        """Add the counts of new words, all encoded together."""
        words = sorted(words)
        plain = unicodedata.normalize("NFC", "\n".join(words))
        plain = "".join(map(str.lower, plain)) if "Σ" in plain else plain.lower()
        parts: list[str] = []
        owner: list[int] = []
        for i, word in enumerate(plain.split("\n")):
            if word.isalpha():  # one run of letters
                parts.append(word)
                owner.append(i)
            else:
                found = self.pieces.findall(word)
                parts += found
                owner += [i] * len(found)
        counts = np.zeros(len(words), np.int64)
        if parts:
            np.add.at(counts, owner, symbols_left([p.encode() for p in parts], self.vocab))
        self.known.update(zip(words, counts.tolist(), strict=True))

    def count(self, batch: list[str]) -> list[int]:
        split = []
        fixed = []
        for text in batch:
            n = 0
            if "<" in text or self.vocab.special == []:
                parts = self.special.split(text)
                n = len(parts) - 1
                text = " ".join(parts)
            fixed.append(n)
            split.append(SPACE.split(text) if NOT_SPACE.search(text) else text.split())
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := set().union(*split) - self.known.keys():
            self.learn(new)
        known = self.known
        return [n + sum(map(known.__getitem__, words)) for n, words in zip(fixed, split, strict=True)]


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text.

    ``vocabulary`` is the path of the JSON file on the driver; its arrays (a
    few MB, whatever the corpus) go to the tasks.  Null and empty texts have 0
    bytes and 0 tokens.  Repeated rows and null ids are returned as they come;
    other columns are ignored.  Nothing is shuffled.
    """
    vocab = Vocabulary.load(vocabulary)

    def make():
        counter = TokenCounter(vocab)

        def work(batch):
            all_texts = list(texts(batch, "text"))
            counts: list[int] = []
            for start in range(0, len(all_texts), 500):
                counts += counter.count(all_texts[start : start + 500])
            return [batch.column("id").to_pylist(), batch.column("n_bytes").to_pylist(), counts]

        return work

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    counted = map_batches(rows, make, "id long, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
