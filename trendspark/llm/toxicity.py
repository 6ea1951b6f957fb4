"""Toxicity of texts, read through their disguises.

A disguised word is seen as a noisy signal: someone meant letters and wrote
look-alike digits and signs, stretched letters or put spaces between them.  The
written characters span a lattice of possible letters; Viterbi decoding picks
the path that is likeliest under a character model of the whole corpus.  The
restored words are then scored by what labelled texts teach: how surely a text
that holds a word, or a word with the same beginning, is toxic.

Training has two parts.  Character trigrams are counted over every text.  Word
evidence comes from a bounded sample of labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrow import texts
from trendspark.session import cut_lineage

#: Letters of the character model; the space stands for a word's border, all else is one class.
ALPHABET = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöùúûüœ"
OTHER = len(ALPHABET)
CLASSES = OTHER + 1
LETTERS = {letter: i for i, letter in enumerate(ALPHABET)}
#: What a written character can stand for, besides itself.
LOOKALIKES = dict(
    line.split()
    for line in """
    0 o
    1 il
    3 e
    4 a
    5 s
    6 g
    7 t
    8 b
    9 g
    @ a
    $ s
    ! i
    | il
    + t
    € e
    £ l
    * aeiou
    # h
    """.strip().splitlines()
)
SIGNS = "0-9@$!|+€£*#"
LETTER, LOOKALIKE = re.compile(r"[^\W\d_]"), re.compile(f"[{SIGNS}]")
#: More than one reading: a look-alike or a letter written twice.
DISGUISED = re.compile(rf"[{SIGNS}]|([^\W\d_])\1")
#: Single characters, each alone between separators: one or more words written with gaps.
SPACED = re.compile(rf"(?<!\S)(?:[^\W_]|[{SIGNS}])(?:[ .\-_*](?:[^\W_]|[{SIGNS}])){{2,}}(?![^\s.,;:!?])")
GAPPED = re.compile(r".(?:[ .\-_*].){2,}")
OPENING = "\"'([{«„“"
EDGES = "\"'.,;:!?()[]{}«»„“”…-*$%&#|<>~_"
#: Edges that are never letters.
PUNCTUATION = "".join(c for c in EDGES if c not in LOOKALIKES)
#: Cost in log units of reading a character as another, and of dropping a repeated one.
SWAP_COST, DROP_COST = 1.0, 0.5
PREFIXES = (4, 5, 6, 7)
REMEMBERED_WORDS = 500_000
#: Clean texts that each sign is taken to be in besides those counted.
MARGIN = 3.0
COMPANIONS = 5


def class_table() -> np.ndarray:
    """The class of each code point up to the last letter of the alphabet; more are OTHER."""
    table = np.full(0x250, OTHER, np.int64)
    for letter, i in LETTERS.items():
        if ord(letter) < len(table):
            table[ord(letter)] = i
    table[[9, 10, 11, 12, 13]] = 0
    return table


def letter_trigrams(docs: DataFrame, text_col: str) -> np.ndarray:
    """log P(letter | two before it) from all texts, with add-one smoothing.

    Each task sends one count per trigram that it saw, so the driver gets at
    most the cube of the alphabet, whatever the corpus.
    """

    def work(batches):
        table = class_table()
        counts = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in texts(batch, text_col):
                codes = np.frombuffer(f"  {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
                c = table[np.minimum(codes, len(table) - 1)]
                counts += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])

    grams = docs.select(text_col).mapInArrow(work, "gram long, n long")
    counts = np.ones(CLASSES**3)
    for gram, n in grams.groupBy("gram").agg(F.sum("n")).toLocalIterator():
        counts[gram] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray, gaps: bool = False) -> str:
    """The likeliest letters behind a written word: Viterbi over its lattice.

    A state is the last two letters.  Each written character stands for itself
    or a look-alike; one that repeats its neighbour may also be dropped.  With
    ``gaps`` every second character is a separator: nothing, or a word's border.
    """
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    previous = ""
    for i, c in enumerate(word):
        if gaps and i % 2:
            wider = dict(paths)
            for (a, b), (score, said) in paths.items():
                total = score + float(model[a, b, 0])
                if (b, 0) not in wider or total > wider[b, 0][0]:
                    wider[b, 0] = (total, said + " ")
            paths = wider
            continue
        options = [(c, 0.0)] + [(x, SWAP_COST) for x in LOOKALIKES.get(c, "")]
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, said) in paths.items():
            moves = [((a, b), score - DROP_COST, said)] if c == previous else []
            for letter, cost in options:
                n = LETTERS.get(letter, OTHER)
                moves.append(((b, n), score - cost + float(model[a, b, n]), said + letter))
            for state, total, text in moves:
                if state not in longer or total > longer[state][0]:
                    longer[state] = (total, text)
        paths, previous = longer, c
    return max((s + float(model[a, b, 0]), text) for (a, b), (s, text) in paths.items())[1]


def signs(word: str) -> list[str]:
    """What a restored word is recognised by: itself, closed by a dot, and its beginnings."""
    return [f"{word}.", *(word[:k] for k in PREFIXES if len(word) >= k)]


class Reader:
    """Splits a text into words and tells by which signs each is recognised, as it was meant."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self.known: dict[str, frozenset[str]] = {}

    def meant(self, word: str) -> set[str]:
        """The words that a written one, or a run of single characters, can stand for.

        Signs at the end are read both as letters and as punctuation.
        """
        if gaps := bool(GAPPED.fullmatch(word)):
            forms = {word, word[: len(word.rstrip(EDGES + " ")) or None]}
        else:
            word = word.lstrip(OPENING).rstrip(PUNCTUATION)
            forms = {word, word.rstrip(word[-1:]) if word[-1:] in EDGES else word, word.rstrip(EDGES)}
        found = set()
        for form in forms:
            if gaps or (DISGUISED.search(form) and LETTER.search(form)):
                found.update(restore(form, self.letters, gaps).split())
            if not gaps and not LOOKALIKE.search(form):
                found.add(form)
        return found

    def signs(self, word: str) -> frozenset[str]:
        """The signs of all that a written word can stand for, worked out when it is first met."""
        if word not in self.known:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = frozenset(s for w in self.meant(word) for s in signs(w))
        return self.known[word]

    def words(self, text: str) -> list[str]:
        """Lower-case words as written, with the runs of single characters at the end."""
        lower = text.lower()
        return lower.split() + [m[0] for m in SPACED.finditer(lower) if LETTER.search(m[0])]


@dataclass
class ToxicityModel:
    """Trained parts: log probabilities of letters, and how surely each sign is toxic."""

    letters: np.ndarray
    evidence: dict[str, float]


def fold(id_col: str, folds: int = 5) -> Column:
    """Which of the folds a row is in, by the CRC-32 of its id as text; null ids have none."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    least_evidence: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn the letters from every text, and the evidence from at most ``max_labelled`` rows.

    The labelled rows are those with the smallest hashed ids, so a rerun takes
    the same ones.  Rows with a null id or label are not used; of repeated ids
    the highest label counts.  Evidence is the share of toxic texts among those
    with a sign, cut by a margin for small counts; signs below
    ``least_evidence`` are dropped.  Without labels no text has evidence.
    What reaches the driver is bounded by the sample.
    """
    letters = letter_trigrams(docs, text_col)
    marked = (
        labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )

    def count(batches):
        reader = Reader(letters)
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(texts(batch, "text"), batch.column("label").to_pylist(), strict=True):
                words = set(reader.words(text))
                found[int(label > 0)].update({s for w in words for s in reader.signs(w)})
            names = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names, pa.string()),
                    pa.array([found[1][s] for s in names], pa.int64()),
                    pa.array([found[0][s] for s in names], pa.int64()),
                ],
                ["sign", "toxic", "clean"],
            )

    labelled = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = cut_lineage(labelled.join(F.broadcast(marked), "id").select("text", "label"))
    counted = (
        sample.mapInArrow(count, "sign string, toxic long, clean long")
        .groupBy("sign")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= least_evidence * (F.col("toxic") + F.col("clean") + F.lit(MARGIN)))
    )
    clean = {r["sign"]: r["clean"] for r in counted.toLocalIterator()}

    def list_signs(batches):
        reader = Reader(letters)
        for batch in batches:
            found = [
                {s for w in set(reader.words(text)) for s in reader.signs(w)}
                for text in texts(batch, "text")
            ]
            yield pa.RecordBatch.from_arrays([pa.array([list(f & clean.keys()) for f in found])], ["signs"])

    toxic = sample.where("label > 0").mapInArrow(list_signs, "signs array<string>")
    return ToxicityModel(letters, explain([r["signs"] for r in toxic.toLocalIterator()], clean, least_evidence))


def explain(toxic: list[list[str]], clean: dict[str, int], least: float) -> dict[str, float]:
    """The fewest signs that explain the toxic texts, each with its evidence.

    The sign that most unexplained texts share comes first, longer ones before
    shorter ones that add little; its texts then support no other sign.  So a
    harmless word gains nothing from standing beside an insult, however often
    that text was copied.  A sign that always has company is added at the end
    if texts with several different explanations hold it.
    """
    everywhere: dict[str, set[int]] = {}
    for i, own in enumerate(toxic):
        for sign in own:
            everywhere.setdefault(sign, set()).add(i)
    having = {sign: set(own) for sign, own in everywhere.items()}
    evidence: dict[str, float] = {}
    reason: dict[int, str] = {}
    while having:
        best = max(
            having, key=lambda s: ((len(having[s]) - 3 * clean[s]) * (1 + 0.02 * min(len(s), 8)), len(s), s)
        )
        texts_of = having.pop(best)
        sure = len(texts_of) / (len(texts_of) + clean[best] + MARGIN)
        if sure >= least:
            evidence[best] = sure
            reason |= dict.fromkeys(texts_of, best)
            for sign in [s for s in having if not having[s].isdisjoint(texts_of)]:
                having[sign] -= texts_of
        having = {s: t for s, t in having.items() if len(t) >= least * (len(t) + clean[s] + MARGIN)}
    company = min(COMPANIONS, max(2, len(evidence) // 3))
    for sign in sorted(everywhere, key=len, reverse=True):
        own = everywhere[sign]
        if len(own) < COMPANIONS or len({reason[i] for i in own if i in reason}) < company:
            continue
        if not any(known.startswith(sign) for known in evidence if known != sign):
            evidence[sign] = len(own) / (len(own) + clean[sign] + MARGIN)
    return evidence


class Scorer(dict):
    """Evidence of each written word, worked out when it is first met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.reader, self.evidence = Reader(model.letters), model.evidence

    def __missing__(self, word: str) -> float:
        found = max((self.evidence.get(s, 0.0) for w in self.reader.meant(word) for s in signs(w)), default=0.0)
        self[word] = found
        return found

    def score(self, text: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return max(map(self.__getitem__, self.reader.words(text)), default=0.0)


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """A text's score from 0 to 1: the strongest evidence among its words.

    Only the text is looked at.  Null and empty texts score 0.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for batch in batches:
            yield pd.Series([scorer.score(t or "") for t in batch], dtype="float64")

    return score(text)
