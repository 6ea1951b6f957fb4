"""Quality rules on what a text repeats, from a suffix array of its words.

The suffixes of many texts are sorted together by prefix doubling on numpy
arrays.  Neighbours in that order share the longest common prefixes, so the
longer of a position's two neighbouring prefixes is the longest repeat that
starts there: the maximal repeated passages.  The union of their spans is the
part of the text that is said more than once.  A text is rejected if that part
is too large or one repeat is too long.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrow import map_batches, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Words sorted together; a longer text is sorted alone.
WORDS_PER_SORT = 200_000


@dataclass(frozen=True)
class Limits:
    """When a text counts as repetitive.  A repeat has at least ``window`` words."""

    window: int = 3
    min_words: int = 50
    base_share: float = 0.5  # of words in repeated windows; more fails the base rules
    max_share: float = 0.45  # of words covered by repeats of ``long_repeat`` words or more
    long_repeat: int = 5
    max_repeat: int = 100  # words of the longest repeat


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each position, the words of the longest passage that starts there and occurs again.

    ``words`` holds word numbers and ``text`` the number of the text each
    belongs to, ascending.  Passages never cross texts nor match other texts.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    index = np.arange(n)
    # a position's rank: how many positions sort before its prefix
    word, count = np.unique(
        text.astype(np.int64) * (int(words.max()) + 1) + words, return_inverse=True, return_counts=True
    )[1:]
    rank = (np.cumsum(count) - count)[word]
    tied = index[count[word] > 1]  # positions that share their prefix
    levels = [rank]  # by prefix length 1, 2, 4, ...
    while len(tied):
        step = 1 << (len(levels) - 1)
        after = tied + step
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(rank[tied] * (n + 1) + follow)
        tied, follow = tied[order], follow[order]
        group = rank[tied]
        old = np.concatenate(([True], group[1:] != group[:-1]))
        new = old | np.concatenate(([True], follow[1:] != follow[:-1]))
        place = np.arange(len(tied))
        rank = rank.copy()
        rank[tied] = group + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * old)
        levels.append(rank)
        tied = tied[~(new & np.concatenate((new[1:], [True])))]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = index
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 2, -1, -1):
        r = levels[level]
        same = (b < n) & (a < n) & (r[np.minimum(a, n - 1)] == r[np.minimum(b, n - 1)])
        width = same.astype(np.int64) << level
        common, a, b = common + width, a + width, b + width
    found = np.zeros(n, np.int64)
    found[suffixes[:-1]] = common
    found[suffixes[1:]] = np.maximum(found[suffixes[1:]], common)
    return found


def in_repeat(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeat of at least ``least`` words: the union of all spans."""
    index = np.arange(len(lengths))
    return np.maximum.accumulate(np.where(lengths >= least, index + lengths, 0)) > index


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    seen: set[str] = set()
    n = 0
    for line in text.split("\n"):
        if line in seen:
            n += bool(WORD.search(line))
        seen.add(line)
    return n


def measure(batch: list[str], limits: Limits) -> list[tuple]:
    """The figures and verdict of each text; see ``judge_repetition`` for their order."""
    rows: list[tuple] = []
    held: list[tuple[str, list[str]]] = []

    def flush() -> None:
        sizes = np.array([len(w) for _, w in held], np.int64)
        words = pd.factorize(np.array([x for _, w in held for x in w], object))[0]
        lengths = longest_repeats(words, np.repeat(np.arange(len(held)), sizes))
        window, long_ = in_repeat(lengths, limits.window), in_repeat(lengths, limits.long_repeat)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        for (text, own), start, end in zip(held, starts[:-1], starts[1:], strict=True):
            n = len(own)
            in_window = int(window[start:end].sum())
            share = int(long_[start:end].sum()) / n if n else 0.0
            longest = int(lengths[start:end].max()) if n else 0
            failed = n < limits.min_words or in_window > limits.base_share * n
            rows.append((
                n, sum(map(len, own)), sum(map(text.count, SYMBOLS)), repeated_lines(text), in_window,
                failed, not failed and share <= limits.max_share and longest <= limits.max_repeat,
                share, longest,
            ))
        held.clear()

    waiting = 0
    for text in batch:
        own = WORD.findall(text)
        if waiting and waiting + len(own) > WORDS_PER_SORT:
            flush()
            waiting = 0
        held.append((text, own))
        waiting += len(own)
    if held:
        flush()
    return rows


def judge_repetition(
    docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Repetition figures and a verdict for every row's whole text.

    Returns the id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words (words in windows that occur again),
    base_failed, kept, repeat_share (words in long repeats) and
    longest_repeat.  A null or empty text has no words and fails the base
    rules.  Repeated rows and null ids are returned as they come; other columns
    are ignored.  Each task reads its own rows: nothing is shuffled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def work(batch):
        figures = measure(list(texts(batch, "text")), limits)
        return [batch.column("id").to_pylist(), *map(list, zip(*figures, strict=True))]

    judged = map_batches(
        rows,
        lambda: work,
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, repeat_share double,"
        " longest_repeat long",
    )
    return judged.withColumnRenamed("id", id_col)
