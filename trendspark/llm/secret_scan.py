"""Secrets in texts: known formats, and strings that compress badly near sensitive words.

Assignments, access keys and long hexadecimal runs are found by their format.
Other secrets have no format but share one trait: they are new.  Each candidate
string near a sensitive word is compressed together with the text around it,
by a zstandard compressor primed with a dictionary of common identifiers.  The
bytes it adds, against compressing that text alone, are its novelty.  Names,
words and paths add little; random strings cost nearly their full entropy.

A secret may fill several lines, as private keys do.  Strings that follow a
secret with only white space between belong to it if they are novel too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrow import map_batches, texts

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
#: Every assignment holds one of these in lower case; most texts hold none.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Turns hexadecimal digits into x and all else into a space.
HEX_MASK = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))

#: Words after which a string may be a secret.
SENSITIVE_WORDS = (
    "auth", "bearer", "credential", "key", "passphrase", "passw", "private", "pwd", "secret",
    "signature", "token",
)
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS))
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: The short last line of a wrapped secret: before the closing line of a key, or alone and no plain word.
LAST_LINE = re.compile(
    r"[ \t]*\r?\n[ \t]*(?:[A-Za-z0-9+/_=]{1,15}(?=\s+-----END)"
    r"|(?=[A-Za-z_]*(?:[0-9+/=]|[a-z][A-Z]))[A-Za-z0-9+/_=]{1,15}(?=[ \t]*(?:[\r\n]|\Z)))"
)
#: Shorter secrets are not wrapped, so the next line is no part of them.
LEAST_WRAPPED = 48

#: Identifiers and phrases of everyday code, which prime the compressor.
IDENTIFIERS = """
access_token refresh_token client_id client_secret private_key public_key api_key
authorization bearer authentication credentials signature certificate passphrase
username password database connection configuration environment production
development localhost endpoint request response headers content_type application
json function return const import export default class public static void string
integer boolean undefined null true false self this init main test value values
result results index length count total number user users account session cookie
update delete insert select create remove get set add list map filter error
message exception handler service controller manager factory builder context
https http www com org net example github index.html src lib node_modules
BEGIN RSA PRIVATE KEY END CERTIFICATE ssh-rsa abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789
"""


@dataclass(frozen=True)
class Novelty:
    """When a candidate counts as a secret."""

    context: int = 120  # characters on either side that explain the candidate
    near: int = 40  # characters before it in which a sensitive word must stand
    share: float = 0.85  # added compressed bytes per byte of the candidate
    dictionary: str = IDENTIFIERS


Span = tuple[str, int, int]


def known_formats(text: str) -> list[Span]:
    """Spans (kind, start, end) of assignments, access keys and hexadecimal runs.

    Cheap substring tests first spare most texts the patterns; each test holds
    wherever its pattern can match.
    """
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if b"x" * LEAST_HEX in text.encode("latin-1", "replace").translate(HEX_MASK):
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return spans


def primed_dictionary(words: str) -> zstandard.ZstdCompressionDict:
    """A dictionary with the words and their letter frequencies, from samples in rotated order."""
    own = words.split()
    samples = [" ".join(own[i:] + own[:i]).encode() for i in range(0, len(own), 2)]
    return zstandard.train_dictionary(4 * len(words), samples, level=19)


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Candidates (start, end) in order, those with only white space between them together."""
    chain: list[tuple[int, int]] = []
    for m in CANDIDATE.finditer(text):
        if chain and not text[chain[-1][1] : m.start()].isspace():
            yield chain
            chain = []
        chain.append(m.span())
    if chain:
        yield chain


class NoveltyMeter:
    """Measures how many compressed bytes a string adds to its surroundings."""

    def __init__(self, rule: Novelty):
        self.rule = rule
        self.compressor = zstandard.ZstdCompressor(
            level=19, dict_data=primed_dictionary(rule.dictionary), write_content_size=False
        )

    def added(self, text: str, start: int, end: int, outer: tuple[int, int]) -> int:
        """Bytes that text[start:end] adds to what surrounds ``outer``, the chain that it is part of.

        Other lines of the same secret would make it look familiar.
        """
        first, last = outer
        around = text[max(0, first - self.rule.context) : first] + text[last : last + self.rule.context]
        with_it, without = (
            self.compressor.compress(s.encode("utf-8", "replace"))
            for s in (around + text[start:end], around)
        )
        return len(with_it) - len(without)

    def spans(self, text: str, taken: list[Span]) -> Iterator[Span]:
        """Novel strings near a sensitive word that overlap no known format, each with all its lines."""
        lower = text.lower()
        if not any(word in lower for word in SENSITIVE_WORDS):
            return
        for chain in chains(text):
            outer = chain[0][0], chain[-1][1]
            after_secret, run = False, None
            for start, end in chain:
                near = after_secret or SENSITIVE.search(text[max(0, start - self.rule.near) : start].lower())
                known = any(s < end and start < e for _, s, e in taken)
                novel = bool(near) and not known and self.added(text, start, end, outer) >= self.rule.share * (end - start)
                if run and not novel:
                    yield "novel", *run
                    run = None
                if novel:
                    run = (run[0] if run else start, end)
                after_secret = novel or known
            if run:
                rest = LAST_LINE.match(text, run[1]) if run[1] - run[0] >= LEAST_WRAPPED else None
                free = rest and not any(s < rest.end() and run[1] < e for _, s, e in taken)
                yield "novel", run[0], rest.end() if free else run[1]


def written(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_secrets(
    docs: DataFrame, rule: Novelty = Novelty(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in every row's whole text.

    Returns the id, n_assign, n_access, n_hex, n_novel, base_sha256 (digest of
    the spans of known formats) and spans (all of them, as ``kind:start:end``
    in code points, end exclusive).  A null or empty text has none: the counts
    are 0, ``spans`` is empty and the digest is that of the empty string.
    Repeated rows and null ids are returned as they come; other columns are
    ignored.  Each task reads its own rows: nothing is shuffled.
    """

    def make():
        meter = NoveltyMeter(rule)

        def work(batch):
            rows = []
            for text in texts(batch, "text"):
                base = known_formats(text)
                novel = list(meter.spans(text, base))
                kinds = [kind for kind, _, _ in base]
                rows.append((
                    *(kinds.count(k) for k in KINDS[:3]),
                    len(novel),
                    hashlib.sha256(written(base).encode()).hexdigest(),
                    written(base + novel),
                ))
            return [batch.column("id").to_pylist(), *map(list, zip(*rows, strict=True))]

        return work

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = map_batches(
        rows,
        make,
        "id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string,"
        " spans string",
    )
    return found.withColumnRenamed("id", id_col)
