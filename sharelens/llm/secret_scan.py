"""Find secrets in texts: keyword automaton first, regular expressions only where a keyword stands.

One Aho-Corasick pass over a text finds every keyword that a secret must start
with. Each kind's regular expression is then tried only at those positions,
anchored there. Tokens whose last characters are a checksum of the rest are
reported only when that checksum holds. A hexadecimal run has no keyword; it is
searched for directly.

Texts are scanned as UTF-8 bytes, so "letters in either case" means A-Z and a-z
only, and spans are turned into code points once something was found.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc32_in_base62(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of the part between prefix and checksum, in base 62."""
    body, checksum = token.split(b"_", 1)[1][:-6], token[-6:].decode()
    value, digits = zlib.crc32(body), ""
    while value:
        value, rest = divmod(value, 62)
        digits = BASE62[rest] + digits
    return digits.rjust(6, "0") == checksum


def base58_checksum(token: bytes) -> bool:
    """Whether the last four bytes of a base 58 string are the double SHA-256 of the bytes before."""
    value = 0
    for char in token.decode():
        value = value * 58 + BASE58.index(char)
    raw = value.to_bytes(max(5, (value.bit_length() + 7) // 8), "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class Kind:
    """A kind of secret. ``keywords`` are lower case; without keywords the pattern is searched for directly."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    valid: Callable[[re.Match[bytes]], bool]


KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
        ),
        lambda match: len(match[2]) >= 8,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 16),
    Kind("hex", (), re.compile(rb"[0-9a-f]{32,}"), lambda match: True),
    Kind(
        "repository",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda match: crc32_in_base62(match[0]),
    ),
    Kind(
        "package",
        ("npm_",),
        re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda match: crc32_in_base62(match[0]),
    ),
    Kind(
        "wallet",
        ("xprv",),
        re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107,108}(?![1-9A-HJ-NP-Za-km-z])"),
        lambda match: base58_checksum(match[0]),
    ),
)
BASE_KINDS = ("assign", "access", "hex")


def keyword_automaton(kinds: tuple[Kind, ...]) -> ahocorasick.Automaton:
    """Automaton over all keywords; a hit gives the kind's number and the keyword's length."""
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(kinds):
        for keyword in kind.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: bytes, automaton: ahocorasick.Automaton, kinds: tuple[Kind, ...] = KINDS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start, then in the order of ``kinds``.

    Per kind the matches are the leftmost ones that do not overlap; those that
    are not valid are dropped afterwards.
    """
    found = []
    resume = [0] * len(kinds)
    for last, (number, length) in automaton.iter(text.lower().decode("latin-1")):
        start = last - length + 1
        if start >= resume[number] and (match := kinds[number].pattern.match(text, start)):
            resume[number] = match.end()
            if kinds[number].valid(match):
                found.append((start, number, match.end()))
    for number, kind in enumerate(kinds):
        if not kind.keywords:
            found += [(m.start(), number, m.end()) for m in kind.pattern.finditer(text) if kind.valid(m)]
    spans, at, points = [], 0, 0
    for start, number, end in sorted(found):
        points += _code_points(text[at:start])
        at = start
        spans.append((kinds[number].name, points, points + _code_points(text[start:end])))
    return spans


def _code_points(utf8: bytes) -> int:
    return len(utf8.decode("utf-8", "replace"))


def scan_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)``: every document's secrets as an array of ``(kind, start, end)``.

    Offsets count code points, ends are exclusive. A null text holds none, like
    an empty one. Null and repeated doc_ids are passed on row by row; other
    columns of ``docs`` are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton(KINDS)
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or b"", automaton)]
                for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "secrets"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(per_batch, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each base kind counted, and all spans as text.

    ``spans`` lists ``kind:start:end``, comma-joined, in order of start;
    ``base_sha256`` is the digest of the same list with the base kinds only, so
    that two scans can be compared without their spans.
    """
    found = scan_documents(docs)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(number(kind) for kind in BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
