"""Align the tokens of two tokenizers and count how often their ids go together.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, a group ends, and all tokens of a group are linked. How telling a link is
shows in the number of documents that hold the same pair of ids linked, over the
whole corpus.

There are far more links than memory, so they are counted outside of it. Each
task writes the pairs of its documents as compressed runs, sorted by pair and
split by the first id. The runs of one part are merged by a heap, which brings
equal pairs together and all pairs of one first id in a row. The counts, and which of
them is the first id's highest, go back to each run in the order of its pairs,
and from there to the documents.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from sharelens.llm.distributed import materialised

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token of either kind goes on from a character into white space, other than a carriage return (";\r" is one token).
UNIT = re.compile(rf"[{WHITE}]*+[^{WHITE}]++(?:\r[{WHITE}]*+[^{WHITE}]++)*(?:\r[{WHITE}]*+)?|[{WHITE}]+")
# Where the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_UNITS = 500_000
CACHED_LENGTH = 40
RUN_LINKS = 4_000_000


class Unit(NamedTuple):
    """Linked tokens of a piece of text: how many of each kind, their groups as text, and all links."""

    sizes: bytes
    groups: str
    links: bytes


class Aligner(dict[str, Unit | None]):
    """Aligned tokens of pieces of text; None where the tokens do not spell the piece."""

    def __init__(self, bytes_path: str, pieces_path: str) -> None:
        super().__init__()
        with open(bytes_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # The vocabulary spells bytes as letters: printable ones as themselves, the rest from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        letters = {chr(byte if byte in printable else next(others)): byte for byte in range(0x100)}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}
        self._first = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._first_bytes = {i: token for token, i in ranks.items()}
        self._second = SentencePieceProcessor(model_file=pieces_path)
        self._second_bytes = [self._spelled(i) for i in range(self._second.get_piece_size())]

    def _spelled(self, token: int) -> bytes:
        piece = self._second.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(token) else piece.replace("▁", " ").encode()

    def _second_ids(self, text: str) -> list[int]:
        # The tokenizer puts a space before every text but an empty one. Where the text has none, that space is a token of its own.
        if text == " ":
            return [self._second.piece_to_id("▁")]
        return self._second.encode(text[1:]) if text[0] == " " else self._second.encode(text)[1:]

    def __missing__(self, text: str) -> Unit | None:
        unit = self._aligned(text)
        if len(text) <= CACHED_LENGTH:
            self[text] = unit
        return unit

    def _aligned(self, text: str) -> Unit | None:
        first, second = self._first.encode_ordinary(text), self._second_ids(text)
        parts = [self._first_bytes[i] for i in first], [self._second_bytes[i] for i in second]
        if not b"".join(parts[0]) == b"".join(parts[1]) == text.encode():
            return None
        groups, links, rest, b, behind = [], [], iter(zip(second, parts[1])), [], 0
        a: list[int] = []
        for token, part in zip(first, parts[0]):
            a.append(token)
            behind += len(part)
            while behind > 0:
                other, part = next(rest)
                b.append(other)
                behind -= len(part)
            if not behind:
                groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
                links += [i << 32 | j for i in a for j in b]
                a, b = [], []
        return Unit(struct.pack("<3q", len(first), len(second), len(groups)), ";".join(groups), struct.pack(f"<{len(links)}q", *links))

    def of_text(self, text: str) -> list[Unit] | None:
        """The units of a space and the text; None when its tokens do not spell it."""
        if len(self) > CACHED_UNITS:
            self.clear()
        units = list(map(self.__getitem__, UNIT.findall(f" {text}")))
        return None if None in units else units


@cache
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """One table of units per Python worker, kept from task to task."""
    return Aligner(bytes_path, pieces_path)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


RUN_SCHEMA = pa.schema(
    [
        ("run", pa.int64()), ("part", pa.int32()),
        # A document: its place in the run, and what needs no counts.
        ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("n_links", pa.int64()), ("groups_sha256", pa.string()),
        # A part of a run: its pairs, the number of documents of each, and those documents' places and links.
        ("pairs", pa.binary()), ("docs", pa.binary()), ("places", pa.binary()), ("times", pa.binary()),
    ]
)
_RUN_COLUMNS = (
    "run long, part int, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
    " pairs binary, docs binary, places binary, times binary"
)


def _run_parts(run: int, found: list[tuple[np.ndarray, np.ndarray]], parts: int) -> Iterator[dict]:
    """The pairs of a run's documents, sorted and split by the first id."""
    pairs = np.concatenate([p for p, _ in found])
    times = np.concatenate([t for _, t in found]).astype(np.int32)
    places = np.repeat(np.arange(len(found), dtype=np.int32), [len(p) for p, _ in found])
    order = np.argsort(pairs, kind="stable")
    pairs, times, places = pairs[order], times[order], places[order]
    part = (pairs >> 32) % parts
    order = np.argsort(part, kind="stable")
    pairs, times, places, part = pairs[order], times[order], places[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        distinct, docs = np.unique(pairs[start:end], return_counts=True)
        yield {
            "run": run, "part": int(part[start]), "pairs": _packed(distinct), "docs": _packed(docs),
            "places": _packed(places[start:end]), "times": _packed(times[start:end]),
        }


def aligned_runs(docs: DataFrame, bytes_path: str, pieces_path: str, parts: int) -> DataFrame:
    """Rows for all documents, and rows for the runs of their linked pairs."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = aligner(bytes_path, pieces_path)
        run, found, rows, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                aligned = units.of_text(text.as_py()) if text.is_valid and text.as_py() else None
                sizes, groups, links = zip(*aligned) if aligned else ((), (), ())
                n_a, n_b, n_groups = np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 3).sum(axis=0).tolist()
                pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
                rows.append({"run": run, "place": len(found), "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                             "n_links": int(times.sum()), "groups_sha256": digest})
                found.append((pairs, times))
                held += len(pairs)
                if held > RUN_LINKS:
                    yield pa.RecordBatch.from_pylist([*rows, *_run_parts(run, found, parts)], RUN_SCHEMA)
                    run, found, rows, held = run + 1, [], [], 0
        if found:
            yield pa.RecordBatch.from_pylist([*rows, *_run_parts(run, found, parts)], RUN_SCHEMA)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(per_task, _RUN_COLUMNS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every run of a part, the documents of each of its pairs over all runs, below 0 where it is the first id's highest."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for part, runs in groupby(rows, key=lambda row: row[0]):
        names, pairs, docs = zip(*(row[1:] for row in runs))
        entries = (zip(_unpacked(p).tolist(), _unpacked(d).tolist(), repeat(i)) for i, (p, d) in enumerate(zip(pairs, docs)))
        counts: list[list[int]] = [[] for _ in names]
        for _, same_first in groupby(heapq.merge(*entries), key=lambda entry: entry[0] >> 32):
            linked = list(same_first)
            total: Counter[int] = Counter()
            for pair, n, _ in linked:
                total[pair] += n
            highest = max(total.values())
            for pair, _, run in linked:
                counts[run].append(-highest if total[pair] == highest else total[pair])
        packed = [_packed(np.array(c, np.int64)) for c in counts]
        columns = [pa.array(names, pa.int64()), pa.array([part] * len(names), pa.int32()), pa.array(packed, pa.binary())]
        yield pa.record_batch(columns, ["run", "part", "counts"])


def _given_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counts, and links of the highest count, for every document of a run."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for run, parts in groupby(rows, key=lambda row: row[0]):
        sums = np.zeros((2, 0), np.int64)
        for _, docs, places, times, counts in parts:
            place, n = _unpacked(places, np.int32), _unpacked(times, np.int32).astype(np.int64)
            count = np.repeat(_unpacked(counts), _unpacked(docs))
            if (missing := int(place.max()) + 1 - sums.shape[1]) > 0:
                sums = np.pad(sums, ((0, 0), (0, missing)))
            np.add.at(sums[0], place, n * (count < 0))
            np.add.at(sums[1], place, n * np.abs(count))
        columns = [np.full(sums.shape[1], run), np.arange(sums.shape[1], dtype=np.int32), *sums]
        yield pa.record_batch([pa.array(c) for c in columns], ["run", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, parts: int = 256) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every document.

    ``bytes_path`` is a byte-level vocabulary of ``tokenizers`` (A),
    ``pieces_path`` a model of ``sentencepiece`` (B). ``count_sum`` adds up, over
    all links, in how many documents the link's pair of ids occurs; ``n_best``
    counts the links whose pair is the most common one of its A id.
    ``groups_sha256`` is the digest of the groups, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer's tokens do not spell,
    have no tokens: zeros and an empty digest. Every row is a document of its own, whatever
    its doc_id; other columns are ignored. One task counts the pairs of one of
    ``parts`` parts, a row per run and pair and never one per document.
    """
    runs = materialised(aligned_runs(docs, bytes_path, pieces_path, parts))
    pairs = runs.where("pairs is not null")
    counts = pairs.select("part", "run", "pairs", "docs").repartition("part").sortWithinPartitions("part", "run")
    counted = counts.mapInArrow(_counted, "run long, part int, counts binary")
    returned = pairs.select("run", "part", "docs", "places", "times").join(counted, ["run", "part"])
    by_run = returned.select("run", "docs", "places", "times", "counts").repartition("run").sortWithinPartitions("run")
    sums = by_run.mapInArrow(_given_back, "run long, place int, n_best long, count_sum long")
    zero = F.lit(0).cast("long")
    return (
        runs.where("place is not null")
        .join(sums, ["run", "place"], "left")
        .select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
            F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
        )
    )
