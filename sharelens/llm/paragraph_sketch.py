"""Document fingerprints that show how far two versions of a text are apart.

A text is cut into paragraphs, and the digests of its paragraphs go into the
cells of an invertible Bloom lookup table: each digest is added to three cells,
and a cell keeps the number and the XOR of its digests. Subtracting two tables
cancels the paragraphs that both texts have. From a cell left with one digest
that digest can be read off and taken out of its other cells, and so on, until
all differing paragraphs are known. When more differ than the table can hold,
the peeling gets stuck, and both tables are made again at twice the size.

A table costs the same few hundred bytes for any text, and equal texts have
equal tables.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.distributed import materialised

CELLS = 24
HASHES = 3
LONG_PARAGRAPH = 120
TEXTS_AT_ONCE = 256
SENTENCE_END = re.compile(r"(?<=[.!?]) |(?<=[。！？])(?=.)")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHECKED = np.uint64(16)

Table = tuple[np.ndarray, np.ndarray]


def paragraphs(text: str) -> Iterator[str]:
    """Sentences and lines of the text; long ones are cut between words.

    A long sentence is cut after the first word past ``LONG_PARAGRAPH`` code
    points whose hash says so, or after twice as many where no word does. No cut
    depends on what follows it, and each sentence starts anew, so an edit moves
    no cut outside its own sentence.
    """
    for line in text.split("\n"):
        for sentence in SENTENCE_END.split(line):
            start, end = 0, sentence.find(" ", LONG_PARAGRAPH)
            while end >= 0:
                word = sentence[sentence.rfind(" ", start, end) + 1 : end]
                if xxhash.xxh32_intdigest(word) % 4 == 0 or end - start >= 2 * LONG_PARAGRAPH:
                    yield sentence[start:end]
                    start = end + 1
                    end += LONG_PARAGRAPH
                end = sentence.find(" ", end + 1)
            yield sentence[start:]


def _with_checksum(values: np.ndarray) -> np.ndarray:
    """The upper 48 bits, and below them a checksum by which a cell with a single digest is recognised."""
    upper = values >> _CHECKED
    return upper << _CHECKED | upper * _MULTIPLIER >> np.uint64(48)


def _digests_of(parts: Iterable[str], seen: dict[str, int]) -> np.ndarray:
    found = []
    for paragraph in parts:
        repeat = seen[paragraph] = seen.get(paragraph, -1) + 1
        # No paragraph holds a line end. (Seeds won't do: short texts under different seeds share digests.)
        found.append(xxhash.xxh3_64_intdigest(f"{paragraph}\n{repeat}" if repeat else paragraph))
    return _with_checksum(np.array(found, np.uint64))


def digests(text: str) -> list[int]:
    """A different 64-bit digest for every paragraph, the n-th repeat of one included; none for an empty text."""
    return np.unique(_digests_of(paragraphs(text) if text else (), {})).tolist()


def _digests_of_versions(text: str, edited: str, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of two texts whose first ``kept`` characters are the same; those up to the last full sentence are made once.

    None comes twice, even where two paragraphs should share one: a table could never be peeled then.
    """
    end = max(text.rfind(mark, 0, kept) + len(mark) - 1 for mark in ("\n", ". ", "! ", "? "))
    if end <= 0:
        return tuple(np.unique(_digests_of(paragraphs(t) if t else (), {})) for t in (text, edited))
    seen: dict[str, int] = {}
    shared = _digests_of(paragraphs(text[:end]), seen)
    rest = [_digests_of(paragraphs(t[end + 1 :]), dict(seen)) for t in (text, edited)]
    return tuple(np.unique(np.concatenate([shared, own])) for own in rest)


def _cells(found: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each digest's three cells, one in each third of its table; other sizes give other cells."""
    third, mixed, low = size // np.uint64(HASHES), (found ^ size) * _MULTIPLIER, np.uint64(0x1FFFFF)
    places = (mixed & low, mixed >> np.uint64(21) & low, mixed >> np.uint64(42))
    return np.stack([i * third + place % third for i, place in zip(np.arange(HASHES, dtype=np.uint64), places)]).astype(np.int64)


def _tables(found: list[np.ndarray], sizes: np.ndarray) -> Table:
    """Counts and XORs of one table per list of digests, one after the other."""
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    counts, sums = np.zeros(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.uint64)
    all_digests = np.concatenate([np.zeros(0, np.uint64), *found])
    for cells in _cells(all_digests, sizes.astype(np.uint64)[owner]) + (np.cumsum(sizes) - sizes)[owner]:
        np.add.at(counts, cells, 1)
        np.bitwise_xor.at(sums, cells, all_digests)
    return counts, sums


def _peeled(one: Table, other: Table, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subtract tables and read off what is left: digests, their tables and sides, and which tables got stuck.

    Every round takes all cells with a single digest at once, in all tables.
    """
    counts, sums = one[0] - other[0], one[1] ^ other[1]
    starts, table_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    unsigned = sizes.astype(np.uint64)
    taken: list[tuple[np.ndarray, ...]] = []
    waiting = np.flatnonzero(np.abs(counts) == 1)
    while len(waiting) and len(taken) < sizes.max():
        digest, table = sums[waiting], table_of[waiting]
        cells = _cells(digest, unsigned[table]) + starts[table]
        single = (np.abs(counts[waiting]) == 1) & (_with_checksum(digest) == digest) & (cells == waiting).any(axis=0)
        # A digest that stands alone in several cells is taken once.
        _, first = np.unique(np.stack([table[single].astype(np.uint64), digest[single]]), axis=1, return_index=True)
        chosen = np.flatnonzero(single)[first]
        side = counts[waiting[chosen]]
        taken.append((digest[chosen], table[chosen], side))
        for place in cells[:, chosen]:
            np.subtract.at(counts, place, side)
            np.bitwise_xor.at(sums, place, digest[chosen])
        waiting = np.unique(cells[:, chosen])
    stuck = np.zeros(len(sizes), bool)
    stuck[table_of[(counts != 0) | (sums != 0)]] = True
    columns = zip(*taken) if taken else [[np.zeros(0, np.int64)]] * 3
    return *map(np.concatenate, columns), stuck


def lookup_table(paragraph_digests: list[int], size: int) -> Table:
    """Counts and XORs of ``size`` cells."""
    return _tables([np.array(paragraph_digests, np.uint64)], np.array([size]))


def differing(one: Table, other: Table) -> tuple[set[int], set[int]] | None:
    """Digests that only ``one`` and only ``other`` holds, or None when the tables are too small to tell."""
    found, _, side, stuck = _peeled(one, other, np.array([len(one[0])]))
    return None if stuck[0] else (set(found[side > 0].tolist()), set(found[side < 0].tolist()))


def likenesses(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Per pair of texts, shared paragraphs as a share of all different ones, 0 to 1; two texts without paragraphs are alike."""
    total = np.array([len(a) + len(b) for a, b in zip(ones, others)], np.int64)
    apart, sizes, left = np.zeros(len(total), np.int64), np.full(len(total), CELLS), np.arange(len(total))
    while len(left):
        pairs = [[side[i] for i in left] for side in (ones, others)]
        _, table, _, stuck = _peeled(*(_tables(side, sizes[left]) for side in pairs), sizes[left])
        apart[left] = np.bincount(table.astype(np.int64), minlength=len(left))
        left = left[stuck]
        # Large enough at once for two texts with nothing in common, then twice as large again.
        sizes[left] = np.maximum(2 * sizes[left], HASHES * (total[left] // 2 + 1))
    return np.where(apart == 0, 1.0, (total - apart) / np.maximum(total + apart, 1))


class Sketch(NamedTuple):
    """A text's paragraph digests."""

    digests: np.ndarray

    @classmethod
    def of(cls, text: str) -> Sketch:
        return cls(np.array(digests(text), np.uint64))


def likeness(one: Sketch, other: Sketch) -> float:
    return float(likenesses([one.digests], [other.digests])[0])


def _as_texts(found: list[np.ndarray]) -> list[str]:
    """Every text's table as base 64 of its XORs and counts."""
    counts, sums = _tables(found, np.full(len(found), CELLS))
    rows = zip(sums.astype("<u8").reshape(-1, CELLS), counts.astype("<u2").reshape(-1, CELLS))
    return [base64.b64encode(xors.tobytes() + ns.tobytes()).decode() for xors, ns in rows]


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ]
)
_RESULT_COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compared(doc_ids: list[int | None], texts: list[str], following: list[str]) -> list[pa.Array]:
    """Columns of ``RESULT`` for documents and the texts that follow them."""
    own, changed, shas = [], [], []
    for text, other in zip(texts, following):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + other[:moved]
        shas.append(hashlib.sha256(edited.encode()).hexdigest())
        for found, digest in zip((own, changed), _digests_of_versions(text, edited, len(text) - moved)):
            found.append(digest)
    last = [Sketch.of(following[-1]).digests] if texts else []
    nexts = own[1:] + last if following[:-1] == texts[1:] else [Sketch.of(text).digests for text in following]
    columns = (
        doc_ids, list(map(len, texts)), shas, _as_texts(own), _as_texts(changed), likenesses(own, changed), likenesses(own, nexts)
    )
    return [pa.array(column, kind) for column, kind in zip(columns, RESULT.types)]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and a version of it that ends like the next document.

    The edited text has its last quarter replaced by as many first code points
    of the document with the next larger doc_id; the last document is followed
    by the first. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text is an empty one.
    Rows with a null doc_id come first; rows with equal doc_ids follow each
    other in the order of their texts.

    The texts are shuffled once, into ranges of doc_id, and every task walks
    through its range. Only the last document of a range has its next one elsewhere:
    the ends of all ranges are matched afterwards, two texts a range.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    ordered = texts.repartitionByRange("place").sortWithinPartitions("place", "text").select("doc_id", "text")
    schema = pa.schema([*RESULT, ("range", pa.int32()), ("first", pa.string()), ("last", pa.string())])

    def with_ends(columns: list[pa.Array], part: int | None = None, first: str | None = None, last: str | None = None) -> pa.RecordBatch:
        ends = [pa.array([value] * len(columns[0]), kind) for value, kind in zip((part, first, last), schema.types[-3:])]
        return pa.record_batch([*columns, *ends], schema=schema)

    def per_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        held: list[str] = []
        first = None
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                new_ids, new = (column.to_pylist() for column in batch.slice(start, TEXTS_AT_ONCE).columns)
                ids, held, first = ids + new_ids, held + new, new[0] if first is None else first
                yield with_ends(_compared(ids[:-1], held[:-1], held[1:])) if held[1:] else with_ends([pa.array([], k) for k in RESULT.types])
                ids, held = ids[-1:], held[-1:]
        if held:
            end = [pa.array([value], kind) for value, kind in zip((ids[0], *[None] * 6), RESULT.types)]
            yield with_ends(end, TaskContext.get().partitionId(), first, held[0])

    walked = materialised(ordered.mapInArrow(per_range, f"{_RESULT_COLUMNS}, range int, first string, last string"))
    ends = walked.where("range is not null")
    ranges = sorted(row["range"] for row in ends.select("range").collect())
    after = docs.sparkSession.createDataFrame(list(zip(ranges, ranges[1:] + ranges[:1])), "range int, next int")
    firsts = ends.select(F.col("range").alias("next"), F.col("first").alias("following"))

    def per_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                yield pa.record_batch(_compared(*([value] for value in row)), schema=RESULT)

    matched = ends.join(after, "range").join(firsts, "next").select("doc_id", "last", "following").mapInArrow(per_end, _RESULT_COLUMNS)
    return walked.where("range is null").select(*RESULT.names).union(matched)
