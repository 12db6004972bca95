"""Remove passages that occur earlier in the corpus, down to the byte.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document before, or further up in the same one. Such strings are
found by sorting suffixes: those that start alike become neighbours.

Not every suffix needs sorting. Each string of ``length`` bytes is represented by its
anchor, the place in it where a short piece has the smallest hash. Equal strings
have equal anchors at the same distance, and neighbouring strings mostly share
theirs. Only the surroundings of anchors whose piece occurs again are sorted, forwards
from the anchor and backwards, each different one once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.distributed import materialised

PIECE = 40
SCANNED_BYTES = 1 << 17
SORTED_AT_ONCE = 1 << 15
TEXTS_AT_ONCE = 512
BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
_FIRST = -(1 << 63)


@cache
def _powers(base: int) -> np.ndarray:
    """Enough powers for a part of a text."""
    powers = np.full(SCANNED_BYTES + 256, base & _WORD, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


@cache
def _byte_values(base: int) -> np.ndarray:
    return np.random.default_rng(base).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_hashes(data: np.ndarray, base: int = BASE) -> np.ndarray:
    """Polynomial hashes of all prefixes along the last axis, the empty one included."""
    terms = _byte_values(base)[data] * _powers(base)[: data.shape[-1]]
    return np.concatenate([np.zeros((*data.shape[:-1], 1), np.uint64), np.cumsum(terms, axis=-1, dtype=np.uint64)], axis=-1)


def _anchors_of_part(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = prefix_hashes(data)
    pieces = (hashes[PIECE:] - hashes[:-PIECE]) * _powers(pow(BASE, -1, 1 << 64))[: len(hashes) - PIECE]
    pieces ^= pieces >> np.uint64(32)
    pieces *= np.uint64(0xD6E8FEB86659FD93)
    pieces ^= pieces >> np.uint64(32)
    # The smallest hash wins, and of equal ones the first.
    bits = np.uint64((SCANNED_BYTES + 256).bit_length())
    smallest = pieces >> bits << bits | np.arange(len(pieces), dtype=np.uint64)
    span, width = 1, length - PIECE + 1
    while span < width:
        step = min(span, width - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    at = (smallest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    return at, pieces[at].view(np.int64)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of every anchor of a text, and its first string's start; one more start closes the last.

    An anchor stands for the strings that start from its own start up to the next one's.
    """
    text = np.frombuffer(data, np.uint8)
    n = len(text) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    found = []
    for start in range(0, n, SCANNED_BYTES):
        at, piece = _anchors_of_part(text[start : start + SCANNED_BYTES + length - 1], length)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        found.append((at[new] + start, piece[new], new + start))
    places, pieces, starts = (np.concatenate(column) for column in zip(*found))
    new = np.diff(places, prepend=-1) != 0
    return places[new], pieces[new], np.append(starts[new], n)


def anchors_of_all(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """:func:`anchors` of every text. Short texts are scanned together, which takes far fewer steps."""
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= SCANNED_BYTES:
            size, last = size + len(texts[last]), last + 1
        if last == first + 1 or size < length:
            yield from (anchors(text, length) for text in texts[first:last])
        else:
            at, piece = _anchors_of_part(np.frombuffer(b"".join(texts[first:last]), np.uint8), length)
            start = 0
            for text in texts[first:last]:
                # Strings that reach into the next text are left out.
                n = max(0, len(text) - length + 1)
                own = at[start : start + n]
                new = np.flatnonzero(np.diff(own, prepend=-1))
                yield own[new] - start, piece[start + new], np.append(new, n)
                start += len(text)
        first = last


def sort_suffixes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``data``, and how many bytes each row in that order shares with the one before."""
    order = np.argsort(np.ascontiguousarray(data).view(f"S{data.shape[1]}").ravel(), kind="stable")
    differ = data[order[1:]] != data[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), data.shape[1])
    return order, np.concatenate([np.zeros(min(len(data), 1), np.int64), shared])


def _alike(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every row in sorted order, and the shared bytes in that order."""
    order, shared = sort_suffixes(data)
    rank = np.empty(len(data), np.int64)
    rank[order] = np.arange(len(data))
    return rank, shared


def first_strings(contexts: list[bytes], before: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """For surroundings of anchors in corpus order, which of their strings occur in none before, as bits.

    ``before`` is how many bytes precede the anchor, ``count`` how many strings the surroundings
    hold. Bit ``d`` stands for the string that starts ``d`` bytes before the anchor.
    """
    reach = length - PIECE
    # Rows hold what follows the anchors, and what precedes them read backwards.
    behind, ahead = (np.zeros((len(contexts), size), np.uint8) for size in (length, max(reach, 1)))
    for row, (context, at) in enumerate(zip(contexts, before.tolist())):
        bytes_ = np.frombuffer(context, np.uint8)
        behind[row, : len(bytes_) - at] = bytes_[at:]
        ahead[row, :at] = bytes_[:at][::-1]
    (rank_behind, shared_behind), (rank_ahead, shared_ahead) = _alike(behind), _alike(ahead)
    kept = np.zeros(len(contexts), np.int64)
    for distance in range(reach + 1):
        rows = np.flatnonzero((before >= distance) & (before - count < distance))
        # Neighbours in sorted order that share enough bytes belong together.
        group_behind = np.cumsum(shared_behind < length - distance)[rank_behind[rows]]
        group_ahead = np.cumsum(shared_ahead < distance)[rank_ahead[rows]]
        _, first = np.unique(group_behind * (len(contexts) + 1) + group_ahead, return_index=True)
        kept[rows[first]] |= 1 << distance
    return kept


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few texts, since their results are larger than they are."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(schema), schema.types)], schema=schema)


def _anchor_hashes(texts: DataFrame, length: int) -> DataFrame:
    """``(piece, place, n)``: hashes of each text's anchors, and how often it has them."""
    schema = pa.schema([("piece", pa.int64()), ("place", pa.int64()), ("n", pa.int32())])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            columns = []
            for place, (_, found, _) in zip(batch.column(0).to_pylist(), anchors_of_all(batch.column(1).to_pylist(), length)):
                pieces, n = np.unique(found, return_counts=True)
                columns.append((pieces, np.full(len(pieces), place), n.astype(np.int32)))
            if columns:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*columns)], schema=schema)

    return texts.select("place", "text").mapInArrow(per_task, "piece long, place long, n int")


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """What lies around the anchors listed in ``pieces``, for all strings that each stands for.

    Of equal surroundings a task hands on the first. Pieces in ``common`` have more
    surroundings than fit one task: their strings are handed on one by one, under hashes of their own.
    """
    schema = pa.schema([
        ("piece", pa.int64()), ("context", pa.binary()), ("before", pa.int32()), ("count", pa.int32()), ("place", pa.int64()),
        ("tie", pa.int32()), ("anchor", pa.int64()),
    ])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple[int, bytes, int, int], tuple[int, int, int]] = {}

        def flushed() -> pa.RecordBatch:
            rows = [(*around, *where) for around, where in first.items()]
            first.clear()
            return _table(rows, schema)

        for batch in _slices(batches):
            columns = [column.to_pylist() for column in batch.columns]
            for place, tie, pieces, common, data, (at, found, starts) in zip(*columns, anchors_of_all(columns[4], length)):
                single = set(common)
                for i in np.flatnonzero(np.isin(found, pieces)).tolist():
                    piece, anchor, start, end = int(found[i]), int(at[i]), int(starts[i]), int(starts[i + 1])
                    if piece in single:
                        strings = ((data[j : j + length], anchor - j, 1) for j in range(start, end))
                        around = [(xxhash.xxh3_64_intdigest(string) - (1 << 63), string, before, n) for string, before, n in strings]
                    else:
                        around = [(piece, data[start : end + length - 1], anchor - start, end - start)]
                    where = place, tie, anchor
                    for key in around:
                        first[key] = min(first.get(key, where), where)
                if len(first) > SORTED_AT_ONCE:
                    yield flushed()
        yield flushed()

    listed = texts.select("place", "tie", "pieces", "common", "text")
    return listed.mapInArrow(per_task, "piece long, context binary, before int, count int, place long, tie int, anchor long")


def _first_strings(contexts: DataFrame, length: int) -> DataFrame:
    """``(place, tie, anchor, kept)``: strings without an earlier equal, as bits of :func:`first_strings`."""
    schema = pa.schema([("place", pa.int64()), ("tie", pa.int32()), ("anchor", pa.int64()), ("kept", pa.int64())])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = _rows(batches), []
        while True:
            held += islice(rows, SORTED_AT_ONCE)
            following = next(rows, None)
            # Surroundings of the last anchor may go on in the next rows.
            end = len(held)
            while following and end and held[end - 1][0] == following[0]:
                end -= 1
            distinct: dict[tuple, tuple] = {}
            for row in sorted(held[:end], key=lambda row: row[4:]):
                distinct.setdefault(row[1:4], row)
            if distinct:
                _, found, before, count, place, tie, anchor = zip(*distinct.values())
                kept = first_strings(list(found), np.array(before), np.array(count), length)
                yield _table([row for row in zip(place, tie, anchor, kept.tolist()) if row[3]], schema)
            held = held[end:]
            if following is None:
                return
            held.append(following)

    by_piece = contexts.repartition("piece").sortWithinPartitions("piece")
    return by_piece.mapInArrow(per_task, "place long, tie int, anchor long, kept long")


def remove_repeated_passages(docs: DataFrame, length: int = 100, common: int = 1 << 15) -> DataFrame:
    """``(doc_id, text, n_bytes, n_removed, n_spans)``: every document without what occurs earlier.

    Texts are taken as UTF-8, and ``text`` is what remains, as bytes, since a cut
    may fall inside a character. Strings count as repeated by the input, not by what is left of it,
    and never reach from one document into the next. Documents stand in the order of
    their doc_id, those without one first; of different texts under one doc_id the
    order is fixed but arbitrary, and rows equal in both are one document and
    share its result. A null text is an empty one. Other columns are ignored.

    Exact copies of a text are told by their digest and sorted only once.
    An anchor in more than ``common`` places is spread over several tasks, which
    changes no result. ``length`` may be 41 to 102.
    """
    if not PIECE < length <= PIECE + 62:
        raise ValueError(f"length must be {PIECE + 1} to {PIECE + 62}, not {length}")
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(_FIRST)).alias("place"), F.unhex(F.md5("text")).alias("digest")
    )
    long_enough = texts.where(F.length("text") >= length)
    copies = long_enough.groupBy("digest").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"))
    tie = F.row_number().over(Window.partitionBy("place").orderBy("digest"))
    originals = copies.select("place", "digest", "copies", tie.alias("tie"))

    found = _anchor_hashes(long_enough, length)
    repeated = materialised(found.groupBy("piece").agg(F.sum("n").alias("total")).where("total > 1"))
    in_text = F.collect_list(F.struct("piece", "n", "total")).alias("found")
    per_text = found.join(repeated, "piece").groupBy("place").agg(in_text)
    # A piece that a text has once, and else only its exact copies, is not repeated.
    again = F.filter("found", lambda piece: (piece.n > 1) | (piece.total > F.col("copies")))
    listed = originals.join(per_text, "place", "left").select("place", "digest", "tie", again.alias("found"))
    listed = materialised(
        listed.select(
            "place", "digest", "tie", F.array_distinct("found.piece").alias("pieces"),
            F.filter("found", lambda piece: piece.total > common)["piece"].alias("common"),
        )
    )
    around = _surroundings(long_enough.join(listed.where("size(pieces) > 0"), ["place", "digest"]), length)
    # Computed by itself, so that the shuffled texts are gone before they are shuffled once more.
    kept = materialised(_first_strings(around, length).groupBy("place", "tie").agg(F.collect_list(F.struct("anchor", "kept")).alias("kept")))
    plan = listed.join(kept, ["place", "tie"], "left").select("place", "digest", "pieces", "kept", F.lit(True).alias("original"))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, columns = [], [column.to_pylist() for column in batch.columns]
            searched = [data if original and pieces else b"" for _, original, pieces, _, data in zip(*columns)]
            for doc_id, original, pieces, kept, data, around in zip(*columns, anchors_of_all(searched, length)):
                if len(data) < length or original and not pieces:
                    rows.append((doc_id, data, len(data), 0, 0))
                elif not original:
                    rows.append((doc_id, b"", len(data), len(data), 1))
                else:
                    rows.append((doc_id, *_without_repeats(data, around, pieces, kept or [], length)))
            yield _table(rows, schema)

    joined = texts.join(plan, ["place", "digest"], "left").select("doc_id", "original", "pieces", "kept", "text")
    return joined.mapInArrow(per_task, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")


def _without_repeats(data: bytes, around: tuple[np.ndarray, np.ndarray, np.ndarray], pieces: list[int], kept: list[dict], length: int) -> tuple[bytes, int, int, int]:
    """What is left of a text, its size, and how many bytes and stretches were removed."""
    _, found, starts = around
    repeats = np.repeat(np.isin(found, pieces), np.diff(starts))
    if kept:
        at, bits = (np.array([entry[name] for entry in kept], np.int64) for name in ("anchor", "kept"))
        entry, distance = np.nonzero(bits[:, None] >> np.arange(length - PIECE + 1) & 1)
        repeats[at[entry] - distance] = False
    # A string that starts at i covers i up to i + length.
    opened = np.zeros(len(data) + 1, np.int64)
    where = np.flatnonzero(repeats)
    opened[where] += 1
    opened[where + length] -= 1
    gone = np.cumsum(opened[:-1]) > 0
    spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), int(spans)
