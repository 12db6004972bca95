"""Pack tokenised documents into as few fixed-size sequences as possible.

Whether documents fit together depends on their lengths alone, and there are at
most ``capacity`` different lengths. The packing is therefore planned on the
number of pieces of each length, which stays small at any corpus size, and then
carried out by every task on its own pieces.

The plan starts with a dominance reduction after Martello and Toth: going from
the longest pieces down, a set of up to three pieces is fixed for good when no
other set with the same longest piece could do better. Only what is left is
packed by best fit, longest pieces first.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sharelens.llm.distributed import materialised, with_offsets

SEPARATOR = (0).to_bytes(4, "little")
CACHED_WORDS = 1_000_000


class WordIds(dict[str, bytes]):
    """Ids of words, as little-endian unsigned 32-bit numbers, looked up or else encoded.

    The vocabulary must be one that never joins characters across white space
    or letters with punctuation, and that ignores case. A word then has the same
    ids wherever it stands, and only its bare lower-case form is ever encoded.
    """

    def __init__(self, path: str) -> None:
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._model = self._tokenizer.normalizer, self._tokenizer.model
        # The vocabulary spells bytes as letters: printable ones as themselves, the rest from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        self._letters = {byte: chr(byte if byte in printable else next(others)) for byte in range(0x100)}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if not stem.isalpha():
            ids = self._packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif (plain := stem.lower() if stem.isascii() else self._normalizer.normalize_str(stem)) != word:
            ids = self[plain] + self[word[len(stem) :]]
        else:
            # A word of letters is a single unit to the vocabulary's merges.
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            ids = self._packed([token.id for token in self._model.tokenize(spelled)])
        self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str) -> bytes:
        """The ids of a text, without special tokens."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        text = text.lower() if text.isascii() else text
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(path: str) -> WordIds:
    """One table of words per Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return WordIds(path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's ids and a closing 0, cut at ``capacity``.

    A null text is an empty one: its only id is the closing 0. Null and repeated
    doc_ids are passed on row by row.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of_text(text.as_py() or "") + SEPARATOR
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(per_batch, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Pattern:
    """``bins`` sequences that each hold ``times`` pieces of each listed length."""

    bins: int
    pieces: tuple[tuple[int, int], ...]


def dominance_reduction(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Sets of pieces that some best packing contains, and the pieces that are left.

    With j the longest piece and r the room beside it, the set is j alone when
    nothing fits; j and the longest fitting k when k fills r or no two pieces fit
    together; and j, k and l, the longest that fits with them, when no three fit
    and every pair that fits has its shorter piece no longer than l. Any other
    filling beside j could then be exchanged for the chosen one at no loss.
    """
    counts = {length: n for length, n in counts.items() if n}
    lengths = sorted(counts)
    fixed: list[Pattern] = []

    def take(pieces: list[int]) -> None:
        need = {length: pieces.count(length) for length in pieces}
        bins = min(counts[length] // n for length, n in need.items())
        fixed.append(Pattern(bins, tuple(need.items())))
        for length, n in need.items():
            counts[length] -= bins * n
            if not counts[length]:
                del counts[length]
                lengths.pop(bisect_left(lengths, length))

    def longest(room: int, beside: list[int]) -> int | None:
        """Longest piece of at most ``room`` that is left when those ``beside`` are taken."""
        for i in range(bisect_right(lengths, room) - 1, -1, -1):
            if counts[lengths[i]] > beside.count(lengths[i]):
                return lengths[i]
        return None

    def shortest(n: int, beside: list[int]) -> int:
        """Total length of the ``n`` shortest pieces left; over the capacity when there are fewer."""
        total = 0
        for length in lengths:
            here = min(n, counts[length] - beside.count(length))
            total, n = total + here * length, n - here
            if not n:
                return total
        return capacity + 1

    j = capacity
    while (at := bisect_right(lengths, j) - 1) >= 0:
        j = lengths[at]
        room = capacity - j
        k = longest(room, [j])
        if k is None:
            take([j])
        elif k == room or shortest(2, [j]) > room:
            take([j, k])
        elif shortest(3, [j]) > room and (other := longest(room - k, [j, k])) and other >= _shorter_of_pairs(lengths, room):
            take([j, k, other])
        else:
            j -= 1  # nothing is proven for this length
    return fixed, counts


def _shorter_of_pairs(lengths: list[int], room: int) -> int:
    """An upper bound of the shorter piece's length in any pair that fits."""
    at = bisect_right(lengths, room // 2)
    return lengths[at - 1] if at else 0


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing on counts: each piece goes where the least room is left that holds it."""
    open_bins: dict[int, list[Pattern]] = {}

    def keep(bins: int, pieces: tuple[tuple[int, int], ...], room: int) -> None:
        if bins:
            open_bins.setdefault(room, []).append(Pattern(bins, pieces))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity) if open_bins.get(r)), capacity)
            base = open_bins[room].pop() if open_bins.get(room) else Pattern(left, ())
            times = room // length
            full = min(base.bins, left // times)
            keep(full, (*base.pieces, (length, times)), room - times * length)
            left -= full * times
            if full < base.bins:
                last = 1 if left else 0
                keep(last, (*base.pieces, (length, left)), room - left * length)
                if base.pieces:
                    keep(base.bins - full - last, base.pieces, room)
                left = 0
    return [pattern for patterns in open_bins.values() for pattern in patterns]


def plan_packing(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold exactly ``counts[length]`` pieces of every length."""
    fixed, left = dominance_reduction(counts, capacity)
    return fixed + best_fit(left, capacity)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document.

    Every row of ``docs`` is a document of its own, repeated doc_ids included;
    other columns are ignored. Within a sequence the offsets leave no gap.
    """
    pieces = materialised(tokenised_pieces(docs, tokenizer_path, capacity))
    # At most one row per length up to the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern in plan_packing(counts, capacity):
        offset = 0
        for length, times in pattern.pieces:
            slots.append((length, used[length], times, sequence, offset))
            used[length] += times * pattern.bins
            offset += times * length
        sequence += pattern.bins
    # Pieces of one length are numbered; a slot takes the numbers from its first up to the next slot's.
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_length, first, times, sequence0, offset0 = shared.value.T
        slot_key = (slot_length << 44) + first
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(slot_key, (length << 44) + number, side="right") - 1
            in_bin, nth = np.divmod(number - first[at], times[at])
            placed = [pa.array(sequence0[at] + in_bin), pa.array(offset0[at] + nth * length)]
            yield pa.record_batch([*batch.columns[:5], *placed], [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = with_offsets(pieces, "length", ["doc_id", "piece", "ids_crc32"], F.lit(1), "number")
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)
