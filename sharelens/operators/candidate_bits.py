"""Every user's unseen links as one bit per link, instead of one row per pair."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task function below runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_LINKS = 32_768
BLOCK_BYTES = BLOCK_LINKS // 8
ROWS_AT_ONCE = 1024


def compact_candidates(seen: DataFrame, link_numbers: DataFrame) -> DataFrame:
    """``(user_id, block, candidates, bits)``: which links of a block the user has not shared.

    ``seen`` holds distinct ``(user_id, url)`` pairs and ``link_numbers`` numbers their urls from 0
    (``url, iid``). Link ``n`` is bit ``n mod 32,768`` of block ``n div 32,768``,
    the lowest bit of the first byte coming first. Blocks without a candidate are
    left out.

    Only the numbers of shared links are joined and grouped. Bits are made from them last, a bounded
    number of rows at a time, and never sorted or shuffled.
    """
    schema = "user_id string, block int, candidates bigint, bits binary"
    n_links = link_numbers.count()
    if not n_links:
        return seen.sparkSession.createDataFrame([], schema)
    numbered = seen.join(link_numbers, "url", "left")
    shared = numbered.groupBy("user_id").agg(F.collect_list(F.col("iid").cast("long")).alias("own"))
    return shared.mapInArrow(lambda batches: _unseen_bits(batches, n_links), schema)


def _unseen_bits(batches: Iterator[pa.RecordBatch], n_links: int) -> Iterator[pa.RecordBatch]:
    n_blocks = -(-n_links // BLOCK_LINKS)
    width = min(n_blocks, ROWS_AT_ONCE)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE // width):
            users = batch.slice(start, ROWS_AT_ONCE // width)
            rows, own = np.asarray(pc.list_parent_indices(users["own"])), np.asarray(users["own"].flatten())
            for first in range(0, n_blocks, width):
                blocks = np.arange(first, min(first + width, n_blocks))
                everything = np.arange(blocks[0] * BLOCK_LINKS, (blocks[-1] + 1) * BLOCK_LINKS) < n_links
                bits = np.tile(np.packbits(everything, bitorder="little"), (users.num_rows, 1))
                here = (own >= blocks[0] * BLOCK_LINKS) & (own < (blocks[-1] + 1) * BLOCK_LINKS)
                row, place = rows[here], own[here] - blocks[0] * BLOCK_LINKS
                np.bitwise_xor.at(bits, (row, place // 8), (1 << place % 8).astype(np.uint8))
                counts = np.bincount(row * len(blocks) + place // BLOCK_LINKS, minlength=users.num_rows * len(blocks))
                candidates = np.tile(np.minimum(BLOCK_LINKS, n_links - blocks * BLOCK_LINKS), users.num_rows) - counts
                ends = pa.array(np.arange(len(candidates) + 1, dtype=np.int32) * BLOCK_BYTES)
                found = pa.record_batch(
                    [
                        users["user_id"].take(pa.array(np.repeat(np.arange(users.num_rows), len(blocks)))),
                        pa.array(np.tile(blocks, users.num_rows).astype(np.int32)),
                        pa.array(candidates),
                        pa.Array.from_buffers(pa.binary(), len(candidates), [None, ends.buffers()[1], pa.py_buffer(bits)]),
                    ],
                    ["user_id", "block", "candidates", "bits"],
                )
                yield found if candidates.all() else found.filter(pa.array(candidates > 0))
