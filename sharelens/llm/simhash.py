"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles. Two fingerprints that differ in at most four bits differ in at most
four of their eight bytes, so at least four bytes agree in place. The index
lists every distinct fingerprint under the values of its bytes at chosen byte
positions; any two fingerprints with four agreeing bytes meet in a list. For
the pairs that meet, the agreeing bytes are counted, pairs under the
guaranteed minimum are dropped, and the rest are verified bit by bit.

A list names three byte positions (24 bits) rather than one, since lists under
a single byte value would hold 1/256 of the corpus each. Twenty triples are
enough to cover every set of four positions.

Groups of near copies make long lists in which nearly all pairs are linked.
Those pairs are never written out: a list is searched outwards from one member,
each member found is compared only with members not yet found, and one link
per member leaves the task. Lists beyond ``LIST_ROWS`` are cut into a grid of
cells that different tasks search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.components import connected_components
from sharelens.llm.distributed import materialised

HASH_SEED = 42
LIST_ROWS = 4096
SHORT_LIST = 16
_VOTES_AT_ONCE = 1 << 15


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one of them.

    The positions are dealt into three circles; a triple lies in one circle or
    has two positions in one circle and the third in the next.
    """
    circle = {p: p % 3 for p in range(8)}
    chosen = []
    for triple in combinations(range(8), 3):
        count = [sum(circle[p] == c for p in triple) for c in range(3)]
        if 3 in count or any(count[c] == 2 and count[(c + 1) % 3] == 1 for c in range(3)):
            chosen.append(triple)
    return chosen


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bit i is set when over half of the shingle hashes have it set.

    A-Z count as a-z, words are separated by ASCII white space. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(first, last)), np.uint64, len(last))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _VOTES_AT_ONCE):
        part = hashes[i : i + _VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document; the fingerprint is a long with the 64 bits."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, batch.num_rows
            )
            columns = [batch.column(0), batch.column(1), pa.array(values.view(np.int64))]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "fingerprint"])

    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
    )
    return source.mapInArrow(per_batch, "doc_id long, text_hash long, fingerprint long")


def _linked(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs agree in the guaranteed number of bytes and differ in at most ``max_bits`` bits."""
    different = np.ascontiguousarray(one ^ other)
    agreeing = (different.view(np.uint8).reshape(*different.shape, 8) == 0).sum(axis=-1, dtype=np.int8)
    found = agreeing >= 8 - max_bits
    found[found] = np.bitwise_count(different[found]) <= max_bits
    return found


def _search_list(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One link from every member to the first member of its component within the list."""
    left = members
    while len(left) > 1:
        seed, left = left[0], left[1:]
        frontier = np.array([seed])
        while len(frontier) and len(left):
            now, frontier = frontier[:128], frontier[128:]
            hit = _linked(now[:, None], left[None, :], max_bits).any(axis=0)
            if hit.any():
                found, left = left[hit], left[~hit]
                yield np.full(len(found), seed), found
                frontier = np.concatenate([frontier, found])


def links_in_lists(keys: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep each list's members connected as all their pairs would.

    ``keys`` is sorted; equal keys are one list.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    one, other = [members[:0]], [members[:0]]
    short = np.repeat((lengths > 1) & (lengths <= SHORT_LIST), lengths)
    short_keys, short_members = keys[short], members[short]
    for lag in range(1, SHORT_LIST):
        near = np.flatnonzero(short_keys[lag:] == short_keys[:-lag])
        if not len(near):
            break
        near = near[_linked(short_members[near], short_members[near + lag], max_bits)]
        one.append(short_members[near])
        other.append(short_members[near + lag])
    for i in np.flatnonzero(lengths > SHORT_LIST):
        for seeds, found in _search_list(members[starts[i] : starts[i] + lengths[i]], max_bits):
            one.append(seeds)
            other.append(found)
    return np.concatenate(one), np.concatenate(other)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints, enough to connect all that lie within ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index guarantees complete results for 0 to 4 differing bits")

    def list_key(number: int, triple: tuple[int, int, int]):
        value = F.lit(number)
        for position in triple:
            byte = F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255)).cast("int")
            value = value * 256 + byte
        return value

    keys = F.array(*(list_key(n, t) for n, t in enumerate(position_triples())))
    postings = distinct.select("fingerprint", F.explode(keys).alias("list"))
    long_lists = postings.groupBy("list").count().where(F.col("count") > LIST_ROWS)
    long_lists = long_lists.select("list", F.ceil(F.col("count") / LIST_ROWS).cast("int").alias("cuts"))
    cut = F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.coalesce("cuts", F.lit(1)) - 1))
    cells = (
        postings.join(long_lists, "list", "left")
        .select("list", "fingerprint", F.coalesce(cut, F.lit(0)).alias("cut"), partner.alias("partner"))
        .select("list", F.least("cut", "partner").alias("row"), F.greatest("cut", "partner").alias("column"), "fingerprint")
        .select(F.xxhash64("list", "row", "column").alias("cell"), "fingerprint")
    )

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last list may go on in the next batch
            if done:
                yield links(keys[:done], members[:done])
                keys, members = keys[done:], members[done:]
        if len(keys):
            yield links(keys, members)

    def links(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        one, other = links_in_lists(keys, members, max_bits)
        return pa.record_batch([pa.array(one.view(np.int64)), pa.array(other.view(np.int64))], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(per_partition, "a long, b long")


def _grouped(marked: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The component of every fingerprint, and the ``first`` row of every component: its ``doc_id`` and ``text_hash``.

    Rows with a null doc_id are never the first; without other rows ``first`` is null.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    distinct = materialised(marked.groupBy("fingerprint").agg(F.min(row).alias("first")))
    groups = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "fingerprint"))
    return rooted, rooted.groupBy("component").agg(F.min("first").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within ``max_bits`` differing bits are linked; ``component_id``
    is the smallest doc_id reachable over links. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with a null doc_id are
    returned and connect others, but never name a component, which is null
    when it has no other rows. Repeated rows stay repeated. Other columns of
    ``docs`` are ignored.
    """
    marked = materialised(fingerprints(docs, shingle_words))
    rooted, firsts = _grouped(marked, max_bits)
    names = firsts.select("component", F.col("first.doc_id").alias("component_id"))
    named = rooted.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest doc_id.

    Rows that share a doc_id but not their text are documents of their own. Rows
    with a null doc_id cannot be told apart by id; all of them stay.
    """
    _, firsts = _grouped(materialised(fingerprints(docs, shingle_words)), max_bits)
    kept = firsts.where("first is not null").select(F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("_text_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    named = hashed.join(kept, ["doc_id", "_text_hash"], "left_semi").dropDuplicates(["doc_id", "_text_hash"])
    return named.select(*(F.col(f"`{c}`") for c in docs.columns)).unionByName(docs.where("doc_id is null"))
