"""Exact nearest vectors by inner product, scored from the largest impacts down.

Vectors are quantised to integers. The index of a group of vectors has a posting
list for every dimension: the places and values of its components, by falling
impact, which is their size. The lists are cut into segments: the first holds
the largest components of all vectors, the next those down to half that size,
and so on. A block of queries is scored one segment at a time. After each segment,
the components still to come can change a score by no more than the length of
the query times the length of what remains of the vector. Once that proves all
but a few vectors out of the best k, the scoring stops, and the possible
members left are scored exactly.

Every query meets every group of vectors; no candidate is skipped without proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.distributed import materialised

# Bounds on a task's memory: components of a group of vectors, and scores of a block of queries.
GROUP_VALUES = 1 << 22
BLOCK_SCORES = 1 << 20
# Scoring stops once no more than so many vectors per wanted result may still be among the best.
POSSIBLE_PER_RESULT = 8


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, vector)`` with every component x as ``floor(scale * x)``.

    Rows with a null vec_id, a null or empty vector or a component that is null
    or not finite are left out. Of rows that share a vec_id, the one with the
    smallest vector counts.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size(values) > 0) & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


class ImpactIndex:
    """One group of vectors as posting lists, cut into segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        smallest, high = [], float(np.abs(vectors).max(initial=0.0))
        while high > 0:
            high = high / 2 if high > 1 else 0.0
            smallest.append(high)
        # Per segment: dimension, places and values of its postings.
        self.segments: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in smallest]
        left = np.zeros((len(smallest), len(ids)))
        for dimension, values in enumerate(self.vectors.T):
            impact = np.abs(values.astype(np.float64))
            falling = np.argsort(-impact, kind="stable").astype(np.int32)
            ends = np.searchsorted(-impact[falling], -np.array(smallest))
            for segment, start, end in zip(self.segments, [0, *ends], ends):
                if start < end:
                    segment.append((dimension, falling[start:end], values[falling[start:end]]))
            for rest, bound in zip(left, smallest):
                rest += np.where(impact <= bound, impact, 0.0) ** 2
        lengths = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1))
        # Length of what remains of each vector after a segment, and a little more for rounding.
        self.remaining = np.sqrt(left) * (1 + 1e-5) + 1e-3 + 1e-12 * lengths

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query its best ``k`` vectors other than itself, as ids and scores; ties to the smaller id."""
        scores = np.zeros((len(self.ids), len(queries)), queries.dtype)
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        own = np.searchsorted(self.ids, query_ids)
        own_rows = np.flatnonzero((own < len(self.ids)) & (self.ids[np.minimum(own, len(self.ids) - 1)] == query_ids))
        possible = np.ones((len(queries), len(self.ids)), bool)
        possible[own_rows, own[own_rows]] = False
        reach = min(k, len(self.ids))
        for segment, remaining in zip(self.segments, self.remaining):
            for dimension, places, values in segment:
                scores[places] += values[:, None] * queries[:, dimension]
            slack = length[:, None] * remaining
            at_least = scores.T - slack
            at_least[own_rows, own[own_rows]] = -np.inf
            needed = np.partition(at_least, len(self.ids) - reach, axis=1)[:, len(self.ids) - reach]
            possible &= scores.T + slack >= needed[:, None]
            if possible.sum(axis=1).max() <= POSSIBLE_PER_RESULT * k:
                break
        for query, members in zip(queries, possible):
            members = np.flatnonzero(members)
            exact = self._exact(members, query)
            if len(exact) > k:
                enough = np.partition(exact, len(exact) - k)[len(exact) - k]
                members, exact = members[exact >= enough], exact[exact >= enough]
            order = np.lexsort((self.ids[members], -exact))[:k]
            yield self.ids[members[order]], exact[order]

    def _exact(self, members: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers; doubles would round those above 2^53."""
        if self.vectors.dtype == np.float32:
            return self.vectors[members] @ query
        return self.vectors[members].astype(np.int64) @ query.astype(np.int64)


def _number_type(*matrices: np.ndarray) -> type:
    """Type to score in: single precision where every inner product is exact in it, else double."""
    largest = [float(np.abs(m).max(initial=0.0)) for m in matrices]
    return np.float32 if largest[0] * largest[1] * matrices[0].shape[1] < 1 << 24 else np.float64


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows of ``index``, itself left out.

    Both tables come from :func:`quantised`. Fewer rows than ``k`` are all
    returned. Vectors of different lengths are compared as if the shorter one
    ended in zeros. Scores are exact while they fit a long.
    """
    shape = index.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    rows, width = shape["rows"], shape["width"] or 1
    tasks = 2 * index.sparkSession.sparkContext.defaultParallelism
    group_rows = max(1, min(GROUP_VALUES // width, max(1024, -(-rows // tasks))))
    groups = max(1, -(-rows // group_rows))

    def matrix(vectors: pa.Array) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        out = np.zeros((len(vectors), width))
        out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        return out

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, vectors, built = None, [], [], None
        for batch in batches:
            groups_of = batch.column(0).to_numpy()
            query_rows = batch.column(1).to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero((groups_of[1:] != groups_of[:-1]) | (query_rows[1:] != query_rows[:-1])) + 1)]
            for start, end in zip(starts, [*starts[1:], len(groups_of)]):
                if start == end:
                    continue
                if groups_of[start] != group:
                    group, ids, vectors, built = groups_of[start], [], [], None
                part_ids = batch.column(2).slice(start, end - start).to_numpy()
                part = matrix(batch.column(3).slice(start, end - start))
                if not query_rows[start]:
                    ids.append(part_ids)
                    vectors.append(part)
                    continue
                if not ids:
                    continue
                if built is None:
                    all_vectors = np.concatenate(vectors)
                    built = {np.float64: None, np.float32: None}
                kind = _number_type(all_vectors, part)
                if built[kind] is None:
                    built[kind] = ImpactIndex(np.concatenate(ids), all_vectors.astype(kind))
                block = max(1, BLOCK_SCORES // len(all_vectors))
                for i in range(0, len(part), block):
                    yield results(built[kind], part_ids[i : i + block], part[i : i + block].astype(kind))

    def results(built: ImpactIndex, query_ids: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        found = list(built.best(query_ids, part, k))
        columns = [
            np.repeat(query_ids, [len(f[0]) for f in found]),
            np.concatenate([f[0] for f in found]),
            np.concatenate([f[1] for f in found]).astype(np.int64),
        ]
        return pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    group_of = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    both = index.select(group_of.alias("group"), F.lit(False).alias("is_query"), "vec_id", "vector").union(
        queries.select(every_group.alias("group"), F.lit(True).alias("is_query"), "vec_id", "vector")
    )
    placed = both.repartitionById(groups, "group").sortWithinPartitions("group", "is_query")
    found = placed.mapInArrow(per_partition, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each row whose vec_id is divisible by ``every``; see :func:`search`."""
    index = materialised(quantised(vectors))
    return search(index, index.where(F.col("vec_id") % every == 0), k)
