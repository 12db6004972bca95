"""Pairs of users and links, scored by the dot product of their factors.

Every user meets every link they have not shared, so the work is users x
links (x rank multiplications when scoring). It is done as a blocked product
on a grid of tasks rather than as a join of pair rows:

* users are hashed into user blocks and links into link blocks whose sizes
  are bounded by the config; each block is one row holding arrays;
* task ``t = ub * n_link_blocks + lb`` receives user block ``ub`` and link
  block ``lb``: user blocks are replicated once per link block and link
  blocks once per user block, and both sides are hash-partitioned on ``t``
  into the same number of partitions, so the join needs no further exchange
  and every task runs in parallel;
* the already-shared pairs of a task are gathered on the same key;
* each task multiplies its blocks with numpy in chunks, masks the shared
  pairs, and emits pairs or scores.

No pair table is ever shuffled. The shuffled volume is the factor blocks
(times the other side's block count) and the shared pairs.

Each user's best ``k`` links need not meet every pair: a task holds a block
of users and reads the links past them in small cells of alike vectors, leaving out
the cells that cannot hold a better link (:func:`block_top_k`). One task holds at
most ``scores_per_chunk`` scores at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from sharelens.config import RecommenderConfig

# The task functions below run in Python workers; ship this module's code with
# them so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vectored_users(users: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Users that have a factor vector: ``(user_id, features)``."""
    return users.join(user_vectors, "user_id", "inner").select("user_id", "features")


def vectored_links(links: DataFrame, link_vectors: DataFrame) -> DataFrame:
    """Links that have a factor vector, with their link columns."""
    return links.join(link_vectors, "url", "inner")


class Grid(NamedTuple):
    tasks: DataFrame  # t, user_ids, user_feats?, urls, item_feats?, seen_users, seen_urls
    n_tasks: int


def grid_shape(
    n_users: int, n_items: int, parallelism: int, config: RecommenderConfig, rows_per_user: int = 0
) -> tuple[int, int]:
    """Numbers of user blocks and link blocks for ``n_users`` x ``n_items`` pairs.

    With T tasks, user blocks are copied once per link block and link blocks
    once per user block, and a task returns up to ``rows_per_user`` rows for each
    of its users. The rows moved, n_users * n_ib * (1 + rows_per_user) + n_items *
    n_ub, are fewest for n_ub = sqrt(T * n_users * (1 + rows_per_user) / n_items).
    """
    tasks = max(2 * parallelism, math.ceil(n_users * n_items / config.pairs_per_task))
    fewest_n_ub = math.ceil(n_users / config.user_block_rows)
    best_n_ub = max(fewest_n_ub, math.sqrt(tasks * n_users * (1 + rows_per_user) / n_items))
    n_ib = min(n_items, max(1, round(tasks / best_n_ub), math.ceil(n_items / config.item_block_rows)))
    n_ub = min(n_users, max(math.ceil(tasks / n_ib), fewest_n_ub))
    return n_ub, n_ib


def _grid(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame | None,
    config: RecommenderConfig,
    with_features: bool,
) -> Grid | None:
    """Lay users and items out on the task grid; ``None`` when either side is empty."""
    spark = users.sparkSession
    n_users = users.count()
    n_items = items.count()
    if n_users == 0 or n_items == 0:
        return None
    n_ub, n_ib = grid_shape(n_users, n_items, spark.sparkContext.defaultParallelism, config)
    n_tasks = n_ub * n_ib

    def ub(col: str):
        return F.pmod(F.xxhash64(col), F.lit(n_ub)).cast("int")

    def ib(col: str):
        return F.pmod(F.xxhash64(col), F.lit(n_ib)).cast("int")

    payload = [c for c in items.columns if c not in ("url", "features")]
    item_fields = ["url", *(["features"] if with_features else []), *payload]
    item_blocks = (
        items.withColumn("ib", ib("url"))
        .groupBy("ib")
        .agg(F.sort_array(F.collect_list(F.struct(*item_fields))).alias("it"))
        .select(
            "ib",
            F.col("it.url").alias("urls"),
            *([F.flatten("it.features").alias("item_feats")] if with_features else []),
            *[F.col(f"it.{c}").alias(c) for c in payload],
        )
        .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1))))
    )
    user_fields = ["user_id", *(["features"] if with_features else [])]
    user_blocks = (
        users.withColumn("ub", ub("user_id"))
        .groupBy("ub")
        .agg(F.collect_list(F.struct(*user_fields)).alias("us"))
        .select(
            "ub",
            F.col("us.user_id").alias("user_ids"),
            *([F.flatten("us.features").alias("user_feats")] if with_features else []),
        )
        .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))))
    )

    def keyed(df: DataFrame) -> DataFrame:
        numbered = df.withColumn("t", (F.col("ub") * F.lit(n_ib) + F.col("ib")).cast("int"))
        return numbered.drop("ub", "ib").repartition(n_tasks, "t")

    tasks = keyed(user_blocks).join(keyed(item_blocks), "t")
    if seen is not None:
        seen_blocks = (
            seen.select("user_id", "url")
            .withColumn("ub", ub("user_id"))
            .withColumn("ib", ib("url"))
            .groupBy("ub", "ib")
            .agg(F.collect_list("user_id").alias("seen_users"), F.collect_list("url").alias("seen_urls"))
        )
        tasks = tasks.join(keyed(seen_blocks), "t", "left")
    else:
        tasks = tasks.withColumn("seen_users", F.lit(None).cast("array<string>")).withColumn(
            "seen_urls", F.lit(None).cast("array<string>")
        )
    return Grid(tasks, n_tasks)


class _Task(NamedTuple):
    """One row of the grid; its lists stay in Arrow's buffers, which hold strings far more closely than Python objects."""

    row: dict[str, pa.ListScalar]

    def list(self, name: str) -> pa.Array:
        return self.row[name].values

    def vectors(self, name: str, rank: int) -> np.ndarray:
        return self.list(name).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, rank)

    def seen(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and column indexes of the task's already-shared pairs."""
        if not self.row["seen_users"].is_valid:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        rows = pc.index_in(self.list("seen_users"), self.list("user_ids"))
        cols = pc.index_in(self.list("seen_urls"), self.list("urls"))
        known = pc.and_(rows.is_valid(), cols.is_valid())
        return tuple(places.filter(known).to_numpy().astype(np.int64) for places in (rows, cols))


def _per_task(fn: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from fn(_Task({name: column[i] for name, column in zip(batch.schema.names, batch.columns)}))

    return run


def _pair_emitter(rank: int | None, min_rating: float | None, emit_rows: int = 1 << 18) -> Callable:
    """Emit every unshared pair of a task, scored when ``rank`` is given.

    With ``min_rating`` set, only pairs rated at least that (never NaN) stay.
    """

    def emit(task: _Task) -> Iterator[pa.RecordBatch]:
        user_ids, urls = task.list("user_ids"), task.list("urls")
        n_users, n_items = len(user_ids), len(urls)
        seen_rows, seen_cols = task.seen()
        by_col = np.argsort(seen_cols)
        seen_rows, seen_cols = seen_rows[by_col], seen_cols[by_col]
        if rank is not None:
            users, items = task.vectors("user_feats", rank), task.vectors("item_feats", rank)
        chunk = max(1, emit_rows // max(n_users, 1))
        for start in range(0, n_items, chunk):
            stop = min(start + chunk, n_items)
            keep = np.ones((n_users, stop - start), dtype=bool)
            in_chunk = slice(*np.searchsorted(seen_cols, [start, stop]))
            keep[seen_rows[in_chunk], seen_cols[in_chunk] - start] = False
            out = {}
            if rank is not None:
                scores = users @ items[start:stop].T
                if min_rating is not None:
                    keep &= scores >= min_rating
                out["rating"] = pa.array(scores[keep])
            r, c = np.nonzero(keep)
            if len(r):
                yield pa.RecordBatch.from_pydict({"user_id": user_ids.take(pa.array(r)), "url": urls.take(pa.array(c + start)), **out})

    return emit


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` in pieces too small for numpy's libraries to use threads of their own: the tasks keep all cores busy."""
    out = np.empty((len(a), len(b)), dtype=np.result_type(a, b))
    if len(a) < len(b):
        side = max(1, (1 << 18) // max(1, a.size))
        for start in range(0, len(b), side):
            np.matmul(a, b[start : start + side].T, out=out[:, start : start + side])
    else:
        side = max(1, (1 << 18) // max(1, b.size))
        for start in range(0, len(a), side):
            np.matmul(a[start : start + side], b.T, out=out[start : start + side])
    return out


class _BestLinks:
    """The best ``k`` unseen links of every user so far, while links arrive in cells of alike vectors.

    The vectors of a cell lie in a ball, and no rating in it exceeds that of the ball's
    point which suits the user best. A cell is only scored for users whose k-th best
    rating that point could reach. Cells and links are ruled out in single precision,
    with room for its errors; what is left is rated in double precision.
    """

    def __init__(self, users: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int, min_rating: float | None,
                 digits: int | None, scores_per_chunk: int) -> None:
        self.users, self.lengths = users, np.linalg.norm(users, axis=1)
        self.idle = np.flatnonzero(self.lengths == 0)
        self.units = np.where(np.isfinite(self.lengths) & (self.lengths > 0), self.lengths, 1.0)
        # Direction, 1 and minus the rating to beat, to be multiplied with a ball's middle, its radius and 1.
        self.wishes = np.ones((len(users), users.shape[1] + 2), dtype=np.float32)
        self.wishes[:, :-2] = users / self.units[:, None]
        by_link = np.argsort(seen[1], kind="stable")
        self.seen_rows, self.seen_links = seen[0][by_link], seen[1][by_link]
        self.margin, self.digits = 0.0 if digits is None else 10.0**-digits, digits
        # Small arrays stay in the processor's caches, and their memory is used again.
        self.scores_per_chunk = min(scores_per_chunk, 1 << 19)
        self.ratings = np.full((len(users), k), -np.inf)
        self.links = np.full((len(users), k), _NO_LINK)
        self.to_beat = np.full(len(users), -np.inf if min_rating is None else float(min_rating))

    def _slack(self, items: np.ndarray) -> np.ndarray:
        """Room for rounding, both of the products and to ``digits``."""
        return 1e-9 * self.lengths * np.linalg.norm(items, axis=1).max() + self.margin

    def _shared(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """User rows and columns of the pairs already shared among ``links``, by column."""
        first, last = (np.searchsorted(self.seen_links, links, side) for side in ("left", "right"))
        rows = [self.seen_rows[i:j] for i, j in zip(first, last) if i < j]
        return np.concatenate(rows or [self.seen_rows[:0]]), np.repeat(np.arange(len(links)), last - first)

    def expect(self, links: np.ndarray, items: np.ndarray) -> None:
        """Learn from a few links, which come again later, what a user's k-th best rating is at least."""
        k = self.links.shape[1]
        if len(links) < k:
            return
        shared_rows, shared_cols = self._shared(links)
        slack = self._slack(items)
        side = max(1, self.scores_per_chunk // len(links))
        for start in range(0, len(self.users), side):
            part = slice(start, start + side)
            scores = _products(self.users[part], items)
            here = (shared_rows >= start) & (shared_rows < start + side)
            scores[shared_rows[here] - start, shared_cols[here]] = -np.inf
            scores[np.isnan(scores)] = -np.inf
            kth = np.partition(scores, -k, axis=1)[:, -k] - slack[part]
            self.to_beat[part] = np.fmax(self.to_beat[part], kth)

    def add(self, links: np.ndarray, items: np.ndarray) -> None:
        """Let links, every ``CELL_LINKS`` of which are a cell, compete with those before them; equal ratings go to the smaller number."""
        starts = np.arange(0, len(links), CELL_LINKS)
        sizes = np.diff(np.append(starts, len(links)))
        unit = np.linalg.norm(items, axis=1).max()
        unit = unit if np.isfinite(unit) and unit > 0 else 1.0
        middle = (np.minimum.reduceat(items, starts) + np.maximum.reduceat(items, starts)) / 2
        radius = np.maximum.reduceat(np.linalg.norm(items - np.repeat(middle, sizes, axis=0), axis=1), starts)
        balls = np.column_stack([middle / unit, radius / unit, np.ones(len(starts))]).astype(np.float32)
        points = np.column_stack([items / unit, np.zeros(len(links)), np.ones(len(links))]).astype(np.float32)
        self.wishes[:, -1] = SINGLE_ERROR - (self.to_beat - self._slack(items)) / (self.units * unit)
        smallest = np.minimum.reduceat(links, starts)
        shared_rows, shared_cols = self._shared(links)
        side = max(1, self.scores_per_chunk // max(CELL_LINKS, len(starts)))
        for start in range(0, len(self.users), side):
            wishes = self.wishes[start : start + side]
            # Written so that vectors which are not numbers rule nobody out.
            able = ~(_products(balls, wishes) < 0)
            # A user without interests rates all links alike, and only smaller numbers count.
            idle = self.idle[slice(*np.searchsorted(self.idle, [start, start + side]))]
            able[:, idle - start] &= smallest[:, None] < self.links[idle, -1]
            found, n_found = [], 0
            for cell in np.flatnonzero(able.any(axis=1)):
                here = np.flatnonzero(able[cell])
                first = starts[cell]
                scores = _products(wishes.take(here, axis=0), points[first : first + CELL_LINKS])
                here += start
                own = slice(*np.searchsorted(shared_cols, [first, first + CELL_LINKS]))
                if own.start < own.stop:
                    places = np.minimum(np.searchsorted(here, shared_rows[own]), len(here) - 1)
                    known = here[places] == shared_rows[own]
                    scores[places[known], shared_cols[own][known] - first] = np.nan
                r, c = np.divmod(np.flatnonzero(scores >= 0), scores.shape[1])
                if len(r):
                    found.append((here[r], c + first))
                    n_found += len(r)
                if n_found > self.scores_per_chunk // 8:
                    self._merge(found, links, items)
                    found, n_found = [], 0
            if found:
                self._merge(found, links, items)

    def _rate(self, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Ratings summed in one fixed order, so that equal vectors have equal ratings wherever they are scored."""
        ratings = self.users[rows, 0] * items[:, 0]
        for i in range(1, items.shape[1]):
            ratings += self.users[rows, i] * items[:, i]
        return ratings if self.digits is None else np.round(ratings, self.digits) + 0.0  # no negative zeros

    def _merge(self, found: list[tuple[np.ndarray, np.ndarray]], links: np.ndarray, items: np.ndarray) -> None:
        rows, cols = map(np.concatenate, zip(*found))
        links, ratings = links[cols], self._rate(rows, items[cols])
        better = (ratings > self.to_beat[rows]) | ((ratings == self.to_beat[rows]) & (links < self.links[rows, -1]))
        rows, links, ratings = rows[better], links[better], ratings[better]
        if not len(rows):
            return
        k = self.links.shape[1]
        changed = np.unique(rows)
        rows = np.concatenate([np.repeat(changed, k), rows])
        links = np.concatenate([self.links[changed].ravel(), links])
        ratings = np.concatenate([self.ratings[changed].ravel(), ratings])
        order = np.lexsort((links, -ratings, rows))
        best = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(k)]
        self.links[changed], self.ratings[changed] = links[best], ratings[best]
        self.to_beat[changed] = np.maximum(self.to_beat[changed], self.ratings[changed, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """User rows, link numbers and ratings, each user's best link first."""
        rows, places = np.nonzero(self.links != _NO_LINK)
        return rows, self.links[rows, places], self.ratings[rows, places]


_NO_LINK = np.iinfo(np.int64).max
SINGLE_ERROR = 1e-5  # more than single precision can be off in a product of vectors no longer than 1
CELL_LINKS = 32
GROUP_LINKS = 64 * CELL_LINKS
LANDMARKS = 1024


def _best_links(
    users: np.ndarray, items: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int, width: int, min_rating: float | None,
    digits: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User rows, link columns and ratings of each user's best ``k`` unseen links, ties to the smaller column."""
    best = _BestLinks(users, seen, k, min_rating, digits, width * width)
    alike = _alike(items)
    best.expect(alike[:width], items[alike[:width]])
    for start in range(0, len(alike), width):
        best.add(alike[start : start + width], items[alike[start : start + width]])
    return best.found()


def _alike(items: np.ndarray) -> np.ndarray:
    """An order of ``items`` in which every ``CELL_LINKS`` rows are alike: halved again and again where they spread most."""
    order = np.arange(len(items))
    waiting = [(0, len(items))]
    while waiting:
        start, stop = waiting.pop()
        half = (stop - start + CELL_LINKS) // (2 * CELL_LINKS) * CELL_LINKS
        if stop - start > CELL_LINKS:
            rows = order[start:stop]
            widest = np.argmax(np.ptp(items[rows], axis=0))
            order[start:stop] = rows[np.argpartition(items[rows, widest], half)]
            waiting += [(start, start + half), (start + half, stop)]
    return order


def _vectors(column: pa.Array, rank: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, rank)


def _landmarks(numbered: DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and vectors of a bounded sample of the links, the same in every run."""
    rows = numbered.select("link", "features").orderBy(F.xxhash64("link")).limit(LANDMARKS).collect()
    return np.array([row.link for row in rows], dtype=np.int64), np.array([row.features for row in rows], dtype=np.float64).reshape(-1, rank)


def link_cells(numbered: DataFrame, landmarks: np.ndarray) -> DataFrame:
    """Links ``(link, features)`` in groups of cells of alike vectors: ``links, vectors, length``.

    Links are sorted by the nearest landmark, and neighbours in that order are split
    further where they differ most. ``vectors`` holds a group's vectors one after the other
    and ``length`` the greatest length among them. Which cell a link is in decides how
    much work it takes to search, never what is found.
    """
    rank = landmarks.shape[1]
    half_squares = (landmarks**2).sum(axis=1) / 2

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, near = _vectors(batch["features"], rank), np.empty(batch.num_rows, dtype=np.int32)
            for start in range(0, len(near), 256):
                part = slice(start, start + 256)
                near[part] = np.argmax(_products(vectors[part], landmarks) - half_squares, axis=1)
            yield batch.append_column("landmark", pa.array(near))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch["features"], rank)
            order = _alike(vectors)
            dealt = batch.take(pa.array(order))
            starts = np.arange(0, len(order), GROUP_LINKS)
            ends = np.append(starts, len(order)).astype(np.int32)
            lengths = np.maximum.reduceat(np.linalg.norm(vectors[order], axis=1), starts)
            yield pa.record_batch(
                [pa.ListArray.from_arrays(ends, dealt["link"]), pa.ListArray.from_arrays(ends * rank, dealt["features"].flatten()), pa.array(lengths)],
                ["links", "vectors", "length"],
            )

    kind = numbered.schema["features"].dataType
    links = numbered.select("link", "features")
    near = links.mapInArrow(nearest, StructType([*links.schema.fields, StructField("landmark", IntegerType())]))
    return near.orderBy("landmark", "link").select("link", "features").mapInArrow(
        split, StructType([StructField("links", ArrayType(LongType())), StructField("vectors", kind), StructField("length", DoubleType())])
    )


def _searcher(k: int, landmarks: tuple[np.ndarray, np.ndarray], scores_per_chunk: int, min_rating: float | None, digits: int | None) -> Callable:
    """Find the best links of one block of users, which come first, then their shared links, then all cells of links."""
    rank = landmarks[1].shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors, seen, best = [], [], [], None
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            users, shared, cells = (batch.slice(i, j - i) for i, j in zip(*(np.searchsorted(kinds, [0, 1, 2], side) for side in ("left", "right"))))
            if users.num_rows:
                names.append(users["user_id"])
                vectors.append(_vectors(users["vector"], rank))
            if shared.num_rows:
                if len(names) > 1:
                    names = [pa.concat_arrays(names)]
                if names:
                    rows = pc.index_in(shared["user_id"], names[0]).take(pc.list_parent_indices(shared["links"]))
                    known = rows.is_valid()
                    seen.append((rows.filter(known).to_numpy().astype(np.int64), shared["links"].flatten().filter(known).to_numpy()))
            if cells.num_rows and names:
                if best is None:
                    names = pa.concat_arrays(names)
                    pairs = [np.concatenate(part) for part in zip(*seen)] or [np.empty(0, dtype=np.int64)] * 2
                    best = _BestLinks(np.concatenate(vectors), pairs, k, min_rating, digits, scores_per_chunk)
                    best.expect(*landmarks)
                    vectors = seen = None
                for links, items in zip(cells["links"], cells["vectors"]):
                    best.add(links.values.to_numpy(), items.values.to_numpy().astype(np.float64).reshape(-1, rank))
        if best is not None:
            rows, links, ratings = best.found()
            for i in range(0, len(rows), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.record_batch([names.take(pa.array(rows[part])), pa.array(links[part]), pa.array(ratings[part])], ["user_id", "link", "rating"])

    return search


def _pair_schema(users: DataFrame, items: DataFrame, scored: bool) -> StructType:
    fields = [
        StructField("user_id", users.schema["user_id"].dataType),
        StructField("url", items.schema["url"].dataType),
    ]
    if scored:
        fields.append(StructField("rating", DoubleType()))
    return StructType(fields)


def block_pairs(users: DataFrame, items: DataFrame, seen: DataFrame | None = None,
                config: RecommenderConfig = RecommenderConfig()) -> DataFrame:
    """Every ``(user_id, url)`` of ``users`` x ``items`` that is not in ``seen``.

    The output has |users| x |items| rows less the seen ones, by definition;
    it is produced task by task on the grid and never shuffled.
    """
    schema = _pair_schema(users, items, scored=False)
    grid = _grid(users.select("user_id"), items.select("url"), seen, config, with_features=False)
    if grid is None:
        return users.sparkSession.createDataFrame([], schema)
    if seen is None:
        # Nothing to leave out, so the pairs need not pass through Python.
        return grid.tasks.select(F.explode("user_ids").alias("user_id"), "urls").select("user_id", F.explode("urls").alias("url"))
    return grid.tasks.mapInArrow(_per_task(_pair_emitter(None, None)), schema)


def block_scores(users: DataFrame, items: DataFrame, seen: DataFrame | None = None,
                 config: RecommenderConfig = RecommenderConfig(), min_rating: float | None = None,
                 rank: int | None = None) -> DataFrame:
    """Rating of every unseen pair of vectored ``users`` (user_id, features) and ``items`` (url, features).

    With ``min_rating`` only ratings at least that value stay; NaN never does.
    """
    schema = _pair_schema(users, items, scored=True)
    grid = _grid(users.select("user_id", "features"), items.select("url", "features"), seen, config, True)
    if grid is None:
        return users.sparkSession.createDataFrame([], schema)
    return grid.tasks.mapInArrow(_per_task(_pair_emitter(rank or config.rank, min_rating)), schema)


def block_top_k(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    config: RecommenderConfig = RecommenderConfig(),
    rank: int | None = None,
    min_rating: float | None = 0.0,
) -> DataFrame:
    """Each user's best ``config.top_k`` unseen links, rated at least ``min_rating``.

    ``users`` is ``(user_id, features)``, ``items`` is ``(url, features, ...)``,
    whose further columns are joined to the output, and
    ``seen`` holds the ``(user_id, url)`` pairs that must not be recommended.
    ``min_rating=None`` keeps links of any rating. Returns ``user_id, url,
    rating`` and the further columns; :func:`top_k` adds the ``rank`` column.

    A task holds one block of users and reads all links past them, a cell at a
    time, so its memory does not depend on the number of links.
    """
    spark, rank = users.sparkSession, rank or config.rank
    payload = [c for c in items.columns if c not in ("url", "features")]
    n_users = users.count()
    # Numbers in the order of URLs, which decides between equal ratings.
    numbered = items.orderBy("url").withColumn("link", F.monotonically_increasing_id()).checkpoint(eager=True)
    if n_users == 0 or numbered.isEmpty():
        return spark.createDataFrame([], StructType(_pair_schema(users, items, scored=True).fields + [items.schema[c] for c in payload]))
    n_blocks = min(n_users, max(2 * spark.sparkContext.defaultParallelism, math.ceil(n_users / config.user_block_rows)))
    block = F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).cast("int").alias("block")
    landmarks = _landmarks(numbered, rank)
    cells = link_cells(numbered, landmarks[1])
    shared = seen.join(numbered.select("url", "link"), "url").groupBy("user_id").agg(F.collect_list("link").alias("links"))
    parts = [
        users.select(block, F.lit(0).alias("kind"), "user_id", F.col("features").cast("array<double>").alias("vector")),
        shared.select(block, F.lit(1).alias("kind"), "user_id", "links"),
        cells.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.lit(2).alias("kind"), "links", "vectors", "length"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    searcher = _searcher(config.top_k, landmarks, config.scores_per_chunk, min_rating, config.rating_digits)
    found = (
        rows.repartitionById(n_blocks, "block")
        .sortWithinPartitions("kind", F.desc("length"))
        .mapInArrow(searcher, StructType([users.schema["user_id"], StructField("link", LongType()), StructField("rating", DoubleType())]))
    )
    return found.join(numbered.drop("features"), "link").select("user_id", "url", "rating", *payload)


def filter_predictions(predictions: DataFrame, min_rating: float = 0.0) -> DataFrame:
    """Keep predictions rated at least ``min_rating``; NaN and null ratings go."""
    return predictions.where((F.col("rating") >= F.lit(min_rating)) & ~F.isnan("rating"))


def top_k(candidates: DataFrame, k: int = 20) -> DataFrame:
    """Keep each user's best ``k`` rows by rating, ties by URL; add ``rank`` from 1."""
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("url"))
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def candidate_counts(share_log: DataFrame, user_vectors: DataFrame, link_vectors: DataFrame) -> DataFrame:
    """Per user of the log: unseen candidate URLs, and how many of them can be scored.

    ``candidates`` = distinct URLs of the log minus the user's own; ``scorable``
    = those with a link vector, or 0 when the user has no vector. Computed from
    per-user counts and two catalogue totals, never from the pairs.
    """
    urls = share_log.select("url").distinct()
    flagged_urls = urls.join(link_vectors.select("url", F.lit(1).alias("v")), "url", "left")
    # Two catalogue totals: the only values that reach the driver.
    totals = flagged_urls.agg(F.count(F.lit(1)).alias("n"), F.count("v").alias("n_vec")).first()

    pairs = share_log.select("user_id", "url").distinct()
    flagged = pairs.join(link_vectors.select("url", F.lit(1).alias("has_vec")), "url", "left")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("own"), F.count("has_vec").alias("own_vec")
    )
    with_user_vec = per_user.join(
        user_vectors.select("user_id", F.lit(True).alias("user_has_vec")), "user_id", "left"
    )
    return with_user_vec.select(
        "user_id",
        (F.lit(totals["n"]) - F.col("own")).cast("bigint").alias("candidates"),
        F.when(F.col("user_has_vec"), F.lit(totals["n_vec"]) - F.col("own_vec"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("scorable"),
    )


def factor_coverage(share_log: DataFrame, user_vectors: DataFrame, link_vectors: DataFrame) -> DataFrame:
    """How many distinct users and URLs of the log have a factor vector."""

    def coverage(kind: str, key: str, vectors: DataFrame) -> DataFrame:
        keys = share_log.select(key).distinct()
        flagged = keys.join(vectors.select(key, F.lit(1).alias("v")), key, "left")
        return flagged.agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("keys"),
            F.count("v").alias("with_vector"),
        )

    return coverage("user", "user_id", user_vectors).unionByName(coverage("url", "url", link_vectors))


# Reference SQL (DuckDB) over the input tables registered under their names.
# It builds the pairs as a plain cross product, which is only fit for checking
# small inputs.

ALL_PAIRS_SQL = """
SELECT u.user_id, l.url FROM (SELECT DISTINCT user_id FROM share_log) u, (SELECT DISTINCT url FROM share_log) l
"""

UNSEEN_CANDIDATES_SQL = f"""
SELECT p.user_id, p.url FROM ({ALL_PAIRS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM share_log s WHERE s.user_id = p.user_id AND s.url = p.url)
"""

SCORED_PAIRS_SQL = f"""
SELECT c.user_id, c.url, list_dot_product(uv.features::DOUBLE[], lv.features::DOUBLE[]) AS rating
FROM ({UNSEEN_CANDIDATES_SQL}) c
JOIN user_vectors uv ON uv.user_id = c.user_id
JOIN link_vectors lv ON lv.url = c.url
"""

NONNEGATIVE_PREDICTIONS_SQL = f"""
SELECT * FROM ({SCORED_PAIRS_SQL}) WHERE rating >= 0 AND NOT isnan(rating)
"""

TOP_K_SQL = f"""
SELECT user_id, url, rating, rank::INTEGER AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, url ASC) AS rank
    FROM ({NONNEGATIVE_PREDICTIONS_SQL})
) WHERE rank <= 20
"""

CANDIDATE_COUNTS_SQL = """
WITH urls AS (SELECT DISTINCT url FROM share_log),
totals AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE url IN (SELECT url FROM link_vectors)) AS n_vec FROM urls
),
own AS (
    SELECT user_id, count(*) AS own, count(*) FILTER (WHERE url IN (SELECT url FROM link_vectors)) AS own_vec
    FROM (SELECT DISTINCT user_id, url FROM share_log) GROUP BY user_id
)
SELECT own.user_id, totals.n - own.own AS candidates,
       CASE WHEN own.user_id IN (SELECT user_id FROM user_vectors) THEN totals.n_vec - own.own_vec ELSE 0 END
           AS scorable
FROM own, totals
"""

FACTOR_COVERAGE_SQL = """
SELECT 'user' AS kind, count(*) AS keys, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM user_vectors))
    AS with_vector
FROM (SELECT DISTINCT user_id FROM share_log)
UNION ALL
SELECT 'url', count(*), count(*) FILTER (WHERE url IN (SELECT url FROM link_vectors))
FROM (SELECT DISTINCT url FROM share_log)
"""
