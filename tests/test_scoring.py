"""The blocked scoring grid against a brute-force product of small factor tables.

Tiny block sizes force many user and link blocks, so pairs cross every kind
of block boundary.
"""

from __future__ import annotations

import numpy as np
import pytest

from sharelens.config import RecommenderConfig
from sharelens.operators import scoring

SMALL_BLOCKS = RecommenderConfig(rank=3, user_block_rows=3, item_block_rows=4, scores_per_chunk=6, top_k=3)


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(7)
    users = [(f"u{i}", [float(x) for x in rng.normal(size=3).astype(np.float32)]) for i in range(11)]
    users.append(("zero", [0.0, 0.0, 0.0]))
    links = [(f"l{j:02d}", [float(x) for x in rng.normal(size=3).astype(np.float32)]) for j in range(13)]
    links.append(("tie-b", [0.0, 0.0, 0.0]))
    links.append(("tie-a", [0.0, 0.0, 0.0]))
    seen = [(u, l) for i, (u, _) in enumerate(users) for j, (l, _) in enumerate(links) if (i + j) % 4 == 0]
    return users, links, seen


def brute(users, links, seen):
    seen = set(seen)
    out = {}
    for u, uf in users:
        for l, lf in links:
            if (u, l) not in seen:
                out[(u, l)] = float(np.dot(np.asarray(uf, dtype=np.float32).astype(np.float64),
                                           np.asarray(lf, dtype=np.float32).astype(np.float64)))
    return out


def frames(spark, users, links, seen):
    u = spark.createDataFrame(users, "user_id string, features array<float>")
    l = spark.createDataFrame(links, "url string, features array<float>")
    s = spark.createDataFrame(seen, "user_id string, url string")
    return u, l, s


def test_block_pairs_emit_every_unseen_pair_once(spark, factors):
    users, links, seen = factors
    u, l, s = frames(spark, users, links, seen)
    got = [(r.user_id, r.url) for r in scoring.block_pairs(u, l, s, SMALL_BLOCKS).collect()]
    assert sorted(got) == sorted(brute(users, links, seen))
    every = scoring.block_pairs(u, l, None, SMALL_BLOCKS).count()
    assert every == len(users) * len(links)


def test_block_scores_equal_brute_force(spark, factors):
    users, links, seen = factors
    u, l, s = frames(spark, users, links, seen)
    expected = brute(users, links, seen)
    got = {(r.user_id, r.url): r.rating for r in scoring.block_scores(u, l, s, SMALL_BLOCKS).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-9)
    kept = {(r.user_id, r.url) for r in scoring.block_scores(u, l, s, SMALL_BLOCKS, min_rating=0.0).collect()}
    assert kept == {k for k, v in expected.items() if v >= 0}


def test_block_top_k_equals_brute_force(spark, factors):
    users, links, seen = factors
    u, l, s = frames(spark, users, links, seen)
    expected = brute(users, links, seen)
    top = scoring.top_k(scoring.block_top_k(u, l, s, SMALL_BLOCKS), SMALL_BLOCKS.top_k)
    got = {(r.user_id, r["rank"]): r.url for r in top.collect()}
    for user, _ in users:
        ranked = sorted(((-v, url) for (uu, url), v in expected.items() if uu == user and v >= 0))
        for place, (_, url) in enumerate(ranked[: SMALL_BLOCKS.top_k], start=1):
            assert got[(user, place)] == url
        assert sum(1 for (uu, _) in got if uu == user) == min(SMALL_BLOCKS.top_k, len(ranked))
    # an all-zero user rates everything 0: ties go to the smallest URLs
    assert [got[("zero", p)] for p in (1, 2, 3)] == sorted(
        url for (uu, url) in expected if uu == "zero"
    )[:3]


def test_grid_shape_balances_copies_and_bounds_blocks():
    config = RecommenderConfig()
    assert scoring.grid_shape(4000, 8000, 8, config) == (3, 6)
    n_ub, n_ib = scoring.grid_shape(100_000_000, 10_000_000, 8000, config)
    assert n_ub * n_ib >= 100_000_000 * 10_000_000 // config.pairs_per_task
    assert n_ub * n_ib <= 100_000
    assert scoring.grid_shape(100_000_000, 10_000_000, 8000, config, rows_per_user=20)[1] <= n_ib
    assert 100_000_000 / n_ub <= config.user_block_rows and 10_000_000 / n_ib <= config.item_block_rows
    # copies of factors stay within a small multiple of the balanced optimum
    copies = 100_000_000 * n_ib + 10_000_000 * n_ub
    assert copies <= 3 * 2 * (100_000_000 * 10_000_000 * n_ub * n_ib) ** 0.5


def test_empty_sides_give_empty_results(spark, factors):
    users, links, seen = factors
    u, l, s = frames(spark, users, links, seen)
    none = u.limit(0)
    assert scoring.block_pairs(none, l, s, SMALL_BLOCKS).count() == 0
    assert scoring.block_top_k(u, l.limit(0), s, SMALL_BLOCKS).count() == 0


@pytest.mark.parametrize("digits", [None, 1])
@pytest.mark.parametrize("min_rating", [None, 0.0])
def test_best_links_with_equal_ratings_and_lengths_of_all_kinds(min_rating, digits):
    rng = np.random.default_rng(3)
    # Whole numbers, so that many ratings are equal; lengths differ widely, and some vectors are zero.
    users = rng.integers(-2, 3, (40, 3)).astype(float)
    items = rng.integers(-2, 3, (500, 3)) * rng.integers(0, 12, (500, 1)).astype(float)
    seen = np.nonzero(rng.random((40, 500)) < 0.2)
    scores = users @ items.T
    scores[seen] = np.nan
    expected = []
    for user, row in enumerate(scores):
        allowed = [(-rating, col) for col, rating in enumerate(row) if rating >= (-np.inf if min_rating is None else min_rating)]
        expected += [(user, col, -rating) for rating, col in sorted(allowed)[:5]]
    rows, cols, ratings = scoring._best_links(users, items, seen, 5, 64, min_rating, digits)
    assert list(zip(rows.tolist(), cols.tolist(), ratings.tolist())) == expected


def test_grid_makes_no_python_object_per_link(spark):
    users = spark.createDataFrame([("u1", [1.0, 0.0]), ("u2", [0.0, 1.0])], "user_id string, features array<float>")
    links = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 1.0])], "url string, features array<float>")
    seen = spark.createDataFrame([("u1", "a"), ("u2", "unknown")], "user_id string, url string")
    everything = scoring.block_pairs(users, links)
    unseen = scoring.block_pairs(users, links, seen)
    best = scoring.block_top_k(users, links, seen, rank=2)
    plans = [df._jdf.queryExecution().toString() for df in (everything, unseen, best)]
    assert "MapIn" not in plans[0]
    assert all("MapInPandas" not in plan for plan in plans)
    assert sorted(map(tuple, everything.collect())) == [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b")]
    assert sorted(map(tuple, unseen.collect())) == [("u1", "b"), ("u2", "a"), ("u2", "b")]
    assert sorted(map(tuple, best.collect())) == [("u1", "b", 3.0), ("u2", "a", 2.0), ("u2", "b", 1.0)]


def test_search_hands_on_only_the_best_links_of_each_user(spark, factors):
    users, links, seen = factors
    top = scoring.block_top_k(*frames(spark, users, links, seen), SMALL_BLOCKS)
    assert top.groupBy("user_id").count().where(f"count > {SMALL_BLOCKS.top_k}").isEmpty()


def test_tasks_read_links_in_small_groups_that_hold_each_link_once(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5000, 3))
    links = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "link long, features array<double>")
    groups = scoring.link_cells(links, vectors[:10]).collect()
    assert max(len(group.links) for group in groups) <= scoring.GROUP_LINKS
    assert sorted(link for group in groups for link in group.links) == list(range(5000))
    for group in groups:
        assert np.array_equal(np.reshape(group.vectors, (-1, 3)), vectors[group.links])


def test_most_cells_of_alike_links_are_left_out():
    rng = np.random.default_rng(6)
    items = rng.normal(size=(20_000, 3))
    items /= np.linalg.norm(items, axis=1)[:, None]
    best = scoring._BestLinks(items[:50], (np.arange(50), np.arange(50)), 20, None, None, 1 << 16)
    order, scored = scoring._alike(items), []
    multiply = scoring._products
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "_products", lambda a, b: scored.append(len(a) * len(b)) or multiply(a, b))
        best.expect(order[::20], items[order[::20]])
        for start in range(0, len(order), scoring.GROUP_LINKS):
            best.add(order[start : start + scoring.GROUP_LINKS], items[order[start : start + scoring.GROUP_LINKS]])
    assert sum(scored) < 50 * 20_000 / 4
    scores = items[:50] @ items.T
    scores[np.arange(50), np.arange(50)] = -2
    assert np.allclose(best.ratings, -np.sort(-scores, axis=1)[:, :20])


@pytest.mark.parametrize("size", [1e-15, 1.0, 1e15])
def test_links_are_ruled_out_in_single_precision_but_compared_in_double(size):
    rng = np.random.default_rng(7)
    # Groups of links so alike that single precision cannot tell them apart.
    items = size * (np.repeat(rng.normal(size=(300, 4)), 10, axis=0) + 1e-10 * rng.normal(size=(3000, 4)))
    users = rng.normal(size=(30, 4))
    kinds, multiply = set(), scoring._products
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "_products", lambda a, b: kinds.add((a.dtype.name, b.dtype.name)) or multiply(a, b))
        best = scoring._BestLinks(users, (np.arange(30), np.arange(30)), 15, 0.0, None, 1 << 16)
        for start in range(0, 3000, 1000):
            best.add(np.arange(start, start + 1000), items[start : start + 1000])
    assert kinds == {("float32", "float32")}
    scores = users @ items.T
    scores[np.arange(30), np.arange(30)] = -np.inf
    assert np.array_equal(best.links, np.argsort(-scores, axis=1)[:, :15])
