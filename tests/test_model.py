"""Dense ids and the implicit-feedback factorisation."""

from __future__ import annotations

import numpy as np
import pytest

from sharelens.config import RecommenderConfig
from sharelens.operators import ids, shares


def test_dense_ids_follow_code_point_order(spark):
    keys = spark.createDataFrame([("b",), ("B",), ("a",), ("b",), ("é",), (" a",)], "user_id string")
    got = sorted((r.id, r.user_id) for r in ids.dense_ids(keys, "user_id").collect())
    assert got == [(0, " a"), (1, "B"), (2, "a"), (3, "b"), (4, "é")]


def _assert_normal_equations(users, links, rows, config):
    """Each user's factor solves its implicit normal equations given the link factors."""
    order = sorted(links)
    y = np.stack([np.asarray(links[u], dtype=np.float64) for u in order])
    index = {u: i for i, u in enumerate(order)}
    gram = y.T @ y
    seen = {}
    for user, link in rows:
        seen.setdefault(user, []).append(index[link])
    assert set(users) == set(seen)
    for user, items in seen.items():
        yu = y[items]
        lhs = gram + yu.T @ yu + config.reg_param * len(items) * np.eye(config.rank)
        rhs = 2.0 * yu.sum(axis=0)
        x = np.asarray(users[user], dtype=np.float64)
        assert np.linalg.norm(lhs @ x - rhs) <= 1e-4 * max(np.linalg.norm(rhs), 1.0)


def test_the_solver_is_only_ever_chosen_by_the_config():
    assert RecommenderConfig().als_solver == "blocked"
    with pytest.raises(ValueError):
        RecommenderConfig(als_solver="auto")


def test_recommendations_of_the_best_model_keep_a_stored_result(spark, data_root, tmp_path):
    from sharelens import jobs
    from sharelens.sources.store import ShareStore

    tables = str(data_root / "sf0.001")
    store = ShareStore(spark, str(tmp_path / "store"))
    store.write_results(spark.createDataFrame([("gone", "{}")], "user_id string, result_json string"))
    spark.conf.set("sharelens.store.dir", store.root)
    try:
        rows = jobs.recommend_with_best_model(spark, tables).collect()
    finally:
        spark.conf.unset("sharelens.store.dir")
    shared = {tuple(r) for r in spark.read.parquet(f"{tables}/share_log.parquet").select("user_id", "url").collect()}
    assert rows and not shared & {(r.user_id, r.url) for r in rows}
    assert all(r.rating >= 0 for r in rows)
    positions = {}
    for r in rows:
        positions.setdefault(r.user_id, []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) and len(p) <= 20 for p in positions.values())
    assert {r.user_id for r in store.results().collect()} == {*positions, "gone"}
