"""Recommendations for users and links without factors, against the training equation solved by hand."""

from __future__ import annotations

import numpy as np
import pytest

from sharelens.config import RecommenderConfig
from sharelens.plans.recommend import recommend_new_links, recommend_new_users


def test_new_users_are_solved_from_their_shares(spark):
    rng = np.random.default_rng(3)
    links = {f"l{i}": rng.normal(size=3).astype(np.float32) for i in range(9)}
    shared = {"new": ["l0", "l3", "unknown"], "other": ["l5"], "old": ["l1", "l2"], "lost": ["unknown"]}
    log = [(u, url, "t", 10 * i, i, 0) for u, urls in shared.items() for i, url in enumerate(urls)]
    log.append(("new", "l0", "again", 99, 99, 0))  # a re-share changes no rating
    # Links are only recommended when someone has shared them.
    log += [("old", url, "t", 5, 50 + i, 0) for i, url in enumerate(links)]
    share_log = spark.createDataFrame(log, "user_id string, url string, title string, shared_at long, request_id long, pos int")
    users_v = spark.createDataFrame([("old", [1.0, 0.0, 0.0])], "user_id string, features array<float>")
    links_v = spark.createDataFrame([(u, v.tolist()) for u, v in links.items()], "url string, features array<float>")

    ranked = recommend_new_users(share_log, users_v, links_v, RecommenderConfig(rank=3)).ranked.collect()

    everything = np.array(list(links.values()), dtype=np.float64)
    expected = {}
    for user in ("new", "other"):
        own = np.array([links[u] for u in shared[user] if u in links], dtype=np.float64)
        left = everything.T @ everything + own.T @ own + 0.01 * len(own) * np.eye(3)
        x = np.linalg.solve(left, 2 * own.sum(axis=0))
        ratings = {(user, u): float(x @ v) for u, v in links.items() if u not in shared[user]}
        expected |= {pair: rating for pair, rating in ratings.items() if rating >= 0}
    assert {(r.user_id, r.url): r.rating for r in ranked} == pytest.approx(expected)


def test_new_links_are_solved_from_their_sharers(spark):
    rng = np.random.default_rng(4)
    users = {f"u{i}": rng.normal(size=3).astype(np.float32) for i in range(8)}
    # Two links with the same sharers tie, and one has no sharer with factors.
    sharers = {"b": ["u1", "u2", "u3"], "a": ["u3", "u2", "u1"], "c": ["u5"], "unheard": ["stranger"], "old": list(users)}
    log = [(user, url, "t", 10 * i, i, 0) for url, them in sharers.items() for i, user in enumerate(them)]
    log.append(("u1", "a", "again", 99, 99, 0))  # a re-share changes no rating
    share_log = spark.createDataFrame(log, "user_id string, url string, title string, shared_at long, request_id long, pos int")
    users_v = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id string, features array<float>")
    links_v = spark.createDataFrame([("old", [1.0, 0.0, 0.0])], "url string, features array<float>")

    top = recommend_new_links(share_log, users_v, links_v, RecommenderConfig(rank=3)).top.collect()

    everyone = np.array(list(users.values()), dtype=np.float64)
    expected = {}
    for url in "abc":
        own = np.array([users[u] for u in sharers[url]], dtype=np.float64)
        left = everyone.T @ everyone + own.T @ own + 0.01 * len(own) * np.eye(3)
        y = np.linalg.solve(left, 2 * own.sum(axis=0))
        expected |= {(u, url): round(float(x @ y), 12) for u, x in users.items() if u not in sharers[url]}
    expected = {pair: rating for pair, rating in expected.items() if rating >= 0}
    assert {(r.user_id, r.url): r.rating for r in top} == pytest.approx(expected)
    ranks = {(r.user_id, r.url): r.rank for r in top}
    assert all(ranks[user, "a"] < ranks[user, "b"] for user, url in expected if url == "b")
