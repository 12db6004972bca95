"""Rating drift between two factor sets against a plain Python computation."""

from __future__ import annotations

import math

import pytest

from sharelens.operators.drift import score_drift

OLD_U = {"u1": [1.0, 0.0], "u2": [0.5, 0.5], "u3": [2.0, 1.0]}
NEW_U = {"u1": [1.0, 1.0], "u2": [0.5, 0.5], "u4": [1.0, 1.0]}
OLD_L = {"a": [1.0, 2.0], "b": [0.0, 1.0], "c": [3.0, 0.0]}
NEW_L = {"a": [1.0, 2.0], "b": [1.0, 1.0], "d": [1.0, 1.0]}
# duplicate pair, a link missing from the new model, a user missing from the old, a null user
PAIRS = [("u1", "a"), ("u1", "a"), ("u1", "b"), ("u1", "c"), ("u2", "a"), ("u2", "b"),
         ("u3", "a"), ("u4", "d"), (None, "a")]


def _expected():
    out = {}
    for user in {u for u, _ in PAIRS}:
        urls = sorted({l for u, l in PAIRS if u == user})
        changes, olds, news = [], [], []
        for url in urls:
            vecs = [OLD_U.get(user), OLD_L.get(url), NEW_U.get(user), NEW_L.get(url)]
            if any(v is None for v in vecs):
                continue
            old = sum(x * y for x, y in zip(vecs[0], vecs[1]))
            new = sum(x * y for x, y in zip(vecs[2], vecs[3]))
            olds.append(old), news.append(new), changes.append(new - old)
        if changes:
            stats = (sum(olds) / len(olds), sum(news) / len(news),
                     math.sqrt(sum(c * c for c in changes) / len(changes)), max(abs(c) for c in changes))
        else:
            stats = (None, None, None, None)
        out[user] = (len(urls), len(changes), *stats)
    return out


def _table(spark, vectors, key):
    return spark.createDataFrame(list(vectors.items()), f"{key} string, features array<float>")


def test_score_drift_matches_python(spark):
    got = score_drift(
        spark.createDataFrame(PAIRS, "user_id string, url string"),
        _table(spark, OLD_U, "user_id"), _table(spark, OLD_L, "url"),
        _table(spark, NEW_U, "user_id"), _table(spark, NEW_L, "url"),
    )
    rows = {r.user_id: tuple(r)[1:] for r in got.collect()}
    expected = _expected()
    assert rows.keys() == expected.keys()
    for user, want in expected.items():
        assert rows[user][:2] == want[:2], user
        for g, w in zip(rows[user][2:], want[2:]):
            assert (g is None and w is None) or g == pytest.approx(w), user


def test_same_factors_do_not_drift(spark, data_root):
    tables = str(data_root / "sf0.001")
    users = spark.read.parquet(f"{tables}/user_vectors.parquet")
    links = spark.read.parquet(f"{tables}/link_vectors.parquet")
    pairs = spark.read.parquet(f"{tables}/share_log.parquet")
    rows = score_drift(pairs, users, links, users, links).collect()
    assert rows and all(r.rms_change in (None, 0.0) for r in rows)
    assert sum(r.scored for r in rows) > 0
