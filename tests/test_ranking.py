"""Scaling, blending and reordering of each user's top links."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sharelens.config import RecommenderConfig
from sharelens.operators import ranking, scoring

RECS = "user_id string, url string, title string, latest_shared bigint, shared_times bigint, rating double, rank int"


def recs(spark, rows):
    return spark.createDataFrame(rows, RECS)


def ranked(df):
    return {(r.user_id, r.url): (r.position, r.score) for r in df.collect()}


def test_integer_scaling_is_zero_or_one(spark):
    df = recs(
        spark,
        [
            ("u", "a", "A", 100, 1, 0.9, 1),
            ("u", "b", "B", 300, 5, 0.5, 2),
            ("u", "c", "C", 299, 4, 0.1, 3),
        ],
    )
    got = {r.url: (r.rating_scaled, r.freshness_scaled, r.popularity_scaled)
           for r in ranking.scale_signals(df).collect()}
    assert got["a"] == (1.0, 0.0, 0.0)
    assert got["b"] == (pytest.approx(0.5), 1.0, 1.0)
    assert got["c"] == (0.0, 0.0, 0.0)
    out = ranked(ranking.rerank(df))
    # a: 0.6; b: 0.6*0.5 + 0.25 + 0.15 = 0.7; c: 0
    assert out[("u", "b")][0] == 1 and out[("u", "a")][0] == 2 and out[("u", "c")][0] == 3
    assert out[("u", "b")][1] == pytest.approx(0.7)


def test_continuous_scaling_divides(spark):
    df = recs(spark, [("u", "a", "A", 100, 1, 0.9, 1), ("u", "c", "C", 200, 3, 0.1, 2), ("u", "b", "B", 150, 2, 0.5, 3)])
    config = RecommenderConfig(scaling="continuous")
    got = {r.url: (r.freshness_scaled, r.popularity_scaled) for r in ranking.scale_signals(df, config).collect()}
    assert got["b"] == (pytest.approx(0.5), pytest.approx(0.5))
    out = ranked(ranking.rerank(df, config))
    assert out[("u", "b")][1] == pytest.approx(0.6 * 0.5 + 0.25 * 0.5 + 0.15 * 0.5)


def test_lone_row_and_constant_signals(spark):
    df = recs(spark, [("solo", "a", "A", 5, 1, 0.3, 1), ("flat", "x", "X", 7, 2, 0.2, 1), ("flat", "y", "Y", 7, 2, 0.2, 2)])
    out = ranked(ranking.rerank(df))
    assert out[("solo", "a")] == (1, 0.0)
    # all signals constant: every score 0, order falls to rating then url
    assert out[("flat", "x")] == (1, 0.0) and out[("flat", "y")] == (2, 0.0)


def test_index_interest_uses_place_in_model_ranking(spark):
    df = recs(spark, [("u", "a", "A", 1, 1, 0.9, 1), ("u", "b", "B", 1, 1, 0.8, 2), ("u", "c", "C", 1, 1, 0.1, 3)])
    config = RecommenderConfig(interest="index")
    got = {r.url: r.rating_scaled for r in ranking.scale_signals(df, config).collect()}
    assert got == {"a": 1.0, "b": 0.5, "c": 0.0}


def test_filter_predictions_keeps_zero_drops_negative_nan_null(spark):
    df = spark.createDataFrame(
        [("u", "a", 0.0), ("u", "b", -0.0), ("u", "c", -1e-9), ("u", "d", float("nan")), ("u", "e", None), ("u", "f", 2.0)],
        "user_id string, url string, rating double",
    )
    assert sorted(r.url for r in scoring.filter_predictions(df).collect()) == ["a", "b", "f"]


def test_top_k_orders_by_rating_then_url(spark):
    df = spark.createDataFrame(
        [("u", "b", 0.5), ("u", "a", 0.5), ("u", "c", 0.9), ("u", "d", 0.1)], "user_id string, url string, rating double"
    )
    got = [(r.url, r["rank"]) for r in scoring.top_k(df, 3).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["u1", "u2", "u3"]),
            st.integers(0, 5),
            st.integers(0, 10),
            st.floats(0, 1, allow_nan=False),
        ),
        min_size=1,
        max_size=30,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_rerank_keeps_membership_and_numbers_positions(spark, rows):
    df = recs(spark, [(u, f"l{i}", "T", fresh, fresh % 3 + 1, rating, 0) for u, i, fresh, rating in rows])
    out = ranking.rerank(df).collect()
    assert {(r.user_id, r.url) for r in out} == {(u, f"l{i}") for u, i, _, _ in rows}
    for user in {r.user_id for r in out}:
        positions = sorted(r.position for r in out if r.user_id == user)
        assert positions == list(range(1, len(positions) + 1))
        assert all(0.0 <= r.score <= 1.0 + 1e-12 and not math.isnan(r.score) for r in out if r.user_id == user)
