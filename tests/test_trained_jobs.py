"""Jobs that train a model, against plain arithmetic on the factors that the same training gives."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.functions.results_json import render_results
from sharelens.operators.shares import current_shares, implicit_ratings
from sharelens.plans.recommend import recommend_with_factors
from sharelens.schemas import SHARE_LOG
from sharelens.sources.requests import ingest_requests
from sharelens.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def log(spark, tables):
    return read_table(spark, tables, "share_log")


def plain_ratings(log, factors):
    """Ratings of all unseen pairs that are not negative."""
    users, links = ({r[0]: np.array(r[1], np.float64) for r in table.collect()} for table in factors)
    seen = {tuple(r) for r in log.select("user_id", "url").collect()}
    pairs = {(u, link): float(x @ y) for u, x in users.items() for link, y in links.items() if (u, link) not in seen}
    return {pair: rating for pair, rating in pairs.items() if rating >= 0}


def assert_same_ratings(found, expected):
    """Equal up to what two trainings on one log may differ by; pairs rated about 0 may be missing."""
    assert len(found) > 100
    for pair in {*found, *expected}:
        assert found.get(pair, 0.0) == pytest.approx(expected.get(pair, 0.0), abs=1e-4)


def plain_holdout(log):
    """Every user's hidden link, and the log without them."""
    newest = {}
    for r in current_shares(log).collect():
        newest.setdefault(r.user_id, []).append((r.shared_at, r.url))
    hidden = {user: max(shares)[1] for user, shares in newest.items() if len(shares) > 1}
    pairs = log.sparkSession.createDataFrame(list(hidden.items()), "user_id string, url string")
    return hidden, log.join(pairs, ["user_id", "url"], "left_anti").select(*SHARE_LOG.fieldNames())


def test_estimated_counts_are_near_the_exact_ones(spark, tables, log):
    exact = dict(log.groupBy("url").agg(F.countDistinct("user_id")).collect())
    found = {r[0]: r[1] for r in jobs.approx_shared_times(spark, tables).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[url] - n) <= max(1, 0.1 * n) for url, n in exact.items())
    totals = dict(jobs.approx_distinct_totals(spark, tables).collect())
    counts = {"users": log.select("user_id"), "urls": log.select("url"), "pairs": log.select("user_id", "url")}
    assert totals == pytest.approx({name: rows.distinct().count() for name, rows in counts.items()}, rel=0.1)
