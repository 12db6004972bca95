"""Explanations of stored links against the training equation solved by hand."""

from __future__ import annotations

import json

import numpy as np
import pytest

from sharelens import jobs
from sharelens.operators.explain import explain_results
from sharelens.sources.tables import read_table


def test_shared_links_that_speak_for_stored_ones(spark, data_root):
    tables = str(data_root / "sf0.001")
    vectors = {r.url: np.array(r.features, np.float64) for r in read_table(spark, tables, "link_vectors").collect()}
    shared = {}
    for r in read_table(spark, tables, "share_log").select("user_id", "url").distinct().collect():
        shared.setdefault(r.user_id, set()).add(r.url)
    gram = sum(np.outer(v, v) for v in vectors.values())
    expected, best = {}, {}
    for r in read_table(spark, tables, "stored_results").collect():
        own = [url for url in shared.get(r.user_id, ()) if url in vectors]
        left = gram + sum(np.outer(vectors[u], vectors[u]) for u in own) + 0.01 * len(own) * np.eye(10)
        for url in {link["url"] for link in json.loads(r.result_json)["reclinks"]} - shared.get(r.user_id, set()):
            if own and url in vectors:
                weights = 2 * np.linalg.solve(left, vectors[url])
                parts = {because: float(weights @ vectors[because]) for because in own}
                expected |= {(r.user_id, url, because): part for because, part in parts.items()}
                best[r.user_id, url] = sorted((p for p in parts.values() if p > 0), reverse=True)[:3]
    rows = jobs.explain_results(spark, tables).collect()
    assert len(rows) == sum(map(len, best.values())) > 50
    for r in rows:
        assert r.contribution == pytest.approx(expected[r.user_id, r.url, r.because_url], rel=1e-6, abs=1e-12)
        assert r.contribution == pytest.approx(best[r.user_id, r.url][r.rank - 1], rel=1e-6, abs=1e-12)


def test_nothing_stored_or_no_factors(spark, data_root):
    tables = str(data_root / "sf0.001")
    stored, vectors = read_table(spark, tables, "stored_results"), read_table(spark, tables, "link_vectors")
    seen = jobs.seen_pairs(spark, tables).distinct()
    assert explain_results(stored.limit(0), seen, vectors).isEmpty()
    assert explain_results(stored, seen, vectors.limit(0)).isEmpty()
