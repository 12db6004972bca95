"""Validation and parsing of raw share requests.

All request bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from sharelens.operators.results import lookup_results
from sharelens.sources.requests import ingest_requests, rejected_reason_counts
from sharelens.schemas import SHARE_REQUESTS

ARRIVAL = dt.datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
ARRIVAL_MS = 1772366400123

BODIES = {
    1: '{"user": "u1", "links": [{"url": "http:\\/\\/a.example\\/", "title": "A \\u00e9", "time": 5}]}',
    2: '{"links": [], "user": "u2"}',  # empty list: valid, no rows
    3: '{"user": "u3 ", "links": [{"url": "b", "title": "B"}, {"url": "c", "title": "", "time": null, "x": 1}]}',
    4: "not json at all",
    5: "{'user': 'single quotes'}",
    6: '["an", "array"]',
    7: '{"user": null, "links": []}',
    8: '{"user": 42, "links": []}',
    9: '{"user": "u9"}',
    10: '{"user": "u10", "links": {"url": "x"}}',
    11: '{"user": "u11", "links": [{"title": "no url"}]}',
    12: '{"user": "u12", "links": ["x"]}',
    13: '{"user": "u13", "links": [{"url": "x"}]}',
    14: '{"user": "u14", "links": [{"url": "x", "title": "t", "time": "5"}]}',
    15: '{"user": "u15", "links": [{"url": "x", "title": "t", "time": 5.5}]}',
    # the earliest failing link reason wins, whatever the link order
    16: '{"user": "u16", "links": [{"url": "x", "title": "t", "time": 1.5}, {"url": 3, "title": "t"}]}',
    17: '{"user": "u17", "links": [{"url": "x", "title": "t", "time": -3}], "client": "c", "thumb": null}',
}

REASONS = {
    4: "malformed",
    5: "malformed",
    6: "malformed",
    7: "missing_user",
    8: "missing_user",
    9: "missing_links",
    10: "missing_links",
    11: "missing_url",
    12: "missing_url",
    13: "missing_title",
    14: "bad_time",
    15: "bad_time",
    16: "missing_url",
}


def requests(spark):
    return spark.createDataFrame([(i, ARRIVAL, b) for i, b in BODIES.items()], SHARE_REQUESTS)


def test_valid_requests_give_one_row_per_link(spark):
    rows = sorted(tuple(r) for r in ingest_requests(requests(spark)).rows.collect())
    assert rows == [
        ("u1", "http://a.example/", "A é", 5, 1, 0),
        ("u17", "x", "t", -3, 17, 0),
        ("u3 ", "b", "B", ARRIVAL_MS, 3, 0),
        ("u3 ", "c", "", ARRIVAL_MS, 3, 1),
    ]


def test_rejected_requests_carry_first_reason_and_body(spark):
    rejected = {r.request_id: (r.reason, r.body) for r in ingest_requests(requests(spark)).rejected.collect()}
    assert {k: v[0] for k, v in rejected.items()} == REASONS
    assert all(rejected[k][1] == BODIES[k] for k in rejected)
    counts = {r.reason: r.requests for r in rejected_reason_counts(ingest_requests(requests(spark)).rejected).collect()}
    assert sum(counts.values()) == len(REASONS)
    assert counts["malformed"] == 3


def test_spacing_and_escaping_do_not_change_rows(spark):
    plain = '{"user":"u","links":[{"url":"http://a/b","title":"é \\"q\\"","time":7}]}'
    spaced = '{ "links" : [ { "time" : 7 , "title" : "\\u00e9 \\"q\\"", "url" : "http:\\/\\/a\\/b" } ] , "user" : "u" }'
    df = spark.createDataFrame([(1, ARRIVAL, plain), (2, ARRIVAL, spaced)], SHARE_REQUESTS)
    rows = [tuple(r)[:4] for r in ingest_requests(df).rows.collect()]
    assert rows[0] == rows[1] == ("u", "http://a/b", 'é "q"', 7)


def test_lookup_misses_on_case_blanks_and_null(spark):
    results = spark.createDataFrame([("u1", '{"reclinks":[]}')], "user_id string, result_json string")
    lookups = spark.createDataFrame(
        [(1, "u1", ARRIVAL), (2, "U1", ARRIVAL), (3, " u1", ARRIVAL), (4, None, ARRIVAL), (5, "u1", ARRIVAL)],
        "lookup_id bigint, user_id string, asked_at timestamp",
    )
    got = {r.lookup_id: r.result_json for r in lookup_results(lookups, results).collect()}
    assert got == {1: '{"reclinks":[]}', 2: "{}", 3: "{}", 4: "{}", 5: '{"reclinks":[]}'}
