"""Result documents, the results table and wide-row exports."""

from __future__ import annotations

import json

from sharelens.functions.results_json import parse_results, render_results
from sharelens.operators import results, shares
from sharelens.schemas import RANKED, SHARE_LOG, USER_ROWS
from sharelens.sources import wide_rows
from tests.conftest import rows_of

# Made-up titles with characters that need escaping in JSON.
ODD_TITLES = ['say "hi"', "back\\slash", "line\nbreak\ttab", "slash / and  ", "emoji \U0001F600", ""]


def test_render_then_parse_round_trips_odd_text(spark):
    ranked = spark.createDataFrame(
        [("u", i + 1, f"http://x.example/{i}?q=a&b=c", t, 1.0, 0.5) for i, t in enumerate(ODD_TITLES)]
        + [("v", 1, "http://y.example/", "only", 0.2, 0.0)],
        RANKED,
    )
    docs = render_results(ranked)
    doc_u = json.loads(docs.where("user_id = 'u'").first().result_json)
    assert [d["title"] for d in doc_u["reclinks"]] == ODD_TITLES
    assert list(doc_u) == ["reclinks"] and all(set(d) == {"url", "title"} for d in doc_u["reclinks"])
    back = rows_of(parse_results(docs))
    assert back == sorted((r.user_id, r.position, r.url, r.title) for r in ranked.collect())


def test_parse_accepts_both_spellings_and_empty_lists(spark):
    stored = spark.createDataFrame(
        [
            ("a", '{"reclinks":[{"url":"http://a/","title":"A"}]}'),
            ("b", '{ "reclinks" : [ { "title" : "\\u00c9" , "url" : "http:\\/\\/b\\/" } ] }'),
            ("c", '{"reclinks":[]}'),
        ],
        "user_id string, result_json string",
    )
    assert rows_of(parse_results(stored)) == [("a", 1, "http://a/", "A"), ("b", 1, "http://b/", "É")]


def test_upsert_keeps_or_drops_users_without_new_result(spark):
    old = spark.createDataFrame([("a", "old-a"), ("b", "old-b")], "user_id string, result_json string")
    new = spark.createDataFrame([("b", "new-b"), ("c", "new-c")], "user_id string, result_json string")
    assert rows_of(results.upsert_results(old, new, "keep")) == [("a", "old-a"), ("b", "new-b"), ("c", "new-c")]
    assert rows_of(results.upsert_results(old, new, "drop")) == [("b", "new-b"), ("c", "new-c")]


def test_pack_flatten_and_scan_give_current_shares_back(spark, data_root):
    log = spark.read.schema(SHARE_LOG).parquet(str(data_root / "odd" / "share_log.parquet"))
    current = shares.current_shares(log)
    packed = wide_rows.pack_wide_rows(current)
    assert rows_of(wide_rows.scan_shares(packed)) == rows_of(current)
    cells = rows_of(wide_rows.link_cell_versions(packed))
    assert cells == rows_of(current)


def test_compaction_keeps_newest_version_and_is_idempotent(spark):
    cell = "struct<family:string,qualifier:string,value:string,ts:bigint>"
    rows = spark.createDataFrame(
        [
            (
                "u",
                [
                    ("link", "x", "zzz older", 1),
                    ("link", "x", "aaa newer", 2),
                    ("link", "x", "bbb newer", 2),  # equal ts: greatest value
                    ("rec", "results", '{"reclinks":[]}', 9),
                    ("link", "a", "only", 3),
                ],
            ),
            ("empty", []),
        ],
        USER_ROWS,
    )
    compacted = wide_rows.compact_wide_rows(rows)
    got = {r.user_id: [tuple(c) for c in r.cells] for r in compacted.collect()}
    assert got == {
        "u": [("link", "a", "only", 3), ("link", "x", "bbb newer", 2), ("rec", "results", '{"reclinks":[]}', 9)],
        "empty": [],
    }
    assert compacted.schema["cells"].dataType.simpleString() == f"array<{cell}>"
    again = {r.user_id: [tuple(c) for c in r.cells] for r in wide_rows.compact_wide_rows(compacted).collect()}
    assert again == got
    assert rows_of(wide_rows.scan_shares(rows)) == [("u", "a", "only", 3), ("u", "x", "bbb newer", 2)]
