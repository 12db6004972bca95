"""The share store with several writers and readers, repeated deliveries and resets."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.schemas import RESULTS, SHARE_LOG
from sharelens.session import STORE_DIR_KEY
from sharelens.sources.requests import ingest_requests
from sharelens.sources.store import ShareStore, StoreReset
from tests.conftest import rows_of


@pytest.fixture()
def store(spark, tmp_path):
    return ShareStore(spark, str(tmp_path / "store"))


def docs(spark, **documents):
    return spark.createDataFrame(list(documents.items()), RESULTS)


def requests(spark, *rows):
    """Requests made up for the test, from an id and the urls a user ``u`` shares; None makes a broken body."""
    bodies = [
        (i, "{" if urls is None else json.dumps({"user": "u", "links": [{"url": url, "title": "t", "time": 1} for url in urls]}))
        for i, urls in rows
    ]
    return spark.createDataFrame(bodies, "request_id long, body string").withColumn("received_at", F.lit("2026-01-05").cast("timestamp"))


def test_two_writers_lose_nothing_and_see_each_other(spark, tmp_path):
    one, other = (ShareStore(spark, str(tmp_path / "store")) for _ in range(2))
    share = [("u", "a", "A", 1, 1, 0)], [("u", "b", "B", 2, 1, 0)]
    one.append_log(spark.createDataFrame(share[0], SHARE_LOG), 0, "first source")
    other.append_log(spark.createDataFrame(share[1], SHARE_LOG), 0, "second source")
    assert rows_of(one.share_log()) == [*share[0], *share[1]]
    assert one.write_results(spark.createDataFrame([("u", "{}")], "user_id string, result_json string")) == 1
    assert other.write_results(spark.createDataFrame([("v", "{}")], "user_id string, result_json string")) == 2
    assert [r.user_id for r in one.results().collect()] == ["v"]
    other.reset()
    assert one.results().isEmpty() and one.share_log().isEmpty()
    assert one.results().schema == RESULTS


def test_simultaneous_publishes_lose_no_user(spark, store):
    def publish(writer):
        for n in range(3):
            with store.run() as run:
                store.publish(docs(spark, **{f"user {writer} {n}": "{}", "shared": f"{writer} {n}"}), run)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(inheritable_thread_target(publish), range(4)))
    users = sorted(r.user_id for r in store.results().collect())
    assert users == sorted([f"user {w} {n}" for w in range(4) for n in range(3)] + ["shared"])
    before = rows_of(store.results())
    store.compact_results()
    assert rows_of(store.results()) == before and len(store._result_commits()) == 1


def test_a_run_from_before_a_reset_publishes_nothing(spark, store):
    other = ShareStore(spark, store.root)
    with pytest.raises(StoreReset), store.run() as run:
        other.reset()
        store.publish(docs(spark, u="old"), run)
    with pytest.raises(StoreReset), store.run() as run:
        other._commit("reset", "", "as another application does")
        store.publish(docs(spark, u="old"), run)
    assert store.results().isEmpty()
    store.write_results(docs(spark, u="new"))
    assert rows_of(other.results()) == [("u", "new")]


def test_lookups_skip_files(spark, store):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a small table is one file otherwise
    try:
        store.write_results(spark.range(2000).select(F.format_string("u%05d", "id").alias("user_id"), F.lit("{}").alias("result_json")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = store.results().groupBy(F.input_file_name()).agg(F.min("user_id"), F.max("user_id")).collect()
    ends = sorted((low, high) for _, low, high in files)
    assert len(ends) > 1 and all(one[1] < other[0] for one, other in zip(ends, ends[1:]))
    few = store.results().where(F.col("user_id").isin("u00001", "u00002"))
    assert "PushedFilters: [In(user_id" in few._jdf.queryExecution().toString() and few.count() == 2


def test_a_second_refresh_builds_on_the_first(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    spark.conf.set(STORE_DIR_KEY, str(tmp_path / "lasting"))
    try:
        first = rows_of(jobs.refresh_store(spark, tables))
        log = jobs.lasting_store(spark).share_log().count()
        with jobs.lasting_store(spark).run() as run:
            jobs.lasting_store(spark).publish(docs(spark, newcomer="{}"), run)
        second = rows_of(jobs.refresh_store(spark, tables))
    finally:
        spark.conf.unset(STORE_DIR_KEY)
    assert second == sorted([*first, ("newcomer", "{}", False)])
    assert ShareStore(spark, str(tmp_path / "lasting")).share_log().count() == log


def test_text_after_the_object_is_rejected_and_the_last_of_repeated_keys_counts(spark):
    # Request bodies made up for the test.
    good = '{"user": "u", "links": []}'
    bodies = [f"{good} junk", good + good, f"{good}]", f"{good},1", '{"x": 1, "x": 2, "user": "a", "user": "u", "links": [{"url": "l", "title": "t", "time": 1}]}']
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    ingested = ingest_requests(requests.selectExpr("request_id", "timestamp'2026-01-01' AS received_at", "body"))
    assert rows_of(ingested.rejected.select("request_id", "reason")) == [(i, "malformed") for i in range(4)]
    assert [r.user_id for r in ingested.rows.collect()] == ["u"]


def test_looking_up_a_few_users_skips_most_files(spark, store):
    """So few documents would end up in one file; merging small partitions is off, as if they were many."""
    mixed = F.format_string("u%05d", F.col("id") * 7919 % 4_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            with store.run() as run:
                store.publish(spark.range(0, 4_000, 1, 8).select(mixed.alias("user_id"), F.lit("{}").alias("result_json")), run)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    asked = store.results().where(F.col("user_id").isin("u00017", "u00018"))
    assert rows_of(asked.select("user_id")) == [("u00017",), ("u00018",)]
    assert "PushedFilters: [In(user_id, [u00017,u00018])]" in asked._jdf.queryExecution().toString()
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{store.root}/results")
    files = written.groupBy(F.input_file_name()).agg(F.min("user_id"), F.max("user_id")).collect()
    assert len(files) > 4 and sum(low <= "u00018" and high >= "u00017" for _, low, high in files) == 2  # one per run
