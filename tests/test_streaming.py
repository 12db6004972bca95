"""Streaming queries over inputs that arrive as several files, with restarts and replays."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sharelens.functions.results_json import render_results
from sharelens.operators import shares
from sharelens.operators.results import upsert_results
from sharelens.plans.recommend import recommend_with_factors
from sharelens.schemas import SHARE_LOG
from sharelens.sources.requests import ingest_requests
from sharelens.streaming import queries
from tests.conftest import rows_of


@pytest.fixture()
def folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/stream-test-{uuid.uuid4().hex}"


def write_parts(df, path, parts, order_col):
    """Write ``df`` as ``parts`` files, each a contiguous slice of ``order_col``."""
    sliced = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for part in range(1, parts + 1):
        sliced.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{path}/arrival={part:03d}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def stream_of(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{path}/arrival=*")


def test_stream_shares_survive_restart_and_equal_batch(spark, data_root, folder):
    log = spark.read.schema(SHARE_LOG).parquet(str(data_root / "odd" / "share_log.parquet"))
    # arrivals in reverse write order, so late rows and newer rows cross batches
    staged = f"{folder}/staged"
    write_parts(log, staged, 4, F.desc("request_id"))
    inbox = f"{folder}/inbox"
    files = spark.read.parquet(f"{staged}/arrival=*").inputFiles()
    assert len(files) == 4
    root, checkpoint = f"{folder}/state", f"{folder}/checkpoint"
    for i, part in enumerate(sorted(files)):
        spark.read.schema(SHARE_LOG).parquet(part).write.parquet(f"{inbox}/arrival={i:03d}")
        if i in (1, 3):  # stop and restart from the checkpoint twice
            run(queries.stream_link_stats(stream_of(spark, inbox, SHARE_LOG), root, checkpoint, True))
    current = shares.current_shares(log)
    assert rows_of(queries.share_changes(spark, root).current()) == rows_of(current)
    assert rows_of(queries.link_differences(spark, root).current()) == rows_of(shares.link_stats(current))
    # a restart with no new input writes nothing
    before = len(spark.read.parquet(f"{root}/current_shares").inputFiles())
    run(queries.stream_link_stats(stream_of(spark, inbox, SHARE_LOG), root, checkpoint, True))
    assert len(spark.read.parquet(f"{root}/current_shares").inputFiles()) == before


def test_link_stats_follow_every_batch(spark, folder):
    batches = [
        [("a", "x", "zebra", 10, 1, 0), ("b", "x", "apple", 10, 1, 1), ("a", "y", "old", 5, 1, 2)],
        [("a", "x", "ant", 10, 2, 0)],  # an equal time withdraws the greatest title
        [("b", "x", "late", 3, 3, 0), ("c", "x", "later sharer", 4, 3, 1)],  # late rows, one of a new sharer
        [("a", "x", "ant", 10, 2, 0), ("a", "y", "new", 6, 4, 0), ("a", "y", "new", 6, 4, 0)],  # repeated rows
        [("b", "x", "bee", 10, 5, 0), ("d", "z", "first", 1, 5, 1)],
    ]
    root, inbox, seen = f"{folder}/state", f"{folder}/inbox", []
    for number, rows in enumerate(batches):
        seen += rows
        spark.createDataFrame(rows, SHARE_LOG).coalesce(1).write.parquet(f"{inbox}/arrival={number:03d}")
        run(queries.stream_link_stats(stream_of(spark, inbox, SHARE_LOG), root, f"{folder}/checkpoint", True))
        expected = shares.link_stats(shares.current_shares(spark.createDataFrame(seen, SHARE_LOG)))
        assert rows_of(queries.link_differences(spark, root).current()) == rows_of(expected)
    changed = spark.read.parquet(f"{root}/current_shares/batch=3")
    queries.link_differences(spark, root).write(changed, 3)  # repeated after a failure
    assert rows_of(queries.link_differences(spark, root).current()) == rows_of(expected)


def test_replayed_batch_changes_nothing(spark, folder):
    changes = queries.share_changes(spark, folder)
    batch = spark.createDataFrame([("u", "x", "t", 5)], "user_id string, url string, title string, shared_at bigint")
    changes.write(batch, 0)
    changes.write(batch, 0)
    assert rows_of(changes.current()) == [("u", "x", "t", 5)]
