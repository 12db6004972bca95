"""Current shares and link statistics on small hand-made logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.operators import log_audit, shares
from sharelens.schemas import SHARE_LOG
from tests.conftest import rows_of


def log(spark, rows):
    return spark.createDataFrame(rows, SHARE_LOG)


def test_newest_share_wins_and_ties_go_to_later_write(spark):
    df = log(
        spark,
        [
            ("u1", "http://a.example/", "old", 10, 1, 0),
            ("u1", "http://a.example/", "new", 20, 2, 0),
            # late write: older time, later request; never displaces the newer share
            ("u1", "http://a.example/", "late", 5, 3, 0),
            # equal times: the later request wins, then the later position
            ("u2", "http://a.example/", "first", 30, 4, 0),
            ("u2", "http://a.example/", "second", 30, 5, 1),
            ("u2", "http://a.example/", "third", 30, 5, 2),
            # exact repeat of a row changes nothing
            ("u3", "http://A.example/", "", 7, 6, 0),
            ("u3", "http://A.example/", "", 7, 6, 0),
        ],
    )
    got = rows_of(shares.current_shares(df))
    assert got == [
        ("u1", "http://a.example/", "new", 20),
        ("u2", "http://a.example/", "third", 30),
        ("u3", "http://A.example/", "", 7),
    ]


def test_link_stats_counts_sharers_and_picks_newest_title(spark):
    df = log(
        spark,
        [
            ("u1", "x", "Title B", 100, 1, 0),
            ("u2", "x", "Title A", 100, 2, 0),
            ("u2", "x", "Title A", 50, 3, 0),  # late re-share: no extra sharer
            ("u3", "x", "older", 90, 4, 0),
            ("u1", "y", " y ", 5, 5, 0),
        ],
    )
    got = rows_of(shares.link_stats(shares.current_shares(df)))
    # equal newest times: the greatest title in code-point order wins
    assert got == [("x", "Title B", 100, 3), ("y", " y ", 5, 1)]


def test_title_of_superseded_write_never_counts(spark):
    df = log(
        spark,
        [
            ("u1", "x", "Z superseded", 5, 1, 0),
            ("u1", "x", "A current", 5, 2, 0),
        ],
    )
    assert rows_of(shares.link_stats(shares.current_shares(df))) == [("x", "A current", 5, 1)]
    assert rows_of(shares.distinct_titles(shares.current_shares(df))) == [("x", "A current")]


def test_rerunning_on_log_plus_copies_changes_nothing(spark, data_root):
    base = spark.read.schema(SHARE_LOG).parquet(str(data_root / "odd" / "share_log.parquet"))
    once = rows_of(shares.current_shares(base))
    twice = rows_of(shares.current_shares(base.unionByName(base)))
    assert once == twice


def test_log_audits(spark):
    df = log(
        spark,
        [
            ("u1", "x", "t", 20, 1, 0),
            ("u1", "x", "t", 20, 1, 0),
            ("u1", "x", "t", 10, 2, 0),  # late: an earlier write is newer
            ("u1", "x", "t", 20, 3, 0),  # equal time: not late
        ],
    )
    assert rows_of(log_audit.duplicate_log_rows(df)) == [(1, 0, 2)]
    assert rows_of(log_audit.late_log_rows(df)) == [(2, 0, "u1", "x", 10, 20)]
    assert rows_of(log_audit.reshared_pairs(df)) == [("u1", "x", 3, 10, 20)]


def test_late_rows_cross_request_buckets(spark):
    df = log(
        spark,
        [
            ("u1", "x", "t", 50, 1, 0),
            ("u1", "x", "t", 40, 2, 0),  # late, same bucket
            ("u1", "x", "t", 30, 5, 0),  # late, newer write two buckets back
            ("u1", "x", "t", 60, 6, 0),
            ("u1", "x", "t", 55, 7, 1),  # late behind the write of request 6
            ("u2", "x", "t", 1, 5, 0),
        ],
    )
    got = rows_of(log_audit.late_log_rows(df, bucket_requests=2))
    assert got == [(2, 0, "u1", "x", 40, 50), (5, 0, "u1", "x", 30, 50), (7, 1, "u1", "x", 55, 60)]


def test_top_links_orders_by_sharers_then_freshness_then_url(spark):
    links = spark.createDataFrame(
        [("b", "B", 10, 2), ("a", "A", 10, 2), ("c", "C", 30, 2), ("d", "D", 99, 1)],
        "url string, title string, latest_shared bigint, shared_times bigint",
    )
    got = [tuple(r) for r in shares.top_links(links, 3).orderBy("rank").collect()]
    assert got == [(1, "c", "C", 2, 30), (2, "a", "A", 2, 10), (3, "b", "B", 2, 10)]


def test_a_very_popular_link_is_split_over_tasks(spark, tmp_path):
    """Thresholds are lowered so that a small log counts as skewed."""
    log = spark.range(40_000).select(
        F.format_string("u%d", "id").alias("user_id"),
        F.when(F.col("id") % 4 > 0, "popular").otherwise(F.format_string("l%d", F.col("id") % 997)).alias("url"),
        F.lit("t").alias("title"), F.col("id").alias("shared_at"), F.col("id").alias("request_id"), F.lit(0).alias("pos"),
    )
    log.repartition(8).write.parquet(str(tmp_path / "share_log.parquet"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10KB",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        enriched = jobs.enrich_shares(spark, str(tmp_path))
        assert len(enriched.collect()) == 40_000
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for name in settings:
            spark.conf.unset(name)
