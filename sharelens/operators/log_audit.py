"""Audits of the raw share log: repeated delivery, late writes and re-shares.

Write order is ``(request_id, pos)`` ascending. Rows equal in
``(request_id, pos)`` are copies of one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_writes(share_log: DataFrame) -> DataFrame:
    """One row per write: exact repeats collapse."""
    return share_log.select("user_id", "url", "shared_at", "request_id", "pos").distinct()


def duplicate_log_rows(share_log: DataFrame) -> DataFrame:
    """Writes that occur more than once, with their number of copies."""
    return (
        share_log.groupBy("request_id", "pos")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_log_rows(share_log: DataFrame, bucket_requests: int = 1 << 16) -> DataFrame:
    """Writes that arrived after a strictly newer write of the same pair.

    ``newer_shared_at`` is the greatest ``shared_at`` of the pair's earlier
    writes; such writes never become the current share. The running maximum
    is a two-level prefix scan, so one pair written very often never sits in
    one task: writes are cut into buckets of ``bucket_requests`` request ids,
    each bucket is scanned on its own, and the maxima of earlier buckets (one
    row per bucket) are carried in.
    """
    writes = distinct_writes(share_log).withColumn("bucket", F.floor(F.col("request_id") / F.lit(bucket_requests)))
    pair = ["user_id", "url"]
    earlier_buckets = Window.partitionBy(*pair).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        writes.groupBy(*pair, "bucket")
        .agg(F.max("shared_at").alias("bucket_max"))
        .select(*pair, "bucket", F.max("bucket_max").over(earlier_buckets).alias("carried"))
    )
    earlier_in_bucket = (
        Window.partitionBy(*pair, "bucket").orderBy("request_id", "pos").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        writes.withColumn("in_bucket", F.max("shared_at").over(earlier_in_bucket))
        .join(carried, [*pair, "bucket"])
        .withColumn("newer_shared_at", F.greatest("in_bucket", "carried"))
        .where(F.col("newer_shared_at") > F.col("shared_at"))
        .select("request_id", "pos", "user_id", "url", "shared_at", "newer_shared_at")
    )


def reshared_pairs(share_log: DataFrame) -> DataFrame:
    """Pairs written at least twice, with the number of writes and their time span."""
    return (
        distinct_writes(share_log)
        .groupBy("user_id", "url")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.min("shared_at").alias("first_shared"),
            F.max("shared_at").alias("last_shared"),
        )
        .where(F.col("writes") >= 2)
    )


# Reference SQL (DuckDB) over the input tables registered under their names.

DUPLICATE_LOG_ROWS_SQL = """
SELECT request_id, pos, count(*) AS copies FROM share_log GROUP BY request_id, pos HAVING count(*) >= 2
"""

LATE_LOG_ROWS_SQL = """
WITH writes AS (SELECT DISTINCT user_id, url, shared_at, request_id, pos FROM share_log),
marked AS (
    SELECT *, max(shared_at) OVER (PARTITION BY user_id, url ORDER BY request_id, pos
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_shared_at
    FROM writes
)
SELECT request_id, pos, user_id, url, shared_at, newer_shared_at FROM marked WHERE newer_shared_at > shared_at
"""

RESHARED_PAIRS_SQL = """
WITH writes AS (SELECT DISTINCT user_id, url, shared_at, request_id, pos FROM share_log)
SELECT user_id, url, count(*) AS writes, min(shared_at) AS first_shared, max(shared_at) AS last_shared
FROM writes GROUP BY user_id, url HAVING count(*) >= 2
"""
