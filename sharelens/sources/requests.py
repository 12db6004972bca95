"""Ingest raw share requests into share-log rows, quarantining invalid ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.request_checks import links_array, parsed_body, rejection_reason

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


class IngestResult(NamedTuple):
    """Share-log rows of the valid requests, and the rejected requests."""

    rows: DataFrame
    rejected: DataFrame


def check_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed body ``v``, the ``links`` array and the rejection ``reason``.

    ``requests`` has ``request_id``, ``received_at`` and ``body``. The body is
    parsed once; both outputs of :func:`ingest_requests` reuse this column. Of a
    key that an object repeats, the last value counts.
    """
    conf = requests.sparkSession.conf
    before = conf.get(_REPEATED_KEYS, None)
    conf.set(_REPEATED_KEYS, "true")  # read when the column is resolved, not when it is computed
    try:
        parsed = requests.withColumn("v", parsed_body("body"))
    finally:
        if before is None:
            conf.unset(_REPEATED_KEYS)
        else:
            conf.set(_REPEATED_KEYS, before)
    return parsed.withColumn("links", links_array("v")).withColumn("reason", rejection_reason("v", "links"))


def valid_rows(checked: DataFrame) -> DataFrame:
    """One share-log row per link of every valid request.

    ``user_id`` is the user exactly as sent; ``shared_at`` is the link's time,
    or the arrival time in epoch milliseconds when the time is absent or null;
    ``pos`` is the 0-based index of the link within its request.
    """
    return (
        checked.where(F.col("reason").isNull())
        .select(
            "request_id",
            "received_at",
            F.expr("variant_get(v, '$.user', 'string')").alias("user_id"),
            F.posexplode("links").alias("pos", "link"),
        )
        .select(
            "user_id",
            F.expr("variant_get(link, '$.url', 'string')").alias("url"),
            F.expr("variant_get(link, '$.title', 'string')").alias("title"),
            F.coalesce(
                F.expr("variant_get(link, '$.time', 'bigint')"), F.unix_millis("received_at")
            ).alias("shared_at"),
            "request_id",
            F.col("pos").cast("int").alias("pos"),
        )
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    """One row per rejected request: its id, first failing reason and unchanged body."""
    return checked.where(F.col("reason").isNotNull()).select("request_id", "reason", "body")


def ingest_requests(requests: DataFrame) -> IngestResult:
    """Split raw requests into share-log rows and quarantined requests."""
    checked = check_requests(requests)
    return IngestResult(valid_rows(checked), rejected_requests(checked))


def rejected_reason_counts(rejected: DataFrame) -> DataFrame:
    """Number of rejected requests per reason; reasons that never occur give no row."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))


# Reference SQL (DuckDB) over ``share_requests``: the checked requests, the
# share-log rows of the valid ones, and the rejected ones.

CHECKED_REQUESTS_SQL = """
WITH parsed AS (
    SELECT request_id, received_at, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS v
    FROM share_requests
),
listed AS (
    SELECT *, CASE WHEN json_type(v, '$.links') = 'ARRAY' THEN json_extract(v, '$.links[*]') END AS links
    FROM parsed
)
SELECT request_id, received_at, body, v, links,
    CASE
        WHEN v IS NULL THEN 'malformed'
        WHEN coalesce(json_type(v, '$.user'), 'NULL') <> 'VARCHAR' THEN 'missing_user'
        WHEN links IS NULL THEN 'missing_links'
        WHEN len(list_filter(links, lambda e: json_type(e) <> 'OBJECT'
                                      OR coalesce(json_type(e, '$.url'), 'NULL') <> 'VARCHAR')) > 0
            THEN 'missing_url'
        WHEN len(list_filter(links, lambda e: coalesce(json_type(e, '$.title'), 'NULL') <> 'VARCHAR')) > 0
            THEN 'missing_title'
        WHEN len(list_filter(links, lambda e: coalesce(json_type(e, '$.time'), 'NULL')
                                             NOT IN ('NULL', 'BIGINT', 'UBIGINT'))) > 0
            THEN 'bad_time'
    END AS reason
FROM listed
"""

INGESTED_ROWS_SQL = f"""
SELECT json_extract_string(v, '$.user') AS user_id,
       json_extract_string(link, '$.url') AS url,
       json_extract_string(link, '$.title') AS title,
       coalesce(json_extract(link, '$.time')::BIGINT, epoch_us(received_at) // 1000) AS shared_at,
       request_id,
       pos::INTEGER AS pos
FROM (
    SELECT v, received_at, request_id, unnest(links) AS link, unnest(range(len(links))) AS pos
    FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NULL
)
"""

REJECTED_REQUESTS_SQL = f"""
SELECT request_id, reason, body FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NOT NULL
"""

REJECTED_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS requests FROM ({REJECTED_REQUESTS_SQL}) GROUP BY reason
"""
