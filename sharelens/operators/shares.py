"""Current shares and the link statistics derived from them.

The share log holds every write; a user's *current* share of a URL is the
write with the greatest ``shared_at``, ties going to the later write (greater
``request_id``, then ``pos``). URLs, user ids and titles are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_shares(share_log: DataFrame) -> DataFrame:
    """One row per exact ``(user_id, url)``: title and time of its newest write.

    A single ``max`` over a struct ordered by (shared_at, request_id, pos) is
    associative, so Spark combines it map-side before the shuffle and a hot
    pair never reaches the reducer as more than one row per map task. Exact
    repeats of a row and late writes change nothing.
    """
    newest = F.max(F.struct("shared_at", "request_id", "pos", "title")).alias("w")
    return share_log.groupBy("user_id", "url").agg(newest).select(
        "user_id", "url", F.col("w.title").alias("title"), F.col("w.shared_at").alias("shared_at")
    )


def link_stats(shares: DataFrame) -> DataFrame:
    """Per URL of the current shares: canonical title, freshness and popularity.

    ``title`` is the title of the newest current share (ties to the greatest
    title), ``latest_shared`` the greatest share time, and ``shared_times`` the
    number of current shares, that is of distinct sharers. One aggregation with
    map-side combining; a hot URL costs one partial row per map task.
    """
    return shares.groupBy("url").agg(
        F.max(F.struct("shared_at", "title")).alias("t"),
        F.count(F.lit(1)).alias("shared_times"),
    ).select(
        "url",
        F.col("t.title").alias("title"),
        F.col("t.shared_at").alias("latest_shared"),
        "shared_times",
    )


def distinct_titles(shares: DataFrame) -> DataFrame:
    """Every distinct ``(url, title)`` among the current shares."""
    return shares.select("url", "title").distinct()


def enrich_shares(shares: DataFrame, links: DataFrame) -> DataFrame:
    """Attach each current share to its link record; the link's title replaces the user's."""
    return shares.select("user_id", "url").join(links, "url", "inner").select(
        "user_id", "url", "title", "latest_shared", "shared_times"
    )


def distinct_links(shares: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct link records that the given shares carry once enriched.

    Shares are reduced to their URLs first, so a hot link is one row per map
    task before anything is joined.
    """
    return links.join(shares.select("url").distinct(), "url", "left_semi").distinct()


def distinct_urls(share_log: DataFrame) -> DataFrame:
    """The item catalogue: every URL with at least one share."""
    return share_log.select("url").distinct()


def distinct_users(share_log: DataFrame) -> DataFrame:
    """Every user with at least one share."""
    return share_log.select("user_id").distinct()


def seen_pairs(shares: DataFrame) -> DataFrame:
    """The ``(user_id, url)`` pairs already shared, which are never recommended."""
    return shares.select("user_id", "url").distinct()


def implicit_ratings(shares: DataFrame) -> DataFrame:
    """Implicit feedback: one rating 1.0 per shared pair; time and title play no part."""
    return seen_pairs(shares).withColumn("rating", F.lit(1.0))


def conflicting_titles(shares: DataFrame) -> DataFrame:
    """URLs whose current shares carry at least two distinct titles."""
    return (
        shares.groupBy("url")
        .agg(F.count_distinct("title").alias("titles"), F.count(F.lit(1)).alias("sharers"))
        .where(F.col("titles") >= 2)
    )


def user_share_counts(shares: DataFrame) -> DataFrame:
    """Per user: number of current shares and their time span, to find heavy sharers."""
    return shares.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("shares"),
        F.min("shared_at").alias("first_shared"),
        F.max("shared_at").alias("last_shared"),
    )


def top_links(links: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most shared links: by sharers, then freshness, then URL.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so
    only ``n`` rows per partition move; the final numbering sees ``n`` rows.
    """
    order = [F.desc("shared_times"), F.desc("latest_shared"), F.asc("url")]
    top = links.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "url",
        "title",
        "shared_times",
        "latest_shared",
    )


def backfill_shares(share_log: DataFrame, link_cells: DataFrame) -> DataFrame:
    """Merge shares exported as wide-row link cells with the share log.

    ``link_cells`` has ``user_id, url, title, shared_at`` (every version of
    every link cell). The newest share of each pair wins; on equal times a log
    row beats a cell, log rows tie-break by (request_id, pos) and cells by the
    greatest title.
    """
    log = share_log.select(
        "user_id", "url", "title", "shared_at", F.lit(1).alias("from_log"), "request_id", "pos"
    )
    cells = link_cells.select(
        "user_id",
        "url",
        "title",
        "shared_at",
        F.lit(0).alias("from_log"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("int").alias("pos"),
    )
    newest = F.max(F.struct("shared_at", "from_log", "request_id", "pos", "title")).alias("w")
    return (
        log.unionByName(cells)
        .groupBy("user_id", "url")
        .agg(newest)
        .select("user_id", "url", F.col("w.title").alias("title"), F.col("w.shared_at").alias("shared_at"))
    )


# Reference SQL (DuckDB) over the input tables registered under their names,
# stating what the functions above return; the tests compare the two.

CURRENT_SHARES_SQL = """
SELECT user_id, url, title, shared_at
FROM (
    SELECT user_id, url, title, shared_at,
           row_number() OVER (PARTITION BY user_id, url
                              ORDER BY shared_at DESC, request_id DESC, pos DESC) AS rn
    FROM share_log
) WHERE rn = 1
"""

LINK_STATS_SQL = f"""
WITH cur AS ({CURRENT_SHARES_SQL}),
newest AS (
    SELECT url, title,
           row_number() OVER (PARTITION BY url ORDER BY shared_at DESC, title DESC) AS rn
    FROM cur
),
agg AS (SELECT url, max(shared_at) AS latest_shared, count(*) AS shared_times FROM cur GROUP BY url)
SELECT agg.url, newest.title, agg.latest_shared, agg.shared_times
FROM agg JOIN newest ON newest.url = agg.url AND newest.rn = 1
"""

DISTINCT_TITLES_SQL = f"SELECT DISTINCT url, title FROM ({CURRENT_SHARES_SQL})"

ENRICHED_SHARES_SQL = f"""
SELECT cur.user_id, cur.url, links.title, links.latest_shared, links.shared_times
FROM ({CURRENT_SHARES_SQL}) cur JOIN ({LINK_STATS_SQL}) links ON links.url = cur.url
"""

DISTINCT_LINKS_SQL = f"""
SELECT DISTINCT url, title, latest_shared, shared_times FROM ({ENRICHED_SHARES_SQL})
"""

DISTINCT_URLS_SQL = "SELECT DISTINCT url FROM share_log"

DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM share_log"

SEEN_PAIRS_SQL = "SELECT DISTINCT user_id, url FROM share_log"

IMPLICIT_RATINGS_SQL = "SELECT DISTINCT user_id, url, 1.0::DOUBLE AS rating FROM share_log"

CONFLICTING_TITLES_SQL = f"""
SELECT url, count(DISTINCT title) AS titles, count(*) AS sharers
FROM ({CURRENT_SHARES_SQL}) GROUP BY url HAVING count(DISTINCT title) >= 2
"""

USER_SHARE_COUNTS_SQL = f"""
SELECT user_id, count(*) AS shares, min(shared_at) AS first_shared, max(shared_at) AS last_shared
FROM ({CURRENT_SHARES_SQL}) GROUP BY user_id
"""

TOP_LINKS_SQL = f"""
SELECT rank::INTEGER AS rank, url, title, shared_times, latest_shared FROM (
    SELECT *, row_number() OVER (ORDER BY shared_times DESC, latest_shared DESC, url ASC) AS rank
    FROM ({LINK_STATS_SQL})
) WHERE rank <= 100
"""
