"""Publishing, serving and auditing per-user result documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.results_json import PARSED_STORED_RESULTS_SQL, parse_results, parsed_results_sql
from sharelens.operators.drift import dot

EMPTY_RESULT = "{}"


def upsert_results(old: DataFrame, new: DataFrame, stale: str = "keep") -> DataFrame:
    """Merge new documents into stored ones.

    Every user written in this run gets the new document. With
    ``stale="keep"`` other stored users keep theirs unchanged, even if it
    lists links they have shared since; with ``stale="drop"`` they are removed.
    """
    fresh = new.select("user_id", "result_json")
    if stale == "drop":
        return fresh
    kept = old.select("user_id", "result_json").join(fresh.select("user_id"), "user_id", "left_anti")
    return fresh.unionByName(kept)


def lookup_results(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Answer every lookup with the asked user's document, or ``{}`` on a miss.

    User ids match exactly; a null id never matches. A hot user asking many
    times is a skewed key on the lookup side only, which adaptive skew-join
    handling splits.
    """
    return lookups.join(results.select("user_id", "result_json"), "user_id", "left").select(
        "lookup_id", "user_id", F.coalesce("result_json", F.lit(EMPTY_RESULT)).alias("result_json")
    )


def lookup_misses(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Asked-for user ids without a stored document, and how often each was asked.

    Lookups are counted per user first, so a user who asks very often is one row
    per map task before anything is joined.
    """
    asked = lookups.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("lookups"))
    return asked.join(results.select("user_id"), "user_id", "left_anti")


def stale_results(results: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored recommendations of links the user has shared since."""
    return (
        parse_results(results)
        .join(seen.select("user_id", "url").distinct(), ["user_id", "url"], "left_semi")
        .select("user_id", "position", "url")
    )


def result_changes(old: DataFrame, new_ranked: DataFrame) -> DataFrame:
    """Per user with a new document: links added, removed or kept against the stored one."""
    new_urls = new_ranked.select("user_id", "url").distinct().withColumn("in_new", F.lit(True))
    new_users = new_ranked.select("user_id").distinct()
    old_urls = (
        parse_results(old.join(new_users, "user_id", "left_semi"))
        .select("user_id", "url")
        .distinct()
        .withColumn("in_old", F.lit(True))
    )
    both = new_urls.join(old_urls, ["user_id", "url"], "full_outer")
    return both.select(
        "user_id",
        "url",
        F.when(F.col("in_new") & F.col("in_old"), "kept")
        .when(F.col("in_new"), "added")
        .otherwise("removed")
        .alias("change"),
    )


def rate_stored_links(results: DataFrame, user_vectors: DataFrame, link_vectors: DataFrame) -> DataFrame:
    """Ratings of the links in stored documents by the current factors, negative ones left out.

    One row per user and URL that both have factors. Only the stored pairs are
    scored, so the work grows with the documents and not with users x links.
    """
    pairs = parse_results(results).select("user_id", "url").distinct()
    scored = (
        pairs.join(user_vectors.select("user_id", F.col("features").alias("u")), "user_id")
        .join(link_vectors.select("url", F.col("features").alias("l")), "url")
        .select("user_id", "url", dot(F.col("u"), F.col("l")).alias("rating"))
    )
    return scored.where((F.col("rating") >= 0) & ~F.isnan("rating"))


def recommendation_uptake(lookups: DataFrame, results: DataFrame, share_log: DataFrame) -> DataFrame:
    """Per user and link shown to them: where it stood, how often it was shown, and whether they shared it.

    A lookup shows the links of the asked user's document (``user_id,
    result_json, written_at``) unless the document is newer than the lookup. A
    link is ``taken`` when its first share comes after its first showing,
    ``known`` when it comes before or at the same time, and ``ignored`` when
    there is none.
    """
    written = results.select("user_id", "written_at")
    # Grouped by the document, not by the join's key: a user who asks very often
    # can be split in the join and is then one row per map task.
    views = (
        lookups.join(written, "user_id")
        .where("asked_at >= written_at")
        .groupBy(F.struct("user_id", "written_at").alias("document"))
        .agg(F.count(F.lit(1)).alias("shown"), F.min("asked_at").alias("first_shown"))
        .select("document.user_id", "shown", "first_shown")
    )
    listed = parse_results(results).where("url is not null").groupBy("user_id", "url").agg(F.min("position").alias("position"))
    first_shares = share_log.groupBy("user_id", "url").agg(F.min("shared_at").alias("first_shared"))
    outcome = (
        F.when(F.col("first_shared").isNull(), "ignored")
        .when(F.timestamp_millis("first_shared") > F.col("first_shown"), "taken")
        .otherwise("known")
    )
    return (
        listed.join(views, "user_id")
        .join(first_shares, ["user_id", "url"], "left")
        .select("user_id", "url", "position", "shown", "first_shown", "first_shared", outcome.alias("outcome"))
    )


def kept_stale_users(
    old: DataFrame, new: DataFrame, share_log: DataFrame, user_vectors: DataFrame
) -> DataFrame:
    """Stored users that get no new document, with the first reason why.

    ``never_shared``: no share of that exact id; ``no_vector``: no factor
    vector; ``no_candidate``: no unseen link with a vector and a rating >= 0.
    """
    missing = old.select("user_id").join(new.select("user_id"), "user_id", "left_anti")
    sharers = share_log.select("user_id").distinct().withColumn("shared", F.lit(True))
    vectored = user_vectors.select("user_id").withColumn("vectored", F.lit(True))
    flagged = missing.join(sharers, "user_id", "left").join(vectored, "user_id", "left")
    return flagged.select(
        "user_id",
        F.when(F.col("shared").isNull(), "never_shared")
        .when(F.col("vectored").isNull(), "no_vector")
        .otherwise("no_candidate")
        .alias("reason"),
    )


# Reference SQL (DuckDB) over the input tables registered under their names.
# ``new_sql`` gives a run's new documents (user_id, result_json).


def upserted_results_sql(new_sql: str, stale: str = "keep") -> str:
    if stale == "drop":
        return f"SELECT user_id, result_json FROM ({new_sql})"
    return f"""
SELECT user_id, result_json FROM ({new_sql})
UNION ALL
SELECT user_id, result_json FROM stored_results WHERE user_id NOT IN (SELECT user_id FROM ({new_sql}))
"""


def looked_up_results_sql(results_sql: str) -> str:
    return f"""
SELECT k.lookup_id, k.user_id, coalesce(r.result_json, '{{}}') AS result_json
FROM result_lookups k LEFT JOIN ({results_sql}) r ON r.user_id = k.user_id
"""


LOOKED_UP_STORED_RESULTS_SQL = looked_up_results_sql("SELECT user_id, result_json FROM stored_results")

LOOKUP_MISSES_SQL = """
SELECT user_id, count(*) AS lookups FROM result_lookups
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_results)
GROUP BY user_id
"""

RATED_STORED_LINKS_SQL = f"""
SELECT user_id, url, rating FROM (
    SELECT p.user_id, p.url, list_dot_product(u.features::DOUBLE[], l.features::DOUBLE[]) AS rating
    FROM (SELECT DISTINCT user_id, url FROM ({PARSED_STORED_RESULTS_SQL})) p
    JOIN user_vectors u ON u.user_id = p.user_id JOIN link_vectors l ON l.url = p.url
) WHERE rating >= 0 AND NOT isnan(rating)
"""

STALE_RESULTS_SQL = f"""
SELECT p.user_id, p.position, p.url FROM ({PARSED_STORED_RESULTS_SQL}) p
WHERE EXISTS (SELECT 1 FROM share_log s WHERE s.user_id = p.user_id AND s.url = p.url)
"""


def result_changes_sql(new_sql: str) -> str:
    new_links = parsed_results_sql(new_sql)
    old_links = parsed_results_sql(
        f"SELECT user_id, result_json FROM stored_results WHERE user_id IN (SELECT user_id FROM ({new_sql}))"
    )
    return f"""
SELECT coalesce(n.user_id, o.user_id) AS user_id, coalesce(n.url, o.url) AS url,
       CASE WHEN n.url IS NOT NULL AND o.url IS NOT NULL THEN 'kept'
            WHEN n.url IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM (SELECT DISTINCT user_id, url FROM ({new_links})) n
FULL OUTER JOIN (SELECT DISTINCT user_id, url FROM ({old_links})) o ON n.user_id = o.user_id AND n.url = o.url
"""


def kept_stale_users_sql(new_sql: str) -> str:
    return f"""
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM share_log) THEN 'never_shared'
            WHEN user_id NOT IN (SELECT user_id FROM user_vectors) THEN 'no_vector'
            ELSE 'no_candidate' END AS reason
FROM stored_results WHERE user_id NOT IN (SELECT user_id FROM ({new_sql}))
"""

RECOMMENDATION_UPTAKE_SQL = f"""
WITH listed AS (SELECT user_id, url, min(position) AS position FROM ({PARSED_STORED_RESULTS_SQL}) WHERE url IS NOT NULL GROUP BY ALL),
views AS (
    SELECT l.user_id, count(*) AS shown, min(l.asked_at) AS first_shown
    FROM result_lookups l JOIN stored_results r ON r.user_id = l.user_id AND l.asked_at >= r.written_at
    GROUP BY l.user_id
),
first_shares AS (SELECT user_id, url, min(shared_at) AS first_shared FROM share_log GROUP BY ALL)
SELECT listed.user_id, listed.url, position, shown, first_shown, first_shared,
       CASE WHEN first_shared IS NULL THEN 'ignored'
            WHEN first_shared * 1000 > epoch_us(first_shown) THEN 'taken' ELSE 'known' END AS outcome
FROM listed JOIN views ON views.user_id = listed.user_id
LEFT JOIN first_shares s ON s.user_id = listed.user_id AND s.url = listed.url
"""
