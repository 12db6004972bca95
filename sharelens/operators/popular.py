"""Popular links for users without recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.results_json import RESULT_SCHEMA, parsed_results_sql, render_results
from sharelens.operators.ids import dense_ids
from sharelens.operators.scoring import top_k


def popular_unseen(users: DataFrame, seen: DataFrame, links: DataFrame, k: int = 20) -> DataFrame:
    """``(user_id, position, url, title)``: each user's ``k`` most shared links that they have not shared.

    Order is by sharers, then freshness, then URL. A user who has shared ``s``
    links finds ``k`` others among the first ``k + s``, so no user meets more
    links than that.
    """
    order = F.struct((-F.col("shared_times")).alias("sharers"), (-F.col("latest_shared")).alias("time"), "url").alias("order")
    places = dense_ids(links.select(order), "order", "place").select("order.url", "place")
    placed = places.join(links.select("url", "title"), "url").checkpoint(eager=True)
    own = seen.join(users, "user_id", "left_semi").join(placed, "url").select("user_id", "place").checkpoint(eager=True)
    reach = users.join(own.groupBy("user_id").count(), "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(0), (F.coalesce("count", F.lit(0)) + k - 1).cast("int"))).alias("place")
    )
    left = reach.join(own, ["user_id", "place"], "left_anti").join(placed, "place")
    best = top_k(left.select("user_id", "url", "title", (-F.col("place")).cast("double").alias("rating")), k)
    return best.select("user_id", F.col("rank").alias("position"), "url", "title")


def answer_every_lookup(lookups: DataFrame, results: DataFrame, seen: DataFrame, links: DataFrame, k: int = 20) -> DataFrame:
    """``(lookup_id, user_id, result_json, fallback)``: the asked user's document, or else popular links.

    The popular links take the place of a document that is missing or lists no
    link. Everybody who has shared nothing gets the same ones, users without an
    id among them.
    """
    listed = F.size(F.from_json("result_json", RESULT_SCHEMA)["reclinks"]) > 0
    stored = results.where(listed).select("user_id", "result_json")
    without = lookups.select("user_id").where("user_id is not null").distinct().join(stored, "user_id", "left_anti")
    sharers = without.join(seen.select("user_id").distinct(), "user_id", "left_semi").checkpoint(eager=True)
    own = render_results(popular_unseen(sharers, seen, links, k))
    # A single document.
    order = [F.desc("shared_times"), F.desc("latest_shared"), F.asc("url")]
    top = [(row["url"], row["title"]) for row in links.orderBy(*order).limit(k).collect()]
    rows = lookups.sparkSession.createDataFrame([("", i, *link) for i, link in enumerate(top)], "user_id string, position int, url string, title string")
    common = next((row["result_json"] for row in render_results(rows).collect()), '{"reclinks":[]}')
    answered = lookups.join(stored, "user_id", "left").join(own.withColumnRenamed("result_json", "popular"), "user_id", "left")
    return answered.select(
        "lookup_id", "user_id", F.coalesce("result_json", "popular", F.lit(common)).alias("result_json"), F.col("result_json").isNull().alias("fallback")
    )


def answered_lookups_sql(link_stats_sql: str) -> str:
    """Reference SQL (DuckDB) of :func:`answer_every_lookup`, given that of the link statistics."""
    return f"""
WITH links AS (
    SELECT url, title, row_number() OVER (ORDER BY shared_times DESC, latest_shared DESC, url) AS place FROM ({link_stats_sql})
),
stored AS (
    SELECT user_id, result_json FROM stored_results
    WHERE user_id IN (SELECT user_id FROM ({parsed_results_sql("SELECT user_id, result_json FROM stored_results")}))
),
seen AS (SELECT DISTINCT user_id, url FROM share_log),
asked AS (SELECT DISTINCT user_id FROM result_lookups WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM stored)),
popular AS (
    SELECT a.user_id, l.url, l.title, row_number() OVER (PARTITION BY a.user_id ORDER BY l.place) AS position
    FROM asked a CROSS JOIN links l WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = a.user_id AND s.url = l.url)
),
documents AS (
    SELECT user_id, to_json(struct_pack(reclinks := list(struct_pack(url := url, title := title) ORDER BY position)))::VARCHAR AS result_json
    FROM popular WHERE position <= 20 GROUP BY user_id
)
SELECT k.lookup_id, k.user_id, coalesce(s.result_json, d.result_json) AS result_json, s.result_json IS NULL AS fallback
FROM result_lookups k LEFT JOIN stored s ON s.user_id = k.user_id
LEFT JOIN documents d ON d.user_id IS NOT DISTINCT FROM k.user_id
"""
