"""The result document: ``{"reclinks": [{"url": ..., "title": ...}, ...]}``.

Documents are built with ``to_json``, which escapes quotes, backslashes and
control characters once, from raw strings; they are read back with a fixed
schema, so escaping style and spacing never matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "struct<reclinks: array<struct<url: string, title: string>>>"


def render_results(ranked: DataFrame) -> DataFrame:
    """One document per user with ranked rows, links in position order, no scores.

    A user's rows are at most ``top_k``, so gathering them is bounded.
    """
    gathered = ranked.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "url", "title"))).alias("rows")
    )
    links = F.transform("rows", lambda r: F.struct(r["url"].alias("url"), r["title"].alias("title")))
    return gathered.select("user_id", F.to_json(F.struct(links.alias("reclinks"))).alias("result_json"))


def parse_results(results: DataFrame) -> DataFrame:
    """One row per recommended link of each stored document, ``position`` from 1."""
    parsed = results.select("user_id", F.from_json("result_json", RESULT_SCHEMA).alias("doc"))
    return parsed.select("user_id", F.posexplode("doc.reclinks").alias("p", "link")).select(
        "user_id",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("link.url").alias("url"),
        F.col("link.title").alias("title"),
    )


# Reference SQL (DuckDB).


def rendered_results_sql(ranked_sql: str) -> str:
    """One document per user of the ranked rows given by ``ranked_sql``."""
    return f"""
SELECT user_id,
       to_json(struct_pack(reclinks := list(struct_pack(url := url, title := title) ORDER BY position)))::VARCHAR
           AS result_json
FROM ({ranked_sql}) GROUP BY user_id
"""


def parsed_results_sql(results_sql: str) -> str:
    """One row per listed link of the documents given by ``results_sql``."""
    return f"""
SELECT user_id, position::INTEGER AS position, link.url AS url, link.title AS title FROM (
    SELECT user_id, unnest(range(1, len(links) + 1)) AS position, unnest(links) AS link
    FROM (
        SELECT user_id,
               from_json(result_json, '{{"reclinks": [{{"url": "VARCHAR", "title": "VARCHAR"}}]}}').reclinks
                   AS links
        FROM ({results_sql})
    )
)
"""


PARSED_STORED_RESULTS_SQL = parsed_results_sql("SELECT user_id, result_json FROM stored_results")
