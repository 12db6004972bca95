"""Links like a given link, by the angle between their factors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.config import RecommenderConfig
from sharelens.operators.drift import dot
from sharelens.operators.scoring import block_top_k, top_k


def similar_links(link_vectors: DataFrame, k: int = 20, config: RecommenderConfig = RecommenderConfig()) -> DataFrame:
    """``(url, rank, similar_url, similarity)``: each link's ``k`` most similar other links by cosine.

    Links whose factors are all zero have no direction and take no part. The
    links meet each other on the scoring grid, each excluded from its own list.
    """
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    unit = (
        link_vectors.withColumn("length", length)
        .where("length > 0")
        .select("url", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features"))
        .checkpoint(eager=True)
    )
    asking = unit.withColumnRenamed("url", "user_id")
    itself = unit.select(F.col("url").alias("user_id"), "url")
    found = top_k(block_top_k(asking, unit, itself, replace(config, top_k=k), min_rating=None), k)
    return found.select(
        F.col("user_id").alias("url"), "rank", F.col("url").alias("similar_url"), F.col("rating").alias("similarity")
    )


# Reference SQL (DuckDB) over the input tables registered under their names.
SIMILAR_LINKS_SQL = """
WITH links AS (
    SELECT url, features::DOUBLE[] AS f, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS length
    FROM link_vectors
),
pairs AS (
    SELECT a.url, b.url AS similar_url, list_dot_product(a.f, b.f) / (a.length * b.length) AS similarity
    FROM links a JOIN links b ON a.url <> b.url WHERE a.length > 0 AND b.length > 0
)
SELECT url, rank::INTEGER AS rank, similar_url, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY similarity DESC, similar_url) AS rank FROM pairs
) WHERE rank <= 20
"""
