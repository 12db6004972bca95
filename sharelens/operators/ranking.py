"""Rerank each user's top links by a blend of interest, freshness and popularity.

For each signal x (interest, ``latest_shared``, ``shared_times``) and each
user: d = x - min(x), r = max(x) - min(x), or 1 when that is 0. Interest is
scaled by real division. Freshness and popularity are scaled by integer
division by default, so each is 1 on the user's maximum rows when the user's
values differ and 0 otherwise; ``scaling="continuous"`` uses real division.
The score is 0.6 interest + 0.25 freshness + 0.15 popularity; positions run
from 1 by score, then rating descending, then URL ascending.

All windows are partitioned by user over at most ``top_k`` rows, and share
one shuffle with the cut to ``top_k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.config import RecommenderConfig


def _interest(config: RecommenderConfig) -> Column:
    if config.interest == "index":
        return (-F.col("rank")).cast("double")
    return F.col("rating").cast("double")


def _add_delta_range(df: DataFrame, name: str, x: Column) -> DataFrame:
    user = Window.partitionBy("user_id")
    low = F.min(x).over(user)
    spread = F.max(x).over(user) - low
    return df.withColumn(f"{name}_d", x - low).withColumn(
        f"{name}_r", F.when(spread == 0, F.lit(1)).otherwise(spread)
    )


def scale_signals(recs: DataFrame, config: RecommenderConfig = RecommenderConfig()) -> DataFrame:
    """Add ``rating_scaled``, ``freshness_scaled`` and ``popularity_scaled`` to each row.

    ``recs`` holds each user's rows after the cut; ``rank`` is needed only
    for ``interest="index"``.
    """
    df = _add_delta_range(recs, "_i", _interest(config))
    df = _add_delta_range(df, "_f", F.col("latest_shared"))
    df = _add_delta_range(df, "_p", F.col("shared_times"))
    if config.scaling == "integer":
        fresh = F.expr("_f_d div _f_r").cast("double")
        pop = F.expr("_p_d div _p_r").cast("double")
    else:
        fresh = F.col("_f_d").cast("double") / F.col("_f_r").cast("double")
        pop = F.col("_p_d").cast("double") / F.col("_p_r").cast("double")
    rating = F.col("_i_d").cast("double") / F.col("_i_r").cast("double")
    helpers = [c for c in df.columns if c.startswith(("_i_", "_f_", "_p_"))]
    return (
        df.withColumn("rating_scaled", rating)
        .withColumn("freshness_scaled", fresh)
        .withColumn("popularity_scaled", pop)
        .drop(*helpers)
    )


def rerank(recs: DataFrame, config: RecommenderConfig = RecommenderConfig()) -> DataFrame:
    """Order each user's rows by the blended score; membership never changes.

    Returns ``user_id, position, url, title, rating, score``; a user's lone
    row scores 0 and takes position 1.
    """
    scaled = scale_signals(recs, config)
    score = (
        F.col("rating_scaled") * F.lit(config.rating_weight)
        + F.col("freshness_scaled") * F.lit(config.freshness_weight)
        + F.col("popularity_scaled") * F.lit(config.popularity_weight)
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("rating"), F.asc("url"))
    return (
        scaled.withColumn("score", score)
        .withColumn("position", F.row_number().over(order))
        .select("user_id", "position", "url", "title", "rating", "score")
    )


# Reference SQL (DuckDB) over the input tables registered under their names:
# the top 20 with link statistics, the scaled signals, and the reranked rows.


def enriched_predictions_sql(top_k_sql: str, link_stats_sql: str) -> str:
    return f"""
SELECT t.user_id, t.url, l.title, l.latest_shared, l.shared_times, t.rating, t.rank
FROM ({top_k_sql}) t JOIN ({link_stats_sql}) l ON l.url = t.url
"""


def scaled_signals_sql(enriched_sql: str, scaling: str = "integer", interest: str = "rating") -> str:
    """Per-user scaled interest, freshness and popularity, as :func:`scale_signals` computes them."""
    x = "rating" if interest == "rating" else "(-rank)::DOUBLE"
    div = "//" if scaling == "integer" else "/"

    def delta(v: str) -> str:
        return f"({v} - min({v}) OVER w)"

    def spread(v: str) -> str:
        return f"(CASE WHEN max({v}) OVER w - min({v}) OVER w = 0 THEN 1 ELSE max({v}) OVER w - min({v}) OVER w END)"

    return f"""
SELECT *,
       {delta(x)}::DOUBLE / {spread(x)}::DOUBLE AS rating_scaled,
       ({delta("latest_shared")} {div} {spread("latest_shared")})::DOUBLE AS freshness_scaled,
       ({delta("shared_times")} {div} {spread("shared_times")})::DOUBLE AS popularity_scaled
FROM ({enriched_sql})
WINDOW w AS (PARTITION BY user_id)
"""


def reranked_sql(scaled_sql: str) -> str:
    """Rows of :func:`rerank` from the scaled signals."""
    return f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, rating DESC, url ASC)::INTEGER
           AS position,
       url, title, rating, score
FROM (
    SELECT *, rating_scaled * 0.6::DOUBLE + freshness_scaled * 0.25::DOUBLE + popularity_scaled * 0.15::DOUBLE
        AS score
    FROM ({scaled_sql})
)
"""
