"""Why a link is recommended: which shared links speak for it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.config import RecommenderConfig
from sharelens.functions.results_json import parse_results
from sharelens.operators.drift import dot


def _products(rank: int) -> list[Column]:
    """Sums of the products of all pairs of factors, row by row."""
    factor = F.col("features").cast("array<double>")
    return [F.sum(factor[i] * factor[j]) for i in range(rank) for j in range(rank)]


def explain_results(
    results: DataFrame, seen: DataFrame, link_vectors: DataFrame, config: RecommenderConfig = RecommenderConfig(), k: int = 3
) -> DataFrame:
    """``(user_id, url, rank, because_url, contribution)``: the ``k`` shared links that speak most for each stored link.

    The rating that training gives a link with factors ``y`` is a sum over the
    links a user has shared: each, with factors ``s``, adds ``2 y' A^-1 s``, where
    ``A`` is the matrix of the user's training equation. Only links that add to the
    rating are named. Stored links that the user has shared since, links
    without factors and users who shared none with factors are left out.

    ``seen`` holds distinct ``(user_id, url)`` pairs. A stored link meets the shared
    links of its own user only.
    """
    rank = config.rank
    everything = np.array(link_vectors.agg(F.array(*_products(rank)).alias("sums")).first()["sums"], dtype=object)
    if everything[0] is None:
        everything = np.zeros(rank * rank)
    gram = everything.astype(np.float64).reshape(rank, rank)
    shared = seen.join(link_vectors, "url").select("user_id", F.col("url").alias("because_url"), "features")
    own = shared.groupBy("user_id").agg(F.array(*_products(rank)).alias("sums"), F.count(F.lit(1)).alias("n"))
    pairs = parse_results(results).select("user_id", "url").distinct().join(seen, ["user_id", "url"], "left_anti")
    asked = pairs.join(link_vectors, "url").join(own, "user_id").select("user_id", "url", "features", "sums", "n")
    regularised = config.reg_param * np.eye(rank)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left = gram + np.stack(batch["sums"]).reshape(-1, rank, rank) + batch["n"].to_numpy()[:, None, None] * regularised
                weights = 2 * np.linalg.solve(left, np.stack(batch["features"]).astype(np.float64)[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": batch["user_id"], "url": batch["url"], "weights": list(weights)})

    weighed = asked.mapInPandas(weigh, "user_id string, url string, weights array<double>")
    parts = weighed.join(shared, "user_id").select("user_id", "url", "because_url", dot(F.col("weights"), F.col("features")).alias("contribution"))
    best = Window.partitionBy("user_id", "url").orderBy(F.desc("contribution"), "because_url")
    ranked = parts.where("contribution > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "url", "rank", "because_url", "contribution")
