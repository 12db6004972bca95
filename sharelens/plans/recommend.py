"""The recommendation job, from share log to ranked rows and result documents.

current shares -> link statistics -> (factors) -> blocked top-k scoring of
unseen links -> rerank -> render. With given factor tables the output is
fully determined; with ``recommend_all`` the factors come from ALS trained
on the same shares.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.config import RecommenderConfig
from sharelens.operators.aggregated_als import solve_factors
from sharelens.operators.model import Factors, train_factors
from sharelens.operators.ranking import rerank
from sharelens.operators.scoring import block_top_k, top_k, vectored_links, vectored_users
from sharelens.operators.shares import current_shares, implicit_ratings, link_stats
from sharelens.schemas import RANKED
from sharelens.session import computed_once


class Recommendations(NamedTuple):
    shares: DataFrame
    links: DataFrame
    top: DataFrame  # user_id, url, rating, title, latest_shared, shared_times, rank
    ranked: DataFrame  # user_id, position, url, title, rating, score


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it back."""
    return computed_once(df)


def top_with_factors(
    shares: DataFrame,
    links: DataFrame,
    user_factors: DataFrame,
    link_factors: DataFrame,
    config: RecommenderConfig = RecommenderConfig(),
    only_users: DataFrame | None = None,
) -> DataFrame:
    """Each user's best ``top_k`` unseen links by rating, with link columns and ``rank``.

    ``only_users`` (a ``user_id`` column) restricts which users are scored;
    link statistics and candidate links stay those of all shares.
    """
    users = shares.select("user_id").distinct()
    if only_users is not None:
        users = users.join(only_users.select("user_id").distinct(), "user_id", "left_semi")
    # Users are read twice, for their number and their factors; they are computed once.
    users_f = materialize(vectored_users(users, user_factors))
    items_f = vectored_links(links, link_factors)
    # Current shares hold one row per (user_id, url): they are the seen pairs.
    seen = shares.select("user_id", "url")
    return top_k(block_top_k(users_f, items_f, seen, config), config.top_k)


def recommend_from_shares(
    shares: DataFrame,
    user_factors: DataFrame,
    link_factors: DataFrame,
    config: RecommenderConfig = RecommenderConfig(),
    only_users: DataFrame | None = None,
) -> Recommendations:
    """Rank every user's unseen links given current shares and factor tables."""
    links = link_stats(shares)
    top = top_with_factors(shares, links, user_factors, link_factors, config, only_users)
    return Recommendations(shares, links, top, rerank(top, config))


def recommend_with_factors(
    share_log: DataFrame,
    user_factors: DataFrame,
    link_factors: DataFrame,
    config: RecommenderConfig = RecommenderConfig(),
    only_users: DataFrame | None = None,
) -> Recommendations:
    """The whole job from the share log, with given factors standing in for training."""
    shares = materialize(current_shares(share_log))
    return recommend_from_shares(shares, user_factors, link_factors, config, only_users)


def recommend_new_users(
    share_log: DataFrame,
    user_factors: DataFrame,
    link_factors: DataFrame,
    config: RecommenderConfig = RecommenderConfig(),
) -> Recommendations:
    """Rank unseen links for the users of the log without factors, leaving the model as it is.

    A new user's factors solve the equation that training solves for every user,
    over the links they have shared. Users who shared no link with factors get
    no recommendations.
    """
    shares = materialize(current_shares(share_log))
    new_ratings = implicit_ratings(shares.join(user_factors.select("user_id"), "user_id", "left_anti"))
    new_factors = solve_factors(new_ratings, link_factors, "url", "user_id", config, np.float64)
    return recommend_from_shares(shares, new_factors, link_factors, config)


def recommend_new_links(
    share_log: DataFrame,
    user_factors: DataFrame,
    link_factors: DataFrame,
    config: RecommenderConfig = RecommenderConfig(),
) -> Recommendations:
    """Rank the log's links without factors for all users with factors, leaving the model as it is.

    A new link's factors solve the equation that training solves for every link,
    over the users who have shared it. Links that no user with factors has
    shared are not recommended.
    """
    shares = materialize(current_shares(share_log))
    new_ratings = implicit_ratings(shares.join(link_factors.select("url"), "url", "left_anti"))
    new_factors = solve_factors(new_ratings, user_factors, "user_id", "url", config, np.float64)
    return recommend_from_shares(shares, user_factors, new_factors, replace(config, rating_digits=12))


def empty_recommendations(share_log: DataFrame) -> Recommendations:
    spark = share_log.sparkSession
    shares = current_shares(share_log)
    ranked = spark.createDataFrame([], RANKED)
    top = ranked.select(
        "user_id", "url", "rating", "title",
        F.lit(None).cast("bigint").alias("latest_shared"),
        F.lit(None).cast("bigint").alias("shared_times"),
        F.lit(None).cast("int").alias("rank"),
    )
    return Recommendations(shares, link_stats(shares), top, ranked)


def recommend_all(
    share_log: DataFrame, config: RecommenderConfig = RecommenderConfig()
) -> tuple[Recommendations, Factors | None]:
    """Train ALS on the current shares, then rank every user's unseen links."""
    shares = materialize(current_shares(share_log))
    factors = train_factors(implicit_ratings(shares), config)
    if factors is None:
        return empty_recommendations(share_log), None
    user_f = materialize(factors.users)
    link_f = materialize(factors.links)
    return recommend_from_shares(shares, user_f, link_f, config), Factors(user_f, link_f)
