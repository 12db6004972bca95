"""sharelens: a Spark-native link recommender.

From "user shared this link" records it keeps each user's current shares,
measures every link's freshness and popularity, factorises the implicit
user-by-link matrix, picks each user's best unseen links, reranks them by a
blend of predicted interest, freshness and popularity, and publishes one JSON
result document per user, refreshed as new shares arrive.

Every step is a function from DataFrames to DataFrames built on the
DataFrame API, Spark ML and Structured Streaming.
"""

from sharelens.config import RecommenderConfig

__all__ = ["RecommenderConfig"]
