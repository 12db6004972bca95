"""How far a retrained model moved from the previous one, per user.

Factor vectors of two ALS runs cannot be compared directly: any invertible
change of basis applied to both sides gives the same predictions. What users
see is the predicted rating, so drift is measured on ratings: every pair a user
has shared is scored by the old and by the new factors, and the differences
are summarised per user. A user whose ratings moved a lot without a new share
is one whose results change for no reason of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, evaluated inside the JVM."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _both_vectors(old: DataFrame, new: DataFrame, key: str, old_name: str, new_name: str) -> DataFrame:
    """``key`` with its old and its new vector, where both exist.

    They are joined on the key as a struct. The result is then dealt again by
    the plain key when it joins the pairs, and adaptive execution can only split
    a hot key of a join whose two sides were both dealt for it.
    """
    old = old.select(F.struct(key).alias("k"), F.col("features").alias(old_name))
    new = new.select(F.struct(key).alias("k"), F.col("features").alias(new_name))
    return old.join(new, "k").select(F.col(f"k.{key}").alias(key), old_name, new_name)


def score_drift(
    pairs: DataFrame,
    old_users: DataFrame,
    old_links: DataFrame,
    new_users: DataFrame,
    new_links: DataFrame,
) -> DataFrame:
    """Per user of ``pairs``: change of predicted rating from the old to the new factors.

    ``pairs`` holds ``user_id, url``; the factor tables hold ``user_id`` or
    ``url`` and ``features``. A pair is scored when all four vectors exist.
    Returns ``user_id, pairs, scored, old_mean, new_mean, rms_change,
    max_change``; users none of whose pairs could be scored keep a row with
    ``scored`` 0 and null statistics.
    """
    # One row per URL and per user on the factor side; a hot URL or heavy user
    # is only hot on the pair side. Users join before URLs, so the sums per user
    # are combined map-side and dealt anew instead of following the join on the user.
    links = _both_vectors(old_links, new_links, "url", "old_l", "new_l")
    users = _both_vectors(old_users, new_users, "user_id", "old_u", "new_u")
    scored = (
        pairs.select("user_id", "url")
        .distinct()
        .join(users, "user_id", "left")
        .join(links, "url", "left")
        .select(
            "user_id",
            dot(F.col("old_u"), F.col("old_l")).alias("old_rating"),
            dot(F.col("new_u"), F.col("new_l")).alias("new_rating"),
        )
        .withColumn(
            "change",
            F.when(F.col("old_rating").isNotNull() & F.col("new_rating").isNotNull(),
                   F.col("new_rating") - F.col("old_rating")),
        )
    )
    both = F.col("change").isNotNull()
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("change").alias("scored"),
        F.avg(F.when(both, F.col("old_rating"))).alias("old_mean"),
        F.avg(F.when(both, F.col("new_rating"))).alias("new_mean"),
        F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("rms_change"),
        F.max(F.abs("change")).alias("max_change"),
    )
