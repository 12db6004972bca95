"""Dense integer ids for users and links, as a factorisation model needs them.

Keys of one kind are sorted in code-point order and numbered 0, 1, 2, ...
without gaps. The sort is a range-partitioned, distributed sort; each
partition's rows are numbered locally and shifted by the number of keys in
the partitions before it. Only one count per partition reaches the driver,
and the sorted keys are checkpointed first so that counting and numbering
see the same partitions even after a lost executor.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sharelens.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_ids(keys: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``keys[key]`` densely in ascending order."""
    return dense_ids_with_load(keys, key, id_col)[0]


def dense_ids_with_load(keys: DataFrame, key: str, id_col: str = "id") -> tuple[DataFrame, int, int]:
    """The dictionary of :func:`dense_ids`, the most rows any one value has, and all rows.

    The row counts come from the same aggregation that finds the distinct
    values, so knowing the hottest key costs no extra pass.
    """
    spark = keys.sparkSession
    checkpoint_root(spark)  # fail early without a shared checkpoint folder
    sorted_keys = (
        keys.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    numbered = sorted_keys.withColumn("_row", F.monotonically_increasing_id())
    per_part = (
        sorted_keys.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"), F.max("_rows").alias("hot"), F.sum("_rows").alias("rows"))
        .collect()
    )
    counts = sorted((r["_part"], r["n"]) for r in per_part)
    hottest = max((r["hot"] for r in per_part), default=0)
    total = sum(r["rows"] for r in per_part)
    offsets = [0, *accumulate(n for _, n in counts)][:-1]
    offset_df = spark.createDataFrame(
        [(p, o) for (p, _), o in zip(counts, offsets)],
        StructType([StructField("_part", LongType()), StructField("_offset", LongType())]),
    ).withColumn("_part", F.col("_part").cast("int"))
    # One row per partition of the sort: a broadcast of known, small size.
    dictionary = numbered.join(F.broadcast(offset_df), "_part").select(
        key,
        (
            F.col("_offset")
            + F.col("_row")
            - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
        )
        .cast("int")
        .alias(id_col),
    )
    return dictionary, int(hottest), int(total)


def encode_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and URL dictionaries: ``(user_id, uid)`` and ``(url, iid)``."""
    return dense_ids(ratings, "user_id", "uid"), dense_ids(ratings, "url", "iid")


def encode_ids_with_load(ratings: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Both dictionaries, the most ratings any one user or URL has, and the number of ratings."""
    users, user_load, total = dense_ids_with_load(ratings, "user_id", "uid")
    urls, url_load, _ = dense_ids_with_load(ratings, "url", "iid")
    return users, urls, max(user_load, url_load), total


def id_dictionaries(users: DataFrame, urls: DataFrame) -> DataFrame:
    """Both dictionaries as one table ``kind, key, id``."""
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("key"), F.col("uid").alias("id")).unionByName(
        urls.select(F.lit("url").alias("kind"), F.col("url").alias("key"), F.col("iid").alias("id"))
    )


# Reference SQL (DuckDB) over the input tables registered under their names.

ID_DICTIONARIES_SQL = """
SELECT 'user' AS kind, user_id AS key, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS id
FROM (SELECT DISTINCT user_id FROM share_log)
UNION ALL
SELECT 'url', url, (row_number() OVER (ORDER BY url) - 1)::INTEGER FROM (SELECT DISTINCT url FROM share_log)
"""
