"""Helpers shared by the corpus operators: cut lineage, and running totals without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.session import checkpoint_root, computed_once

OFFSET_BUCKETS = 1024


def materialised(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)  # fail early without a shared folder
    return computed_once(df)


def with_offsets(
    rows: DataFrame, group: str, key: list[str], size: Column, out: str, ranges: Column | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the rows of the same ``group`` that come before.

    Rows stand in the order of ``ranges``, numbers of coarse ranges that ``key``
    then orders, or by default in the order of a hash of ``key``, a fixed
    shuffle. A group may hold any share of all rows: it is summed range by range,
    and only the ranges' totals are ever put in one order. ``group`` must not be
    null.
    """
    mark = F.xxhash64(*key) if ranges is None else F.lit(0)
    ranges = F.pmod(F.xxhash64(*key), F.lit(OFFSET_BUCKETS)) if ranges is None else ranges
    placed = rows.withColumns({"_size": size.cast("long"), "_mark": mark, "_range": ranges.cast("int")})
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(group, "_range")
        .agg(F.sum("_size").alias("_total"))
        .select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    before = Window.partitionBy(group, "_range").orderBy("_mark", *key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_within", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .join(starts, [group, "_range"])
        .withColumn(out, F.col("_start") + F.col("_within"))
        .drop("_size", "_mark", "_range", "_start", "_within")
    )
