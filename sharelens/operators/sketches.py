"""Cheap distinct counts for very large logs, from mergeable HLL sketches.

The sketches are built map-side and merged in the shuffle, so distinct pairs
are never shuffled. Small groups stay in the sketch's exact list mode, so
counts of a few dozen are exact or nearly so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error about 1.6%.
LG_CONFIG_K = 12


def approx_shared_times(share_log: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct sharers of every URL."""
    return share_log.groupBy("url").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_sharers")
    )


def approx_distinct_totals(share_log: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Estimated distinct users, URLs and (user, URL) pairs of the log, one row each."""
    pair_key = F.xxhash64("user_id", "url")
    totals = share_log.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)).alias("urls"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair_key, lg_config_k)).alias("pairs"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("estimate"))
                    for m in ("users", "urls", "pairs")
                ]
            )
        ).alias("m")
    ).select("m.measure", "m.estimate")
