"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes. In the *large star*, every node
points its larger neighbours at the smallest node it knows; in the *small
star*, it points its smaller neighbours (and itself) there. Both keep
components intact and end in one star per component, after a number of rounds
that grows with the logarithm of the longest path. A node with very many
links costs one combined row per map task in the minimum, and its links are
an ordinary skewed join side, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.distributed import materialised


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    pointed = both.where("v > u").join(_smallest_neighbour(both), "u")
    return pointed.select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    pointed = links.join(_smallest_neighbour(links), "u")
    rehung = pointed.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rehung.union(pointed.where("v = m").select("u", "v"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of a link between two different nodes.

    ``component`` is the smallest node that can be reached. Links with a null
    end and links from a node to itself are ignored; repeated links count once.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
    edges = materialised(ends.where("a <> b").select("u", "v").distinct())
    seen = _state(edges)
    while seen[0]:
        edges = materialised(_small_star(_large_star(edges).distinct()).distinct())
        now = _state(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and two order-free digests of them: equal when a round changed nothing."""
    mark = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.shiftright(mark, 20))).first())
