"""Connected components of a link table, by alternating star operations.

Each round replaces the links of a node by links to the smallest node nearby
(first towards larger neighbours, then towards smaller ones). Tables never
grow beyond the number of links, and rounds grow with the logarithm of a
component's size. Every step is a partial aggregation or a join whose skewed
side adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.store import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node but the smallest of its component, which gives the component its name.

    Repeated links and links of a node to itself change nothing; links with a
    null end are ignored; no links give no rows.
    """
    edges = stored(links.filter(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select("node", F.col("low").alias("component"))


def _state(edges: DataFrame) -> tuple:
    low_bits = F.xxhash64("node", "low").bitwiseAND(F.lit((1 << 31) - 1))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(low_bits)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("low").alias("v")).union(edges.select("low", "node"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("node"), F.col("m").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("m"))
    moved = edges.join(least, "node").filter("low != m").select(F.col("low").alias("node"), F.col("m").alias("low"))
    return moved.union(least).distinct()
