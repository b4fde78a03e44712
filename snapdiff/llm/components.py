"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root).

    `links` has two columns of one type, in any order and with repeats.  In turn
    each node's larger and smaller neighbours are linked to the smallest one, until
    every component is a star; the rounds grow with the logarithm of its size.
    Only sums of the links reach the driver.  No links give no rows."""
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        edges = _linked_to_least(larger).select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        edges = edges.where("u != v").distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Each edge with the least of u and its neighbours."""
    return edges.join(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
