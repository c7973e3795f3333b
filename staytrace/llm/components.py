"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.sources.sinks import materialize


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: its smallest reachable id.

    ``links`` has two id columns ``a`` and ``b``; direction, repeats and self-links do
    not matter.  Returns ``node, component`` for every node of a link between two
    different ids; nulls link nothing.  Every pass points the neighbours of a node at
    their smallest one, so the number of passes grows with the logarithm of the longest
    chain.  Each pass is written to the shared checkpoint folder, and only a count and a
    checksum reach the driver.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while (state := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()) != seen:
        seen = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        edges = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
