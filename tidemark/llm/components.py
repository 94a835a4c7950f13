"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: ``node``, ``root``.

    ``links`` has the numbers ``a`` and ``b`` of linked nodes, in any direction
    and any number of times.  Nodes without a link to another one are left out.

    Links are turned into stars in two alternating steps.  First every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    Only links travel, never the members of a component together, and the
    number of links does not grow.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").select("a", "b", "m")
        edges = materialize(smaller.select("a", F.col("m").alias("b"))
                            .union(smaller.where("b <> m").select("b", "m")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
