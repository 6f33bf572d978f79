"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.materialize import materialize


def _star(around: DataFrame) -> DataFrame:
    """Link each node and its neighbours (rows a, b) to the least of them; no neighbour list is gathered."""
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()


def _star_below(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and itself, to the least of them (in ``links``, a > b)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b), the component being its smallest node.

    Rounds alternate between linking a node's larger neighbours and its smaller ones to the least of them, until
    nothing changes; their number grows with the logarithm of the longest chain.  Each round is checkpointed.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_star_below(_star(both)))
