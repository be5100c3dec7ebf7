"""Connected components of a large graph as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.work import written


def _towards_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours (larger ones if ``upwards``, else smaller) to its smallest one."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upwards:
        both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    if upwards:
        pairs = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        pairs = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return pairs.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Node and smallest node of its component, for every node that has a link.

    ``links`` has two columns of one ordered type; direction, repeats and self-links don't matter. Each round
    first links a node's larger neighbours, then its smaller ones, to the smallest of all, until only
    stars are left. The edges never outnumber those of the start, and no node's neighbours are collected.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, seen = written(edges, "links"), None
    while True:
        sums = [F.count(F.lit(1)), *(F.sum(F.pmod(F.xxhash64(*c), F.lit(1 << 30))) for c in (("a", "b"), ("b", "a")))]
        now = tuple(edges.agg(*sums).first())
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        edges = written(_towards_smallest(_towards_smallest(edges, True), False), "links")
