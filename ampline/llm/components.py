"""Connected components of a graph whose links are rows, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.llm.common import settle


def _hooked(links: DataFrame) -> DataFrame:
    """Add `least`, the smallest node that each `a` is linked with."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def _stars(links: DataFrame) -> DataFrame:
    """Hook each node's larger neighbours to its smallest one, then its smaller neighbours and the node itself.

    After the first step `a` is the larger end of every link, so the second one needs
    no link from both ends. It moves the smaller neighbours; the smallest one's row is the node's own.
    """
    both = links.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    larger = _hooked(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
    moved = F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a"))
    return _hooked(larger).select(moved.alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it reaches, for every linked node.

    `links` has columns `a` and `b`. Every round is written to the shared folder;
    rounds grow with the logarithm of the longest path.
    """
    state = settle(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        seen = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if tuple(seen) == before:
            break
        before = tuple(seen)
        state = settle(_stars(state), "links")
    nodes = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(state.select("b", "b")).distinct()
