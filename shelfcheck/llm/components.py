"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import staged


def _stars(pairs: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node around it."""
    if large:
        around = pairs.union(pairs.select("b", "a")).toDF("a", "b")
    else:
        around = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a long, b long) with their component.

    Returns node and root, the smallest node that it reaches. Nodes that are
    their own root are left out, as are links with a null end. Each round keeps
    one row per node or less once stars have formed, and is written to the
    shared folder; the number of rounds grows with the logarithm of a
    component's width.
    """
    pairs = staged(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        pairs = staged(_stars(_stars(pairs, large=True), large=False), "links")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
