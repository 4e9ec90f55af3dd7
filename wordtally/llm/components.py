"""Connected components of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: one row (node, root) per id in ``links``.

    ``links`` has columns a and b; repeated, reversed and self links do no harm. In each round
    every id points to its smallest neighbour, pointers are followed one step further, and links
    are redrawn between the ids pointed to. The ids left at least halve, so rounds grow with the
    logarithm of the input. An id without a link to another id gives no row.
    """
    edges = links.select("a", "b").where("a <> b").distinct()
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("root"))
        above = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
        parent = parent.join(above, "root").select("node", F.col("top").alias("root")).checkpoint()
        if labels is None:
            labels = parent
        else:
            moved = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
            labels = labels.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        edges = (
            edges.join(parent.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(parent.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct().checkpoint()
        )
        if edges.isEmpty():
            return labels
