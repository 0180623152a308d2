"""Connected components of a link table, wholly as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.staging import staged


def _followed(parents: DataFrame) -> DataFrame:
    """Point every node at the end of its chain of parents."""
    while True:
        above = parents.select(F.col("parent").alias("_up"), F.col("node").alias("parent"))
        higher = parents.select(F.col("node").alias("_up"), F.col("parent").alias("_top"))
        jumped = staged(
            above.join(higher, "_up").select(F.col("parent").alias("node"), F.col("_top").alias("parent"), (F.col("_up") != F.col("_top")).alias("_moved")),
            "component-parents",
        )
        parents = jumped.select("node", "parent")
        if jumped.where("_moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a, b).

    The component is its smallest node.  Each round hooks every node to its
    smallest neighbour, follows the hooks to their ends and contracts the
    links to what still joins different ends; the count of ends at least
    halves each time.  Links may repeat, run either way or join a node to
    itself.
    """
    left = staged(links.select("a", "b").where("a <> b").distinct(), "component-links")
    roots = None
    while True:
        both = left.union(left.select("b", "a"))
        hooked = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near"))
        parents = _followed(staged(hooked.select("node", F.least("node", "_near").alias("parent")), "component-parents"))
        if roots is None:
            roots = parents
        else:
            moved = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_root"))
            roots = staged(
                roots.join(moved, "parent", "left").select("node", F.coalesce("_root", "parent").alias("parent")),
                "component-roots",
            )
        start = parents.select(F.col("node").alias("a"), F.col("parent").alias("_a"))
        end = parents.select(F.col("node").alias("b"), F.col("parent").alias("_b"))
        left = staged(
            left.join(start, "a").join(end, "b").where("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(),
            "component-links",
        )
        if left.isEmpty():
            return roots.select("node", F.col("parent").alias("component"))
