"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer by the pointer of the node it points to."""
    above = pointers.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
    return pointers.join(above, "parent").select("id", F.col("above").alias("parent"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each id with a link to the smallest id that links lead to.

    ``links`` has two long columns, ``a`` and ``b``; rows that link an id with
    itself or hold a null are ignored.  Returns ``id`` and ``component``.

    Each round points every node to its smallest neighbour, follows those
    pointers, and replaces the ends of all links by what they point to.  Links
    inside a merged group vanish, so the table shrinks geometrically, chains
    and stars alike.  All steps are joins and aggregations with partial sums;
    no component is ever gathered in one task.
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = staged(links.where("a <> b").select(low, high).distinct(), "links")
    labels = None
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = staged(ends.groupBy(F.col("a").alias("id"))
                          .agg(F.least(F.min("a"), F.min("b")).alias("parent")), "pointers")
        pointers = staged(_follow(_follow(pointers)), "pointers")
        if labels is None:
            labels = pointers.withColumnRenamed("parent", "component")
        else:
            moved = pointers.select(F.col("id").alias("component"), "parent")
            labels = staged(labels.join(moved, "component", "left")
                            .select("id", F.coalesce("parent", "component").alias("component")), "labels")
        to_a = pointers.select(F.col("id").alias("a"), F.col("parent").alias("new_a"))
        to_b = pointers.select(F.col("id").alias("b"), F.col("parent").alias("new_b"))
        links = links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
        links = staged(links.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "links")
        if links.isEmpty():
            return labels
