"""Trees stored as adjacency lists (one parent per node).

Walks are level-by-level frontier joins: each level is one equi-join of the
frontier with the child links, minus the nodes already visited for the same
seed, and is written with a reliable ``checkpoint`` (to the folder named by
``spark.checkpoint.dir``) so lineage stays one level deep and a lost executor
recomputes one level only.  The Spark driver loops once per tree level, never per
row; visited-set subtraction makes cycles end the walk.  The child links are
written once, and levels are joined by merging: a broadcast would send the links
through the Spark driver again at every level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import code


def resolve_parents(nodes: DataFrame, id_col: str = "task_id", parent_col: str = "parent_id") -> DataFrame:
    """Add ``_id`` and ``_parent`` (codes trimmed, upper-cased).

    A parent id that names no node becomes null, so that node is a root.
    """
    with_ids = nodes.withColumn("_id", code(id_col)).withColumn("_parent_raw", code(parent_col))
    known = with_ids.select(F.col("_id").alias("_known")).distinct()
    out = with_ids.join(known, with_ids["_parent_raw"] == known["_known"], "left")
    return (out.withColumn("_parent", F.when(F.col("_known").isNotNull(), F.col("_parent_raw")))
            .drop("_known", "_parent_raw"))


def descendants(edges: DataFrame, seeds: DataFrame, seed_key: str,
                carry: Sequence[str] = (), max_depth: int | None = None) -> DataFrame:
    """All nodes below each seed, with the depth at which they are first met.

    ``edges`` has ``_id`` and ``_parent``; ``seeds`` has ``seed_key``, ``_id``
    and the ``carry`` columns, which every descendant inherits from its seed.
    Returns one row per ``seed_key`` and node (the seeds themselves at depth
    0).  A node reachable on several paths keeps its smallest depth; when two
    paths of one seed key meet at the same depth, the smallest carried values
    win, so the result is deterministic.
    """
    links = (edges.where(F.col("_parent").isNotNull())
             .select(F.col("_parent").alias("_from"), F.col("_id").alias("_to")).checkpoint().hint("merge"))
    carry = list(carry)

    def one_per_node(df: DataFrame) -> DataFrame:
        if not carry:
            return df.dropDuplicates([seed_key, "_id"])
        best = F.min(F.struct(*[F.col(c) for c in carry])).alias("_best")
        return (df.groupBy(seed_key, "_id", "depth").agg(best)
                .select(seed_key, "_id", "depth", *[F.col("_best")[c].alias(c) for c in carry]))

    level = one_per_node(
        seeds.select(seed_key, "_id", F.lit(0).alias("depth"), *carry)
        .groupBy(seed_key, "_id", *carry).agg(F.min("depth").alias("depth"))
        .select(seed_key, "_id", "depth", *carry)).checkpoint()
    levels = [level]
    visited = level.select(seed_key, "_id")
    depth = 0
    while max_depth is None or depth < max_depth:
        step = (level.join(links, level["_id"] == links["_from"])
                .select(seed_key, F.col("_to").alias("_id"), F.lit(depth + 1).alias("depth"), *carry))
        step = one_per_node(step).join(visited.hint("merge"), [seed_key, "_id"], "left_anti").checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
        visited = visited.unionByName(step.select(seed_key, "_id"))  # both sides are checkpointed
        level = step
        depth += 1
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out


def roots(nodes: DataFrame) -> DataFrame:
    """For nodes with ``_id``/``_parent``: ``_id``, ``_root`` and ``depth``.

    Nodes whose parent chain enters a cycle never reach a root and get null
    root and depth.  Each round doubles the distance a node looks up, so the
    number of rounds is the logarithm of the greatest depth.
    """
    top = F.col("_parent").isNull()
    state = nodes.select("_id", F.coalesce("_parent", "_id").alias("_root"),
                         F.when(top, 0).otherwise(1).cast("long").alias("depth"), top.alias("_done")).checkpoint()
    state = state.join(state.where("_done").select(F.col("_id").alias("_top")), F.col("_root") == F.col("_top"), "left")
    state = state.select("_id", "_root", "depth", F.col("_top").isNotNull().alias("_done")).checkpoint()
    left = None
    while (now := state.where("NOT _done").count()) and now != left:
        left = now
        above = state.select(F.col("_id").alias("_a_id"), F.col("_root").alias("_a_root"),
                             F.col("depth").alias("_a_depth"), F.col("_done").alias("_a_done"))
        further = state.where("NOT _done").join(above, F.col("_root") == F.col("_a_id")).select(
            "_id", F.col("_a_root").alias("_root"), (F.col("depth") + F.col("_a_depth")).alias("depth"),
            F.col("_a_done").alias("_done"))
        state = state.where("_done").unionByName(further).checkpoint()
    found = F.col("_done")
    return state.select("_id", F.when(found, F.col("_root")).alias("_root"),
                        F.when(found, F.col("depth")).cast("int").alias("depth"))


def subtree_totals(nodes: DataFrame, value: str) -> DataFrame:
    """Number of nodes and sum of ``value`` in each node's subtree, itself included.

    ``nodes`` has ``_id``, ``_parent`` and ``value``, and no cycles.  A node
    first knows itself, then its subtree down to 1, 3, 7, ... levels below: in
    each round it adds what the nodes just below that know.  One row per node
    is all that is ever kept.
    """
    state = nodes.select("_id", F.col("_parent").alias("_jump"), F.lit(1).cast("long").alias("nodes"),
                         F.col(value).cast("decimal(38,4)").alias("total")).checkpoint()
    while not state.where(F.col("_jump").isNotNull()).isEmpty():
        below = state.where(F.col("_jump").isNotNull()).groupBy(F.col("_jump").alias("_b_id")).agg(
            F.sum("nodes").alias("_b_nodes"), F.sum("total").alias("_b_total"))
        above = state.select(F.col("_id").alias("_a_id"), F.col("_jump").alias("_a_jump"))
        state = (state.join(below, F.col("_id") == F.col("_b_id"), "left")
                 .join(above, F.col("_jump") == F.col("_a_id"), "left").select(
                     "_id", F.col("_a_jump").alias("_jump"), (F.col("nodes") + F.coalesce("_b_nodes", F.lit(0))).alias("nodes"),
                     (F.col("total") + F.coalesce("_b_total", F.lit(0))).cast("decimal(38,4)").alias("total"))).checkpoint()
    return state.select("_id", "nodes", "total")


def leaves(nodes: DataFrame, id_col: str = "task_id", parent_col: str = "parent_id") -> DataFrame:
    """Rows whose id (trimmed, upper-cased) equals no row's parent id."""
    parents = nodes.where(F.col(parent_col).isNotNull()).select(code(parent_col).alias("_p")).distinct()
    return nodes.join(parents, code(id_col) == parents["_p"], "left_anti")


def cycle_members(nodes: DataFrame) -> DataFrame:
    """Nodes that are their own ancestor, with ``cycle_size`` and ``cycle_id``.

    Each round doubles the distance that every node looks up.  Nodes whose
    chain has ended by then drop out.  Once the distance is at least the
    number of nodes left, all of those look at a node on a cycle, and every
    node of a cycle is looked at: these are the members.  Another doubling
    among them finds each cycle's smallest member.  Both take about the
    logarithm of the longest chain in rounds.
    """
    def hop(state: DataFrame, *keep: F.Column) -> DataFrame:
        above = state.select(*[F.col(c).alias(f"_h{c}") for c in state.columns])
        return state.join(above, F.col("_up") == F.col("_h_id")).select("_id", F.col("_h_up").alias("_up"), *keep).checkpoint()

    state = nodes.where(F.col("_parent").isNotNull()).select("_id", F.col("_parent").alias("_up")).checkpoint()
    span = 1
    while (n := state.count()) > span:
        state, span = hop(state), 2 * span
    members = state.select(F.col("_up").alias("_id")).distinct()
    state = nodes.join(members, "_id", "left_semi").select(
        "_id", F.col("_parent").alias("_up"), F.col("_id").alias("_min")).checkpoint()
    n, span = state.count(), 1  # members that the minimum covers
    while span < n:
        state, span = hop(state, F.least("_min", "_h_min").alias("_min")), 2 * span
    sizes = state.groupBy("_min").agg(F.count(F.lit(1)).cast("int").alias("cycle_size"))
    return state.join(sizes, "_min").select("_id", "cycle_size", F.col("_min").alias("cycle_id"))
