"""Graph queries: bounded walks as breadth-first frontier joins, and groups of linked nodes.

Each hop is one equi-join of the frontier's last node with the edge table;
paths are carried as arrays, so cycle checks are array expressions and no
hop ever needs more than the current frontier and the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.session import storage_root


def bounded_walks(starts: DataFrame, edges: DataFrame, max_hops: int, simple: bool = False,
                  extra: dict | None = None) -> DataFrame:
    """All walks of 1..``max_hops`` edges from ``starts`` (column ``node``) over ``edges`` (``src``, ``dst``).

    Returns ``path`` (array of nodes) and ``hops``; with ``simple`` a node may
    not repeat (the frontier drops revisits at each hop).  ``extra`` maps an
    output name to an edge column to sum along the walk (e.g. minutes) and
    edge columns to collect (as ``<name>_list``).
    """
    extra = extra or {}
    e = edges.select("src", "dst", *extra.values())
    frontier = starts.select(F.array("node").alias("path"), *[F.lit(0).cast("bigint").alias(k) for k in extra])
    out = None
    for hop in range(1, max_hops + 1):
        step = frontier.join(e, F.element_at("path", -1) == F.col("src")).select(
            F.concat("path", F.array("dst")).alias("path"), *[(F.col(k) + F.col(v)).alias(k) for k, v in extra.items()])
        if simple:
            step = step.where(F.size(F.array_distinct("path")) == F.size("path"))
        step = step.withColumn("hops", F.lit(hop))
        out = step if out is None else out.unionByName(step)
        frontier = step.drop("hops")
    return out


def linked_groups(members: DataFrame) -> DataFrame:
    """(node, group_id) for nodes linked, directly or through others, by sharing a ``link``; the group is its lowest node.

    ``members`` has one row per node and link.  Nodes pass their lowest known node on through their links, and then
    take over what that node itself has found, so long chains shorten by more than one step a round.  No pairs of
    nodes are ever formed, however many share a link.
    """
    storage_root(members.sparkSession)
    members = members.select("node", "link").distinct().checkpoint()
    groups = members.select("node", F.col("node").alias("group_id")).distinct()
    while True:
        lowest = members.join(groups, "node").groupBy("link").agg(F.min("group_id").alias("group_id"))
        near = members.join(lowest, "link").groupBy("node").agg(F.min("group_id").alias("near"))
        known = groups.select(F.col("node").alias("near"), F.col("group_id").alias("far"))
        step = near.join(known, "near").join(groups, "node").select(
            "node", F.least("near", "far").alias("group_id"), (F.least("near", "far") != F.col("group_id")).alias("moved")).checkpoint()
        groups = step.drop("moved")
        if step.where("moved").isEmpty():
            return groups
