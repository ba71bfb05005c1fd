"""Traverse self-referencing tables: parent-child hierarchies and linked chains.

Both operators use pointer doubling, so a depth of n takes about log2(n) joins. Neither has a depth limit,
and both terminate on tables with cycles. Each iteration is checkpointed, and its stop condition is
computed during that write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, substring, when

from tillhouse.checkpoints import materialize_with_metric


def expand_hierarchy(
    nodes: DataFrame,
    key: str,
    parent_col: str,
    label_col: str,
    *,
    separator: str = " > ",
    path_length: int = 500,
) -> DataFrame:
    """Return ``key``, ``label_col``, ``level`` and ``path`` for every node reachable from a root.

    A root has a null parent and level 0. The path concatenates the labels from the root to the node, truncated
    to ``path_length`` characters. Nodes in a cycle or with a missing parent are excluded, as are their descendants.
    """

    def truncate(path: Column) -> Column:
        return substring(path, 1, path_length)

    # Each node tracks the partial path ending at itself and the next ancestor above that path.
    state = nodes.select(
        key,
        label_col,
        col(parent_col).alias("_above"),
        lit(0).alias("level"),
        truncate(col(label_col)).alias("path"),
    )
    reached_root = col("_above").isNull()
    span = 1
    while True:
        ancestors = state.select(
            col(key).alias("_above"), struct("_above", "level", "path").alias("_upper")
        )
        extended = (
            state.where(~reached_root)
            .join(ancestors, "_above")
            .select(
                key,
                label_col,
                "_upper._above",
                (col("_upper.level") + col("level") + 1).alias("level"),
                truncate(concat("_upper.path", lit(separator), "path")).alias("path"),
            )
        )
        span *= 2
        state, max_level = materialize_with_metric(
            state.where(reached_root).unionByName(extended),
            F.max(when(reached_root, col("level"))),
        )
        # Levels up to span - 1 are now resolved. If the last one is empty, there are no deeper levels.
        if max_level != span - 1:
            return state.where(reached_root).drop("_above")


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, key: str, successor_col: str
) -> DataFrame:
    """Return the nodes reachable from each start node, as ``start``, ``hop`` (1 for the start itself) and ``key``.

    ``start_nodes`` and ``edges`` must have one row per ``key``. A chain ends at a node with a null successor or
    no row in ``edges``, or just before it would revisit a node.
    """
    # Each row records that "node" is "distance" edges from "origin". Visits originate at a start node; jumps originate
    # at any node and all span the same distance. Keeping both in one DataFrame needs only one join per iteration.
    visits = start_nodes.select(
        col(key).alias("origin"), col(key).alias("node"), lit(0).alias("distance")
    )
    jumps = edges.where(col(successor_col).isNotNull()).select(
        col(key).alias("origin"),
        col(successor_col).alias("node"),
        lit(1).alias("distance"),
    )
    state = visits.withColumn("is_jump", lit(False)).unionByName(
        jumps.withColumn("is_jump", lit(True))
    )
    is_visit = ~col("is_jump")
    span = 1
    while True:
        jump_targets = state.where("is_jump").select(
            col("origin").alias("node"), col("node").alias("landing")
        )
        extended = state.join(jump_targets, "node").select(
            "origin",
            col("landing").alias("node"),
            (col("distance") + span).alias("distance"),
            "is_jump",
        )
        min_distances = (
            extended.unionByName(state.where(is_visit))
            .groupBy("origin", "node", "is_jump")
            .agg(F.min("distance").alias("distance"))
        )
        span *= 2
        state, max_distance = materialize_with_metric(
            min_distances, F.max(when(is_visit, col("distance")))
        )
        # A chain with no new node at distance span - 1 has ended or entered a cycle.
        if max_distance != span - 1:
            return state.where(is_visit).select(
                col("origin").alias("start"),
                (col("distance") + 1).alias("hop"),
                col("node").alias(key),
            )
