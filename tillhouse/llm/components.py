"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join of two materialized tables, so adaptive query execution can split partitions
skewed by high-degree nodes. The number of steps is logarithmic in the number of nodes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tillhouse.llm.frames import store, store_with_metric
from tillhouse.operators.joins import lookup_join


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node reachable from it as ``component``.

    ``node_pairs`` is a two-column edge list. Edge direction, duplicates, nulls and self-loops are ignored.
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    edges = node_pairs.select(
        greatest(*node_pairs.columns).alias("high"),
        least(*node_pairs.columns).alias("low"),
    )
    for is_large_star in itertools.cycle((True, False)):
        edges = store(edges.where(high != low).distinct())
        endpoints = edges.select(explode(array(high, low)).alias("node"), low)
        # In a star forest, each node has either a single edge, to a smaller node, or no edges to smaller nodes.
        is_converged = (count("*") == 1) | (F.min(low) == col("node"))
        summary = endpoints.groupBy("node").agg(
            F.min(low).alias("lowest"), is_converged.alias("is_settled")
        )
        nodes, num_unconverged = store_with_metric(
            summary, count_if(~col("is_settled"))
        )
        if not num_unconverged:
            return nodes.select("node", lowest.alias("component"))
        joined = edges.join(
            nodes.hint("merge"), (low if is_large_star else high) == col("node")
        )
        new_high = high if is_large_star else when(low == lowest, high).otherwise(low)
        edges = joined.select(new_high.alias("high"), lowest.alias("low"))


def with_component_minima(
    nodes: DataFrame, edges: DataFrame, **values: Column
) -> DataFrame:
    """Add the minimum of each of ``values`` over the connected component that each ``node`` belongs to."""
    labelled = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    labelled = store(labelled.withColumn("component", coalesce("component", "node")))
    minima = labelled.groupBy("component").agg(
        *[F.min(value).alias(name) for name, value in values.items()]
    )
    return lookup_join(labelled, minima, ["component"]).drop("component")
