"""Exact set similarity join using metric-space partitioning on Jaccard distance.

A region holds *query* rows (flagged ``asks``) and *candidate* rows (``answers``); every match of a query row is a
candidate in the same region. Pivots partition a region into Voronoi cells. A row is a query only in the cell of its
nearest pivot, and is replicated as a candidate to every cell whose window contains it. The triangle inequality
guarantees that no match is missed, and since each row is a query in only one cell, no link is counted twice.

Regions are split recursively, first through shuffles until each fits in one task and then within that task. A region
that pivots cannot shrink, such as a dense cluster of near-duplicates, is tiled across many tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.frames import store
from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_weight
from tillhouse.operators.joins import Lookup, union_all

# A row's cost is its element count plus COST_PER_ROW, so this limit bounds both the rows and the elements per task.
MAX_TASK_COST = 1_500_000
COST_PER_ROW = 1_000
NUM_PIVOTS = 32
LEAF_ROWS = 8
# A cell is split again only if it holds less than this fraction of its region.
MAX_SPLIT_RATIO = 0.8
_EPSILON = 1e-9
_MAX_MATRIX_CELLS = 2_000_000
# Number of matrix product cells that cost as much as counting one pair directly.
_CELLS_PER_PAIR = 256


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes, counting frequent elements by matrix product and rare ones pair by pair."""
    codes, elements = pd.factorize(np.concatenate([left.values, right.values]))

    def build_postings(sets: RaggedArray, set_codes: np.ndarray) -> RaggedArray:
        return RaggedArray(
            sets.owners()[np.argsort(set_codes)],
            lengths_to_offsets(np.bincount(set_codes, minlength=len(elements))),
        )

    def to_incidence_matrix(postings: RaggedArray, num_sets: int) -> np.ndarray:
        matrix = np.zeros((num_sets, len(postings)), np.float32)
        matrix[postings.values, postings.owners()] = 1
        return matrix

    left_postings = build_postings(left, codes[: len(left.values)])
    right_postings = build_postings(right, codes[len(left.values) :])
    counts = np.zeros((len(left), len(right)), np.int32)
    pair_counts = left_postings.lengths * right_postings.lengths
    is_frequent = pair_counts * _CELLS_PER_PAIR >= counts.size
    frequent = np.flatnonzero(is_frequent)
    rare = np.flatnonzero(~is_frequent & (pair_counts > 0))
    for batch in slice_by_weight(
        np.full(len(frequent), len(left) + len(right)), _MAX_MATRIX_CELLS
    ):
        rows = left_postings.take(frequent[batch])
        columns = right_postings.take(frequent[batch])
        counts += (
            to_incidence_matrix(rows, len(left))
            @ to_incidence_matrix(columns, len(right)).T
        ).astype(np.int32)
    for batch in slice_by_weight(pair_counts[rare], _MAX_MATRIX_CELLS):
        rows = left_postings.take(rare[batch])
        columns = right_postings.take(np.repeat(rare[batch], rows.lengths))
        flat_indices = (
            np.repeat(rows.values * len(right), columns.lengths) + columns.values
        )
        np.add.at(counts.reshape(-1), flat_indices, np.int32(1))
    return counts


class Region:
    """The sets processed by one task. Methods accept and return row indices."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        self._sets = RaggedArray.from_arrow(table["elements"])
        self._sizes = table["size"].to_numpy()
        self._similarity = threshold
        self._radius = float(1 - threshold)
        # Rows beyond this distance from all pivots form an outer cell, so that no window extends to disjoint sets.
        self._reach = max(0.9 - self._radius, self._radius)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard distance matrix."""
        overlap = intersection_sizes(self._sets.take(left), self._sets.take(right))
        return 1 - overlap / (self._sizes[left, None] + self._sizes[right] - overlap)

    def links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the adjacency matrix of distinct rows that meet the threshold, using exact integer arithmetic."""
        numerator, denominator = self._similarity.as_integer_ratio()
        scaled_overlap = intersection_sizes(
            self._sets.take(left), self._sets.take(right)
        ) * np.int64(numerator + denominator)
        scaled_overlap -= numerator * self._sizes[right]
        return (scaled_overlap >= numerator * self._sizes[left, None]) & (
            left[:, None] != right
        )

    def cells(
        self, rows: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's assigned cell and the window membership matrix. The last cell is the outer cell."""
        # Nearby pivots would have the same rows in their windows, so keep only the first.
        is_redundant = np.tril(self.distances(pivots, pivots) <= self._reach, -1).any(
            axis=1
        )
        distances = self.distances(rows, pivots[~is_redundant])
        min_distance = distances.min(axis=1)
        assignments = np.where(
            min_distance <= self._reach, distances.argmin(axis=1), distances.shape[1]
        )
        window_bound = (
            np.minimum(min_distance + 2 * self._radius, self._reach + self._radius)
            + _EPSILON
        )
        is_outer = min_distance >= self._reach - self._radius - _EPSILON
        return assignments, np.column_stack(
            [distances <= window_bound[:, None], is_outer]
        )

    def leaves(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Partition recursively and yield the query and candidate rows of each cell not worth splitting further."""
        if min(len(queries), len(candidates)) <= LEAF_ROWS:
            yield queries, candidates
            return
        pivots = np.random.default_rng(len(queries)).permutation(queries)[:NUM_PIVOTS]
        rows = np.union1d(queries, candidates)
        assignments, windows = self.cells(rows, pivots)
        assignments = assignments[np.searchsorted(rows, queries)]
        windows = windows[np.searchsorted(rows, candidates)]
        for cell in np.unique(assignments):
            child = queries[assignments == cell], candidates[windows[:, cell]]
            yield from (
                self.leaves(*child)
                if len(child[1]) < MAX_SPLIT_RATIO * len(candidates)
                else [child]
            )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Update ``roots`` in place until all rows connected in ``adjacency`` share a root."""
    while True:
        previous_roots = roots.copy()
        for src, dst, matrix in ((left, right, adjacency), (right, left, adjacency.T)):
            np.minimum.at(
                roots, roots[src], np.where(matrix, roots[dst], len(roots)).min(axis=1)
            )
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]
        if (roots == previous_roots).all():
            return


def _split(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Partition oversized regions into Voronoi cells. Each chunk of a region is processed in its own task."""
    pivot_window = Window.partitionBy("region").orderBy(
        xxhash64("region", "node"), "node"
    )
    pivots = (
        members.where("asks")
        .withColumn("pivot", row_number().over(pivot_window))
        .where(col("pivot") <= NUM_PIVOTS)
    )
    pivots = pivots.withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
    chunks = (
        members.withColumn("pivot", lit(0))
        .unionByName(pivots)
        .withColumn("cell", lit(0).cast("bigint"))
    )

    def assign_cells(table: pa.Table) -> pa.Table:
        table = table.sort_by("pivot")
        is_pivot = table["pivot"].to_numpy() > 0
        assignments, windows = Region(table, threshold).cells(
            np.flatnonzero(~is_pivot), np.flatnonzero(is_pivot)
        )
        rows, cells = np.nonzero(windows)
        is_query = table["asks"].to_numpy()[rows] & (assignments[rows] == cells)
        return (
            table.drop(["asks", "cell"])
            .take(rows)
            .append_column("asks", [is_query])
            .append_column("cell", [cells])
        )

    cells = chunks.groupBy("region", "chunk").applyInArrow(
        assign_cells, chunks.schema.toNullable()
    )
    subregions = cells.withColumns(
        {"region": concat_ws("/", "region", "cell"), "parent_load": col("load")}
    )
    return subregions.drop("load", "chunks", "chunk", "pivot", "cell")


def _join_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each region, with one task per pair of query chunk and candidate chunk."""
    chunk = col("chunk")
    num_chunks = col("chunks")
    tile = col("tile")
    candidate_tiles = sequence(chunk, num_chunks * num_chunks - 1, num_chunks)
    combined_tiles = array_union(
        candidate_tiles, sequence(chunk * num_chunks, (chunk + 1) * num_chunks - 1)
    )
    tiles = members.withColumn(
        "tile", explode(when(col("asks"), combined_tiles).otherwise(candidate_tiles))
    )
    roles = {
        "asks": col("asks") & (floor(tile / num_chunks) == chunk),
        "answers": tile % num_chunks == chunk,
    }

    def join_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        region = Region(table, threshold)
        nodes = table["node"].to_numpy()
        weights = table["weight"].to_numpy()
        roots = np.arange(len(table), dtype=np.int32)
        link_counts = np.zeros(len(table), np.int64)
        for queries, candidates in region.leaves(
            *(np.flatnonzero(table[role].to_numpy()) for role in ("asks", "answers"))
        ):
            if len(queries) and len(candidates):
                adjacency = region.links(queries, candidates)
                link_counts[queries] = np.einsum(
                    "ij,j->i", adjacency, weights[candidates]
                )
                _merge_components(roots, queries, candidates, adjacency)
        result = pa.table(
            {"node": nodes, "partner": nodes[roots], "links": link_counts}
        )
        return result.filter((link_counts > 0) | (nodes[roots] != nodes))

    tile_rows = tiles.withColumns(roles).select(
        "region", "tile", "node", "size", "weight", "elements", *roles
    )
    return tile_rows.groupBy("region", "tile").applyInArrow(
        join_tile, "node bigint, partner bigint, links bigint"
    )


def voronoi_join(
    sets: DataFrame, threshold: Fraction, *, task_load: int = MAX_TASK_COST
) -> DataFrame:
    """Link the sets within each ``region`` whose Jaccard similarity is at least ``threshold``.

    ``sets`` has a unique bigint ``node``, a ``region``, a ``weight``, the set's ``size`` and its ``elements``;
    elements unique to one set may be omitted. Matching pairs are never materialized as rows. Instead, the result has
    edges from ``node`` to ``partner`` that form the same connected components as the similarity graph, and a node's
    ``links`` sum to the total weight of all sets that match it.
    """
    members = sets.select(
        col("region").cast("string"),
        "node",
        "size",
        "weight",
        col("elements").cast("array<bigint>"),
        lit(True).alias("asks"),
        lit(None).cast("bigint").alias("parent_load"),
    )
    load, leaf_regions = col("load"), []
    can_split = coalesce(
        load < MAX_SPLIT_RATIO * F.max("parent_load"), lit(True)
    ) & F.max("asks")
    while True:
        members = store(members)
        region_loads = members.groupBy("region").agg(
            F.sum(size("elements") + COST_PER_ROW).alias("load"),
            can_split.alias("splits"),
        )
        oversized = Lookup(region_loads.where(load > task_load), ["region"])
        chunked = oversized.attach_to(members).withColumn(
            "chunks", coalesce(ceil(load / task_load), lit(1))
        )
        chunked = chunked.withColumn("chunk", pmod(xxhash64("node"), "chunks")).fillna(
            {"splits": False}
        )
        leaf_regions.append(chunked.where(~col("splits")))
        if oversized.is_empty or oversized.table.where("splits").isEmpty():
            return _join_tiles(union_all(leaf_regions), threshold)
        members = _split(chunked.where("splits").drop("splits"), threshold)
