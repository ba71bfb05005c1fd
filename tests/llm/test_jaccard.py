"""Tests that the pivot-based similarity join returns the same pairs and groups as a brute-force comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    DOCS_SCHEMA,
    LONG_TEXT,
    replace_random_words,
    reference_components,
    prose,
    shingles,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.voronoi import (
    COST_PER_ROW,
    MAX_TASK_COST,
    Region,
    intersection_sizes,
    voronoi_join,
)


def brute_force_similar_pairs(sets, threshold):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def make_overlapping_sets(seed, count=300):
    """Generate overlapping integer ranges as sets, so that similar pairs cross every Voronoi cell boundary."""
    rng = random.Random(seed)
    starts = (rng.randrange(2 * count) for _ in range(count))
    return [set(range(start, start + rng.randint(25, 30))) for start in starts]


def test_intersection_sizes_count_frequent_and_rare_elements():
    sets = [{-1, *members} for members in make_overlapping_sets(0)]
    ragged = RaggedArray.from_arrow(pa.array(map(list, sets)))
    assert intersection_sizes(ragged, ragged).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]


@pytest.mark.parametrize(
    "similarity", [Fraction(1), Fraction(4, 5), Fraction(3, 5), Fraction(1, 10)]
)
def test_voronoi_cells_cover_each_similar_pair_once_and_prune_most_candidates(
    similarity,
):
    sets = make_overlapping_sets(1)
    region = Region(
        pa.table({"elements": list(map(list, sets)), "size": list(map(len, sets))}),
        similarity,
    )
    leaves = list(region.leaves(np.arange(len(sets)), np.arange(len(sets))))
    actual = [
        (left[i], right[j])
        for left, right in leaves
        for i, j in np.argwhere(region.links(left, right))
    ]
    assert sorted(actual) == sorted(
        pair
        for i, j in brute_force_similar_pairs(sets, similarity)
        for pair in ((i, j), (j, i))
    )
    assert (
        similarity < Fraction(4, 5)
        or sum(len(a) * len(b) for a, b in leaves) < len(sets) ** 2 / 5
    )


def test_region_exceeding_task_load_is_split_and_tiled(table):
    sets = make_overlapping_sets(2, 120) + [
        {*range(1000, 1030), 2000 + offset} for offset in range(70)
    ]
    rows = [
        (node, 0, len(members), 1 + node % 3, list(members))
        for node, members in enumerate(sets)
    ]
    members = table(
        "node bigint, region int, size bigint, weight bigint, elements array<bigint>",
        *rows,
    )
    actual = collect_sorted_rows(
        voronoi_join(members, Fraction(4, 5), task_load=25 * COST_PER_ROW)
    )
    nodes = range(len(sets))
    edges = brute_force_similar_pairs(sets, Fraction(4, 5))
    assert reference_components(
        nodes, [row[:2] for row in actual]
    ) == reference_components(nodes, edges)
    expected = [
        sum(1 + (i + j - node) % 3 for i, j in edges if node in (i, j))
        for node in nodes
    ]
    assert [
        sum(row[2] for row in actual if row[0] == node) for node in nodes
    ] == expected
    assert len(actual) < len(edges) / 2


@pytest.mark.parametrize(
    ("percent", "task_load"), [(80, MAX_TASK_COST), (50, 20 * COST_PER_ROW)]
)
def test_near_duplicate_groups_match_brute_force(table, percent, task_load):
    passage = prose(0, 80)
    words = prose(1, 400).split()
    texts = [
        replace_random_words(prose(10 + seed % 4, 100), seed, seed % 5)
        for seed in range(80)
    ]
    texts += [f"{passage} {prose(100 + length, length)}" for length in range(0, 90, 3)]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 300, 6)]
    texts += [" ".join(words[:length]) for length in range(16)] + [
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
    ]
    texts += [
        f"{prose(2, half)} no{half}-{i} {prose(3, half)}"
        for half in (20, 40, 41)
        for i in range(6)
    ]
    random.Random(0).shuffle(texts)
    sets = [set(shingles(text)) for text in texts]
    edges = brute_force_similar_pairs(sets, Fraction(percent, 100))
    groups = reference_components(range(len(texts)), edges)
    expected = [
        (n, len(sets[n]), groups[n], sum(n in edge for edge in edges))
        for n in range(len(texts))
    ]
    actual = find_near_duplicate_groups(
        table(DOCS_SCHEMA, *enumerate(texts)),
        threshold=percent / 100,
        task_load=task_load,
    )
    assert collect_sorted_rows(actual) == expected


def test_edge_case_documents(table, odd_docs):
    long_text_variants = table(
        DOCS_SCHEMA, (8, f"{LONG_TEXT} more"), (9, LONG_TEXT[:99_999])
    )
    docs = odd_docs.unionByName(long_text_variants, allowMissingColumns=True)
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs)
        .where("doc_id IS NULL OR doc_id BETWEEN 1 AND 9")
        .drop("n_shingles")
    ) == [
        (None, None, 0),
        *[(doc_id, doc_id, 0) for doc_id in (1, 2, 3)],
        *[(4, 4, 1), (5, 5, 0), (5, 5, 1), (5, 5, 1), (8, 4, 1), (9, 9, 0)],
    ]
    assert_same_rows(
        drop_near_duplicates(docs), docs.where(~col("doc_id").eqNullSafe(8)).distinct()
    )


def test_empty_input_and_invalid_threshold(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicate_groups(no_docs, threshold=0)
