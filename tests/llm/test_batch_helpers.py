"""Tests for the array helpers and connected components against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import reference_components, shingles
from tests.support import collect_sorted_rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import make_text_udf, with_struct_fields
from tillhouse.llm.ragged import RaggedArray, slice_by_weight
from tillhouse.llm.suffixes import suffix_array
from tillhouse.llm.words import Words, shingle_counts

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aAbÉé\0 \n\t😀", "longer-than-8"]), max_size=40).map(
        "".join
    ),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_python_split(texts):
    words = Words(pa.array(texts))
    expected = [text.encode().split() for text in texts]
    flat_words = [word.decode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )
    assert RaggedArray.code_points(pa.array(texts)).to_arrow().to_pylist() == [
        list(map(ord, text)) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, size):
    hashes, counts = shingle_counts(pa.array(texts), size)
    actual = hashes.to_arrow().to_pylist()
    expected = [Counter(shingles(text, size)) for text in texts]
    assert sorted(counts) == sorted(
        count for doc_counts in expected for count in doc_counts.values()
    )
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**25]), max_size=80), st.integers(1, 40))
def test_suffixes_are_sorted_and_ranked_to_the_given_depth(symbols, depth):
    order, ranks = suffix_array(np.array(symbols, int), depth)
    prefixes = [
        tuple((symbols + [0] * depth)[start : start + depth])
        for start in range(len(symbols))
    ]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    assert len(set(zip(prefixes, ranks))) == len(set(prefixes)) == len(set(ranks))


def test_slice_by_weight_respects_limit_and_covers_all_items():
    assert list(slice_by_weight(np.array([2, 2, 9, 0, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_text_udf_receives_size_limited_batches_of_valid_utf8(spark):
    batch_size_udf = make_text_udf(
        lambda texts: {"seen": texts, "batch": [len(texts)] * len(texts)},
        "seen string, batch int",
        max_bytes=4,
    )
    df = spark.sql(
        "SELECT explode(array('ab', NULL, 'cd', 'efghi', string(X'FF'))) AS text"
    )
    actual = collect_sorted_rows(
        with_struct_fields(df, batch_size_udf("text")).drop("text")
    )
    assert actual == [("", 3), ("ab", 3), ("cd", 3), ("efghi", 1), ("�", 1)]


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(1)
    chain = rng.sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(200, 300)]]
    edges += [(rng.randrange(-40, 0), rng.randrange(40)) for _ in range(45)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table("a bigint, b bigint", *edges, *edges[:5], (777, 777), (None, 778))
    )
    assert collect_sorted_rows(actual) == sorted(expected.items())
