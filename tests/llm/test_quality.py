"""Ordinal regression recovers known model parameters and grades held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, repeat, when

from tests.llm.samples import DOCS_SCHEMA, prose
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillhouse.llm.examples import sample_labelled_documents
from tillhouse.llm.quality import drop_low_quality, fit_quality, with_quality
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.regression import fit_cumulative_link

LABELS_SCHEMA = "doc_id bigint, quality int"
QUALITY_COLUMNS = ("expected_grade", "tail_probability", "selected")


def make_corrupted_text(seed, grade):
    """Generate deliberately corrupted prose. Lower grades (0 to 3) have more uppercase words ending in "!!"."""
    words = enumerate(prose(seed).split())
    return " ".join(
        word if position % 3 < grade else f"{word.upper()}!!"
        for position, word in words
    )


@pytest.fixture(scope="module")
def graded(table):
    return table(
        f"{DOCS_SCHEMA}, quality int",
        *[(seed, make_corrupted_text(seed, seed % 4), seed % 4) for seed in range(400)],
    )


@pytest.fixture(scope="module")
def model(graded):
    return fit_quality(
        sample_labelled_documents(graded, graded.where("doc_id < 200"), "quality")
    )


def test_fit_recovers_weights_and_thresholds_from_simulated_ratings():
    rng = np.random.default_rng(0)
    feature_values = rng.normal(size=(20_000, 2))
    ranks = np.searchsorted(
        [-1, 0.5, 2], feature_values @ [1.5, -0.7] + rng.logistic(size=20_000)
    )
    feature_indices = RaggedArray(np.tile([0, 1], 20_000), np.arange(0, 40_001, 2))
    weights, thresholds = fit_cumulative_link(
        feature_indices, feature_values.ravel(), ranks, ridge=0.1
    )
    assert [*weights, *thresholds] == pytest.approx([1.5, -0.7, -1, 0.5, 2], abs=0.08)


def test_predicts_grades_of_held_out_documents(graded, model):
    result_df = with_quality(graded.where("doc_id >= 200"), model, min_grade=2)
    rows = result_df.collect()
    assert np.mean([abs(row.expected_grade - row.quality) for row in rows]) < 0.2
    assert np.mean([row.selected == (row.quality >= 2) for row in rows]) > 0.97
    assert (np.diff(model.thresholds) > 0).all()
    assert "Exchange" not in get_physical_plan(result_df)


def test_end_of_long_text_affects_grade(table, model):
    text = " ".join(
        [prose(1, 500), *[make_corrupted_text(seed, 0) for seed in range(500)]]
    )
    assert (
        with_quality(table(DOCS_SCHEMA, (1, text)), model).first().expected_grade < 1.5
    )


def test_handles_edge_case_documents(odd_docs, no_docs, model):
    result_df = with_quality(odd_docs, model)
    assert (
        collect_sorted_rows(
            result_df.where("doc_id IN (1, 2, 3)").select(
                "expected_grade", "tail_probability"
            )
        )
        == [(0, 0)] * 3
    )
    assert (
        collect_sorted_rows(
            result_df.where("doc_id IN (4, 5) OR doc_id IS NULL").select("selected")
        )
        == [(True,)] * 5
    )
    assert result_df.columns.count("selected") == 1
    assert_same_rows(
        drop_low_quality(odd_docs, model).drop("selected"),
        result_df.where("selected").drop(*QUALITY_COLUMNS),
    )
    assert with_quality(no_docs, model).isEmpty()


def test_sampling_respects_limits_and_skips_invalid_labels(table, graded):
    assert (
        sample_labelled_documents(graded, graded, "quality", max_examples=7).count()
        == 7
    )
    sample_df = sample_labelled_documents(graded, graded, "quality", max_bytes=2000)
    assert 0 < sample_df.agg(F.sum(octet_length("text"))).first()[0] <= 2000
    oversized_df = graded.withColumn(
        "text", when(graded.doc_id > 2, repeat("text", 10)).otherwise(graded.text)
    )
    assert (
        sample_labelled_documents(
            oversized_df, graded, "quality", max_bytes=2000
        ).count()
        == 3
    )
    docs_df = table(DOCS_SCHEMA, (1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"))
    labels_df = table(
        LABELS_SCHEMA, (1, 0), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs_df, labels_df, "quality").drop("draw")
    ) == [(0, ""), (1, "b")]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], (None, 1, True)), ([(1, 0)], (0, 0, False)), ([(1, 2)], (2, 1, True))],
)
def test_fits_constant_model_with_too_few_grades(table, labels, expected):
    docs_df = table(DOCS_SCHEMA, (1, "some words"))
    constant_model = fit_quality(
        sample_labelled_documents(docs_df, table(LABELS_SCHEMA, *labels), "quality")
    )
    assert collect_sorted_rows(
        with_quality(docs_df, constant_model).select(*QUALITY_COLUMNS)
    ) == [expected]
