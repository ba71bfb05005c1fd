"""Score document quality using ordinal regression on hashed text features.

All grades share one weight vector, which produces a score for each text. Ordered thresholds convert that score into
a probability distribution over grades, giving the expected grade and the probability of meeting a minimum grade.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.frames import make_text_udf, with_struct_fields
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.regression import fit_cumulative_link, sigmoid
from tillhouse.llm.words import Words, splitmix64

_SLICE_BYTES = 512 * 1024
# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0". Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256)
for _members, _shape in (
    (string.ascii_lowercase, "a"),
    (string.ascii_uppercase, "A"),
    (string.digits, "0"),
):
    _BYTE_CLASSES[list(_members.encode())] = ord(_shape)
_BYTE_CLASSES[128:] = ord("a")


class QualityModel(NamedTuple):
    """Fitted model parameters: hashed feature weights, grades in ascending order, and the thresholds between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def _extract_features(
    texts: pa.Array, dimensions: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return hashed feature indices and values for each text's words, word shapes and shape bigrams.

    Each value is ``sqrt(feature count / word count)``. A word shape encodes the classes of the word's first, middle
    and last bytes, its length bucket, and whether it repeats the previous word.
    """
    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.offsets[:-1][words.counts > 0]] = 0
        return shifted

    shapes = np.minimum(lengths // 3, 7) * 2 + (hashes == lag(hashes))
    for positions in (words.starts, words.starts + lengths // 2, words.ends - 1):
        shapes = shapes << 7 | _BYTE_CLASSES[words.data[positions]]
    feature_hashes = np.column_stack(
        [hashes, splitmix64(shapes), splitmix64(shapes << 32 | lag(shapes))]
    )
    buckets = ((feature_hashes >> 32) * np.uint64(dimensions) >> 32).astype(np.int32)
    features, counts = RaggedArray(
        buckets.ravel(), words.offsets * feature_hashes.shape[1]
    ).distinct()
    return features, np.sqrt(counts / np.repeat(words.counts, features.lengths)).astype(
        np.float32
    )


def fit_quality(
    examples: DataFrame, *, dimensions: int = 2**16, ridge: float = 0.1
) -> QualityModel:
    """Fit a quality model to the output of ``sample_labelled_documents``.

    Labels are integer grades, where higher is better. Examples with no words are excluded. If there is only one
    grade, the model predicts it for every text. If no examples remain, the model has no grades and accepts every
    text that contains words.
    """

    def featurize(texts: pa.Array) -> dict:
        features, feature_values = _extract_features(texts, dimensions)
        return {
            "features": features.to_arrow(),
            "amounts": RaggedArray(feature_values, features.offsets).to_arrow(),
        }

    featurize_udf = make_text_udf(
        featurize, "features array<int>, amounts array<float>", max_bytes=_SLICE_BYTES
    )
    nonblank_df = examples.where(col("text").rlike(r"\S")).orderBy("draw")
    table = (
        with_struct_fields(nonblank_df, featurize_udf("text")).drop("text").toArrow()
    )
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    features = RaggedArray.from_arrow(table["features"])
    feature_values = RaggedArray.from_arrow(table["amounts"])
    weights, thresholds = fit_cumulative_link(
        features, feature_values.values, ranks, ridge
    )
    return QualityModel(
        np.pad(weights, (0, dimensions - len(weights))), grades, thresholds
    )


def _predict_quality(
    texts: pa.Array, model: QualityModel, min_grade: int, min_probability: float
) -> dict:
    features, feature_values = _extract_features(texts, len(model.weights))
    has_words = features.lengths > 0
    if len(model.grades):
        scores = np.where(
            has_words,
            features.sums(model.weights[features.values] * feature_values),
            -np.inf,
        )
        prob_above = sigmoid(scores[:, None] - model.thresholds)
        prob_at_least = np.column_stack(
            [np.ones(len(texts)), prob_above, np.zeros(len(texts))]
        )
        expected_grade = model.grades[0] + prob_above @ np.diff(model.grades)
        tail_prob = (
            prob_at_least[:, np.searchsorted(model.grades, min_grade)] * has_words
        )
    else:
        expected_grade = [None] * len(texts)
        tail_prob = has_words.astype(float)
    return {
        "expected_grade": expected_grade,
        "tail_probability": tail_prob,
        "selected": tail_prob >= min_probability,
    }


def _make_quality_udf(model: QualityModel, min_grade: int, min_probability: float):
    return make_text_udf(
        lambda texts: _predict_quality(texts, model, min_grade, min_probability),
        "expected_grade double, tail_probability double, selected boolean",
        max_bytes=_SLICE_BYTES,
    )


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Score each document and add ``expected_grade``, ``tail_probability`` and ``selected`` columns.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``selected`` is true if it is at least ``min_probability``.
    Each row is scored independently on its full text, without a shuffle, so duplicate rows get identical grades.
    Text that is null, empty or has no words gets the lowest grade and probability 0. Existing columns with these
    three names are overwritten; all others are preserved.
    """
    return with_struct_fields(
        docs, _make_quality_udf(model, min_grade, min_probability)(text_column)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to the rows that ``with_quality`` would select, without adding columns."""
    return docs.where(
        _make_quality_udf(model, min_grade, min_probability)(text_column)["selected"]
    )
