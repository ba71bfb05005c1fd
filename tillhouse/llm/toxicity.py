"""Score toxicity from exact and fuzzy lexicon hits, weighted by context.

Hits inside quotation marks or near a reported-speech cue are down-weighted. Hits near a second-person cue are
up-weighted. The lexicon and the logistic regression that maps a text's hits to its score are learnt from labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    substr,
    when,
    zeroifnull,
)

from tillhouse.llm.frames import store, make_text_udf, with_struct_fields
from tillhouse.llm.lexicon import MAX_TERM_LENGTH, Lexicon, Term
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.regression import minimize, sigmoid
from tillhouse.llm.words import Words, shingle_counts

THRESHOLD = 0.7
MAX_TERMS = 2_000
MAX_ORDINARY_WORDS = 100_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# UTF-8 byte patterns for punctuation and spaces in Latin-1 and in U+2000 to U+203F.
_UNICODE_PUNCTUATION_PATTERNS = (
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)
_UNICODE_QUOTES = frozenset(quote.encode() for quote in "“”„«»")

_STEM_LENGTHS = (4, 9)
# Priors: one word in this many is abusive, and this fraction of the texts containing one are toxic.
_WORDS_PER_TERM = 2_000
_TERM_PRECISION = 0.95
# Prior logistic coefficients: the intercept, then the weights of the total, density and peak features.
_PRIOR_COEFFICIENTS = (-4.0, 1.5, 2.0, 2.0)
_SHORT_TEXT_WORDS = 30


class ContextRules(NamedTuple):
    """Multipliers for a hit's weight, based on enclosing quotation marks and the ``reach`` words on either side."""

    reach: int = 6
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 1.5
    # Cues for reported speech or word mentions, and second-person cues, in English, German, French and Spanish.
    reporting_words: tuple[str, ...] = tuple(
        """said says wrote called quoted word term slur
        sagte schrieb nannte wort dit écrit mot dijo llamó palabra""".split()
    )
    addressing_words: tuple[str, ...] = tuple(
        "you your yourself dich dir bist toi vous tu tú eres usted".split()
    )


class ToxicityModel(NamedTuple):
    """A lexicon, context rules, and the logistic regression coefficients that map features to a score."""

    lexicon: Lexicon
    context: ContextRules = ContextRules()
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def _normalize_punctuation(data: bytes) -> bytes:
    """Replace multibyte quotes with ASCII quotes and other multibyte punctuation with spaces, preserving byte offsets."""
    for pattern in _UNICODE_PUNCTUATION_PATTERNS:
        data = pattern.sub(
            lambda match: (b'"' if match[0] in _UNICODE_QUOTES else b"").ljust(
                len(match[0])
            ),
            data,
        )
    return data


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _SEPARATORS, _normalize_punctuation)


def _is_quoted(words: Words, hits: np.ndarray) -> np.ndarray:
    """Return whether each hit is enclosed in quotation marks on its line, or is on a line that starts with >."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    quotes = np.flatnonzero(words.data == ord('"'))
    line = np.searchsorted(newlines, words.starts[hits])
    start_idx, hit_idx, end_idx = (
        np.searchsorted(quotes, pos)
        for pos in (newlines[line - 1], words.starts[hits], newlines[line])
    )
    return ((hit_idx - start_idx) % 2 == 1) & (end_idx > hit_idx) | (
        words.data[newlines[line - 1] + 1] == ord(">")
    )


def _score_toxicity(texts: pa.Array, model: ToxicityModel) -> dict:
    """Compute each text's hit counts, features (total, density and peak) and toxicity score."""
    words, context = _tokenize(texts), model.context
    tokens = words.spellings().dictionary_encode()
    codes = tokens.indices.to_numpy()
    matches = model.lexicon.match(tokens.dictionary)
    positions = np.flatnonzero((matches.terms >= 0)[codes])
    hits = RaggedArray(positions, np.searchsorted(positions, words.offsets))
    doc_indices = hits.owners()
    window_start = np.maximum(positions - context.reach, words.offsets[doc_indices])
    window_end = np.minimum(
        positions + context.reach + 1, words.offsets[doc_indices + 1]
    )

    def is_near(cues: tuple[str, ...]) -> np.ndarray:
        is_cue = pc.is_in(
            tokens.dictionary, pa.array(cues, pa.large_string())
        ).to_numpy(zero_copy_only=False)
        cue_positions = np.flatnonzero(is_cue[codes])
        return np.searchsorted(cue_positions, window_end) > np.searchsorted(
            cue_positions, window_start
        )

    is_quoted = _is_quoted(words, positions)
    is_reported = is_near(context.reporting_words)
    is_addressed = is_near(context.addressing_words) & ~is_quoted & ~is_reported
    factors = (
        context.quoted**is_quoted
        * context.reported**is_reported
        * context.addressed**is_addressed
    )
    weights = matches.weights[codes[positions]] * factors

    # Sum each window independently so that a text's score does not depend on the other texts in its batch.
    bounds = np.column_stack(
        [
            np.searchsorted(positions, window_start),
            np.searchsorted(positions, window_end),
        ]
    ).ravel()
    total = hits.sums(weights)
    peak = np.zeros(len(texts))
    np.maximum.at(
        peak, doc_indices, np.add.reduceat(np.append(weights, 0), bounds)[::2]
    )
    density = np.sqrt(100 * total / (words.counts + _SHORT_TEXT_WORDS))
    features = np.column_stack(
        [np.ones(len(texts)), np.log1p(total), density, np.log1p(peak)]
    )
    return {
        "score": sigmoid((features * model.curve).sum(axis=1)),
        "n_hits": hits.lengths,
        "n_misspelled": hits.where(matches.edits[codes[positions]] > 0).lengths,
        "n_quoted": hits.where(is_quoted | is_reported).lengths,
        "evidence": list(features),
    }


def _extract_word_contexts(examples: DataFrame) -> DataFrame:
    """Return each distinct ``word`` per example, with a hash of the two words around its first occurrence as ``setting``.

    Examples with the same label and minimum shingle hash are likely near-duplicates, so only one of them is used.
    """

    def extract_contexts(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        tokens, hashes = words.spellings(), words.hashes()
        codes = tokens.dictionary_encode().indices.to_numpy()
        positions = np.sort(
            np.unique(
                RaggedArray(codes, words.offsets).owners() << 32 | codes,
                return_index=True,
            )[1]
        )
        prev_hashes = np.roll(hashes, 1)
        next_hashes = np.roll(hashes, -1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = next_hashes[
            words.offsets[1:][words.counts > 0] - 1
        ] = 0
        context_hashes = (3 * prev_hashes + next_hashes)[positions].view(np.int64)
        records = pa.StructArray.from_arrays(
            [tokens.take(positions).cast(pa.string()), context_hashes],
            ["word", "setting"],
        )
        return {
            "uses": pa.ListArray.from_arrays(
                np.searchsorted(positions, words.offsets).astype(np.int32), records
            )
        }

    def get_min_shingle(texts: pa.Array) -> dict:
        shingles, _ = shingle_counts(texts, 5)
        return {"shingle": shingles.heads(np.minimum(shingles.lengths, 1)).to_arrow()}

    keyed = with_struct_fields(
        examples, make_text_udf(get_min_shingle, "shingle array<bigint>")("text")
    )
    deduplicated = keyed.groupBy("label", "shingle").agg(
        F.min("draw").alias("draw"), F.max("text").alias("text")
    )
    contexts = make_text_udf(
        extract_contexts, "uses array<struct<word: string, setting: bigint>>"
    )("text")
    stored = store(
        with_struct_fields(deduplicated, contexts).select("draw", "label", "uses")
    )
    return stored.select("draw", "label", inline("uses"))


def _word_forms(word: Column) -> Column:
    """Explode a word and its stems into rows of ``text`` and ``is_stem``."""
    min_length, max_length = _STEM_LENGTHS
    forms = [(word, False, F.length(word) <= MAX_TERM_LENGTH)]
    forms += [
        (word.substr(1, length), True, F.length(word) > length)
        for length in range(min_length, max_length + 1)
    ]
    records = [
        struct(when(is_valid, text).alias("text"), lit(is_stem).alias("is_stem"))
        for text, is_stem, is_valid in forms
    ]
    return inline(array(*records))


def _learn_lexicon(
    examples: DataFrame, seed_terms: list[Term], max_terms: int
) -> Lexicon:
    """Learn the words and stems that distinguish toxic examples from clean ones, weighted by confidence.

    A term's toxic occurrences count only if they differ in both document and context, so that words from a passage
    that toxic documents happen to share do not become terms. A stem counts only if it is followed by different
    characters in toxic examples, so that a single word does not flag every word with the same prefix.
    """
    occurrences = _extract_word_contexts(examples)
    totals = dict(occurrences.groupBy(col("label") > 0).count().collect())
    if len(totals) < 2:
        return Lexicon(seed_terms)
    base_rate = min(totals[True] / sum(totals.values()), _TERM_PRECISION**2)

    clean_words = store(
        occurrences.where("label <= 0").groupBy("word").agg(count("*").alias("clean"))
    )
    clean_forms = clean_words.select("clean", _word_forms(col("word")))
    clean_counts = clean_forms.groupBy("text", "is_stem").agg(
        F.sum("clean").alias("clean")
    )
    toxic_counts = (
        occurrences.where("label > 0")
        .select("draw", "setting", "word", _word_forms(col("word")))
        .where("text IS NOT NULL")
        .withColumn("sequel", F.ascii(substr("word", F.length("text") + 1)))
        .groupBy("text", "is_stem", "draw")
        .agg(
            F.min("setting").alias("setting"),
            F.min("sequel").alias("low"),
            F.max("sequel").alias("high"),
        )
        .groupBy("text", "is_stem")
        .agg(
            count_distinct("setting").alias("toxic"),
            (F.min("low") < F.max("high")).alias("branches"),
        )
        .where("toxic > 1 AND (branches OR NOT is_stem)")
    )
    log_odds = (
        col("toxic") * math.log(_TERM_PRECISION / base_rate)
        + zeroifnull("clean") * math.log((1 - _TERM_PRECISION) / (1 - base_rate))
        - math.log(_WORDS_PER_TERM)
    )
    scored = toxic_counts.join(clean_counts, ["text", "is_stem"], "left").withColumn(
        "log_odds", log_odds
    )
    top_terms = (
        scored.where("log_odds > 0")
        .orderBy(desc("log_odds"), "text", "is_stem")
        .limit(max_terms)
    )
    terms = seed_terms + [
        Term(row.text, float(sigmoid(row.log_odds)), row.is_stem)
        for row in top_terms.collect()
    ]

    initial_lexicon = Lexicon(terms)
    match_udf = make_text_udf(
        lambda words: {"found": initial_lexicon.match(words).terms >= 0},
        "found boolean",
    )
    allowlist = (
        clean_words.where(match_udf("word")["found"])
        .orderBy(desc("clean"), "word")
        .limit(MAX_ORDINARY_WORDS)
    )
    return Lexicon(terms, [row.word for row in allowlist.collect()])


def fit_toxicity(
    examples: DataFrame,
    *,
    seed_terms: Iterable[str] = (),
    context: ContextRules = ContextRules(),
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model to the output of ``sample_labelled_documents``, where a label above 0 means toxic.

    The lexicon contains the ``seed_terms`` and up to ``max_terms`` learnt terms, or only the seeds if either class
    has no examples. The coefficients are L2-regularized towards their priors.
    """
    model = ToxicityModel(
        _learn_lexicon(examples, list(map(Term, seed_terms)), max_terms), context
    )
    features_udf = make_text_udf(
        lambda texts: _score_toxicity(texts, model), "evidence array<double>"
    )
    rows = sorted(
        examples.select(
            "draw", col("label") > 0, features_udf("text")["evidence"]
        ).collect()
    )
    prior = np.array(_PRIOR_COEFFICIENTS)
    signed_features = np.array(
        [row[2] if row[1] else np.negative(row[2]) for row in rows]
    ).reshape(-1, len(prior))

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signed_features @ coefficients
        delta = coefficients - prior
        return (
            np.logaddexp(0, -margins).sum() + delta @ delta / 2,
            delta - sigmoid(-margins) @ signed_features,
        )

    return model._replace(curve=tuple(minimize(objective, prior).tolist()))


def _make_scoring_udf(model: ToxicityModel):
    fields = "score double, n_hits bigint, n_misspelled bigint, n_quoted bigint"
    return make_text_udf(lambda texts: _score_toxicity(texts, model), fields)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and the counts ``n_hits``, ``n_misspelled`` and ``n_quoted``.

    Each row is scored independently from its full text alone, without a shuffle, so duplicate rows get identical
    scores. A null or empty text has no hits and scores the same as any other text without hits. Existing columns
    with these four names are replaced, and all others are kept.
    """
    return with_struct_fields(docs, _make_scoring_udf(model)(text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(_make_scoring_udf(model)(text_column)["score"] < threshold)
