"""Toxicity scoring detects misspelled terms and distinguishes quotation from abuse. All insults are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import DOCS_SCHEMA, LONG_TEXT, replace_random_words, prose
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.examples import sample_labelled_documents
from tillhouse.llm.lexicon import EDIT_DISCOUNT, MAX_TERM_LENGTH, Lexicon, Term
from tillhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)

INSULTS = ["grobnag", "flurchhead", "zyxxle", "quaggot"]
SEEDED_MODEL = ToxicityModel(Lexicon(map(Term, INSULTS), ordinary_words=["grobbag"]))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("abé", min_size=1, max_size=11),
            st.sampled_from([0.5, 1.0]),
            st.booleans(),
        )
    ),
    st.lists(st.text("abé😀", max_size=12), max_size=30),
    st.randoms(),
)
def test_automata_match_reference_edit_distance(terms, words, rng):
    for term in terms:
        position = rng.randrange(len(term.text))
        words += [
            term.text[:position]
            + rng.choice(["", "a", "😀b"])
            + term.text[position + rng.randrange(3) :]
        ]

    def compute_weight(term, word):
        candidates = (
            [word[:length] for length in range(len(word))] if term.is_stem else [word]
        )
        edits = min(
            (edit_distance(term.text, candidate) for candidate in candidates),
            default=MAX_TERM_LENGTH,
        )
        return term.weight * EDIT_DISCOUNT**edits * (edits <= term.allowed_edits())

    expected = [
        max((compute_weight(term, word) for term in terms), default=0) for word in words
    ]
    assert (
        Lexicon(terms).match(pa.array(words, pa.string())).weights.tolist() == expected
    )


def test_long_stem_allows_one_edit():
    # The stems and their misspellings are synthetic.
    lexicon = Lexicon(
        [Term("flurch", is_stem=True), Term("zyxx", is_stem=True)],
        ordinary_words=["lurching"],
    )
    misspelled = ["flerchhead", "flrchhead", "fluurchhead", "fl0rch" + "a" * 40]
    words = ["flurchhead", *misspelled, "flerkhhead", "lurching", "lurched", "zyxle"]
    assert lexicon.match(pa.array(words)).weights.tolist() == [
        1,
        *[EDIT_DISCOUNT] * 4,
        0,
        0,
        0,
        0,
    ]


def test_term_and_word_length_limits():
    lexicon = Lexicon([Term("a" * MAX_TERM_LENGTH)])
    words = ["a" * (MAX_TERM_LENGTH + extra) for extra in (0, 2, 3, 32)]
    assert lexicon.match(pa.array(words)).terms.tolist() == [0, 0, -1, -1]
    with pytest.raises(ValueError):
        Lexicon([Term("")])


def test_context_distinguishes_quotation_from_abuse(table):
    cases = [
        ("You are a GROBNAG!", True, 1, 0, 0),
        ("you gr0bnag, you flurchhed…", True, 2, 2, 0),
        ('The sign read "you are a grobnag" in red.', False, 1, 0, 1),
        ("Auf dem Schild stand „grobnag“.", False, 1, 0, 1),
        ("They said that the word grobnag is old.", False, 1, 0, 1),
        ("> you grobnag\nPlease be kind.", False, 1, 0, 1),
        ('"Hello" yourself, you grobnag, "bye"', True, 1, 0, 0),
        ('An open " mark excuses nothing, you zyxxle', True, 1, 0, 0),
        ("Your grobbag is here.", False, 0, 0, 0),
        (f"{LONG_TEXT} you grobnag, you zyxxle, you quaggot", True, 3, 0, 0),
    ]
    scored_df = with_toxicity(
        table(DOCS_SCHEMA, *[(doc_id, case[0]) for doc_id, case in enumerate(cases)]),
        SEEDED_MODEL,
    )
    actual = collect_sorted_rows(
        scored_df.selectExpr(
            "doc_id", "score >= 0.7", "n_hits", "n_misspelled", "n_quoted"
        )
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]


def test_fitted_lexicon_excludes_words_from_duplicated_passages(table):
    def make_text(seed):
        words = prose(seed).split()
        for position in random.Random(seed).sample(range(60), 3 * (seed % 5 == 0)):
            words[position] = INSULTS[(seed + position) % 4]
        return " ".join(words)

    near_duplicates = [
        (
            1000 + seed,
            f"{replace_random_words(make_text(0), seed, 1)} the innocent bystander",
            1,
        )
        for seed in range(30)
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, toxic int",
        *[(seed, make_text(seed), int(seed % 5 == 0)) for seed in range(600)],
        *near_duplicates,
    )
    model = fit_toxicity(
        sample_labelled_documents(docs_df, docs_df.where("doc_id >= 300"), "toxic")
    )
    assert {term.text for term in model.lexicon.terms if term.weight > 0.999} == set(
        INSULTS
    )
    assert "innocent" not in {term.text for term in model.lexicon.terms}
    assert_same_rows(
        drop_toxic(docs_df.where("doc_id < 300"), model),
        docs_df.where("doc_id < 300 AND toxic = 0"),
    )


def test_handles_edge_case_documents(odd_docs, no_docs):
    ((score, hits),) = collect_sorted_rows(
        with_toxicity(odd_docs, SEEDED_MODEL).select("score", "n_hits").distinct()
    )
    assert 0 < score < 0.1 and hits == 0
    assert_same_rows(drop_toxic(odd_docs, SEEDED_MODEL), odd_docs)
    assert with_toxicity(no_docs, SEEDED_MODEL).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0), (3, None), (5, 1), (4, 0)]])
def test_lexicon_contains_only_seed_terms_with_too_few_labels(table, odd_docs, labels):
    examples_df = sample_labelled_documents(
        odd_docs, table("doc_id bigint, toxic int", *labels), "toxic"
    )
    assert fit_toxicity(examples_df, seed_terms=["Grobnag"]).lexicon.terms == [
        Term("grobnag")
    ]
