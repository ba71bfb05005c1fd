"""Tests that benchmark items and their variants are detected without false positives. All questions are synthetic."""

from __future__ import annotations

import re

import pytest

from tests.llm.samples import DOCS_SCHEMA, LONG_TEXT, prose
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    with_contamination,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} to school and {} walks {} more than {} does. How far do {} and {} walk in all?"
ORIGINAL = QUESTION_TEMPLATE.format(
    "Mira", "3 km", "Jonas", "2 km", "Mira", "Mira", "Jonas"
)
RESTATED = QUESTION_TEMPLATE.format(
    "Åke", "1,250.5 miles", "Li", "seven miles", "Åke", "Åke", "Li"
)
PASSAGE = prose(1, 40)
ARITHMETIC_QUESTION = "12 + 7 - 3 + 40 - 8 + 5 + 61 - 9 + 2 = ?"


@pytest.fixture(scope="module")
def benchmark(table):
    rows = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (2, PASSAGE),
        (3, ARITHMETIC_QUESTION),
        (4, "too short to tell"),
        (5, None),
        (6, ""),
    ]
    return table(ITEMS_SCHEMA, *rows)


@pytest.mark.parametrize("windows_per_block", [25, 1_000_000])
def test_flags_copies_and_restatements_without_false_positives(
    table, benchmark, windows_per_block
):
    words = PASSAGE.split()
    cases = [
        (ORIGINAL, 1, 24, 0),
        (ORIGINAL.upper(), 1, 24, 0),
        (ORIGINAL.title(), 1, 24, 0),
        (re.sub(r"\W+", "\n", ORIGINAL.lower()), 1, 24, 0),
        (RESTATED, 1, 24, 9),
        (f"{RESTATED} {ORIGINAL}", 1, 24, 9),
        (
            QUESTION_TEMPLATE.format("Ann", "3 km", "Bo", "2 kg", "Cy", "Di", "Ed"),
            None,
            0,
            0,
        ),
        (f"{LONG_TEXT} {PASSAGE}", 2, 40, 0),
        (" ".join([*words[:20], "an", "aside", *words[20:]]), 2, 40, 0),
        (" ".join(words[5:18]), 2, 13, 0),
        (" ".join(words[5:17]), None, 0, 0),
        (ARITHMETIC_QUESTION, 3, 9, 0),
        (" ".join(map(str, range(500))), None, 0, 0),
        ("too short to tell", 4, 4, 0),
    ]
    docs = table(
        DOCS_SCHEMA,
        *[
            (doc_id, f"{prose(50)} {case[0]} {prose(51)}")
            for doc_id, case in enumerate(cases)
        ],
    )
    annotated = with_contamination(docs, benchmark, windows_per_block=windows_per_block)
    actual = collect_sorted_rows(
        annotated.select(
            "doc_id", "contaminated", "item_id", "matched_tokens", "changed_slots"
        )
    )
    assert actual == [
        (doc_id, case[1] is not None, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_short_and_slot_dense_items_require_full_match(table):
    dense_template = "Add {} kg, {} kg, {} kg and {} kg, then subtract {} kg"
    items = [
        dense_template.format(5, 12, 7, 30, 4),
        "What is 12 times 7?",
        "Does Mira owe Mira or pay Mira?",
    ]
    cases = [
        (dense_template.format(6, 13, 8, 31, 2), 0, 14, 5),
        (
            dense_template.format(6, 13, 8, 31, 2).replace("subtract", "carry"),
            None,
            0,
            0,
        ),
        ("What is 12 times 7?", 1, 5, 0),
        ("WHAT IS 12 TIMES 7", 1, 5, 0),
        ("Speed is 3 times 4", None, 0, 0),
        ("What is 12 times", None, 0, 0),
        ("Does Li owe Li or pay Li?", 2, 7, 3),
        ("Does Li owe Bo or pay Cy?", None, 0, 0),
    ]
    cases += [
        (f"{prose(50)} {text} {prose(51)}", *expected) for text, *expected in cases
    ]
    docs = table(DOCS_SCHEMA, *[(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    annotated = with_contamination(docs, table(ITEMS_SCHEMA, *enumerate(items)))
    actual = collect_sorted_rows(
        annotated.select("doc_id", "item_id", "matched_tokens", "changed_slots")
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(table, odd_docs):
    benchmark = table(
        ITEMS_SCHEMA, (1, prose(5, 20)), (2, prose(5, 20)), (None, prose(7, 20))
    )
    annotated = with_contamination(odd_docs, benchmark)
    contaminated = annotated.where("contaminated")
    assert collect_sorted_rows(contaminated.select("doc_id", "n_items", "item_id")) == [
        (None, 1, None),
        (5, 2, 2),
        (5, 2, 2),
    ]
    assert annotated.count() == odd_docs.count()
    clean_docs = odd_docs.where(~odd_docs.text.eqNullSafe(prose(5))).dropna(
        subset="doc_id"
    )
    assert_same_rows(drop_contaminated(odd_docs, benchmark), clean_docs)


def test_empty_tables(table, odd_docs, no_docs, benchmark):
    assert with_contamination(no_docs, benchmark).isEmpty()
    assert_same_rows(drop_contaminated(odd_docs, table(ITEMS_SCHEMA)), odd_docs)


def test_physical_plan_has_no_python_udfs_or_cross_joins(odd_docs, benchmark):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_physical_plan(find_leaks(odd_docs, benchmark)),
    )
