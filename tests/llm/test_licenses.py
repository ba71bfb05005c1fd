"""Tests that the filtered join finds the same license notices as a brute-force scan of every position."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.samples import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.licenses import LicenseTemplate, find_notices, with_licenses

SUMMARY_COLUMNS = (
    "n_phrases",
    "first_word",
    "last_word",
    "phrase_labels",
    "labels",
    "score",
)


@pytest.mark.parametrize(("percent", "block_words"), [(80, 512), (60, 7), (100, 1)])
def test_find_notices_matches_brute_force(table, percent, block_words):
    rng = random.Random(percent)
    vocabulary = list("abcdefghijkl")

    def sample_words(count):
        return rng.choices(vocabulary, range(1, len(vocabulary) + 1), k=count)

    templates = [
        LicenseTemplate("x", " ".join(sample_words(2 + i)), is_phrase=i % 4 == 0)
        for i in range(10)
    ]
    texts = [sample_words(rng.randrange(60)) for _ in range(60)]
    expected = [
        (doc_id, i, start)
        for doc_id, text in enumerate(texts)
        for i, template in enumerate(templates)
        for start, first_word in enumerate(text)
        if first_word in (template_words := set(template.words()))
        and 100
        * len(template_words & set(window := text[start : start + template.span()]))
        >= percent * len(template_words)
        and (not template.is_phrase or window == template.words())
    ]
    docs = table(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    notices = find_notices(
        docs, templates, threshold=percent / 100, block_words=block_words
    )
    assert len(expected) > 50
    assert collect_sorted_rows(notices.select("key.id", "template", "word")) == expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(notices)
    )


def test_distinguishes_related_licenses(table):
    cases = [
        (
            "Released UNDER the\n\nMIT-License. CC BY-NC; cc_by_nc",
            3,
            1,
            8,
            "cc-by-nc,mit",
            "cc-by-nc,mit",
            1,
        ),
        ("Licensed under CC BY-NC 4.0.", 1, 2, 2, "cc-by-nc", "cc-by-nc", 1),
        ("Licensed under CC BY 4.0.", 0, None, None, "", "cc-by", 1),
        (
            "Licensed under version 2.0 of the Apache terms",
            0,
            None,
            None,
            "",
            "apache-2",
            7 / 8,
        ),
        (
            "See the GNU General Public Licence,\nversion 3.",
            0,
            None,
            None,
            "",
            "gpl-3",
            5 / 6,
        ),
        (
            "the GNU Lesser General Public License, version 3",
            0,
            None,
            None,
            "",
            "lgpl",
            1,
        ),
        (
            "thunder the MIT license, or under the MIT licenseé",
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        (
            "All of us know our rights, and the table is reserved.",
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        (
            f"{LONG_TEXT} Apache License Version 2",
            1,
            60_000,
            60_000,
            "apache-2",
            "apache-2",
            1,
        ),
    ]
    annotated = with_licenses(
        table(DOCS_SCHEMA, *[(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert collect_sorted_rows(annotated.select("doc_id", *SUMMARY_COLUMNS)) == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_edge_case_documents(table, odd_docs, no_docs):
    annotated = with_licenses(odd_docs)
    assert collect_sorted_rows(annotated.select(*SUMMARY_COLUMNS)) == [
        (0, None, None, "", "", 0)
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        annotated.where("doc_id BETWEEN 1 AND 4").select("n_words")
    ) == [(0,), (0,), (0,), (60_000,)]
    duplicate_docs = table(
        DOCS_SCHEMA, (None, "cc by nc"), (1, "cc by nc"), (1, "cc by nc"), (1, "other")
    )
    assert collect_sorted_rows(
        with_licenses(duplicate_docs).select("doc_id", "n_phrases")
    ) == [(None, 1), (1, 0), (1, 1), (1, 1)]
    assert with_licenses(no_docs).isEmpty()
