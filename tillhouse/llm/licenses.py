"""Find license notices with an exact set-containment join, using only Spark SQL.

Texts are split into overlapping blocks of words. Blocks and templates are converted to word sets sorted by corpus
frequency, rarest first. The prefix, length and positional filters of PPJoin (Xiao et al., 2008) prune most candidate
pairs without dropping any that meet the threshold. An exact check then locates the notice within its block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tillhouse.llm.frames import row_key, sanitize_text, join_results
from tillhouse.operators.nested import with_computed_once

BLOCK_WORDS = 512
# A word is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually because Java
# matches single characters with a lookup table, which is three times as fast as testing ranges in turn.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


class LicenseTemplate(NamedTuple):
    """The text of a license notice, matched ignoring case and punctuation.

    A notice must contain all ``required`` words and no ``forbidden`` words, which distinguishes related licenses.
    If ``is_phrase`` is set, all the template's words must appear consecutively and in order.
    """

    label: str
    text: str
    required: str = ""
    forbidden: str = ""
    is_phrase: bool = False

    def words(self) -> list[str]:
        """Return the template's lowercase words in order."""
        return re.findall(_WORD_PATTERN, self.text.lower())

    def span(self) -> int:
        """Return the maximum number of words that a matching notice may span."""
        length = len(self.words())
        return length if self.is_phrase else length + max(2, length // 2)


# The names of common licenses, and the opening words of their standard notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", is_phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", is_phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_phrase=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "apache-2", "Licensed under the Apache License, Version 2.0", "apache 2"
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "permission",
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License, version 2",
        "gnu 2",
        "lesser library affero",
    ),
    LicenseTemplate(
        "gpl-3", "GNU General Public License, version 3", "gnu 3", "lesser affero"
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        "gnu 2",
        "lesser library affero",
    ),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        "gnu 3",
        "lesser affero",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", "lesser"),
    LicenseTemplate("agpl", "GNU Affero General Public License", "affero"),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0", "mozilla 2"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0", forbidden="nc nd sa"),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0",
        forbidden="non noncommercial noderivatives sharealike",
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", forbidden="nc"),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        forbidden="non noncommercial",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

_INDEX_SCHEMA = """
    token string, template_place int, template int, label string, is_phrase boolean, span int, overlap int,
    phrase array<string>, template_set array<string>, required array<string>, forbidden array<string>"""


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(lower(sanitize_text(text_column)), lit(_WORD_PATTERN), 0)


def _sort_words_by_frequency(
    texts: DataFrame, templates: Sequence[LicenseTemplate]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words are ignored, as they cannot match."""
    vocabulary = sorted({word for template in templates for word in template.words()})
    occurrences = texts.select(explode_outer("words").alias("word")).where(
        col("word").isin(vocabulary)
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], token_order: list[str], threshold: float
) -> pa.Table:
    """Index each template by its prefix tokens: its rarest words, at least one of which must be in a matching block."""
    ranks = {word: rank for rank, word in enumerate(token_order)}
    rows = []
    for template_index, template in enumerate(templates):
        tokens = sorted(set(template.words()), key=ranks.get)
        min_overlap = (
            len(tokens)
            if template.is_phrase
            else math.ceil(Fraction(str(threshold)) * len(tokens))
        )
        template_fields = {
            "template": template_index,
            "label": template.label,
            "is_phrase": template.is_phrase,
            "span": template.span(),
            "overlap": min_overlap,
            "phrase": template.words(),
            "template_set": tokens,
            "required": template.required.lower().split(),
            "forbidden": template.forbidden.lower().split(),
        }
        prefix = enumerate(tokens[: len(tokens) - min_overlap + 1])
        rows += [
            {"token": token, "template_place": position, **template_fields}
            for position, token in prefix
        ]
    return pa.Table.from_pylist(rows)


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Find every window of a template's span that contains at least a ``threshold`` fraction of its distinct words.

    Each match starts at one of the template's words and is returned once, with the document ``key``, the
    ``template`` index, its ``label`` and ``is_phrase``, the 0-based position of the first ``word``, and the
    ``containment`` score. Blocks overlap by the longest span, so ``block_words`` does not affect the result.
    """
    if (
        not 0 < threshold <= 1
        or not templates
        or not all(template.words() for template in templates)
    ):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and there must be templates, all with words"
        )
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        _tokenize(text_column).alias("words"),
    )
    token_order = _sort_words_by_frequency(texts, templates)
    prefix_index = docs.sparkSession.createDataFrame(
        _build_prefix_index(templates, token_order, threshold), _INDEX_SCHEMA
    )

    block = F.slice(
        "words",
        col("first") + 1,
        block_words + max(template.span() for template in templates) - 1,
    )
    blocks = texts.withColumn(
        "first", explode(sequence(lit(0), size("words"), lit(block_words)))
    )
    blocks = with_computed_once(blocks, "block", block).drop("words")
    blocks = with_computed_once(
        blocks,
        "block_set",
        array_intersect(split(lit(" ".join(token_order)), " "), "block"),
    )
    probes = blocks.select("*", posexplode("block_set").alias("block_place", "token"))

    min_overlap = col("overlap")
    shared_tokens = array_intersect("template_set", "block_set")
    length_filter = size("block_set") >= min_overlap
    positional_filter = size("block_set") - col("block_place") >= min_overlap
    # The join emits a pair once per shared prefix token, so verify it only on the first one.
    overlap_filter = (get(shared_tokens, 0) == col("token")) & (
        size(shared_tokens) >= min_overlap
    )
    # Safe to broadcast: the index has only a few rows per template, and the templates already fit in driver memory.
    candidates = probes.join(broadcast(prefix_index), "token").where(
        length_filter & positional_filter & overlap_filter
    )

    start_positions = transform(
        F.slice("block", 1, block_words),
        lambda word, position: when(array_contains("template_set", word), position),
    )
    windows = candidates.withColumn("place", explode(array_compact(start_positions)))
    windows = windows.withColumn(
        "notice", F.slice("block", col("place") + 1, col("span"))
    )
    n_matched = size(array_intersect("template_set", "notice"))
    is_notice = (
        (n_matched >= min_overlap)
        & (size(array_except("required", "notice")) == 0)
        & ~arrays_overlap("forbidden", "notice")
        & (~col("is_phrase") | (col("notice") == col("phrase")))
    )
    word_position = (col("first") + col("place")).cast("bigint").alias("word")
    containment = (n_matched / size("template_set")).alias("containment")
    return (
        windows.where(is_notice)
        .select("key", "template", "label", "is_phrase", word_position, containment)
        .distinct()
    )


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``n_words`` and a summary of the ``find_notices`` matches in its full text.

    ``n_phrases`` counts exact phrase matches, and ``first_word`` and ``last_word`` are their minimum and maximum start
    positions. ``phrase_labels`` and ``labels`` are the distinct labels of the phrase matches and of all matches, sorted
    and comma-separated. ``score`` is the highest containment.

    Rows with no match, including null or empty texts, get a zero match count and score, null positions and empty labels.
    Each row is evaluated on its own text, even with a null or duplicate id. Existing columns with these names are replaced.
    """
    notices = find_notices(
        docs,
        templates,
        threshold=threshold,
        id_column=id_column,
        text_column=text_column,
    )

    def when_phrase(column_name: str) -> Column:
        return when(col("is_phrase"), col(column_name))

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    summary = notices.groupBy("key").agg(
        count_if("is_phrase").alias("n_phrases"),
        F.min(when_phrase("word")).alias("first_word"),
        F.max(when_phrase("word")).alias("last_word"),
        concat_labels(when_phrase("label")).alias("phrase_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    defaults = {
        "n_phrases": lit(0),
        "phrase_labels": lit(""),
        "labels": lit(""),
        "score": lit(0.0),
    }
    with_word_counts = docs.withColumn(
        "n_words", size(_tokenize(text_column)).cast("bigint")
    )
    return join_results(
        with_word_counts, row_key(id_column, text_column), summary, defaults
    )
