"""String normalization, match keys and row hashes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    md5,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    upper,
    url_decode,
    when,
)

from tillhouse.functions.quoting import as_column


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, without trimming."""
    return concat(first_name, lit(" "), last_name)


def normalize_name(text: Column | str) -> Column:
    """Uppercase ``text`` and trim leading and trailing spaces. Tabs are preserved."""
    return upper(trim(text))


def match_key(text: Column | str) -> Column:
    """Build a comparison key that ignores case and trailing spaces.

    Lowercasing first also normalizes letters that have two uppercase forms.
    """
    return upper(rtrim(lower(text)))


def title_case(text: Column | str) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest.

    This differs from ``initcap`` for letters whose titlecase and uppercase forms differ.
    """
    words = split(lower(text), " ")
    capitalized = transform(
        words, lambda word: concat(upper(word[1:1]), substr(word, lit(2)))
    )
    return array_join(capitalized, " ")


def first_word(text: Column | str) -> Column:
    """Return the substring before the first space, or the whole string if there is no space."""
    return substring_index(text, " ", 1)


def after_first_word(text: Column | str) -> Column:
    """Return the substring after the first space, or null if there is no space."""
    return get(split(text, " ", 2), 1)


def pad_left(value: Column | str, width: int, pad: str) -> Column:
    """Cast ``value`` to a string and left-pad it to ``width``. Unlike ``lpad``, this never truncates."""
    text = as_column(value).cast("string")
    return lpad(text, greatest(length(text), lit(width)), pad)


def percent_decode(text: Column | str) -> Column:
    """Decode %XX escapes in ``text``. Unlike ``url_decode``, this preserves plus signs."""
    text = as_column(text)
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def decode(code: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look up ``code`` in a small static mapping within the JVM. Null or unmapped codes return ``default``."""
    lookup_map = create_map(*[lit(text) for entry in mapping.items() for text in entry])
    return coalesce(try_element_at(lookup_map, as_column(code)), lit(default))


def row_hash(*columns: Column | str) -> Column:
    """Return a hexadecimal MD5 hash of ``columns`` for comparing rows.

    Each value is length-prefixed, so ("ab", "c") differs from ("a", "bc") and null differs from "".
    """
    strings = [as_column(column).cast("string") for column in columns]
    fields = [
        coalesce(concat(length(text).cast("string"), lit(":"), text), lit("-"))
        for text in strings
    ]
    return md5(concat(*fields))
