"""CSV field splitting and strict casting of strings.

Spark's casts are lenient (they accept "+5" as a number and "2024-3" as a date), and its CSV reader exposes
neither a record's raw line nor its field count. Loads that must account for every record need strict casts,
raw lines and field counts, so they use these expressions. The ``*_sql`` variants take and return SQL strings,
so the same logic can be used in a persistent view.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.quoting import escape_regex, quote_sql_string

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
UTC_TIMESTAMP_PATTERN = DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Required string format for each data type.
TYPE_PATTERNS = {
    "tinyint": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": NUMBER_PATTERN,
    "float": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": DATE_PATTERN,
    "timestamp_ntz": UTC_TIMESTAMP_PATTERN,
    "boolean": BOOLEAN_PATTERN,
}

# Matches a delimiter and a field: an optional quoted section, which may contain delimiters, then any text up to
# the next delimiter.
_FIELD_PATTERN = r'(?s){0}((?:"(?:[^"\\]++|\\.)*+)?[^{0}]*+)'
# Matches a field's enclosing quotes or an escape sequence; only the escaped character is captured.
_QUOTING_PATTERN = r'\A"|"\z|\\(["\\])'


def strict_cast_sql(expr: str, type_name: str, *, padded: bool = True) -> str:
    """Build SQL that casts ``expr`` to ``type_name``, yielding null for malformed or out-of-range values.

    Decimals are rounded half up. ``padded`` allows leading and trailing spaces. Casting to string is a no-op.
    """
    if type_name == "string":
        return expr
    pattern = TYPE_PATTERNS.get(type_name.split("(")[0])
    if pattern is None:
        raise ValueError(f"no written form is defined for type {type_name}")
    padding = " *" if padded else ""
    return rf"CASE WHEN {expr} RLIKE r'\A{padding}{pattern}{padding}\z' THEN try_cast({expr} AS {type_name}) END"


def strict_cast(expr: str, type_name: str, *, padded: bool = True) -> Column:
    """Return ``strict_cast_sql`` as a Column. ``expr`` is a column name or SQL expression."""
    return F.expr(strict_cast_sql(expr, type_name, padded=padded))


def parse_iso_date(expr: str) -> Column:
    """Parse ``expr`` as a date in exact yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return strict_cast(expr, "date", padded=False)


def split_line_sql(line: str, delimiter: str = ",") -> str:
    """Build SQL that splits a CSV line into an array of fields, preserving their quotes.

    A field with an unclosed quote extends to the end of the line.
    """
    if len(delimiter) != 1 or delimiter in '"\\':
        raise ValueError(
            "the delimiter must be one character, and neither a quote nor a backslash"
        )
    pattern = escape_regex(delimiter)
    quoted_sql = f"regexp_extract_all(concat({quote_sql_string(delimiter)}, {line}), r'{_FIELD_PATTERN.format(pattern)}', 1)"
    # Spark's split is fastest when the pattern is a single literal character.
    plain_sql = f"split({line}, r'{delimiter if delimiter in ',;' else pattern}')"
    return f"CASE WHEN contains({line}, '\"') THEN {quoted_sql} ELSE {plain_sql} END"


def unquote_sql(field: str) -> str:
    """Build SQL that unquotes and unescapes a ``split_line_sql`` field. Empty fields, quoted or not, become null."""
    return (
        f"CASE WHEN {field} IN ('', '\"', '\"\"') THEN NULL "
        f"WHEN startswith({field}, '\"') THEN regexp_replace({field}, r'{_QUOTING_PATTERN}', '$1') ELSE {field} END"
    )
