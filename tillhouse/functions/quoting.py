"""Quote and escape identifiers and literals for SQL statements that do not support bound parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape_regex(text: str) -> str:
    """Return a regex that matches ``text`` literally and is safe to embed in a raw SQL string literal."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def named(name: str) -> Column:
    """Return the column named exactly ``name``, without treating dots as struct field access."""
    return col(quote_name(name))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value
