"""Parse JSON strings into typed columns and flatten nested structs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    when,
)
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.quoting import named

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_END_SENTINEL = "end of the enclosed text"


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot inline through a
    generator, so the expression is wrapped in ``explode``.
    """
    return df.select("*", explode(array(expr)).alias(name))


def parse_json(
    df: DataFrame, json_col: str, schema: str, name: str = "document"
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into column ``name``, which is null unless the entire document is valid.

    By itself, ``from_json`` returns partial results for truncated documents and ignores trailing content. To detect
    both, the input is wrapped in a two-entry map, followed by a sentinel entry. A truncated document consumes the
    sentinel, and trailing content either makes the map malformed or adds an extra entry.
    """
    envelope = concat(
        lit('{"entries":{"content":'),
        col(json_col),
        lit(f',"{_END_SENTINEL}":null}}}}'),
    )
    parsed = from_json(
        envelope, f"entries map<string, {schema}>, damage string", _STRICT_JSON
    )
    entries = col("_envelope.entries")
    is_valid = (map_keys(entries) == lit(["content", _END_SENTINEL])) & col(
        "_envelope.damage"
    ).isNull()
    parsed_df = with_computed_once(df, "_envelope", parsed)
    return parsed_df.withColumn(name, when(is_valid, get(map_values(entries), 0))).drop(
        "_envelope"
    )


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten all struct columns into top-level columns named after their field paths."""

    def flatten(column: Column, name: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten(
                    column[field.name], f"{name}{separator}{field.name}", field.dataType
                )
        else:
            yield column.alias(name)

    return df.select(
        *[
            leaf
            for root in df.schema
            for leaf in flatten(named(root.name), root.name, root.dataType)
        ]
    )
