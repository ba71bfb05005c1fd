"""Schema enforcement and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.quoting import named


class SchemaMismatchError(ValueError):
    """Raised when columns or types are incompatible with the target table's schema."""


def merge_schemas(
    target: StructType, source: StructType, *, evolve: bool = False
) -> StructType:
    """Merge the ``source`` schema into ``target``, matching column names case-insensitively.

    Existing columns must keep their types. New columns are appended if ``evolve`` is set and
    rejected otherwise.
    """
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target
    }
    new_fields = []
    for field in source.toNullable():
        expected = target_types.get(field.name.lower())
        actual = field.dataType.simpleString()
        if expected is None:
            new_fields.append(field)
        elif expected != actual:
            raise SchemaMismatchError(
                f"column {field.name} is {actual}, but the table holds {expected}"
            )
    if new_fields and not evolve:
        raise SchemaMismatchError(
            f"the table has no column {', '.join(field.name for field in new_fields)}"
        )
    return StructType([*target.fields, *new_fields])


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``. Names are case-insensitive.

    Missing columns are filled from ``defaults``, or with null. Explicit nulls are preserved, as with
    a SQL ``DEFAULT`` clause.
    """
    existing_cols = {name.lower() for name in df.columns}

    def resolve_column(name: str) -> Column:
        return (
            named(name)
            if name.lower() in existing_cols
            else (defaults or {}).get(name, lit(None))
        )

    return df.select(
        *[
            resolve_column(field.name).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def add_column(
    df: DataFrame, name: str, data_type: DataType | str, *, after: str | None = None
) -> DataFrame:
    """Add an all-null column immediately following ``after``, or at the end by default."""
    if name.lower() in map(str.lower, df.columns):
        raise SchemaMismatchError(f"column {name} exists already")
    columns = [named(column) for column in df.columns]
    index = len(columns) if after is None else df.columns.index(after) + 1
    return df.select(
        *columns[:index], lit(None).cast(data_type).alias(name), *columns[index:]
    )


def rename_column(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename a column. Unlike ``withColumnRenamed``, raise if it is missing or the new name already exists."""
    if old_name not in df.columns:
        raise SchemaMismatchError(f"the table has no column {old_name}")
    if new_name.lower() in (name.lower() for name in df.columns if name != old_name):
        raise SchemaMismatchError(f"column {new_name} exists already")
    return df.withColumnRenamed(old_name, new_name)
