"""Validate relational table constraints with Spark queries, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tillhouse.checkpoints import materialize_with_metric
from tillhouse.operators.joins import flag_matches, union_all

BROKEN_RULES = "broken_rules"

# A (table name, column name) pair.
Key = tuple[str, str]
KeyViolation = Literal["repeated", "missing"]


@dataclass(frozen=True)
class TableConstraints:
    """Constraints that a table's rows must satisfy.

    Use either ``not_null`` to list the required columns, or ``nullable`` to list the only optional ones.
    ``checks`` are SQL conditions; as in a ``CHECK`` clause, a null result passes. ``parents`` defines foreign
    keys, mapping a column to the table and column that must contain each of its non-null values.
    """

    not_null: Sequence[str] = ()
    nullable: Sequence[str] | None = None
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    checks: Sequence[str] = ()
    unique: Sequence[str] = ()
    parents: Mapping[str, Key] = field(default_factory=dict)

    def row_faults(self, df: DataFrame) -> dict[str, Column]:
        """Map the description of each row-level violation to the condition that detects it in ``df``."""
        required = (
            self.not_null
            if self.nullable is None
            else [c for c in df.columns if c not in self.nullable]
        )
        return {
            **{f"{name} is null": F.col(name).isNull() for name in required},
            **{
                f"{name} is longer than {limit}": length(name) > limit
                for name, limit in self.max_length.items()
            },
            **{
                f"{name} is not allowed": ~F.col(name).isin(*values)
                for name, values in self.allowed.items()
            },
            **{f"not {check}": ~expr(check) for check in self.checks},
        }


def describe_violations(violations: Mapping[str, Column]) -> Column:
    """Return a row's violation descriptions separated by semicolons, or null if it has none."""
    messages = [
        when(is_violated, lit(description))
        for description, is_violated in violations.items()
    ]
    return nullif(concat_ws("; ", *messages), lit(""))


def find_orphan_values(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    *,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null ``column`` values missing from ``parent_df``, with a ``row_count`` for each ``per`` group.

    Rows are aggregated before the anti join, so a hot key contributes only one row per group.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column, *per)
        .agg(count("*").alias("row_count"))
    )
    return counts.join(
        parent_df.select(F.col(parent_column).alias(column)), column, "anti"
    )


def _key_occurrences(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableConstraints],
    keys: Sequence[Key],
) -> DataFrame:
    """Return every occurrence of a value of ``keys``, with ``holds`` true in the key column and false in foreign keys.

    Each table is scanned once. Integer keys stay in the ``number`` column, since grouping by strings is much slower.
    """

    def build_occurrence(table: str, column: str, key: Key) -> Column:
        key_table, key_column = key
        is_integral = isinstance(
            tables[key_table].schema[key_column].dataType, IntegralType
        )
        return struct(
            lit(keys.index(key)).alias("key_no"),
            (F.col(column) if is_integral else lit(None))
            .cast("bigint")
            .alias("number"),
            (lit(None) if is_integral else F.col(column)).cast("string").alias("text"),
            lit(key == (table, column)).alias("holds"),
        )

    occurrence_dfs = []
    for table, df in tables.items():
        local_keys = [
            build_occurrence(table, column, (table, column))
            for key_table, column in keys
            if key_table == table
        ]
        foreign_keys = [
            build_occurrence(table, col, key)
            for col, key in rules.get(table, TableConstraints()).parents.items()
        ]
        if local_keys or foreign_keys:
            occurrence_dfs.append(df.select(inline(array(*local_keys, *foreign_keys))))
    return union_all(occurrence_dfs).where(isnotnull("number") | isnotnull("text"))


def _find_key_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> dict[tuple[Key, KeyViolation], DataFrame]:
    """Return the "repeated" and "missing" values of each key that has any, as strings in the ``_value`` column.

    One aggregation over all keys finds both kinds: values that do not occur exactly once in their key column.
    """
    unique_keys = {
        (table, column)
        for table, constraints in rules.items()
        for column in constraints.unique
    }
    parent_keys = {
        key for constraints in rules.values() for key in constraints.parents.values()
    }
    keys = sorted(unique_keys | parent_keys)
    if not keys:
        return {}
    invalid_values = (
        _key_occurrences(tables, rules, keys)
        .groupBy("key_no", "number", "text")
        .agg(count_if("holds").alias("holders"))
        .where("holders <> 1")
        .select(
            "key_no",
            when(F.col("holders") > 1, "repeated").otherwise("missing").alias("kind"),
            coalesce("text", F.col("number").cast("string")).alias("_value"),
        )
    )
    invalid_values, violations = materialize_with_metric(
        invalid_values, collect_set(struct("key_no", "kind"))
    )
    return {
        (keys[key_no], kind): invalid_values.where(
            (F.col("key_no") == key_no) & (F.col("kind") == kind)
        )
        for key_no, kind in violations
    }


def validate_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> dict[str, DataFrame]:
    """Return each table in ``rules`` with an added ``broken_rules`` column, which is null for valid rows.

    Unique and foreign key constraints are checked on the key columns alone, for all tables in one job. Full rows
    are joined only against keys with violations, so valid tables are never shuffled.
    """
    key_violations = _find_key_violations(tables, rules)

    def validate_table(table: str, constraints: TableConstraints) -> DataFrame:
        df = tables[table]
        violations = constraints.row_faults(tables[table])
        checks = [
            (column, "is not unique", ((table, column), "repeated"))
            for column in constraints.unique
        ]
        checks += [
            (column, f"is not in {key[0]}", (key, "missing"))
            for column, key in constraints.parents.items()
        ]
        for column, message, violation_id in checks:
            if violation_id in key_violations:
                flag_col = f"_breaks_{len(violations)}"
                keyed = df.withColumn("_value", F.col(column).cast("string"))
                df = flag_matches(
                    keyed, key_violations[violation_id], ["_value"], flag_col
                )
                violations[f"{column} {message}"] = F.col(flag_col)
        return df.select(
            *tables[table].columns, describe_violations(violations).alias(BROKEN_RULES)
        )

    return {
        table: validate_table(table, constraints)
        for table, constraints in rules.items()
    }
