"""UPDATE, DELETE and MERGE implemented as DataFrame transformations.

Nothing is modified in place: the caller writes the result, usually through a ``TableStore``.
As in SQL, a null condition is treated as false and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.quoting import named, quote_name
from tillhouse.operators.aggregates import global_aggregate
from tillhouse.operators.joins import flag_matches
from tillhouse.operators.windows import SlicedWindow


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match the same target row."""


def holds(condition: Column | None) -> Column:
    """Return ``condition`` with nulls treated as false, or a true literal if no condition is given."""
    return lit(True) if condition is None else coalesce(condition, lit(False))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching ``condition``. Expressions use pre-update values, and column types are preserved."""
    return df.withColumns(
        {
            name: F.when(condition, value.cast(df.schema[name].dataType)).otherwise(
                named(name)
            )
            for name, value in assignments.items()
        }
    )


def update_matching(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Update rows that have a matching join key in ``keys_df`` and satisfy ``condition``."""
    flagged_df = flag_matches(df, keys_df, on, "_chosen")
    return update_where(
        flagged_df, col("_chosen") & holds(condition), assignments
    ).drop("_chosen")


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows matching ``condition``."""
    return df.where(~holds(condition))


def delete_cascade(
    parent_df: DataFrame, child_df: DataFrame, key: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows matching ``condition`` and the child rows that reference them by ``key``."""
    remaining_children = child_df.join(
        parent_df.where(condition).select(key), key, "anti"
    )
    return delete_where(parent_df, condition), remaining_children.select(
        *map(named, child_df.columns)
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace entire rows for existing keys and insert rows for new keys. ``source`` must be unique on ``keys``."""
    unchanged_df = target.join(source.select(*keys), list(keys), "anti")
    return unchanged_df.unionByName(source).select(*map(named, target.columns))


def assign_ids(
    df: DataFrame,
    existing_df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Assign sequential IDs in ``id_col``, starting after the maximum ID in ``existing_df``.

    Rows that do not satisfy ``condition`` get null and do not consume an ID.
    """
    numbered_df = SlicedWindow(df, order_by).with_columns(
        running={id_col: holds(condition).cast("int")}
    )
    max_id = global_aggregate(existing_df, coalesce(F.max(id_col), lit(0)))
    return numbered_df.withColumn(
        id_col, F.when(holds(condition), col(id_col) + max_id)
    )


def old(name: str) -> Column:
    """Reference a target column in a merge clause."""
    return col(f"target.{quote_name(name)}")


def new(name: str) -> Column:
    """Reference a source column in a merge clause."""
    return col(f"source.{quote_name(name)}")


def take(*names: str) -> dict[str, Column]:
    """Build merge assignments that copy the given columns from the source row."""
    return {name: new(name) for name in names}


@dataclass(frozen=True)
class Assign:
    """An UPDATE or INSERT merge clause. Unlisted columns are unchanged on update and null on insert."""

    values: Mapping[str, Column]
    when: Column | None = None


@dataclass(frozen=True)
class Delete:
    """A merge clause that deletes the target row."""

    when: Column | None = None


def _require_single_matches(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> None:
    duplicate_keys = (
        source.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .select(*keys)
    )
    conflict = duplicate_keys.join(target, list(keys), "semi").first()
    if conflict is not None:
        raise AmbiguousMergeError(
            f"several source rows match the target key {conflict.asDict()}"
        )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    matched: Sequence[Assign | Delete] = (),
    source_only: Sequence[Assign] = (),
    target_only: Sequence[Assign | Delete] = (),
    source_is_unique: bool = False,
) -> DataFrame:
    """Return the result of a SQL ``MERGE`` of ``source`` into ``target``, computed with a single join.

    Each row uses the first clause for its match type whose condition is true. If none applies, a target row is
    left unchanged and a source row is ignored. Clauses reference the target with ``old`` and the source with ``new``.

    Raises ``AmbiguousMergeError`` if multiple source rows match the same target row. Set ``source_is_unique``
    to skip this check when the source is already deduplicated by key.
    """
    if matched and not source_is_unique:
        _require_single_matches(target, source, keys)

    left = target.withColumn("_present", lit(True)).alias("target")
    right = source.withColumn("_present", lit(True)).alias("source")
    joined_df = left.join(
        right, [old(key) == new(key) for key in keys], "full" if source_only else "left"
    )
    in_target = old("_present").isNotNull()
    in_source = new("_present").isNotNull()

    # Tag each row with its clause index. The last two clauses are defaults: drop source-only rows, keep target rows.
    clauses = [
        *((in_target & in_source, clause) for clause in matched),
        *((~in_target, clause) for clause in source_only),
        *((~in_source, clause) for clause in target_only),
        (~in_target, Delete()),
        (in_target, Assign({})),
    ]
    index_exprs = [
        F.when(eligible & holds(clause.when), index)
        for index, (eligible, clause) in enumerate(clauses)
    ]
    tagged_df = joined_df.withColumn("_clause", coalesce(*index_exprs))
    clause_index = col("_clause")

    output_cols = {name: old(name) for name in target.columns}
    for index, (_, clause) in enumerate(clauses):
        if isinstance(clause, Delete):
            tagged_df = tagged_df.where(clause_index != index)
            continue
        applies = clause_index == index
        for name, value in clause.values.items():
            output_cols[name] = F.when(
                applies, value.cast(target.schema[name].dataType)
            ).otherwise(output_cols[name])
    return tagged_df.select(*[value.alias(name) for name, value in output_cols.items()])
