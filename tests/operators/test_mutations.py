"""UPDATE, DELETE and MERGE follow SQL semantics."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows
from tillhouse.operators.mutations import (
    AmbiguousMergeError,
    Assign,
    Delete,
    assign_ids,
    delete_cascade,
    merge,
    new,
    old,
    take,
    update_matching,
    update_where,
    upsert,
)

STOCK_SCHEMA = "id int, qty int, note string"


def test_update_reads_original_values_and_skips_null_conditions(table):
    df = table("a int, b int", (1, 2), (None, 3))
    assert collect_sorted_rows(
        update_where(df, col("a") > 0, {"a": col("b"), "b": col("a")})
    ) == [(None, 3), (2, 1)]


def test_update_matching_preserves_column_type(table):
    salaries_df = table(
        "id int, salary decimal(6,2)", (1, Decimal("10.05")), (2, Decimal("10.05"))
    )
    assignments = {"salary": col("salary") * lit(Decimal("1.10"))}
    updated_df = update_matching(
        salaries_df, table("id int", (1,), (1,)), ["id"], assignments
    )
    assert updated_df.dtypes == salaries_df.dtypes
    assert collect_sorted_rows(updated_df) == [
        (1, Decimal("11.06")),
        (2, Decimal("10.05")),
    ]


def test_delete_cascades_to_children_and_skips_null_conditions(table):
    orders_df = table("id int, cancelled boolean", (1, True), (2, False), (3, None))
    items_df = table("item int, id int", (10, 1), (11, 1), (12, 2), (13, 3))
    orders_df, items_df = delete_cascade(orders_df, items_df, "id", col("cancelled"))
    assert (collect_sorted_rows(orders_df), collect_sorted_rows(items_df)) == (
        [(2, False), (3, None)],
        [(12, 2), (13, 3)],
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(table):
    source_df = table(STOCK_SCHEMA, (1, None, None), (3, 3, "new"))
    upserted_df = upsert(
        table(STOCK_SCHEMA, (1, 1, "a"), (2, 2, "b")), source_df, ["id"]
    )
    assert (
        collect_sorted_rows(upserted_df)
        == collect_sorted_rows(upsert(upserted_df, source_df, ["id"]))
        == [(1, None, None), (2, 2, "b"), (3, 3, "new")]
    )


def test_merge_applies_first_matching_clause_per_row(table):
    target_df = table(
        STOCK_SCHEMA,
        (1, 5, "a"),
        (2, 5, "b"),
        (3, 5, "c"),
        (4, 0, "d"),
        (5, 5, "e"),
        (None, 5, "f"),
    )
    source_df = table(
        STOCK_SCHEMA,
        (1, 9, "x"),
        (2, 0, "x"),
        (3, None, "x"),
        (6, 1, "x"),
        (7, -1, "x"),
        (None, 2, "x"),
    )
    merged_df = merge(
        target_df,
        source_df,
        ["id"],
        matched=[
            Delete(when=new("qty") == 0),
            Assign({"qty": old("qty") + new("qty")}, when=new("qty") >= 0),
        ],
        source_only=[Assign(take("id", "qty"), when=new("qty") > 0)],
        target_only=[
            Delete(when=old("qty") == 0),
            Assign({"note": lit("not counted")}),
        ],
    )
    assert collect_sorted_rows(merged_df) == [
        (None, 2, None),
        (None, 5, "not counted"),
        (1, 14, "a"),
        (3, 5, "c"),
        (5, 5, "not counted"),
        (6, 1, None),
    ]


def test_merge_allows_duplicate_source_keys_on_insert_but_not_update(table):
    target_df = table(STOCK_SCHEMA, (1, 1, "a"))
    clauses = [Assign(take("id", "qty"))]
    merged_df = merge(
        target_df,
        table(STOCK_SCHEMA, (2, 1, "x"), (2, 2, "y")),
        ["id"],
        matched=clauses,
        source_only=clauses,
    )
    assert merged_df.count() == 3
    with pytest.raises(AmbiguousMergeError, match="'id': 1"):
        merge(
            target_df,
            table(STOCK_SCHEMA, (1, 1, "x"), (1, 2, "y")),
            ["id"],
            matched=clauses,
        )


@pytest.mark.parametrize(
    ("existing", "first"), [([], 1), ([(2**40,), (7,)], 2**40 + 1)]
)
def test_new_ids_are_consecutive(table, existing, first):
    df = table(
        "name string, accepted boolean",
        ("c", True),
        ("a", True),
        ("b", False),
        ("d", None),
    )
    result_df = assign_ids(
        df, table("id bigint", *existing), "id", ["name"], col("accepted")
    )
    assert dict(collect_sorted_rows(result_df.select("name", "id"))) == {
        "a": first,
        "b": None,
        "c": first + 1,
        "d": None,
    }
