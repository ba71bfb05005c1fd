"""Validation reports every constraint a row violates, and schema evolution is explicit."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.operators.constraints import (
    BROKEN_RULES,
    TableConstraints,
    validate_tables,
)
from tillhouse.operators.nested import flatten_structs, parse_json
from tillhouse.operators.schemas import (
    SchemaMismatchError,
    merge_schemas,
    add_column,
    conform_to_schema,
    rename_column,
)
from tillhouse.sources.tables import as_struct

STAFF_SCHEMA = "id bigint, email string, team int, boss bigint, tier string, pay int"
RULES = {
    "staff": TableConstraints(
        not_null=["tier"],
        max_length={"email": 3},
        allowed={"tier": ["Gold"]},
        checks=["pay >= 0"],
        unique=["id", "email"],
        parents={"team": ("teams", "id"), "boss": ("staff", "id")},
    )
}


def test_reports_constraint_violations_per_row(table):
    staff_df = table(
        STAFF_SCHEMA,
        (1, None, None, None, "Gold", None),
        (2, None, 10, 1, "Gold", 0),
        (3, "a", 2, 3, "Gold", 0),
        (4, "a", 10, 10, "Gold", 0),
        (5, "A", 10, 5, "gold", -1),
        (5, "long", 10, 5, None, 0),
    )
    validated_tables = validate_tables(
        {"teams": table("id bigint", (10,), (10,)), "staff": staff_df}, RULES
    )
    assert collect_sorted_rows(
        validated_tables["staff"].select("id", BROKEN_RULES)
    ) == [
        (1, None),
        (2, None),
        (3, "email is not unique; team is not in teams"),
        (4, "email is not unique; boss is not in staff"),
        (5, "tier is not allowed; not pay >= 0; id is not unique"),
        (5, "tier is null; email is longer than 3; id is not unique"),
    ]


def test_valid_tables_are_not_joined(spark):
    staff_df = spark.range(5).selectExpr(
        "id", "string(id) email", "id team", "0 boss", "'Gold' tier", "1 pay"
    )
    assert "Join" not in get_physical_plan(
        validate_tables({"teams": spark.range(9), "staff": staff_df}, RULES)["staff"]
    )


def test_schema_evolution_is_opt_in_and_rejects_type_changes(spark):
    current_schema = as_struct("a int, b string")
    incoming_schema = as_struct("c date, A int")
    assert merge_schemas(current_schema, incoming_schema, evolve=True).names == [
        "a",
        "b",
        "c",
    ]
    with pytest.raises(SchemaMismatchError, match="no column c"):
        merge_schemas(current_schema, incoming_schema)
    with pytest.raises(SchemaMismatchError, match="holds int"):
        merge_schemas(current_schema, as_struct("a string"), evolve=True)


def test_defaults_fill_missing_columns_but_not_nulls(table):
    defaults = {"a": lit(1), "b": lit(2)}
    assert collect_sorted_rows(
        conform_to_schema(
            table("b int", (None,)), as_struct("a int, b int, c int"), defaults
        )
    ) == [(1, None, None)]


def test_add_and_rename_column_respect_position_and_validate_names(table):
    df = table("a int, c int")
    assert rename_column(
        add_column(df, "b", "string", after="a"), "c", "d"
    ).columns == ["a", "b", "d"]
    with pytest.raises(SchemaMismatchError, match="exists"):
        add_column(df, "A", "int")
    with pytest.raises(SchemaMismatchError, match="exists"):
        rename_column(df, "a", "c")
    with pytest.raises(SchemaMismatchError, match="no column"):
        rename_column(df, "x", "y")


def test_malformed_json_is_not_partially_parsed(table):
    # These documents are deliberately malformed.
    malformed = [
        '[{"a":1},{"a":',
        '[{"a":1}] x',
        '[{"a":1}]}',
        "[{'a':1}]",
        '[{"a":1},]',
        '[{"a":NaN}]',
        "",
        None,
    ]
    raw_df = table("text string", *zip([' [{"a":1,"b":[2]},{}]\n', *malformed]))
    parsed_df = parse_json(raw_df, "text", "array<struct<a: int>>").where(
        "document IS NOT NULL"
    )
    assert collect_sorted_rows(parsed_df.select("document.a")) == [([1, None],)]


def test_structs_are_flattened_at_any_depth(table):
    flat_df = flatten_structs(
        table(
            "id int, user struct<name: string, home: struct<city: string>>", (1, None)
        )
    )
    assert flat_df.columns == ["id", "user_name", "user_home_city"]
    assert collect_sorted_rows(flat_df) == [(1, None, None)]
