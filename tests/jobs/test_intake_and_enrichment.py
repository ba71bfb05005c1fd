"""Tests for web order ingestion, posts per user, custom rules and skill coverage, using hand-computed results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tests.support import list_data_files, get_physical_plan, collect_sorted_rows
from tillhouse.functions.python_rules import Rule
from tillhouse.plans import api, retail, staff, warehouse
from tillhouse.plans.staff.evolution import read_batches
from tillhouse.plans.warehouse.enrichment import make_lookup_rule
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def shop(data_folder):
    def make_order(order_id, customer_id, *items):
        line_items = [{"sku": sku, "qty": qty} for sku, qty in items]
        return json.dumps(
            {"order_id": order_id, "customer": {"id": customer_id}, "items": line_items}
        )

    orders_a = [
        make_order(9, 1, ("SKU-1F", 2), ("SKU-1F", 1)),
        make_order(9, 1, ("SKU-1F", 7)),
        make_order(3, 1, ("SKU-1F", 2**70)),
    ]
    orders_b = [
        make_order(3, 1, ("SKU-1F", 1)),
        make_order(8, 1, ("SKU-1F", 2**31 - 1)),
        make_order(4, 2, ("SKU-1F", 1)),
        make_order(5, 1),
    ]
    orders_b += [
        make_order(6, 1, ("SKU-1F", 1), ("SKU-1f", 0)),
        make_order(None, 1, ("SKU-1F", 1)),
        make_order(7, 1)[:-1],
    ]
    return data_folder(
        {"raw/orders/a.json": orders_a, "raw/orders/b.json": orders_b},
        retail_customers=[{"customer_id": 1, "city": "Ulm"}],
        products=[{"product_id": 31, "unit_price": Decimal("2.50")}],
        employees=[{"employee_id": 12}, {"employee_id": 11}],
        retail_orders=[{"order_id": 100}],
    )


def test_web_orders_append_is_atomic_per_order_and_idempotent(spark, shop, output):
    inserted_df = retail.web_orders_append(spark, shop, output=output)
    common_values = (1, 11, dt.datetime(2026, 6, 29), "Pending", "Ulm", "USA", 0, 31)
    assert collect_sorted_rows(inserted_df) == [
        (1, 101, 8, *common_values, 2**31 - 1, 2.5),
        (2, 102, 9, *common_values, 2, 2.5),
        (3, 102, 9, *common_values, 1, 2.5),
    ]

    assert retail.web_orders_append(spark, shop, output=output).isEmpty()
    store = TableStore(spark, f"{output}/retail")
    assert collect_sorted_rows(store.read("retail_orders").select("order_id")) == [
        (100,),
        (101,),
        (102,),
    ]
    assert store.read("order_items").count() == 3
    rejects = dict(collect_sorted_rows(store.read("web_order_rejects")))
    assert list(map(rejects.get, (3, 4, 5))) == [
        "qty is out of range",
        "customer is unknown",
        "order has no items",
    ]
    assert set(rejects) == {3, 4, 5, 6}
    with pytest.raises(ValueError, match="no employee 13"):
        retail.web_orders_append(spark, shop, sales_rep=13)


def test_posts_per_user_distinguishes_no_posts_from_failed_requests(spark, data_folder):
    def make_response(url, user_id, attempt, status, body, day=1):
        request = {
            "url": url,
            "endpoint": "user_posts",
            "feed_id": user_id,
            "attempt": attempt,
        }
        return {
            **request,
            "http_status": status,
            "body": body,
            "fetched_at": dt.datetime(2026, 6, day),
        }

    responses = [
        make_response(
            "/a",
            1,
            1,
            200,
            '[{"id": 1, "userId": 1}, {"id": 2, "userId": 1}, {"id": 3}, {"userId": 1}]',
        ),
        make_response(
            "/b", 1, 1, 200, '[{"id": 2, "userId": 8}, {"id": 2, "userId": 9}]', day=2
        ),
        make_response("/c", 2, 1, 500, None),
        make_response("/c", 7, 2, 200, "[]"),
        make_response("/d", 3, 4, 200, "[]"),
        make_response("/e", 4, 1, 200, '[{"id": 5'),
    ]
    assert collect_sorted_rows(
        api.posts_per_user(spark, data_folder(api_responses=responses))
    ) == [
        (None, 1, 0, 0, "has_posts"),
        (1, 1, 2, 0, "has_posts"),
        (2, 0, 1, 0, "no_posts"),
        (3, 0, 1, 1, "failed"),
        (4, 0, 1, 1, "failed"),
        (9, 1, 0, 0, "has_posts"),
    ]


def test_custom_rules_run_on_arrow_batches(spark, data_folder):
    extracts = [
        {
            "customer_id": 2**63 - 1,
            "customer_name": "\x1f Al\tB C ",
            "country": "DE",
            "email": "",
        },
        {"customer_name": " ", "country": "de"},
        {},
    ]
    data_dir = data_folder(customer_extracts=extracts)
    enriched_df = warehouse.customer_custom_rules(spark, data_dir).drop("load_date")
    assert collect_sorted_rows(enriched_df) == [
        (None, None, None, "Unknown"),
        (None, "", None, "Unknown"),
        (2**63 - 1, "Al\tB", "\x1f Al\tB C  [DE] ", "Germany"),
    ]
    assert "BatchEvalPython" not in get_physical_plan(enriched_df)
    custom_rules = {
        "first_name": Rule(lambda name: len(name or ""), "int"),
        "country_name": make_lookup_rule({"de": "x"}, "?"),
    }
    custom_df = warehouse.customer_custom_rules(spark, data_dir, **custom_rules)
    assert collect_sorted_rows(custom_df.select("first_name", "country_name")) == [
        (0, "?"),
        (1, "x"),
        (9, "?"),
    ]


def test_skill_coverage_reports_headcount_salary_and_skills_per_department(
    spark, data_folder
):
    columns = ("record_id", "emp_id", "department", "salary", "skills")
    records = [
        (1, 1, "Empty", 5.0, ["old", None]),
        (2, 1, "Shop", 83_000.5, ["b", "B", "b"]),
        (3, 2, "Shop", float("inf"), None),
        (4, 3, "Shop", -0.5, []),
        (5, None, "Shop", 1.0, ["nobody"]),
        (6, 4, "shop", 1.0, ["elsewhere"]),
        (7, 5, "Top", 1e22, None),
    ]
    dept_names = ["Empty", "Shop", "Top"]
    departments = [
        {"department_id": dept_id, "department_name": name}
        for dept_id, name in enumerate(dept_names)
    ]
    data_dir = data_folder(
        staff_feed=[dict(zip(columns, record)) for record in records],
        departments=departments,
    )
    assert collect_sorted_rows(staff.department_skill_coverage(spark, data_dir)) == [
        (0, "Empty", 0, None, None, None, [], []),
        (
            1,
            "Shop",
            3,
            -1,
            84,
            pytest.approx(((3_000.5**2 + 80_000.5**2) / 2) ** 0.5),
            ["B", "b"],
            ["B", "b", "old"],
        ),
        (2, "Top", 1, None, None, pytest.approx(1e22), [], []),
    ]


def test_read_batches_merges_schemas_without_rewriting_files(spark, table, tmp_path):
    table("id int, city string", (1, "Ulm")).write.parquet(str(tmp_path / "first one"))
    table("skills array<string>, id int", ([], 2)).write.parquet(
        str(tmp_path / "second" / "deeper")
    )
    files_before = list_data_files(tmp_path)
    merged_df = read_batches(spark, str(tmp_path)).select(
        "id", "delivery", "city", "skills"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "first one", "Ulm", None),
        (2, "second", None, []),
    ]
    assert list_data_files(tmp_path) == files_before
