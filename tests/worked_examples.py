"""A small synthetic retail dataset and the expected results for each report.

The expected results were calculated by hand from each report's business rules, independently of the code and its SQL.
The rows cover half-cent rounding, ties, nulls and date range boundaries.
"""

from __future__ import annotations

import json

COUNTRIES = [
    {
        "name": {"common": "A"},
        "capital": ["X", "Y"],
        "region": "R",
        "population": 1_250_000,
        "area": 2,
        "languages": {"b": "Bb", "a": None},
        "currencies": {"Z": {}, "E": {}},
    },
    {"region": "R", "area": 3},
    {},
]

EDITS = [
    {"id": 2, "updated_at": "2026-01-02T00:00:00Z"},
    {"id": 1, "updated_at": "2026-01-02T00:00:01Z"},
]

INPUT_FILES = {
    "datasets/sales_targets.csv": [
        "email,year,amount",
        "a@x,2025,5",
        "a@x,2025,7",
        "a@x,2025,x",
        "D@x,2026,9",
    ],
    "datasets/stock_updates.csv": ["name,count", "pen ,7", "PEN,-1", "Nothing,3"],
    "raw/sales/a.csv": [
        "id",
        "8,1,x,1.005,2023-12-31",
        "8,1,x,oops,2025-01-01",
        "9,1, y ,2,31/12/2024",
    ],
    "signups/a.csv": ["email,first_name,last_name,city", "n@c,N,n,Ulm"],
    "signups/b.csv": [
        "email,first_name,last_name,city,country",
        "m@c,M,m,Ulm,DE",
        "A@C ,O,o,Ulm,DE",
    ],
}

INPUT_TABLES = {
    "departments": """
        department_id | department_name
        1 | Sales
        2 | Labs
        3 | Empty""",
    "employees": """
        employee_id | first_name | last_name | email | salary | department_id | manager_id | is_active
        1 | Ann | A | a@x | 90000    | 1 | null | true
        2 | Bo  | B | b@x | 70000.01 | 1 | 1    | true
        3 | Cy  | C | c@x | 90000    | 1 | 2    | false
        4 | Di  | D | d@x | 80000    | 2 | 4    | true
        5 | Ed  | E | e@x | 80000    | 2 | 4    | true""",
    "retail_customers": """
        customer_id | first_name | last_name | email | country | loyalty_tier | is_active
        1 | Al | x | a@c | US  | Gold   | false
        2 | Bi | y | b@c | USA | Bronze | true
        3 | Ce | z | c@c | DE  | Silver | null""",
    "products": """
        product_id | product_name | category | unit_price | stock_qty | reorder_level | is_discontinued
        1 | Pen | Office | 1 | 5 | 5 | false
        2 | Pen | Office | 2 | 0 | 3 | true
        3 | Ink | Office | 3 | 9 | 1 | false
        4 | Saw | Tools  | 4 | 1 | 4 | false
        5 | Axe | Tools  | 4 | 0 | 0 | true""",
    "retail_orders": """
        order_id | customer_id | employee_id | order_date | order_status | discount
        10 | 1 | 1 | 2025-12-28 23:59:59 | Delivered | 50
        11 | 2 | 1 | 2025-12-29 00:00:00 | Pending   | 50
        12 | 1 | 2 | 2026-03-31 00:00:00 | Cancelled | 0
        13 | 2 | 4 | 2026-06-22 23:00:00 | Shipped   | 0
        14 | 1 | 4 | 2026-06-22 23:00:00 | Delivered | 0
        15 | 2 | 1 | 2026-06-21 00:00:00 | Delivered | 0""",
    "order_items": """
        order_item_id | order_id | product_id | quantity | unit_price
        1 | 10 | 1 | 1 | 0.05
        2 | 11 | 1 | 1 | 0.05
        3 | 12 | 1 | 1 | 2
        4 | 13 | 1 | 1 | 1
        5 | 13 | 2 | 1 | 1
        6 | 14 | 3 | 5 | 0.40""",
    "sales_feed": """
        sales_id | customer_id | product_name | sales_amount | sales_date | received_at
        1    | 1    | pen | 10   | 2026-01-01 | 2026-02-01 00:00:00
        1    | 1    | pen | 10   | 2026-01-01 | 2026-02-01 00:00:00
        2    | 1    | PEN | null | 2026-01-07 | 2026-02-01 00:00:00
        3    | 1    |     | -5   | 2026-01-08 | 2026-02-01 00:00:00
        3    | null | ink | 10   | 2025-01-31 | 2025-02-01 00:00:00
        null | -1   | PEN | 775  | null       | 2026-02-01 00:00:00""",
    "customer_extracts": """
        load_date | load_batch_id | customer_id | customer_name | email | created_at
        2026-06-01 | 1 | 1    | a  | e    | 2020-01-01
        2026-06-01 | 1 | 1    | b  | e    | 2020-01-02
        2026-06-01 | 1 | 2    | c  | null | null
        2026-06-01 | 1 | null | n  | null | null
        2026-06-08 | 2 | 1    | b  | e    | null
        2026-06-08 | 2 | 7    | g  |      | null
        2026-06-15 | 3 | 1    | b  | null | null
        2026-06-15 | 3 | 2    | c2 | null | null
        2026-06-15 | 3 | 2    | c2 | null | null
        2026-06-15 | 3 | null | m  | null | null""",
    "order_changes": """
        order_id | customer_id | total_amount | order_status | change_type | commit_version | commit_ts
        1 | 1 | 10   | COMPLETED | insert           | 0  | 2026-06-01 00:00:00
        2 | 1 | 20   | COMPLETED | insert           | 0  | 2026-06-01 00:00:00
        1 | 1 | 10   | COMPLETED | update_preimage  | 10 | 2026-06-10 00:00:00
        1 | 2 | null | COMPLETED | update_postimage | 10 | 2026-06-10 00:00:00
        2 | 1 | 20   | COMPLETED | delete           | 20 | 2026-06-15 12:00:00
        3 | 2 | 30   | completed | insert           | 25 | 2026-06-25 00:00:00""",
    "staff_feed": """
        record_id | batch_no | emp_id | full_name | department | city | salary | bonus_pct | hire_date | skills
        1 | 0 | 7      | ann  lee | Marketing | Ulm  | 10  | 1    | 2020-08-31 | ["b", null, "a"]
        2 | 1 | 7      | ann  lee | Marketing | null | 10  | nan  | 2021-02-30 | ["b", "c"]
        3 | 1 | 123456 | Bo       | Marketing | null | 41  | 2    | 2020-01-01 | []
        4 | 1 | null   | null     | Sales     | null | nan | null | null       | null""",
    "api_responses": f"""
        url | attempt | endpoint | feed_id | page_no | fetched_at | http_status | body
        /a | 1 | countries  | null | null | 2026-06-01 | 500 | [{{}}]
        /a | 2 | countries  | null | null | 2026-06-01 | 200 | {json.dumps(COUNTRIES)}
        /b | 4 | countries  | null | null | 2026-06-01 | 200 | [{{}}]
        /c | 1 | countries  | null | null | 2026-06-01 | 200 | [{{}},
        /d | 1 | comments   | 1    | null | 2026-06-01 | 200 | {json.dumps(EDITS[:1])}
        /e | 1 | comments   | 1    | null | 2026-06-02 | 200 | {json.dumps(EDITS)}"""
    """
        /f | 1 | users      | null | null | 2026-06-01 | 200 | [{"id": 1, "address": {"zipcode": "007"}}, {}]
        /g | 1 | posts      | 1    | 1    | 2026-06-01 | 200 | [{"id": 1}, {"id": 1}]
        /h | 1 | posts      | 1    | 2    | 2026-06-01 | 200 | []
        /i | 1 | posts      | 1    | 3    | 2026-06-01 | 200 | [{"id": 9}]
        /j | 1 | posts      | 2    | 1    | 2026-06-01 | 200 | [{"id": 2}]
        /k | 1 | todos      | 1    | 1    | 2026-06-01 | 200 | {"next": "/l"}
        /l | 1 | todos      | null | null | 2026-06-01 | 200 | {"results": [{"id": 5}], "next": "/k"}
        /m | 1 | todos      | 2    | 1    | 2026-06-01 | 200 | {"results": [{"id": 6}], "next": "/gone"}
        /n | 1 | user_posts | 1    | null | 2026-06-01 | 200 | [{"id": 1, "title": "a"}, {"id": 2, "title": "b"}]
        /o | 1 | user_posts | 1    | null | 2026-06-02 | 200 | [{"id": 1}]""",
}

EXPECTED_RESULTS = {
    "top_customers": """
        customer_id | customer_name | loyalty_tier | net_revenue | total_orders
        1 | Al x | Gold   | 2.03 | 2
        2 | Bi y | Bronze | 2.03 | 2""",
    "customer_quartiles": """
        customer_id | total_spend | spend_quartile | pct_rank | cumulative_share
        1 | 2.03 | 1 | 0 | 1
        2 | 2.03 | 2 | 0 | 1""",
    "customers_without_orders": "customer_id | customer_name \n 3 | Ce z",
    "customers_with_delivery": "customer_id \n 1 \n 2",
    "order_list": """
        order_id | customer_name
        10 | Al x
        11 | Bi y
        12 | Al x
        13 | Bi y
        14 | Al x
        15 | Bi y""",
    "order_revenue": """
        order_id | gross_revenue | net_revenue
        10 | 0.05 | 0.025
        11 | 0.05 | 0.025
        12 | 2    | 2
        13 | 2    | 2
        14 | 2    | 2""",
    "order_detail": """
        order_item_id | customer_name | sales_rep_name | product_name | unit_price | line_total
        1 | Al x | Ann A | Pen | 0.05 | 0.05
        2 | Bi y | Ann A | Pen | 0.05 | 0.05
        3 | Al x | Bo B  | Pen | 2    | 2
        4 | Bi y | Di D  | Pen | 1    | 1
        5 | Bi y | Di D  | Pen | 1    | 1
        6 | Al x | Di D  | Ink | 0.40 | 2""",
    "monthly_revenue": """
        order_year | order_month | order_count | total_revenue | running_total
        2025 | 12 | 2 | 0.05 | 0.05
        2026 | 6  | 2 | 4    | 4.05""",
    "order_revenue_trend": """
        order_id | net_revenue | running_total | moving_avg_3 | prev_revenue | next_revenue
        10 | 0.03 | 0.03 | 0.03 | null | 0.03
        11 | 0.03 | 0.05 | 0.03 | 0.03 | 2
        13 | 2    | 2.05 | 0.68 | 0.03 | 2
        14 | 2    | 4.05 | 1.34 | 2    | null""",
    "status_by_month": """
        order_month | pending | processing | shipped | delivered | cancelled
        2025-12 | 1 | 0 | 0 | 0 | 0
        2026-03 | 0 | 0 | 0 | 0 | 1
        2026-06 | 0 | 0 | 1 | 2 | 0""",
    "order_product_list": """
        order_id | product_list | item_count | net_revenue
        10 | Pen      | 1 | 0.03
        11 | Pen      | 1 | 0.03
        12 | Pen      | 1 | 2
        13 | Pen, Pen | 2 | 2
        14 | Ink      | 1 | 2""",
    "order_aging": """
        order_id | days_since_order | age_band
        12 | 90 | Last 90 Days
        13 | 7  | This Week
        14 | 7  | This Week
        15 | 8  | This Month""",
    "delivered_orders_json": """
        order_id | items_json
        10 | [{"ProductName":"Pen","Quantity":1,"UnitPrice":0.05}]
        14 | [{"ProductName":"Ink","Quantity":5,"UnitPrice":0.40}]
        15 | null""",
    "low_stock": "product_id | units_needed \n 1 | 0 \n 4 | 3",
    "popular_products": "product_id | unit_price | times_ordered \n 1 | 1 | 4",
    "price_deviations": "order_item_id \n 1 \n 2 \n 3 \n 5 \n 6",
    "category_revenue": """
        category | order_count | units_sold | gross_revenue | avg_unit_price
        Office | 5 | 10 | 6.10 | 0.75""",
    "top_product_per_category": "product_name | units_sold | revenue \n Ink | 5 | 2 \n Pen | 5 | 4.10",
    "revenue_by_category_status": """
        category | order_status | net_revenue
        Office         | Cancelled    | 2
        Office         | Delivered    | 2.03
        Office         | Pending      | 0.03
        Office         | Shipped      | 2
        Office         | ALL STATUSES | 6.05
        ALL CATEGORIES | Cancelled    | 2
        ALL CATEGORIES | Delivered    | 2.03
        ALL CATEGORIES | Pending      | 0.03
        ALL CATEGORIES | Shipped      | 2
        ALL CATEGORIES | ALL STATUSES | 6.05""",
    "retail_maintenance_run": """
        table_name | row_id | change_kind | new_value
        products      | 1  | update | 10
        products      | 2  | update | 8
        products      | 4  | update | 9
        products      | 5  | delete | null
        retail_orders | 12 | delete | null
        order_items   | 3  | delete | null""",
    "staff_directory": "full_name | department_name \n Ann A | Sales \n Bo B | Sales \n Di D | Labs \n Ed E | Labs",
    "org_hierarchy": """
        employee_id | org_level | hierarchy_path
        1 | 0 | Ann A
        2 | 1 | Ann A > Bo B
        3 | 2 | Ann A > Bo B > Cy C""",
    "salary_ranking": """
        employee_id | salary_rank | salary_dense_rank | avg_dept_salary | max_dept_salary | vs_avg
        1 | 1 | 1 | 80000.005 | 90000 | 9999.995
        2 | 2 | 2 | 80000.005 | 90000 | -9999.995
        4 | 1 | 1 | 80000     | 80000 | 0
        5 | 1 | 1 | 80000     | 80000 | 0""",
    "high_pay_departments": """
        department_name | head_count | avg_salary | min_salary | max_salary | total_salary_bill
        Sales | 2 | 80000.01 | 70000.01 | 90000 | 160000.01""",
    "top_earners": "employee_id | department_place | company_place \n 1 | 1 | 1 \n 3 | 2 | 2 \n 4 | 1 | 3 \n 5 | 2 | 4",
    "payroll_rollup": """
        row_kind | department_name | manager_name | head_count | total_salary | avg_salary
        manager    | Sales | null  | 1 | 90000     | 90000
        manager    | Sales | Ann A | 1 | 70000.01  | 70000.01
        manager    | Labs  | Di D  | 2 | 160000    | 80000
        department | Sales | null  | 2 | 160000.01 | 80000.01
        department | Labs  | null  | 2 | 160000    | 80000
        total      | null  | null  | 4 | 320000.01 | 80000""",
    "department_monthly_trend": """
        department_name | order_month | gross | gross_change | running_min | moving_avg_3 | remaining_total
        Sales | 2025-12 | 0.10 | null | 0.10 | 0.10 | 2.10
        Sales | 2026-03 | 2    | 1.90 | 0.10 | 1.05 | 2
        Labs  | 2026-06 | 4    | null | 4    | 4    | 4""",
    "actuals_against_targets": """
        employee_id | sales_year | sales_amount | target_amount
        1 | 2025 | 0.05 | 7
        4 | 2026 | 4    | null""",
    "monthly_sales": """
        sales_year | sales_month | total_revenue | total_transactions | unique_products
        2026 | 1    | 20  | 2 | 1
        2025 | 1    | 10  | 0 | 1
        null | null | 775 | 1 | 1""",
    "sales_running_rank": """
        sales_id | customer_id | running_total | monthly_rank
        1 | 1    | 20 | 1
        1 | 1    | 20 | 1
        2 | 1    | 20 | 5
        3 | 1    | 15 | 4
        3 | null | 10 | 1""",
    "customer_sales_sequence": """
        sales_id | running_total | prev_sales_amount | next_sales_date
        1    | 20  | null | 2026-01-01
        1    | 20  | 10   | null
        3    | 10  | null | null
        null | 775 | null | null""",
    "sales_share_of_total": """
        sales_id | share_pct | rounded_pct
        1    | 1.25   | 1.25
        1    | 1.25   | 1.25
        2    | null   | null
        3    | -0.625 | -0.63
        3    | 1.25   | 1.25
        null | 96.875 | 96.88""",
    "trailing_week_sales": """
        sales_date | day_sales | day_amount | week_sales | week_amount
        2026-01-01 | 2 | 20   | 2 | 20
        2026-01-07 | 1 | null | 3 | 20
        2026-01-08 | 1 | -5   | 2 | -5""",
    "forward_fill_amounts": "day_amount | filled_amount \n 20 | 20 \n null | 20 \n -5 | -5",
    "sales_customer_enrichment": """
        sales_id | customer_name | country_name
        1    | Al x | United States
        1    | Al x | United States
        2    | Al x | United States
        3    | Al x | United States
        3    | null | Unknown
        null | null | Unknown""",
    "latest_sales_page": "place | sales_id \n 1 | 3 \n 2 | 2 \n 3 | 1 \n 4 | 1 \n 5 | 3 \n 6 | null",
    "consolidated_sales": "sales_id \n 1 \n 2 \n 3 \n 3 \n 8 \n 8 \n 9 \n null",
    "stream_sales_upsert": "sales_id | sales_amount \n 1 | 10 \n 2 | null \n 3 | -5",
    "duplicate_keys": "sales_id | duplicate_count | distinct_rows \n 1 | 2 | 1 \n 3 | 2 | 2",
    "distribution_skew": "bucket_no | percent_of_total \n 1 | 66.67 \n 59 | 16.67 \n null | 16.67",
    "orphan_keys": "table_name | customer_id | orphan_rows \n sales_feed | -1 | 1 \n customer_extracts | 7 | 1",
    "snapshot_diff": """
        load_date | customer_id | change_type | customer_name | email
        2026-06-08 | 2 | delete           | c  | null
        2026-06-08 | 7 | insert           | g  |
        2026-06-15 | 1 | update_preimage  | b  | e
        2026-06-15 | 1 | update_postimage | b  | null
        2026-06-15 | 2 | insert           | c2 | null
        2026-06-15 | 7 | delete           | g  |""",
    "contact_match_null_safe": "customer_id | old_name | new_name \n 2 | c | c2 \n 2 | c | c2 \n null | n | m",
    "dimension_sync": """
        customer_id | customer_name | is_active | created_on | updated_on
        1 | b  | true  | 2026-06-01 | 2026-06-15
        2 | c2 | true  | 2026-06-01 | 2026-06-15
        7 | g  | false | 2026-06-08 | 2026-06-15""",
    "dimension_scd2": """
        customer_id | valid_from | valid_to | is_current
        1 | 2026-06-01 | 2026-06-15 | false
        1 | 2026-06-15 | null       | true
        2 | 2026-06-01 | 2026-06-08 | false
        2 | 2026-06-15 | null       | true
        7 | 2026-06-08 | 2026-06-15 | false""",
    "registrations_by_period": """
        grain | signup_year | total_customers | unique_emails
        year  | null | 3 | 0
        month | null | 3 | 0""",
    "change_feed_since": "order_id | change_type | commit_version \n 2 | delete | 20 \n 3 | insert | 25",
    "orders_time_travel": """
        read_as | order_id | total_amount
        version   | 1 | null
        version   | 2 | 20
        timestamp | 1 | null""",
    "restore_version": """
        order_id | total_amount | change_type | commit_version
        1 | null | update_preimage  | 26
        1 | 10   | update_postimage | 26
        2 | 20   | insert           | 26
        3 | 30   | delete           | 26""",
    "change_history": """
        commit_version | rows_inserted | rows_updated | rows_deleted | table_rows
        0  | 2 | 0 | 0 | 2
        10 | 0 | 1 | 0 | 2
        20 | 0 | 0 | 1 | 1
        25 | 1 | 0 | 0 | 2""",
    "expire_history": "order_id | change_type | commit_version \n 1 | insert | 20 \n 3 | insert | 25",
    "stream_revenue_from_changes": "customer_id | total_orders | total_revenue \n 2 | 1 | null",
    "staff_drop_and_fill": """
        record_id | department | city | location_fallback
        1 | Digital Marketing | Ulm    | Ulm
        3 | Digital Marketing | Remote | Marketing""",
    "impute_pay": """
        record_id | salary_by_mean | bonus_by_mean | salary_by_median | bonus_by_median
        1 | 10    | 1   | 10 | 1
        2 | 10    | 1.5 | 10 | 1.5
        3 | 41    | 2   | 41 | 2
        4 | 20.33 | 1.5 | 10 | 1.5""",
    "dedupe_staff": "salary | copies \n 10 | 2 \n 41 | 1 \n nan | 1",
    "department_reconciliation": """
        record_id | department | match_kind
        1    | Marketing | staff_only
        2    | Marketing | staff_only
        3    | Marketing | staff_only
        4    | Sales     | both
        null | Labs      | department_only
        null | Empty     | department_only""",
    "department_pay_profile": """
        department | record_count | total_salary | above_avg | not_above_avg | cities | last_employee
        Marketing | 3 | 61   | 1 | 2 | ["Ulm"] | Bo
        Sales     | 1 | null | 0 | 0 | []      | null""",
    "salary_zscore": "record_id | salary_zscore \n 1 | -0.5774 \n 2 | -0.5774 \n 3 | 1.1547 \n 4 | null",
    "pay_by_hire_year": "department | pay_2020 | pay_2021 \n Marketing | 51 | null \n Sales | null | null",
    "pay_cube": """
        all_departments | all_cities | department | city | record_count | total_salary
        false | false | Marketing | Ulm  | 1 | 10
        false | false | Marketing | null | 2 | 51
        false | false | Sales     | null | 1 | null
        false | true  | Marketing | null | 3 | 61
        false | true  | Sales     | null | 1 | null
        true  | false | null      | Ulm  | 1 | 10
        true  | false | null      | null | 3 | 51
        true  | true  | null      | null | 4 | 61""",
    "staff_skill_rows": """
        record_id | skill_pos | skill
        1 | 0    | b
        1 | 1    | null
        1 | 2    | a
        2 | 0    | b
        2 | 1    | c
        3 | null | null
        4 | null | null""",
    "staff_skill_changes": """
        emp_id | all_skills | kept | gained | lost | skill_count
        7      | ["a", "b", "c"] | ["b"] | ["c"] | ["a"] | 2
        123456 | []              | []    | []    | []    | 0""",
    "staff_text_features": """
        name_title | name_length | first_name | name_underscored | starts_upper | pos_of_a | dept_city | padded_id
        Ann  Lee | 8    | ann  | ann_lee | false | 1    | Marketing - Ulm | 00007
        Ann  Lee | 8    | ann  | ann_lee | false | 1    | Marketing       | 00007
        Bo       | 2    | Bo   | Bo      | true  | 0    | Marketing       | 123456
        null     | null | null | null    | null  | null | Sales           | null""",
    "staff_date_features": """
        record_id | day_of_week | week_of_year | probation_end | six_months_later | hire_text
        1 | 2    | 36   | 2020-11-29 | 2021-02-28 | 31-Aug-2020
        2 | null | null | null       | null       | null
        3 | 4    | 1    | 2020-03-31 | 2020-07-01 | 01-Jan-2020
        4 | null | null | null       | null       | null""",
    "api_countries_publish": """
        record_pos | common_name | capital | population | languages | currencies
        0 | A | X    | 1250000 | Bb | Z, E
        1 |   | null | 0       |    |
        2 |   | null | 0       |    |""",
    "region_summary": "region | country_count | total_population_m | avg_area_km2 \n R | 2 | 1.3 | 3 \n | 1 | 0 | 0",
    "most_populous_countries": "place | common_name | population_text | capital \n 1 | A | 1,250,000 | X",
    "country_language_rows": "language_code | language_name | language_count \n b | Bb | 2 \n a | null | 2",
    "api_users_flatten": "record_pos | user_id | zipcode \n 0 | 1 | 007 \n 1 | null | null",
    "api_paged_ingest": "feed_id | page_no | record_pos | post_id \n 1 | 1 | 0 | 1 \n 1 | 1 | 1 | 1",
    "api_cursor_ingest": "start_url | hop | todo_id \n /k | 2 | 5",
    "api_posts_upsert": "post_id | title | ingested_on \n 1 | null | 2026-06-02 \n 2 | b | 2026-06-01",
    "api_incremental_load": "comment_id | ingested_on \n 2 | 2026-06-01 \n 1 | 2026-06-02",
    "api_fetch_retry": "url | outcome | attempts | wait_seconds \n /a | ok | 2 | 2 \n /b | exhausted | 3 | 6"
    + "".join(f"\n /{letter} | ok | 1 | 0" for letter in "cdefghijklmno"),
    "sales_lake_publish": "product_name | sales_amount | sales_year \n X | 1.01 | 2023 \n Y | 2 | null",
    "file_statistics": """
        row_count | null_dates | min_date | max_date | min_amount | matching_rows | can_skip
        3 | 1 | 2023-12-31 | 2025-01-01 | 1.01 | 0 | false""",
    "sales_serving_table": "sales_month | total_sales | total_revenue | avg_sales_amount \n 1 | 5 | 25 | 6.25",
    "recent_sales": "sales_id | sales_amount \n 1 | 10 \n 1 | 10 \n 2 | null \n 3 | -5",
    "customer_sales_totals": """
        customer_id | sale_count | total_amount | avg_amount | active_days
        1    | 4 | 15  | 5   | 3
        null | 1 | 10  | 10  | 1
        -1   | 1 | 775 | 775 | 0""",
    "customer_warehouse_load": "total_records | unique_customers | null_emails"
    + "\n 3 | 2 | 3" * 4,
    "bulk_load_parquet": "range_no | records_loaded | latest_date \n 1 | 1 | 2020-01-01 \n 2 | 1 | 2020-01-02",
    "post_load_quality_suite": """
        load_date | null_ids | duplicated_ids | span_days | invalid_emails | uniqueness_pct | completeness_pct
        2026-06-01 | 1 | 1 | 1    | 2 | 50  | 50
        2026-06-08 | 0 | 0 | null | 2 | 100 | 0
        2026-06-15 | 1 | 1 | null | 0 | 50  | 0""",
    "staged_fact_load": "sales_id | product_id | range_no \n 1 | 1 | 4 \n 1 | 1 | 4 \n 2 | 1 | 5",
    "incremental_fact_load": "sales_id | loaded_on"
    + "".join(f"\n {number} | 2026-06-29" for number in (1, 1, 2, 3)),
    "warehouse_nightly_run": "category | customer_active | sale_count | revenue \n Office | true | 3 | 20",
    "medallion_silver": "order_id | customer_name | total_amount \n 1 | Bi y | null \n 3 | Bi y | 30",
    "medallion_gold": "customer_id | total_orders | total_revenue | avg_order_value \n 2 | 1 | null | null",
    "alter_customer_table": "customer_id | loyalty_tier | is_active \n 2 | null | true \n 3 | null | null",
    "validated_signup_append": """
        file_name | country | loyalty_tier | is_valid | inserted | customer_id
        a.csv | USA | Bronze | true  | true  | 4
        b.csv | DE  | Bronze | true  | false | null
        b.csv | DE  | Bronze | false | false | null""",
    "stock_feed_merge": """
        product_id | merge_action | old_stock_qty | stock_qty
        1 | updated | 5 | 7
        2 | updated | 0 | 7
        3 | kept    | 9 | 9
        4 | kept    | 1 | 1
        5 | deleted | 0 | null""",
    "colocated_order_tables": """
        order_id | item_count | units | gross_revenue
        10 | 1 | 1 | 0.05
        11 | 1 | 1 | 0.05
        12 | 1 | 1 | 2
        13 | 2 | 2 | 2
        14 | 1 | 5 | 2
        15 | 0 | 0 | 0""",
    "employee_quarter_grid": "employee_id | quarter_label | order_count"
    + "".join(
        f"\n {employee_id} | Q{quarter} | {count}"
        for employee_id, counts in enumerate(
            ["0102", "1000", "0000", "0200", "0000"], start=1
        )
        for quarter, count in enumerate(counts, start=1)
    ),
    "staff_merge_upsert": "emp_id | hire_date \n 7 | 2020-08-31 \n 123456 | 2020-01-01",
    "staff_pay_rules": """
        salary_band | pay_level | net_salary | profile
        Band D  | Junior | 7.8   | ann  lee [Marketing] $10
        Band D  | Junior | 7.8   | ann  lee [Marketing] $10
        Band D  | Junior | 31.98 | Bo [Marketing] $41
        Unknown | Junior | null  | null""",
    "related_skills": "skill | related_skill | record_count \n b | a | 1 \n b | c | 1",
    "null_profile": """
        column_name | row_count | null_count | nan_count | null_pct
        record_id  | 4 | 0 | 0 | 0
        emp_id     | 4 | 1 | 0 | 25
        full_name  | 4 | 1 | 0 | 25
        department | 4 | 0 | 0 | 0
        city       | 4 | 3 | 0 | 75
        salary     | 4 | 0 | 1 | 0
        bonus_pct  | 4 | 1 | 1 | 25
        hire_date  | 4 | 1 | 0 | 25
        emp_status | 4 | 4 | 0 | 100
        skills     | 4 | 1 | 0 | 25
        education  | 4 | 4 | 0 | 100
        batch_no   | 4 | 0 | 0 | 0""",
}

# Expected results for reports with a grand total when no input rows qualify.
EMPTY_INPUT_RESULTS = {
    "payroll_rollup": "row_kind | department_name | head_count | total_salary \n total | null | 0 | null",
    "revenue_by_category_status": "category | order_status | net_revenue \n ALL CATEGORIES | ALL STATUSES | null",
}
