"""DuckDB SQL reference queries for the warehouse jobs."""

from tillhouse.plans.shared_sql import (
    TYPED_CUSTOMERS,
    customer_snapshots,
    full_name,
    name_key,
    order_state,
    null_safe_equals,
)

_LATEST_EXTRACT_CTE = """
    newest AS (
        SELECT *, CAST(year(created_at) AS INTEGER) AS signup_year FROM customer_extracts
        WHERE load_date = (SELECT max(load_date) FROM customer_extracts) AND customer_id IS NOT NULL)"""
_VALID_CUSTOMER_CONDITION = """
    customer_id IS NOT NULL AND customer_name IS NOT NULL AND length(customer_name) <= 100
    AND coalesce(length(email), 0) <= 100 AND coalesce(length(phone), 0) <= 20
    AND coalesce(length(address), 0) <= 500"""


def _range_no_sql(date_column: str, *boundary_years: int) -> str:
    return "1 + " + " + ".join(
        f"CAST({date_column} > DATE '{year}-01-01' AS INTEGER)"
        for year in boundary_years
    )


CUSTOMER_WAREHOUSE_LOAD = f"""
    WITH {_LATEST_EXTRACT_CTE}
    SELECT unnest(['stg_customer_data', 'customers_roundrobin', 'customers_hash', 'customers_replicate'])
               AS table_name, *
    FROM (
        SELECT count(*) AS total_records, count(DISTINCT customer_id) AS unique_customers,
               count(*) - count(email) AS null_emails, count(*) - count(phone) AS null_phones
        FROM newest WHERE customer_name IS NOT NULL)"""

REGISTRATIONS_BY_PERIOD = f"""
    WITH {_LATEST_EXTRACT_CTE}
    SELECT 'month' AS grain, signup_year, CAST(month(created_at) AS INTEGER) AS signup_month,
           count(*) AS total_customers, count(DISTINCT email) AS unique_emails
    FROM newest GROUP BY 2, 3
    UNION ALL SELECT 'year', signup_year, NULL, count(*), count(DISTINCT email) FROM newest GROUP BY 2"""

BULK_LOAD_CSV = f"""
    WITH {TYPED_CUSTOMERS},
    judged AS (SELECT *, NOT is_malformed AND {_VALID_CUSTOMER_CONDITION} AS is_accepted FROM customers),
    loads AS (
        SELECT *, is_accepted AND count(*) FILTER (NOT is_accepted) OVER (PARTITION BY folder, file_name) <= 5000
                   AS is_loaded
        FROM judged)
    SELECT folder, file_name, count(is_accepted) AS records_read,
           count(*) FILTER (NOT is_accepted) AS records_rejected, records_rejected <= 5000 AS is_committed,
           count(*) FILTER (is_loaded) AS records_loaded,
           count(DISTINCT customer_id) FILTER (is_loaded) AS unique_customers,
           min(created_at) FILTER (is_loaded) AS earliest_date, max(created_at) FILTER (is_loaded) AS latest_date
    FROM files LEFT JOIN loads USING (folder, file_name) GROUP BY folder, file_name"""

BULK_LOAD_PARQUET = f"""
    WITH judged AS (SELECT *, created_at IS NOT NULL AND {_VALID_CUSTOMER_CONDITION} AS is_accepted FROM customer_extracts),
    loaded AS (
        SELECT * FROM judged
        QUALIFY is_accepted AND count(*) FILTER (NOT is_accepted) OVER (PARTITION BY load_batch_id) <= 10000)
    SELECT {_range_no_sql("created_at", 2020, 2022, 2024, 2026)} AS range_no, count(*) AS records_loaded,
           count(DISTINCT customer_id) AS unique_customers, min(created_at) AS earliest_date,
           max(created_at) AS latest_date
    FROM loaded GROUP BY 1"""

_TRACKED_COLUMNS = ("customer_name", "email", "country")
_UNCHANGED_CONDITION = null_safe_equals(
    "own", "other", "customer_id", *_TRACKED_COLUMNS
)
_VERSIONS_CTE = f"""{customer_snapshots(*_TRACKED_COLUMNS)},
    openings AS (
        SELECT * FROM snapshots own ANTI JOIN snapshots other ON other.load_no = own.load_no - 1 AND {_UNCHANGED_CONDITION}),
    closings AS (
        SELECT own.customer_id, loads.load_date
        FROM snapshots own ANTI JOIN snapshots other ON other.load_no = own.load_no + 1 AND {_UNCHANGED_CONDITION}
             JOIN loads ON loads.load_no = own.load_no + 1),
    versions AS (
        SELECT o.customer_id, o.load_date AS valid_from, c.load_date AS valid_to, valid_to IS NULL AS is_current,
               customer_name, email, country
        FROM openings o ASOF LEFT JOIN closings c ON o.customer_id = c.customer_id AND o.load_date < c.load_date)"""

DIMENSION_SCD2 = f"WITH {_VERSIONS_CTE} SELECT * FROM versions"

_FINGERPRINT = " || ".join(
    f"coalesce(length({column}) || ':' || {column}, '-')" for column in _TRACKED_COLUMNS
)

DIMENSION_SYNC = f"""
    WITH {_VERSIONS_CTE}
    SELECT customer_id, customer_name, email, country, is_current AS is_active,
           min(valid_from) OVER (PARTITION BY customer_id) AS created_on,
           coalesce(valid_to, valid_from) AS updated_on, md5({_FINGERPRINT}) AS source_hash
    FROM versions QUALIFY valid_from = max(valid_from) OVER (PARTITION BY customer_id)"""

_KEYS_NOT_NULL = (
    "sales_id IS NOT NULL AND customer_id IS NOT NULL AND sales_date IS NOT NULL"
)
_FACTS_CTE = f"""
    names AS (
        SELECT {name_key("product_name")} AS name, product_id, category FROM products
        QUALIFY product_id = min(product_id) OVER (PARTITION BY name)),
    facts AS (SELECT * FROM sales_feed JOIN names ON name = {name_key("product_name")} WHERE {_KEYS_NOT_NULL})"""

STAGED_FACT_LOAD = f"""
    WITH {_FACTS_CTE}
    SELECT sales_id, customer_id, product_id, sales_amount, sales_date,
           {_range_no_sql("sales_date", 2023, 2024, 2025, 2026)} AS range_no
    FROM facts"""

REJECTED_SALES = f"""
    SELECT strftime(received_at, '%Y-%m') AS received_month,
           concat_ws('; ', if(sales_id IS NULL, 'sales_id is null', NULL),
                     if(customer_id IS NULL, 'customer_id is null', NULL),
                     if(sales_date IS NULL, 'sales_date is null', NULL),
                     if(name IS NULL, 'no product has this name', NULL)) AS reason,
           count(*) AS sale_count, sum(sales_amount) AS total_amount
    FROM sales_feed LEFT JOIN (SELECT DISTINCT {name_key("product_name")} AS name FROM products)
        ON name = {name_key("product_name")}
    WHERE reason <> '' GROUP BY ALL"""

INCREMENTAL_FACT_LOAD = f"""
    SELECT sales_id, customer_id, product_name, sales_amount, sales_date,
           list_min(list_filter(
               [DATE '2024-06-21', DATE '2026-01-01', DATE '2026-06-29'],
               lambda run_day: run_day >= sales_date AND run_day >= CAST(received_at AS DATE))) AS loaded_on
    FROM sales_feed WHERE {_KEYS_NOT_NULL} AND loaded_on IS NOT NULL"""

MEDALLION_SILVER = f"""
    SELECT order_id, customer_id, {full_name("c")} AS customer_name, country, order_date, product_code, quantity,
           total_amount, order_status
    FROM ({order_state()}) JOIN retail_customers c USING (customer_id) WHERE is_active"""

MEDALLION_GOLD = f"""
    SELECT customer_id, customer_name, country, count(*) AS total_orders, sum(total_amount) AS total_revenue,
           avg(total_amount) AS avg_order_value, max(order_date) AS last_order_date
    FROM ({MEDALLION_SILVER}) WHERE order_status = 'COMPLETED' GROUP BY ALL"""

ALTER_CUSTOMER_TABLE = """
    SELECT customer_id, first_name, last_name, email, phone AS phone_number, country,
           CAST(NULL AS VARCHAR) AS loyalty_tier, CAST(created_at AS DATE) AS created_date, is_active
    FROM retail_customers WHERE is_active IS NOT FALSE"""

WAREHOUSE_NIGHTLY_RUN = f"""
    WITH {_FACTS_CTE},
    customers AS (
        SELECT customer_id, country, load_date = max(load_date) OVER () AS customer_active FROM customer_extracts
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC, country DESC NULLS LAST) = 1)
    SELECT CAST(year(sales_date) AS INTEGER) AS sales_year, category, country, customer_active,
           count(*) AS sale_count, sum(sales_amount) AS revenue
    FROM facts LEFT JOIN customers USING (customer_id) GROUP BY ALL"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]+"

CUSTOMER_CUSTOM_RULES = f"""
    SELECT customer_id, load_date,
           split_part(regexp_replace(customer_name, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), ' ', 1)
               || left(customer_name, 0) AS first_name,
           customer_name || ' [' || country || '] ' || email AS contact_label,
           CASE country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' WHEN 'DE' THEN 'Germany'
               WHEN 'FR' THEN 'France' ELSE 'Unknown' END AS country_name
    FROM customer_extracts"""
