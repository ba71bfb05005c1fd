"""DuckDB SQL reference queries for the data quality jobs."""

from tillhouse.plans.shared_sql import csv_file_ctes, day, divide_half_up, whole


def _percent(numerator: str, denominator: str) -> str:
    return f"CAST({divide_half_up(f'{numerator} * 100', denominator)} AS DECIMAL(10,2))"


POST_LOAD_QUALITY_SUITE = f"""
    SELECT *, {_percent("unique_customers", "total_records")} AS uniqueness_pct,
           {_percent("complete_records", "total_records")} AS completeness_pct
    FROM (
        SELECT load_date, count(*) AS total_records, count(*) - count(customer_id) AS null_ids,
               count(*) - count(customer_name) AS null_names, count(*) - count(email) AS null_emails,
               count(*) - count(created_at) AS null_dates, count(DISTINCT customer_id) AS unique_customers,
               count(DISTINCT customer_id) FILTER (copies > 1) AS duplicated_ids, min(created_at) AS min_date,
               max(created_at) AS max_date, CAST(max_date - min_date AS INTEGER) AS span_days,
               count(*) FILTER (contains(email, '@')) AS valid_emails, count(email) - valid_emails AS invalid_emails,
               count(customer_id || customer_name || created_at) AS complete_records
        FROM (SELECT *, count(*) OVER (PARTITION BY load_date, customer_id) AS copies FROM customer_extracts)
        GROUP BY load_date)"""

DUPLICATE_KEYS = """
    SELECT sales_id, count(*) AS duplicate_count,
           count(DISTINCT (customer_id, product_name, sales_amount, sales_date, received_at)) AS distinct_rows
    FROM sales_feed GROUP BY sales_id HAVING duplicate_count > 1"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, customer_id, count(*) AS orphan_rows
        FROM {table} ANTI JOIN retail_customers USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY 2"""
    for table in ("sales_feed", "order_changes", "customer_extracts")
)

NULL_PROFILE = """
    WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM staff_feed) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    SELECT column_name, (SELECT count(*) FROM staff_feed) AS row_count,
           (SELECT count(*) FROM staff_feed) - filled AS null_count,
           CASE column_name WHEN 'salary' THEN (SELECT count(*) FILTER (isnan(salary)) FROM staff_feed)
                WHEN 'bonus_pct' THEN (SELECT count(*) FILTER (isnan(bonus_pct)) FROM staff_feed)
                ELSE 0 END AS nan_count,
           100 - 100 * filled / (SELECT nullif(count(*), 0) FROM staff_feed) AS null_pct
    FROM filled"""

DISTRIBUTION_SKEW = f"""
    SELECT *, {_percent("record_count", "sum(record_count) OVER ()")} AS percent_of_total
    FROM (
        SELECT CAST((customer_id % 60 + 60) % 60 AS INTEGER) AS bucket_no, count(*) AS record_count
        FROM sales_feed GROUP BY 1)"""

CSV_TYPE_PROFILE = rf"""
    WITH {csv_file_ctes("file_name LIKE '%.csv'")},
    headings AS (
        SELECT folder, file_name, CAST(generate_subscripts(header, 1) AS INTEGER) AS column_position,
               unnest(header) AS column_name
        FROM files),
    cells AS (
        SELECT h.*, fields[column_position] AS cell FROM headings h LEFT JOIN records USING (folder, file_name))
    SELECT folder, file_name, column_position, column_name, count(cell) AS value_count,
           count({whole("cell")}) AS whole_count,
           count(*) FILTER (regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *')) AS number_count,
           count({day("cell")}) AS date_count,
           count(*) FILTER (lower(trim(cell, ' ')) IN ('true', 'false')) AS boolean_count,
           CASE value_count WHEN 0 THEN 'string' WHEN whole_count THEN 'bigint' WHEN number_count THEN 'double'
                WHEN date_count THEN 'date' WHEN boolean_count THEN 'boolean' ELSE 'string' END AS inferred_type
    FROM cells GROUP BY 1, 2, 3, 4"""
