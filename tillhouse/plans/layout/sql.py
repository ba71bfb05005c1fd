"""DuckDB SQL reference queries for the layout jobs."""

from tillhouse.plans.shared_sql import SALES_FILES, day, decimal, text

_STAFF_COLUMNS = "record_id, emp_id, full_name, department, salary, hire_date"

FORMAT_ROUNDTRIP = f"""
    SELECT unnest(['json', 'avro', 'orc', 'parquet']) AS file_format, {_STAFF_COLUMNS}, skills FROM staff_feed
    UNION ALL
    SELECT 'csv', record_id, emp_id, nullif(full_name, 'NULL'), nullif(department, 'NULL'), salary,
           nullif(hire_date, 'NULL'), NULL
    FROM staff_feed"""

PARTITIONED_PUBLISH_AND_READ = (
    f"SELECT {_STAFF_COLUMNS} FROM staff_feed WHERE department = 'Engineering'"
)

COLOCATED_ORDER_TABLES = """
    SELECT order_id, customer_id, order_status, count(order_item_id) AS item_count,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           coalesce(sum(CAST(unit_price AS DECIMAL(24,2)) * quantity), 0) AS gross_revenue
    FROM retail_orders LEFT JOIN order_items USING (order_id) GROUP BY ALL"""

COMPACT_FILES = "SELECT * FROM sales_feed"

POINT_LOOKUP_LAYOUT = """
    SELECT * FROM sales_feed WHERE sales_id IN (
        SELECT unnest([low, low + (high - low) // 2, high])
        FROM (SELECT CAST(min(sales_id) AS HUGEINT) AS low, max(sales_id) AS high FROM sales_feed))"""

FILE_STATISTICS = f"""
    WITH {SALES_FILES},
    sales AS (SELECT file_name, line_no, {decimal(text(4))} AS amount, {day(text(5))} AS sold FROM records)
    SELECT file_name, count(line_no) AS row_count, count(line_no) - count(sold) AS null_dates,
           min(sold) AS min_date, max(sold) AS max_date, min(amount) AS min_amount, max(amount) AS max_amount,
           count(*) FILTER (year(sold) = 2024) AS matching_rows,
           (year(min_date) <= 2024 AND year(max_date) >= 2024) IS NOT TRUE AS can_skip
    FROM files LEFT JOIN sales USING (file_name) GROUP BY file_name"""
