"""DuckDB SQL reference queries for the landing area jobs."""

from tillhouse.plans.shared_sql import (
    CUSTOMER_FILES,
    SALES_FILES,
    TYPED_CUSTOMERS,
    answers,
    csv_file_ctes,
    day,
    decimal,
    elements,
    split_fields,
    text,
    whole,
)

_RAW_CUSTOMER_COLUMNS = f"""
    {text(1)} AS customer_id, {text(2)} AS customer_name, {text(3)} AS email, {text(4)} AS phone,
    {text(5)} AS address, {text(6)} AS created_at"""

SALES_LAKE_PUBLISH = f"""
    WITH {SALES_FILES}
    SELECT {whole(text(1))} AS sales_id, {whole(text(2))} AS customer_id,
           upper(trim({text(3)}, ' ')) AS product_name, {decimal(text(4))} AS sales_amount,
           {day(text(5))} AS sales_date, CAST(year(sales_date) AS INTEGER) AS sales_year,
           CAST(month(sales_date) AS INTEGER) AS sales_month
    FROM records WHERE sales_amount > 0"""

CUSTOMER_LAKE_PUBLISH = f"""
    WITH {TYPED_CUSTOMERS}
    SELECT customer_id, upper(trim(customer_name, ' ')) AS customer_name, email, phone, address, created_at,
           CAST(year(created_at) AS INTEGER) AS signup_year, CAST(month(created_at) AS INTEGER) AS signup_month
    FROM customers WHERE customer_id IS NOT NULL"""

CUSTOMER_CSV_TO_PARQUET = f"""
    WITH {TYPED_CUSTOMERS}
    SELECT customer_id, customer_name, email, phone, address, created_at, DATE '2026-06-29' AS loaded_date
    FROM customers WHERE NOT is_malformed"""

COPY_CSV_TO_JSON = f"""
    WITH {CUSTOMER_FILES}
    SELECT folder || '/' || file_name AS source_file, {_RAW_CUSTOMER_COLUMNS} FROM records"""


def _field_by_header(column_name: str) -> str:
    return f"fields[list_position(header, '{column_name}')]"


COPY_CSV_TO_TABLE = f"""
    WITH {csv_file_ctes("folder = 'datasets' AND file_name = 'products.csv'")}
    SELECT {whole(_field_by_header("product_id"))} AS product_id, left({_field_by_header("product_name")}, 200) AS product_name,
           left({_field_by_header("category")}, 100) AS category, {decimal(_field_by_header("price"))} AS price,
           {whole(_field_by_header("stock"), "INTEGER")} AS stock
    FROM records"""

COPY_TABLE_TO_JSON = "SELECT * FROM retail_customers"

COPY_SKIP_BAD_ROWS = rf"""
    WITH {answers("customers_csv")},
    lines AS (SELECT url, unnest(string_split_regex(body, '\r?\n')[2:]) AS line FROM answers),
    records AS (SELECT url, {split_fields("line")} AS fields FROM lines)
    SELECT url, {_RAW_CUSTOMER_COLUMNS} FROM records WHERE len(fields) = 6"""

COPY_FOLDER_TO_TABLES = f"""
    WITH {csv_file_ctes("folder = 'datasets' AND file_name LIKE '%.csv'")},
    headings AS (
        SELECT file_name, CAST(generate_subscripts(header, 1) AS INTEGER) AS column_position,
               unnest(header) AS column_name
        FROM files)
    SELECT file_name[:-5] AS table_name, column_position, column_name, count(line_no) AS row_count,
           count(line_no) - count(fields[column_position]) AS null_count
    FROM headings LEFT JOIN records USING (file_name) GROUP BY 1, 2, 3"""

FILE_INVENTORY = """
    SELECT folder, file_name, CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes,
           file_name LIKE '%.csv' AS is_csv, count(*) OVER (PARTITION BY folder) AS folder_files,
           CAST(sum(size_bytes) OVER (PARTITION BY folder) AS BIGINT) AS folder_bytes
    FROM landing_lines GROUP BY folder, file_name"""

NESTED_ORDERS_FLATTEN = f"""
    WITH documents AS (
        SELECT CASE WHEN json_valid(line_text) THEN line_text END AS document
        FROM landing_lines WHERE folder = 'raw/orders')
    SELECT CAST(document ->> '$.order_id' AS BIGINT) AS order_id,
           CAST(document ->> '$.customer.id' AS BIGINT) AS customer_id,
           document ->> '$.customer.name' AS customer_name, document ->> '$.customer.tier' AS tier,
           record_pos AS item_pos, record ->> '$.sku' AS sku, CAST(record ->> '$.qty' AS BIGINT) AS qty,
           document ->> '$.items[0].sku' AS first_item_sku, CAST(document ->> '$.total' AS DOUBLE) AS order_total
    FROM (SELECT document, {elements("document", "$.items[*]")} FROM documents)"""

JSON_DOCUMENTS_INGEST = f"""
    WITH texts AS (
        SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS content
        FROM landing_lines WHERE folder = 'raw/sales_json' GROUP BY file_name),
    documents AS (
        SELECT file_name,
               CASE WHEN NOT json_valid(content) THEN NULL WHEN json_type(content) = 'OBJECT'
                    THEN '[' || content || ']' ELSE content END AS document
        FROM texts)
    SELECT file_name, CAST(record ->> '$.SalesID' AS BIGINT) AS sales_id,
           CAST(record ->> '$.CustomerID' AS BIGINT) AS customer_id, record ->> '$.ProductName' AS product_name,
           TRY_CAST(record ->> '$.SalesAmount' AS DECIMAL(10,2)) AS sales_amount,
           {day("(record ->> '$.SalesDate')", padding="")} AS sales_date
    FROM (SELECT file_name, {elements("document")} FROM documents)"""

CONSOLIDATED_SALES = f"""
    WITH {SALES_FILES}
    SELECT 'feed' AS channel, * FROM sales_feed
    UNION
    SELECT 'csv', {whole(text(1))}, {whole(text(2))}, {text(3)}, {decimal(text(4))}, {day(text(5))}, NULL FROM records
    UNION
    SELECT 'json', * EXCLUDE (file_name), NULL FROM ({JSON_DOCUMENTS_INGEST})"""


def _parse_timestamp_strict(value: str, time_format: str) -> str:
    """Build SQL that parses ``value`` with a ``strptime`` format, or yields NULL if the text does not round-trip."""
    parsed = f"try_strptime({value}, '{time_format}')"
    return f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '{time_format}') = {value} THEN {parsed} END"


CSV_INFERRED_LOAD = f"""
    WITH {csv_file_ctes("folder = 'datasets' AND file_name LIKE '%.csv'")},
    headings AS (
        SELECT file_name, unnest(header) AS column_name,
               CAST(generate_subscripts(header, 1) AS INTEGER) AS column_position
        FROM files),
    cells AS (
        SELECT file_name, column_position, column_name, line_no,
               nullif(nullif(trim(fields[column_position], ' '), ''), 'NA') AS v,
               {whole("v")} AS as_whole, {decimal("v", "DOUBLE")} AS as_number,
               CAST(coalesce({_parse_timestamp_strict("v", "%Y-%m-%d")}, {_parse_timestamp_strict("v", "%d/%m/%Y")}) AS DATE) AS as_date,
               {_parse_timestamp_strict("v", "%Y-%m-%d %H:%M:%S")} AS as_time,
               CASE WHEN lower(v) IN ('true', 'false') THEN lower(v) END AS as_truth
        FROM headings LEFT JOIN records USING (file_name))
    SELECT file_name, column_position, column_name,
           CASE count(v) WHEN 0 THEN 'string' WHEN count(as_whole) THEN 'bigint' WHEN count(as_number) THEN 'double'
               WHEN count(as_date) THEN 'date' WHEN count(as_time) THEN 'timestamp'
               WHEN count(as_truth) THEN 'boolean' ELSE 'string' END AS column_type,
           count(line_no) AS row_count, count(line_no) - count(v) AS null_count,
           CASE column_type WHEN 'bigint' THEN count(DISTINCT as_whole) WHEN 'double' THEN count(DISTINCT as_number)
               WHEN 'date' THEN count(DISTINCT as_date) WHEN 'boolean' THEN count(DISTINCT as_truth)
               ELSE count(DISTINCT v) END AS distinct_count,
           CASE WHEN column_type IN ('bigint', 'double') THEN min(as_number) END AS min_number,
           CASE WHEN column_type IN ('bigint', 'double') THEN max(as_number) END AS max_number,
           CASE WHEN column_type = 'date' THEN min(as_date) END AS min_date,
           CASE WHEN column_type = 'date' THEN max(as_date) END AS max_date
    FROM cells GROUP BY file_name, column_position, column_name"""

DATES_BY_FORMAT = f"""
    WITH texts AS (
        (WITH {SALES_FILES}
         SELECT 'sales' AS source, {whole(text(1))} AS source_id, {text(5)} AS date_text FROM records)
        UNION ALL (WITH {CUSTOMER_FILES} SELECT 'customer', {whole(text(1))}, {text(6)} FROM records)
        UNION ALL (WITH {answers("comments")}
         SELECT 'comments', TRY_CAST(record ->> '$.id' AS BIGINT), record ->> '$.updated_at'
         FROM (SELECT {elements("document")} FROM answers))),
    readings AS (
        SELECT *, trim(date_text, ' ') AS v, {_parse_timestamp_strict("v", "%Y-%m-%d")} AS iso, {_parse_timestamp_strict("v", "%d/%m/%Y")} AS day_first,
               {_parse_timestamp_strict("v", "%Y-%m-%d %H:%M:%S")} AS timed, {_parse_timestamp_strict("v", "%Y-%m-%dT%H:%M:%SZ")} AS utc
        FROM texts)
    SELECT source, source_id, date_text,
           CASE WHEN iso IS NOT NULL THEN 'yyyy-MM-dd' WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy'
               WHEN timed IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN utc IS NOT NULL THEN 'yyyy-MM-ddTHH:mm:ssZ'
               END AS matched_format,
           coalesce(iso, day_first, timed, utc) AS parsed_at, CAST(day(parsed_at) AS INTEGER) AS day_of_month
    FROM readings"""
