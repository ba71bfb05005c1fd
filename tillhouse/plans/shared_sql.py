"""DuckDB SQL fragments shared by the ``sql`` modules of several packages."""

from __future__ import annotations


def text(position: int) -> str:
    """Return SQL for the CSV field at the 1-based ``position``."""
    return f"fields[{position}]"


def whole(value: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that parses ``value`` as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({value}, ' *-?[0-9]+ *') THEN TRY_CAST({value} AS {sql_type}) END"


def decimal(value: str, sql_type: str = "DECIMAL(10,2)") -> str:
    """Return SQL that parses ``value`` as a decimal, yielding null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({value}, ' *-?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST({value} AS {sql_type}) END"


def day(value: str, padding: str = " *") -> str:
    """Return SQL that parses ``value`` as a yyyy-MM-dd date, yielding null if it is invalid."""
    pattern = f"{padding}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{padding}"
    is_well_formed = (
        f"regexp_full_match({value}, '{pattern}') AND {value} NOT LIKE '%0000-%'"
    )
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({value} AS DATE) END"


def divide_half_up(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL for the exact quotient of two numbers with up to six decimal places, rounded half away from zero."""
    dividend, divisor = (
        f"CAST(CAST({value} AS DECIMAL(30,6)) * 1000000 AS HUGEINT)"
        for value in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = (
        f"CAST(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DECIMAL(30,0))"
    )
    return f"CAST({unscaled_value} * {10**-scale:.{scale}f} AS DECIMAL(38,{scale}))"


def name_key(value: str) -> str:
    """Return SQL that normalizes ``value`` by lowercasing it and trimming trailing spaces."""
    return f"lower(rtrim({value}, ' '))"


def full_name(table_alias: str) -> str:
    """Return SQL that concatenates the first and last name from ``table_alias``, separated by a space."""
    return f"{table_alias}.first_name || ' ' || {table_alias}.last_name"


def split_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields."""
    return rf"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"\\]|\\.)*"?[^,]*|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%'
                THEN regexp_replace(regexp_extract(field, '^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
                ELSE field END,
            ''))"""


def csv_file_ctes(condition: str) -> str:
    """Return the CTEs ``files`` (headers) and ``records`` (data rows) for landing files matching ``condition``."""
    return f"""
    files AS (
        SELECT folder, file_name, min(line_no) AS first_line, {split_fields("arg_min(line_text, line_no)")} AS header
        FROM landing_lines WHERE {condition} GROUP BY folder, file_name),
    records AS (
        SELECT folder, file_name, line_no, header, {split_fields("line_text")} AS fields
        FROM landing_lines JOIN files USING (folder, file_name)
        WHERE line_no > first_line AND trim(line_text, ' ') <> '')"""


CUSTOMER_FILES = csv_file_ctes(
    "(folder = 'customer' OR folder LIKE 'customer/%') AND file_name LIKE '%.csv'"
)
SALES_FILES = csv_file_ctes("folder = 'raw/sales' AND file_name LIKE '%.csv'")

TYPED_CUSTOMERS = f"""{CUSTOMER_FILES},
    customers AS (
        SELECT folder, file_name, {whole(text(1))} AS customer_id, {text(2)} AS customer_name, {text(3)} AS email,
               {text(4)} AS phone, {text(5)} AS address, {day(text(6))} AS created_at,
               len(fields) <> 6 OR ({text(1)} IS NOT NULL AND customer_id IS NULL)
                   OR ({text(6)} IS NOT NULL AND created_at IS NULL) AS is_malformed
        FROM records)"""


def answers(endpoint: str, condition: str = "true") -> str:
    """Return the CTE ``answers``: each URL's first HTTP 200 response within three attempts, if it has a body."""
    return f"""
    answers AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS document
        FROM api_responses
        WHERE endpoint = '{endpoint}' AND {condition} AND http_status = 200 AND attempt BETWEEN 1 AND 3
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1 AND body IS NOT NULL)"""


def elements(document: str, path: str = "$[*]") -> str:
    """Return select expressions that explode a JSON array into ``record`` and its 0-based ``record_pos``."""
    array_expr = f"json_extract({document}, '{path}')"
    return f"unnest({array_expr}) AS record, CAST(generate_subscripts({array_expr}, 1) - 1 AS INTEGER) AS record_pos"


ORDER_COLUMNS = "order_id, customer_id, order_date, product_code, quantity, unit_price, total_amount, order_status"


def order_state(condition: str = "true") -> str:
    """Return a query for the state of web orders after applying the CDC events matching ``condition``."""
    return f"""
        SELECT {ORDER_COLUMNS} FROM order_changes WHERE change_type <> 'update_preimage' AND {condition}
        QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
            PARTITION BY order_id
            ORDER BY commit_version DESC, change_type = 'delete' DESC, change_type = 'update_postimage' DESC)"""


def customer_snapshots(*tracked_columns: str) -> str:
    """Return the CTEs ``loads`` (numbered extracts) and ``snapshots`` (one row per customer per load).

    Deduplication keeps the row that sorts highest on ``tracked_columns``.
    """
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in tracked_columns)
    return f"""
    loads AS (
        SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no
        FROM (SELECT DISTINCT load_date FROM customer_extracts)),
    snapshots AS (
        SELECT load_no, load_date, customer_id, {", ".join(tracked_columns)}
        FROM customer_extracts JOIN loads USING (load_date) WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY load_no, customer_id ORDER BY {order_by}) = 1)"""


def null_safe_equals(left: str, right: str, *columns: str) -> str:
    """Return a null-safe equality predicate comparing two rows on all ``columns``."""
    return (
        "("
        + " AND ".join(
            f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
            for column in columns
        )
        + ")"
    )
