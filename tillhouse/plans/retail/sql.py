"""DuckDB SQL reference queries for the retail jobs."""

from tillhouse.plans.shared_sql import (
    csv_file_ctes,
    decimal,
    elements,
    full_name,
    divide_half_up,
    name_key,
    text,
    whole,
)

_ORDER_LINES_CTE = """
    lines AS (
        SELECT *, CAST(unit_price AS DECIMAL(24,2)) * quantity AS gross, gross * (100 - discount) * 0.01 AS net
        FROM order_items JOIN retail_orders USING (order_id))"""
_NOT_CANCELLED = "order_status <> 'Cancelled'"
_ACTIVE_STAFF = "(SELECT * FROM employees WHERE is_active) e JOIN departments d USING (department_id)"
_MEAN_SALARY = f"CAST({divide_half_up('sum(e.salary)', 'count(*)')} AS DECIMAL(10,2))"

TOP_CUSTOMERS = f"""
    WITH {_ORDER_LINES_CTE}
    SELECT customer_id, {full_name("c")} AS customer_name, loyalty_tier, round(sum(net), 2) AS net_revenue,
           count(DISTINCT order_id) AS total_orders
    FROM lines JOIN retail_customers c USING (customer_id) WHERE {_NOT_CANCELLED}
    GROUP BY 1, 2, 3 ORDER BY sum(net) DESC, customer_id LIMIT 5"""

CUSTOMER_QUARTILES = f"""
    WITH {_ORDER_LINES_CTE},
    spend AS (SELECT customer_id, round(sum(net), 2) AS total_spend FROM lines WHERE {_NOT_CANCELLED} GROUP BY 1)
    SELECT customer_id, {full_name("c")} AS customer_name, loyalty_tier, total_spend,
           CAST(ntile(4) OVER (ORDER BY total_spend, customer_id) AS INTEGER) AS spend_quartile,
           percent_rank() OVER (ORDER BY total_spend) AS pct_rank,
           cume_dist() OVER (ORDER BY total_spend) AS cumulative_share
    FROM spend JOIN retail_customers c USING (customer_id)"""

CUSTOMERS_WITHOUT_ORDERS = f"""
    SELECT customer_id, {full_name("c")} AS customer_name, email, city, loyalty_tier FROM retail_customers c
    WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.customer_id = c.customer_id)"""

CUSTOMERS_WITH_DELIVERY = f"""
    SELECT customer_id, {full_name("c")} AS customer_name, loyalty_tier FROM retail_customers c
    WHERE customer_id IN (SELECT customer_id FROM retail_orders WHERE order_status = 'Delivered')"""

ORDER_LIST = f"""
    SELECT order_id, {full_name("c")} AS customer_name, loyalty_tier, order_date, order_status, shipping_city,
           discount
    FROM retail_orders JOIN retail_customers c USING (customer_id)"""

ORDER_REVENUE = f"""
    WITH {_ORDER_LINES_CTE}
    SELECT order_id, sum(gross) AS gross_revenue, discount, sum(net) AS net_revenue FROM lines GROUP BY ALL"""

ORDER_DETAIL = f"""
    WITH {_ORDER_LINES_CTE}
    SELECT order_item_id, order_id, order_date, order_status, {full_name("c")} AS customer_name, loyalty_tier,
           {full_name("e")} AS sales_rep_name, product_name, category, quantity, lines.unit_price,
           CAST(gross AS DECIMAL(38,2)) AS line_total
    FROM lines JOIN retail_customers c USING (customer_id) JOIN employees e USING (employee_id)
         JOIN products USING (product_id)"""

MONTHLY_REVENUE = f"""
    WITH {_ORDER_LINES_CTE},
    months AS (
        SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
               count(DISTINCT order_id) AS order_count, round(sum(net), 2) AS total_revenue
        FROM lines WHERE {_NOT_CANCELLED} GROUP BY ALL)
    SELECT *, sum(total_revenue) OVER (ORDER BY order_year, order_month) AS running_total FROM months"""

ORDER_REVENUE_TREND = f"""
    WITH {_ORDER_LINES_CTE},
    nets AS (SELECT order_id, order_date, customer_id, sum(net) AS net FROM lines WHERE {_NOT_CANCELLED} GROUP BY ALL)
    SELECT order_id, order_date, {full_name("c")} AS customer_name, round(net, 2) AS net_revenue,
           round(sum(net) OVER in_time, 2) AS running_total,
           {divide_half_up("sum(net) OVER last_three", "count(*) OVER last_three")} AS moving_avg_3,
           round(lag(net) OVER in_time, 2) AS prev_revenue, round(lead(net) OVER in_time, 2) AS next_revenue
    FROM nets JOIN retail_customers c USING (customer_id)
    WINDOW in_time AS (ORDER BY order_date, order_id),
           last_three AS (ORDER BY order_date, order_id ROWS 2 PRECEDING)"""

STATUS_BY_MONTH = """
    SELECT strftime(order_date, '%Y-%m') AS order_month,
           count(*) FILTER (order_status = 'Pending') AS pending,
           count(*) FILTER (order_status = 'Processing') AS processing,
           count(*) FILTER (order_status = 'Shipped') AS shipped,
           count(*) FILTER (order_status = 'Delivered') AS delivered,
           count(*) FILTER (order_status = 'Cancelled') AS cancelled
    FROM retail_orders WHERE order_date >= TIMESTAMP '2025-12-29' GROUP BY 1"""

ORDER_AGING = f"""
    SELECT order_id, order_date, order_status, {full_name("c")} AS customer_name,
           CAST(DATE '2026-06-29' - CAST(order_date AS DATE) AS INTEGER) AS days_since_order,
           CASE WHEN days_since_order > 30 THEN 'Last 90 Days' WHEN days_since_order > 7 THEN 'This Month'
                ELSE 'This Week' END AS age_band
    FROM retail_orders JOIN retail_customers c USING (customer_id) WHERE order_date >= TIMESTAMP '2026-03-31'"""

ORDER_PRODUCT_LIST = f"""
    WITH {_ORDER_LINES_CTE}
    SELECT order_id, order_date, {full_name("c")} AS customer_name, order_status,
           string_agg(product_name, ', ' ORDER BY product_name) AS product_list, count(*) AS item_count,
           round(sum(net), 2) AS net_revenue
    FROM lines JOIN retail_customers c USING (customer_id) JOIN products USING (product_id) GROUP BY ALL"""

DELIVERED_ORDERS_JSON = f"""
    WITH items AS (
        SELECT order_id, '[' || string_agg(
            '{{"ProductName":' || CAST(to_json(product_name) AS VARCHAR) || ',"Quantity":' || quantity
                || ',"UnitPrice":' || i.unit_price || '}}', ',' ORDER BY order_item_id) || ']' AS items_json
        FROM order_items i JOIN products USING (product_id) GROUP BY order_id)
    SELECT order_id, order_date, order_status, {full_name("c")} AS customer_name, items_json
    FROM retail_orders JOIN retail_customers c USING (customer_id) LEFT JOIN items USING (order_id)
    WHERE order_status = 'Delivered'"""

LOW_STOCK = """
    SELECT product_id, product_name, category, stock_qty, reorder_level, unit_price,
           reorder_level - stock_qty AS units_needed
    FROM products WHERE NOT is_discontinued AND units_needed >= 0"""

POPULAR_PRODUCTS = """
    SELECT product_id, product_name, category, p.unit_price, count(DISTINCT order_id) AS times_ordered
    FROM products p JOIN order_items USING (product_id) GROUP BY ALL HAVING times_ordered > 3"""

CATEGORY_REVENUE = f"""
    SELECT category, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(CAST(i.unit_price AS DECIMAL(24,2)) * quantity) AS gross_revenue,
           CAST({divide_half_up("sum(i.unit_price)", "count(*)")} AS DECIMAL(10,2)) AS avg_unit_price
    FROM order_items i JOIN products USING (product_id) GROUP BY category"""

REVENUE_BY_CATEGORY_STATUS = f"""
    WITH {_ORDER_LINES_CTE}
    SELECT grouping(p.category) = 1 AS all_categories, grouping(l.order_status) = 1 AS all_statuses,
           coalesce(p.category, 'ALL CATEGORIES') AS category,
           coalesce(l.order_status, 'ALL STATUSES') AS order_status, round(sum(net), 2) AS net_revenue
    FROM lines l JOIN products p USING (product_id) GROUP BY CUBE (p.category, l.order_status)"""

TOP_PRODUCT_PER_CATEGORY = """
    SELECT category, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
           sum(CAST(i.unit_price AS DECIMAL(24,2)) * quantity) AS revenue
    FROM order_items i JOIN products USING (product_id) GROUP BY category, product_name
    QUALIFY sum(quantity) = max(sum(quantity)) OVER (PARTITION BY category)"""

STAFF_DIRECTORY = f"""
    SELECT employee_id, {full_name("e")} AS full_name, email, department_name, salary, hire_date
    FROM {_ACTIVE_STAFF}"""

ORG_HIERARCHY = f"""
    WITH RECURSIVE tree AS (
        SELECT employee_id, 0 AS org_level, {full_name("e")} AS name, name AS path
        FROM employees e WHERE manager_id IS NULL
        UNION ALL
        SELECT e.employee_id, org_level + 1, {full_name("e")}, left(path || ' > ' || {full_name("e")}, 500)
        FROM employees e JOIN tree ON e.manager_id = tree.employee_id)
    SELECT employee_id, org_level, repeat('    ', org_level) || name AS org_chart,
           left(path, 500) AS hierarchy_path
    FROM tree"""

SALARY_RANKING = f"""
    SELECT employee_id, department_name, {full_name("e")} AS full_name, salary,
           rank() OVER by_pay AS salary_rank, dense_rank() OVER by_pay AS salary_dense_rank,
           row_number() OVER (PARTITION BY department_id ORDER BY salary DESC, employee_id) AS row_num,
           CAST({divide_half_up("sum(salary) OVER colleagues", "count(*) OVER colleagues", 6)} AS DECIMAL(18,6))
               AS avg_dept_salary,
           max(salary) OVER colleagues AS max_dept_salary, CAST(salary - avg_dept_salary AS DECIMAL(18,6)) AS vs_avg
    FROM {_ACTIVE_STAFF}
    WINDOW colleagues AS (PARTITION BY department_id), by_pay AS (PARTITION BY department_id ORDER BY salary DESC)"""

TOP_EARNERS = """
    SELECT employee_id, department_id, salary,
           CAST(row_number() OVER (PARTITION BY department_id ORDER BY salary DESC, employee_id) AS INTEGER)
               AS department_place,
           row_number() OVER (ORDER BY salary DESC, employee_id) AS company_place
    FROM employees QUALIFY department_place <= 2"""

PAYROLL_ROLLUP = f"""
    WITH staff AS (
        SELECT department_name, {full_name("m")} AS manager_name, e.salary
        FROM {_ACTIVE_STAFF} LEFT JOIN employees m ON m.employee_id = e.manager_id)
    SELECT CASE grouping(department_name, manager_name) WHEN 0 THEN 'manager' WHEN 1 THEN 'department'
                ELSE 'total' END AS row_kind,
           department_name, manager_name, count(*) AS head_count, sum(salary) AS total_salary,
           {_MEAN_SALARY} AS avg_salary
    FROM staff e GROUP BY ROLLUP (department_name, manager_name)"""

HIGH_PAY_DEPARTMENTS = f"""
    SELECT department_name, count(*) AS head_count, {_MEAN_SALARY} AS avg_salary, min(salary) AS min_salary,
           max(salary) AS max_salary, sum(salary) AS total_salary_bill
    FROM {_ACTIVE_STAFF} GROUP BY department_name HAVING sum(salary - 80000) > 0"""

DEPARTMENT_MONTHLY_TREND = f"""
    WITH {_ORDER_LINES_CTE},
    months AS (
        SELECT department_name, strftime(order_date, '%Y-%m') AS order_month, sum(gross) AS gross
        FROM lines JOIN employees USING (employee_id) JOIN departments USING (department_id) GROUP BY ALL)
    SELECT *, lag(gross) OVER in_time AS prev_gross, lead(gross) OVER in_time AS next_gross,
           gross - prev_gross AS gross_change, sum(gross) OVER in_time AS running_total,
           min(gross) OVER in_time AS running_min, max(gross) OVER in_time AS running_max,
           {divide_half_up("sum(gross) OVER last_three", "count(*) OVER last_three")} AS moving_avg_3,
           sum(gross) OVER (PARTITION BY department_name ORDER BY order_month DESC) AS remaining_total,
           sum(gross) OVER (PARTITION BY department_name) AS department_total
    FROM months
    WINDOW in_time AS (PARTITION BY department_name ORDER BY order_month),
           last_three AS (PARTITION BY department_name ORDER BY order_month ROWS 2 PRECEDING)"""

ACTUALS_AGAINST_TARGETS = f"""
    WITH {_ORDER_LINES_CTE}, {csv_file_ctes("folder = 'datasets' AND file_name = 'sales_targets.csv'")},
    typed AS (
        SELECT line_no, {text(1)} AS email, {whole(text(2))} AS target_year,
               {decimal(text(3), "DECIMAL(15,2)")} AS amount
        FROM records),
    targets AS (
        SELECT email, target_year, arg_max(amount, line_no) AS target_amount
        FROM typed WHERE amount IS NOT NULL GROUP BY ALL),
    actuals AS (
        SELECT employee_id, email, CAST(year(order_date) AS INTEGER) AS sales_year,
               round(sum(net), 2) AS sales_amount
        FROM lines JOIN employees USING (employee_id) WHERE {_NOT_CANCELLED} GROUP BY ALL)
    SELECT employee_id, sales_year, sales_amount, target_amount
    FROM actuals a LEFT JOIN targets t ON a.email = t.email AND sales_year = target_year"""

EMPLOYEE_QUARTER_GRID = """
    SELECT e.employee_id, 'Q' || number AS quarter_label, count(order_id) AS order_count
    FROM (SELECT employee_id, unnest([1, 2, 3, 4]) AS number FROM employees) e
         LEFT JOIN retail_orders o ON o.employee_id = e.employee_id AND quarter(order_date) = number
    GROUP BY 1, 2"""


def _unique(column: str) -> str:
    return f"{column} IS NOT NULL AND count(*) OVER (PARTITION BY {column}) = 1"


def _all_not_null(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


_VALID_ROW = {
    "departments": f"""{_unique("department_id")} AND {_unique("department_name")}
        AND {_all_not_null("site", "budget", "created_at")}""",
    "employees": f"""{_unique("employee_id")} AND {_unique("email")}
        AND {_all_not_null("first_name", "last_name", "hire_date", "salary", "is_active")}
        AND department_id IN (SELECT department_id FROM departments)
        AND (manager_id IS NULL OR manager_id IN (SELECT employee_id FROM employees))""",
    "retail_customers": f"""{_unique("customer_id")} AND {_unique("email")}
        AND {_all_not_null("first_name", "last_name", "city", "country", "created_at")}
        AND loyalty_tier IN ('Bronze', 'Silver', 'Gold', 'Platinum')""",
    "products": f"""{_unique("product_id")} AND unit_price >= 0 AND stock_qty >= 0
        AND {_all_not_null("product_name", "category", "reorder_level", "is_discontinued", "created_at")}""",
    "retail_orders": f"""{_unique("order_id")} AND discount BETWEEN 0 AND 100
        AND {_all_not_null("order_date", "shipping_city", "shipping_country")}
        AND order_status IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')
        AND customer_id IN (SELECT customer_id FROM retail_customers)
        AND employee_id IN (SELECT employee_id FROM employees)""",
    "order_items": f"""{_unique("order_item_id")} AND quantity > 0 AND unit_price >= 0
        AND order_id IN (SELECT order_id FROM retail_orders)
        AND product_id IN (SELECT product_id FROM products)""",
}
_VALIDATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (is_valid IS NOT TRUE) AS bad_rows
        FROM (SELECT {condition} AS is_valid FROM {table})"""
    for table, condition in _VALID_ROW.items()
)

RETAIL_SCHEMA_LOAD = f"""
    SELECT *, CASE WHEN sum(bad_rows) OVER () = 0 THEN row_count ELSE 0 END AS loaded_rows FROM ({_VALIDATION_COUNTS})"""


def _field_by_header(column: str, default: str = "NULL") -> str:
    position = f"list_position(header, '{column}')"
    return f"CASE WHEN {position} > 0 THEN fields[{position}] ELSE {default} END AS {column}"


VALIDATED_SIGNUP_APPEND = f"""
    WITH {csv_file_ctes("folder = 'signups'")},
    signups AS (
        SELECT file_name, line_no, {_field_by_header("first_name")}, {_field_by_header("last_name")}, {_field_by_header("email")},
               {_field_by_header("phone")}, {_field_by_header("city")}, {_field_by_header("country", "'USA'")},
               {_field_by_header("loyalty_tier", "'Bronze'")}
        FROM records),
    judged AS (
        SELECT *, coalesce(
            length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 150
            AND coalesce(length(phone), 0) <= 20 AND length(city) <= 100 AND length(country) <= 100
            AND loyalty_tier IN ('Bronze', 'Silver', 'Gold', 'Platinum')
            AND count(*) OVER (PARTITION BY {name_key("email")}) = 1
            AND {name_key("email")} NOT IN (SELECT {name_key("c.email")} FROM retail_customers c),
            false) AS is_valid
        FROM signups),
    batches AS (SELECT *, bool_and(is_valid) OVER (PARTITION BY file_name) AS inserted FROM judged)
    SELECT file_name, line_no, email, country, loyalty_tier, is_valid, inserted,
           CASE WHEN inserted THEN (SELECT coalesce(max(c.customer_id), 0) FROM retail_customers c)
               + row_number() OVER (PARTITION BY inserted ORDER BY file_name, line_no) END AS customer_id
    FROM batches"""

RETAIL_MAINTENANCE_RUN = """
    WITH cancelled AS (SELECT order_id FROM retail_orders WHERE order_status = 'Cancelled'),
    dead AS (
        SELECT product_id FROM products WHERE is_discontinued AND stock_qty = 0
        EXCEPT SELECT product_id FROM order_items ANTI JOIN cancelled USING (order_id))
    SELECT 'employees' AS table_name, employee_id AS row_id, 'update' AS change_kind,
           CAST(round(salary * 1.1, 2) AS VARCHAR) AS new_value
    FROM employees JOIN departments USING (department_id) WHERE department_name = 'Engineering' AND salary >= 95000
    UNION ALL
    SELECT 'retail_customers', customer_id, 'update', 'Gold'
    FROM retail_customers JOIN retail_orders USING (customer_id)
    WHERE loyalty_tier = 'Silver' AND order_status = 'Delivered' GROUP BY customer_id HAVING count(*) > 2
    UNION ALL
    SELECT 'products', product_id, 'update', CAST(reorder_level + 5 AS VARCHAR)
    FROM products ANTI JOIN dead USING (product_id) WHERE stock_qty <= reorder_level
    UNION ALL
    SELECT 'retail_orders', order_id, 'update', 'Shipped'
    FROM retail_orders WHERE order_status = 'Processing' AND order_date <= TIMESTAMP '2026-06-26'
    UNION ALL SELECT 'retail_orders', order_id, 'delete', NULL FROM cancelled
    UNION ALL SELECT 'order_items', order_item_id, 'delete', NULL FROM order_items JOIN cancelled USING (order_id)
    UNION ALL SELECT 'products', product_id, 'delete', NULL FROM dead"""

STOCK_FEED_MERGE = f"""
    WITH {csv_file_ctes("folder = 'datasets' AND file_name = 'stock_updates.csv'")},
    typed AS (SELECT line_no, {name_key(text(1))} AS name, {whole(text(2), "INTEGER")} AS counted FROM records),
    counts AS (SELECT name, arg_max(counted, line_no) AS counted FROM typed WHERE counted >= 0 GROUP BY name)
    SELECT product_id, product_name,
           CASE WHEN counted IS NOT NULL THEN 'updated' WHEN is_discontinued AND p.stock_qty = 0 THEN 'deleted'
                ELSE 'kept' END AS merge_action,
           p.stock_qty AS old_stock_qty,
           CASE merge_action WHEN 'updated' THEN counted WHEN 'kept' THEN p.stock_qty END AS stock_qty
    FROM products p LEFT JOIN counts ON name = {name_key("product_name")}"""

PRICE_DEVIATIONS = """
    SELECT i.*, p.unit_price AS list_price,
           CAST(CAST(i.unit_price - p.unit_price AS DECIMAL(24,2)) * quantity AS DECIMAL(38,2)) AS line_deviation
    FROM order_items i JOIN products p USING (product_id) WHERE i.unit_price <> p.unit_price"""

WEB_ORDERS_APPEND = f"""
    WITH documents AS (
        SELECT CASE WHEN json_valid(line_text) THEN line_text END AS document,
               TRY_CAST(document ->> '$.order_id' AS BIGINT) AS source_order_id,
               TRY_CAST(document ->> '$.customer.id' AS BIGINT) AS customer_id
        FROM landing_lines WHERE folder = 'raw/orders' AND source_order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_order_id ORDER BY file_name, line_no) = 1),
    listed AS (SELECT source_order_id, customer_id, {elements("document", "$.items[*]")} FROM documents),
    accepted AS (
        SELECT source_order_id, customer_id, city, record_pos, product_id, unit_price,
               TRY_CAST(record ->> '$.qty' AS INTEGER) AS quantity
        FROM listed JOIN retail_customers USING (customer_id)
        LEFT JOIN products ON (record ->> '$.sku') = 'SKU-' || hex(product_id)
        QUALIFY bool_and(product_id IS NOT NULL AND coalesce(quantity, 0) > 0) OVER (PARTITION BY source_order_id))
    SELECT (SELECT coalesce(max(order_item_id), 0) FROM order_items)
               + row_number() OVER (ORDER BY source_order_id, record_pos) AS order_item_id,
           (SELECT coalesce(max(order_id), 0) FROM retail_orders)
               + dense_rank() OVER (ORDER BY source_order_id) AS order_id,
           source_order_id, customer_id, (SELECT min(employee_id) FROM employees) AS employee_id,
           TIMESTAMP '2026-06-29' AS order_date, 'Pending' AS order_status, city AS shipping_city,
           'USA' AS shipping_country, CAST(0 AS DECIMAL(5,2)) AS discount, product_id, quantity, unit_price
    FROM accepted"""
