"""DuckDB reference queries for the sales jobs."""

from tillhouse.plans.shared_sql import full_name, divide_half_up

_YEAR = "CAST(year(sales_date) AS INTEGER) AS sales_year"
_MONTH = "CAST(month(sales_date) AS INTEGER) AS sales_month"
_DAILY_SALES_CTE = """
    days AS (
        SELECT customer_id, sales_date, count(*) AS day_sales, sum(sales_amount) AS day_amount
        FROM sales_feed WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL)"""
_RUNNING_TOTAL = "sum(sales_amount) OVER (PARTITION BY customer_id ORDER BY sales_date NULLS FIRST) AS running_total"

MONTHLY_SALES = f"""
    SELECT {_YEAR}, {_MONTH}, sum(sales_amount) AS total_revenue, count(customer_id) AS total_transactions,
           count(DISTINCT upper(trim(product_name, ' '))) AS unique_products
    FROM sales_feed WHERE sales_amount > 0 GROUP BY ALL"""

SALES_RUNNING_RANK = f"""
    SELECT sales_id, customer_id, sales_date, sales_amount, {_RUNNING_TOTAL},
           rank() OVER (PARTITION BY month(sales_date) ORDER BY sales_amount DESC NULLS LAST) AS monthly_rank
    FROM sales_feed WHERE sales_date IS NOT NULL"""

CUSTOMER_SALES_SEQUENCE = f"""
    SELECT sales_id, customer_id, sales_date, sales_amount, {_RUNNING_TOTAL},
           lag(sales_amount) OVER in_turn AS prev_sales_amount, lead(sales_date) OVER in_turn AS next_sales_date
    FROM sales_feed WHERE sales_amount > 0
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY sales_date NULLS FIRST, sales_id NULLS FIRST, sales_amount)"""

SALES_SHARE_OF_TOTAL = f"""
    SELECT sales_id, sales_amount, CAST(sales_amount AS DOUBLE) * 100 / nullif(total, 0) AS share_pct,
           CAST({divide_half_up("sales_amount * 100", "total")} AS DECIMAL(18,2)) AS rounded_pct
    FROM (SELECT *, sum(sales_amount) OVER () AS total FROM sales_feed)"""

TRAILING_WEEK_SALES = f"""
    WITH {_DAILY_SALES_CTE}
    SELECT *, CAST(sum(day_sales) OVER seven_days AS BIGINT) AS week_sales,
           sum(day_amount) OVER seven_days AS week_amount
    FROM days WINDOW seven_days AS (PARTITION BY customer_id ORDER BY sales_date RANGE INTERVAL 6 DAYS PRECEDING)"""

FORWARD_FILL_AMOUNTS = f"""
    WITH {_DAILY_SALES_CTE}
    SELECT d.customer_id, d.sales_date, d.day_amount, known.day_amount AS filled_amount
    FROM days d ASOF LEFT JOIN (SELECT * FROM days WHERE day_amount IS NOT NULL) known
        ON d.customer_id = known.customer_id AND d.sales_date >= known.sales_date"""

SALES_CUSTOMER_ENRICHMENT = f"""
    SELECT sales_id, customer_id, sales_amount, {full_name("c")} AS customer_name, country,
           CASE country WHEN 'US' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' WHEN 'DE' THEN 'Germany'
                WHEN 'FR' THEN 'France' ELSE 'Unknown' END AS country_name
    FROM sales_feed LEFT JOIN retail_customers c USING (customer_id)"""

SALES_SERVING_TABLE = f"""
    SELECT {_MONTH}, count(*) AS total_sales, sum(sales_amount) AS total_revenue,
           avg(sales_amount) AS avg_sales_amount
    FROM sales_feed WHERE sales_date >= DATE '2024-01-01' GROUP BY ALL"""

RECENT_SALES = f"""
    SELECT sales_id, customer_id, product_name, sales_amount, {_YEAR}, {_MONTH},
           TIMESTAMP '2026-06-29' AS view_generated_at
    FROM sales_feed WHERE year(sales_date) = 2026"""

LATEST_SALES_PAGE = """
    SELECT row_number() OVER (
               ORDER BY sales_date DESC NULLS LAST, sales_id NULLS FIRST, customer_id NULLS FIRST,
                        product_name NULLS FIRST, sales_amount NULLS FIRST) AS place,
           CAST((place + 9) // 10 AS INTEGER) AS page_no, sales_id, customer_id, product_name, sales_amount,
           sales_date
    FROM sales_feed QUALIFY place <= 20"""

EXTERNAL_TABLE_LIFECYCLE = f"""
    SELECT {_YEAR}, count(*) AS row_count, sum(sales_amount) AS total_amount FROM sales_feed GROUP BY ALL"""

CUSTOMER_SALES_TOTALS = """
    SELECT customer_id, count(*) AS sale_count, sum(sales_amount) AS total_amount, avg(sales_amount) AS avg_amount,
           count(DISTINCT sales_date) AS active_days
    FROM sales_feed GROUP BY customer_id"""
