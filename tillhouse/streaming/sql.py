"""DuckDB reference queries for the expected final output of the streaming jobs."""

from tillhouse.plans.shared_sql import order_state

STREAM_SALES_UPSERT = """
    SELECT * FROM sales_feed WHERE sales_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sales_id
        ORDER BY received_at DESC, sales_amount DESC NULLS LAST, sales_date DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_name DESC NULLS LAST)"""

STREAM_REVENUE_FROM_CHANGES = f"""
    SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS total_revenue,
           max(order_date) AS last_order_date
    FROM ({order_state()}) WHERE order_status = 'COMPLETED' GROUP BY customer_id"""
