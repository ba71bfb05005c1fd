"""Reports and serving tables built from the point-of-sale feed."""

from tillhouse.plans.sales.reports import (
    customer_sales_sequence,
    customer_sales_totals,
    forward_fill_amounts,
    monthly_sales,
    sales_customer_enrichment,
    sales_running_rank,
    sales_share_of_total,
    trailing_week_sales,
)
from tillhouse.plans.sales.serving import (
    external_table_lifecycle,
    latest_sales_page,
    recent_sales,
    sales_serving_table,
)

JOBS = (
    monthly_sales,
    sales_running_rank,
    customer_sales_sequence,
    sales_share_of_total,
    trailing_week_sales,
    forward_fill_amounts,
    sales_customer_enrichment,
    sales_serving_table,
    recent_sales,
    latest_sales_page,
    external_table_lifecycle,
    customer_sales_totals,
)
