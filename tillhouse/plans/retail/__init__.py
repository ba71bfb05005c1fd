"""The retail database: reports on orders, products and staff, and the jobs that load and maintain it."""

from tillhouse.plans.retail.customers import (
    customer_quartiles,
    customers_with_delivery,
    customers_without_orders,
    top_customers,
)
from tillhouse.plans.retail.loading import retail_schema_load, validated_signup_append
from tillhouse.plans.retail.maintenance import retail_maintenance_run, stock_feed_merge
from tillhouse.plans.retail.orders import (
    delivered_orders_json,
    monthly_revenue,
    order_aging,
    order_detail,
    order_list,
    order_product_list,
    order_revenue,
    order_revenue_trend,
    status_by_month,
)
from tillhouse.plans.retail.products import (
    category_revenue,
    low_stock,
    popular_products,
    price_deviations,
    revenue_by_category_status,
    top_product_per_category,
)
from tillhouse.plans.retail.web_orders import web_orders_append
from tillhouse.plans.retail.workforce import (
    actuals_against_targets,
    department_monthly_trend,
    employee_quarter_grid,
    high_pay_departments,
    org_hierarchy,
    payroll_rollup,
    salary_ranking,
    staff_directory,
    top_earners,
)

JOBS = (
    top_customers,
    customer_quartiles,
    customers_without_orders,
    customers_with_delivery,
    retail_schema_load,
    validated_signup_append,
    retail_maintenance_run,
    stock_feed_merge,
    web_orders_append,
    order_list,
    order_revenue,
    order_detail,
    monthly_revenue,
    order_revenue_trend,
    status_by_month,
    order_aging,
    order_product_list,
    delivered_orders_json,
    low_stock,
    popular_products,
    category_revenue,
    revenue_by_category_status,
    top_product_per_category,
    staff_directory,
    org_hierarchy,
    salary_ranking,
    top_earners,
    payroll_rollup,
    high_pay_departments,
    department_monthly_trend,
    actuals_against_targets,
    employee_quarter_grid,
    price_deviations,
)
