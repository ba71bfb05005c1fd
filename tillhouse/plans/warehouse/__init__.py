"""Warehouse loads: staging, bulk loads, dimensions, facts and the bronze, silver and gold layers."""

from tillhouse.plans.warehouse.bulk import bulk_load_csv, bulk_load_parquet
from tillhouse.plans.warehouse.dimensions import dimension_scd2, dimension_sync
from tillhouse.plans.warehouse.enrichment import customer_custom_rules
from tillhouse.plans.warehouse.facts import (
    incremental_fact_load,
    rejected_sales,
    staged_fact_load,
)
from tillhouse.plans.warehouse.medallion import (
    alter_customer_table,
    medallion_gold,
    medallion_silver,
)
from tillhouse.plans.warehouse.nightly import warehouse_nightly_run
from tillhouse.plans.warehouse.staging import (
    customer_warehouse_load,
    registrations_by_period,
)

JOBS = (
    bulk_load_csv,
    bulk_load_parquet,
    dimension_sync,
    dimension_scd2,
    staged_fact_load,
    incremental_fact_load,
    medallion_silver,
    medallion_gold,
    alter_customer_table,
    warehouse_nightly_run,
    customer_warehouse_load,
    registrations_by_period,
    rejected_sales,
    customer_custom_rules,
)
