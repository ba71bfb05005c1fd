"""Jobs that copy raw files from the landing area or publish them as tables."""

from tillhouse.plans.lake.consolidation import consolidated_sales
from tillhouse.plans.lake.conversions import csv_inferred_load, dates_by_format
from tillhouse.plans.lake.copying import copy_csv_to_json, copy_skip_bad_rows
from tillhouse.plans.lake.databases import (
    copy_csv_to_table,
    copy_folder_to_tables,
    copy_table_to_json,
)
from tillhouse.plans.lake.publishing import (
    customer_csv_to_parquet,
    customer_lake_publish,
    sales_lake_publish,
)

JOBS = (
    copy_csv_to_json,
    copy_csv_to_table,
    copy_table_to_json,
    copy_skip_bad_rows,
    copy_folder_to_tables,
    sales_lake_publish,
    customer_lake_publish,
    customer_csv_to_parquet,
    consolidated_sales,
    csv_inferred_load,
    dates_by_format,
)
