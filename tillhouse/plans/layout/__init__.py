"""Jobs that rewrite tables in other formats and layouts, and collect statistics for optimizing reads."""

from tillhouse.plans.layout.rewrites import (
    cluster_two_columns,
    clustered_file_ranges,
    colocated_order_tables,
    compact_files,
    format_roundtrip,
    partitioned_publish_and_read,
    point_lookup_layout,
)
from tillhouse.plans.layout.statistics import column_statistics, file_statistics

JOBS = (
    format_roundtrip,
    partitioned_publish_and_read,
    colocated_order_tables,
    compact_files,
    cluster_two_columns,
    clustered_file_ranges,
    point_lookup_layout,
    file_statistics,
    column_statistics,
)
