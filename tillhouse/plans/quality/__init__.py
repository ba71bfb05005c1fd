"""Data quality checks and profiling jobs for loaded tables."""

from tillhouse.plans.quality.checks import (
    duplicate_keys,
    orphan_keys,
    post_load_quality_suite,
)
from tillhouse.plans.quality.profiles import (
    csv_type_profile,
    distribution_skew,
    null_profile,
    order_sample,
    summary_statistics,
)

JOBS = (
    post_load_quality_suite,
    duplicate_keys,
    orphan_keys,
    null_profile,
    distribution_skew,
    summary_statistics,
    csv_type_profile,
    order_sample,
)
