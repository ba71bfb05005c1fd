"""Change feeds, time travel and retention for versioned tables."""

from tillhouse.plans.history.extracts import contact_match_null_safe, snapshot_diff
from tillhouse.plans.history.orders import (
    change_feed_since,
    change_history,
    expire_history,
    orders_time_travel,
    restore_version,
)

JOBS = (
    snapshot_diff,
    contact_match_null_safe,
    change_feed_since,
    orders_time_travel,
    restore_version,
    change_history,
    expire_history,
)
