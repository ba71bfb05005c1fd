"""DuckDB reference queries for the expected results of the history jobs."""

from tillhouse.plans.shared_sql import (
    ORDER_COLUMNS,
    customer_snapshots,
    order_state,
    null_safe_equals,
)

CHANGE_FEED_SINCE = (
    "SELECT * EXCLUDE (commit_operation) FROM order_changes WHERE commit_version >= 20"
)


def _version_at(timestamp: str) -> str:
    return f"(SELECT max(commit_version) FROM order_changes WHERE commit_ts <= TIMESTAMP '{timestamp}')"


_TIME_TRAVEL_VERSION = _version_at("2026-06-15 12:00:00")

ORDERS_TIME_TRAVEL = f"""
    SELECT 'version' AS read_as, * FROM ({order_state("commit_version <= 10")})
    UNION ALL SELECT 'timestamp', * FROM ({order_state(f"commit_version <= {_TIME_TRAVEL_VERSION}")})"""

RESTORE_VERSION = f"""
    WITH latest AS ({order_state()}), wanted AS ({order_state("commit_version <= 0")}),
    changes AS (
        SELECT *, if(order_id IN (SELECT order_id FROM wanted), 'update_preimage', 'delete') AS change_type
        FROM (SELECT * FROM latest EXCEPT SELECT * FROM wanted)
        UNION ALL
        SELECT *, if(order_id IN (SELECT order_id FROM latest), 'update_postimage', 'insert')
        FROM (SELECT * FROM wanted EXCEPT SELECT * FROM latest))
    SELECT *, (SELECT max(commit_version) + 1 FROM order_changes) AS commit_version FROM changes"""

CHANGE_HISTORY = """
    SELECT *, CAST(sum(rows_inserted - rows_deleted) OVER (ORDER BY commit_version) AS BIGINT) AS table_rows
    FROM (
        SELECT commit_version, max(commit_ts) AS commit_ts, max(commit_operation) AS commit_operation,
               count(*) FILTER (change_type = 'insert') AS rows_inserted,
               count(*) FILTER (change_type = 'update_postimage') AS rows_updated,
               count(*) FILTER (change_type = 'delete') AS rows_deleted
        FROM order_changes GROUP BY commit_version)"""

_BASE_VERSION = _version_at("2026-06-22")

EXPIRE_HISTORY = f"""
    SELECT *, 'insert' AS change_type, {_BASE_VERSION} AS commit_version,
           (SELECT max(c.commit_ts) FROM order_changes c WHERE c.commit_version = {_BASE_VERSION}) AS commit_ts
    FROM ({order_state(f"commit_version <= {_BASE_VERSION}")})
    UNION ALL
    SELECT {ORDER_COLUMNS}, change_type, commit_version, commit_ts FROM order_changes
    WHERE (commit_version <= {_BASE_VERSION}) IS NOT TRUE"""

_TRACKED_COLUMNS = ("customer_name", "email", "phone", "country")


def _change_images_sql(offset: int, unmatched_type: str, matched_type: str) -> str:
    """Build a query for snapshot rows that differ from the snapshot ``offset`` loads away, using the later load date."""
    return f"""
        SELECT loads.load_date, own.customer_id, if(other.customer_id IS NULL, '{unmatched_type}', '{matched_type}') AS change_type,
               own.customer_name, own.email, own.phone, own.country
        FROM snapshots own
             JOIN loads ON loads.load_no = own.load_no + {max(offset, 0)} AND loads.load_no > 1
             LEFT JOIN snapshots other ON other.customer_id = own.customer_id AND other.load_no = own.load_no + {offset}
        WHERE NOT {null_safe_equals("own", "other", "customer_id", *_TRACKED_COLUMNS)}"""


SNAPSHOT_DIFF = f"""
    WITH {customer_snapshots(*_TRACKED_COLUMNS)}
    {_change_images_sql(-1, "insert", "update_postimage")} UNION ALL {_change_images_sql(1, "delete", "update_preimage")}"""

CONTACT_MATCH_NULL_SAFE = f"""
    SELECT a.customer_id, a.email, a.phone, a.customer_name AS old_name, b.customer_name AS new_name
    FROM customer_extracts a JOIN customer_extracts b ON {null_safe_equals("a", "b", "customer_id", "email", "phone")}
    WHERE a.load_date = (SELECT min(load_date) FROM customer_extracts)
      AND b.load_date = (SELECT max(load_date) FROM customer_extracts)"""
