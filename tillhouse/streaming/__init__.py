"""Structured Streaming jobs that incrementally update stored tables from incoming files."""

from tillhouse.streaming.revenue import stream_revenue_from_changes
from tillhouse.streaming.sales import stream_sales_upsert

JOBS = (
    stream_revenue_from_changes,
    stream_sales_upsert,
)
