"""API ingestion jobs. They replay recorded responses unless given a live source."""

from tillhouse.plans.api.countries import (
    api_countries_publish,
    country_language_rows,
    most_populous_countries,
    region_summary,
)
from tillhouse.plans.api.listings import (
    api_cursor_ingest,
    api_fetch_retry,
    api_paged_ingest,
    api_users_flatten,
)
from tillhouse.plans.api.syncing import (
    api_incremental_load,
    api_posts_upsert,
    posts_per_user,
)

JOBS = (
    api_countries_publish,
    region_summary,
    most_populous_countries,
    country_language_rows,
    api_users_flatten,
    api_paged_ingest,
    api_cursor_ingest,
    api_fetch_retry,
    api_posts_upsert,
    api_incremental_load,
    posts_per_user,
)
