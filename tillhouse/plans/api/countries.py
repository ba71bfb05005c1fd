"""Flatten, publish and summarise nested country records from the API."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    explode,
    format_number,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    size,
)

from tillhouse.checkpoints import materialize
from tillhouse.functions.dates import DEFAULT_RUN_TIME, utc_timestamp_literal
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.operators.ordering import get_page
from tillhouse.operators.windows import descending_sort_keys
from tillhouse.plans.api.recording import COUNTRY_SCHEMA, recorded_source
from tillhouse.sources import catalog
from tillhouse.sources.web import ResponseSource, fetch_json, build_request_report
from tillhouse.workspace import Workspace

# Defaults for missing values. A missing capital stays null.
COUNTRY_DEFAULTS = {
    "common_name": "",
    "official_name": "",
    "region": "",
    "subregion": "",
    "population": 0,
    "area": 0.0,
    "languages": "",
    "currencies": "",
}


def _fetch_countries(
    spark: SparkSession, data_dir: str, source: ResponseSource | None
) -> DataFrame:
    replay_source = recorded_source(spark, data_dir, "countries")
    return fetch_json(
        source or replay_source,
        replay_source.requests("url"),
        f"array<{COUNTRY_SCHEMA}>",
    )


def _explode_countries(responses: DataFrame) -> DataFrame:
    countries = responses.select(
        "url", posexplode("document").alias("record_pos", "country")
    )
    return countries.select("url", "record_pos", "country.*")


def flatten_countries(responses: DataFrame) -> DataFrame:
    """Flatten ``responses`` to one row per country, filling missing values with defaults."""
    flattened_df = _explode_countries(responses).select(
        "url",
        "record_pos",
        col("name.common").alias("common_name"),
        col("name.official").alias("official_name"),
        get("capital", 0).alias("capital"),
        "region",
        "subregion",
        "population",
        "area",
        array_join(map_values("languages"), ", ").alias("languages"),
        array_join(map_keys("currencies"), ", ").alias("currencies"),
    )
    return flattened_df.fillna(COUNTRY_DEFAULTS)


def api_countries_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: ResponseSource | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Replace the table api.countries with the flattened records. country_requests says how each request went.

    A country keeps its first capital, and its languages and currency codes become comma-separated text. Missing
    texts become empty and missing numbers 0.
    """
    workspace = Workspace(spark, output)
    responses = materialize(_fetch_countries(spark, data_dir, source))
    workspace.write_reports(country_requests=build_request_report(responses))
    table = workspace.table("api", "countries")
    catalog.save_table(
        flatten_countries(responses).withColumn(
            "ingested_at", utc_timestamp_literal(run_time)
        ),
        table,
    )
    return spark.table(table)


def region_summary(
    spark: SparkSession, data_dir: str, *, source: ResponseSource | None = None
) -> DataFrame:
    """Return the country count, total population in millions and average area for each region.

    A missing population or area counts as 0. Countries without a region are grouped under the empty string.
    """
    population_millions = rounded_ratio(
        F.sum(col("population").cast("decimal(20,0)")), lit(1_000_000), 1
    )
    return (
        flatten_countries(_fetch_countries(spark, data_dir, source))
        .groupBy("region")
        .agg(
            count("*").alias("country_count"),
            population_millions.cast("decimal(38,1)").alias("total_population_m"),
            F.round(avg("area")).alias("avg_area_km2"),
        )
    )


def most_populous_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Return the ``top`` most populous countries, including the population formatted for display."""
    populated_df = flatten_countries(_fetch_countries(spark, data_dir, source)).where(
        col("population") > 0
    )
    return get_page(
        populated_df, [*descending_sort_keys("population"), "url", "record_pos"], 0, top
    ).select(
        col("place").cast("int"),
        "common_name",
        "region",
        "population",
        format_number("population", 0).alias("population_text"),
        "capital",
    )


def country_language_rows(
    spark: SparkSession, data_dir: str, *, source: ResponseSource | None = None
) -> DataFrame:
    """Explode the languages map into one row per country and language."""
    countries = _explode_countries(
        _fetch_countries(spark, data_dir, source)
    ).withColumns(
        {
            "common_name": coalesce("name.common", lit("")),
            "language_count": size("languages"),
        }
    )
    language_entries = explode("languages").alias("language_code", "language_name")
    return countries.select(
        "url", "record_pos", language_entries, "common_name", "language_count"
    )
