"""Enrich customer extracts with caller-supplied Python UDFs. All data is transferred as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.python_rules import Rule
from tillhouse.plans.sales.reports import COUNTRY_NAMES
from tillhouse.sources.tables import read_table


def first_name_of(name: str | None) -> str | None:
    """Strip surrounding whitespace from ``name`` and return the text before the first space."""
    return name and name.strip().partition(" ")[0]


def contact_label_of(
    name: str | None, country: str | None, email: str | None
) -> str | None:
    """Format name, country and email as a contact label, or return None if any of them is None."""
    return None if None in (name, country, email) else f"{name} [{country}] {email}"


def make_lookup_rule(mapping: Mapping[str, str], default: str) -> Rule:
    """Create a vectorized rule that maps codes to values, building the lookup arrays once for all batches."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys = pa.array(mapping.keys(), pa.string())
        values = pa.array(mapping.values(), pa.string())
        for batch in batches:
            yield values.take(pc.index_in(batch, keys)).fill_null(default)

    return Rule(map_batches, "string")


def customer_custom_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    first_name: Rule = Rule(first_name_of, "string"),
    contact_label: Rule = Rule(contact_label_of, "string"),
    country_name: Rule = make_lookup_rule(COUNTRY_NAMES, "Unknown"),
) -> DataFrame:
    """Derive a first name, contact label and country name for each extract row using caller-supplied rules.

    ``first_name`` takes a name and is registered as the SQL function first_name_of. ``contact_label`` takes a row's
    name, country and email. ``country_name`` maps an iterator of Arrow batches of country codes to batches of names.
    """
    first_name.register(spark, "first_name_of")
    df = read_table(spark, data_dir, "customer_extracts")
    return spark.sql(
        "SELECT *, first_name_of(customer_name) AS first_name FROM {extracts}",
        extracts=df,
    ).select(
        "customer_id",
        "load_date",
        "first_name",
        contact_label.on_rows("customer_name", "country", "email").alias(
            "contact_label"
        ),
        country_name.on_batches("country").alias("country_name"),
    )
