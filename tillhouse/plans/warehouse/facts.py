"""Load the sales fact table by date-range overwrite or incremental append."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import (
    utc_timestamp_literal,
    format_year_month,
    bucketize,
)
from tillhouse.functions.numbers import as_money
from tillhouse.functions.text import match_key
from tillhouse.operators.constraints import TableConstraints, describe_violations
from tillhouse.operators.joins import Lookup
from tillhouse.operators.mutations import delete_where
from tillhouse.plans.warehouse.audit import record_audit
from tillhouse.sources.store import PartitionFilter, TableStore
from tillhouse.sources.tables import read_table
from tillhouse.workspace import Workspace

FACT_RULES = TableConstraints(not_null=["sales_id", "customer_id", "sales_date"])
FACT_BOUNDARIES = tuple(dt.date(year, 1, 1) for year in (2023, 2024, 2025, 2026))
FACT_COLUMNS = (
    "sales_id",
    "customer_id",
    "product_id",
    "sales_amount",
    "sales_date",
    "range_no",
)
RUN_DAYS = (dt.date(2024, 6, 21), dt.date(2026, 1, 1), dt.date(2026, 6, 29))

ROWS_PER_PARTITION = 1_000_000
# The feed is roughly ordered by date, so when partitions span many days each task writes to only a few and no
# shuffle is needed. With shorter spans, skipping the shuffle would create a small file per late-arriving row.
REPARTITION_THRESHOLD_DAYS = 30

_EPOCH = dt.date(1970, 1, 1)


def build_product_lookup(products_df: DataFrame) -> Lookup:
    """Build a lookup of product_id and category by product name, ignoring case and trailing spaces.

    Duplicate names resolve to the lowest product_id to prevent join fan-out.
    """
    lookup_df = products_df.groupBy(match_key("product_name").alias("name_key")).agg(
        F.min("product_id").alias("product_id"),
        min_by("category", "product_id").alias("category"),
    )
    return Lookup(lookup_df, ["name_key"])


def validate_sales(sales_df: DataFrame, products: Lookup) -> DataFrame:
    """Add product_id, category and a rejection ``reason``, which is null for valid sales."""
    reason = describe_violations(
        {
            **FACT_RULES.row_faults(sales_df),
            "no product has this name": isnull("product_id"),
        }
    )
    return products.attach_to(
        sales_df.withColumn("name_key", match_key("product_name"))
    ).withColumn("reason", reason)


def stage_sales(sales_df: DataFrame, products: Lookup) -> DataFrame:
    """Validate sales and prepare them for storage with the partition columns range_no and is_rejected (1 or 0).

    product_name is retained only for rejected rows.
    """
    is_rejected = isnotnull("reason")
    return (
        validate_sales(sales_df, products)
        .withColumn("range_no", zeroifnull(bucketize("sales_date", FACT_BOUNDARIES)))
        .select(
            *FACT_COLUMNS,
            "category",
            when(is_rejected, col("product_name")).alias("product_name"),
            "reason",
            is_rejected.cast("int").alias("is_rejected"),
        )
    )


def _date_range_filter(
    start: dt.date, end: dt.date, days_per_partition: int
) -> PartitionFilter:
    start_period, end_period = (
        (day - _EPOCH).days // days_per_partition for day in (start, end)
    )
    return lambda partition: start_period <= partition["period"] <= end_period


class SalesFacts:
    """A sales fact table and its quarantine, with support for reloading any date range.

    Accepted and rejected rows share a single write, so they always reconcile with the input. Within each range_no,
    rows are partitioned into periods of whole days, and a reload rewrites only the affected partitions. The first
    load sets the period length: one day for a high-volume feed, otherwise enough days to reach ``rows_per_folder``.
    """

    _TABLE = "sales"

    def __init__(self, store: TableStore, *, rows_per_folder: int = ROWS_PER_PARTITION):
        self._store = store
        self._rows_per_folder = rows_per_folder

    def facts(self) -> DataFrame:
        """Return the accepted sales."""
        return self._store.read(
            self._TABLE, only=lambda partition: not partition["is_rejected"]
        ).select(*FACT_COLUMNS)

    def facts_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Return the accepted sales from ``start`` to ``end`` inclusive, using partition pruning."""
        in_range = _date_range_filter(
            start, end, self._store.notes()["days_per_folder"]
        )
        df = self._store.read(
            self._TABLE,
            only=lambda partition: in_range(partition) and not partition["is_rejected"],
        )
        return df.where(col("sales_date").between(start, end)).select(*FACT_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the quarantined sales with their rejection reasons."""
        df = self._store.read(
            self._TABLE, only=lambda partition: partition["is_rejected"] == 1
        )
        return df.select(
            "sales_id",
            "customer_id",
            "product_name",
            "sales_amount",
            "sales_date",
            "reason",
        )

    def load_all(self, sales_df: DataFrame, products: Lookup) -> None:
        """Overwrite the whole table with ``sales_df``. Rows with a null sales_date are quarantined."""
        self._replace(
            lambda partition: True,
            stage_sales(sales_df, products).drop("category"),
            self._days_to_fill(sales_df),
        )

    def load_days(
        self,
        sales_df: DataFrame,
        products: Lookup,
        start: dt.date,
        end: dt.date | None = None,
    ) -> None:
        """Overwrite the dates ``start`` through ``end`` (default: ``start``) with matching rows from ``sales_df``."""
        end = end or start
        in_range = col("sales_date").between(start, end)
        days_per_partition = self._store.notes().get(
            "days_per_folder"
        ) or self._days_to_fill(sales_df.where(in_range))
        partition_filter = _date_range_filter(start, end, days_per_partition)
        staged_df = stage_sales(sales_df.where(in_range), products).drop("category")
        existing_df = self._store.read_or_empty(
            self._TABLE, staged_df.schema, only=partition_filter
        ).drop("period")
        self._replace(
            partition_filter,
            staged_df.unionByName(delete_where(existing_df, in_range)),
            days_per_partition,
        )

    def _days_to_fill(self, sales_df: DataFrame) -> int:
        """Estimate how many days of sales fill a partition, clamped to between 1 and 365."""
        row_count, day_count = sales_df.agg(
            count("sales_date"), approx_count_distinct("sales_date")
        ).first()
        return min(max(self._rows_per_folder * day_count // max(row_count, 1), 1), 365)

    def _replace(
        self, partition_filter: PartitionFilter, df: DataFrame, days_per_partition: int
    ) -> None:
        partition_columns = ["is_rejected", "range_no", "period"]
        output_df = df.withColumn(
            "period", floor(zeroifnull(unix_date("sales_date")) / days_per_partition)
        )
        cluster_columns = (
            partition_columns if days_per_partition < REPARTITION_THRESHOLD_DAYS else []
        )
        with self._store.commit(days_per_folder=days_per_partition) as commit:
            commit.drop_partitions(self._TABLE, partition_filter)
            commit.append(
                self._TABLE,
                output_df,
                partition_by=partition_columns,
                cluster_by=cluster_columns,
            )


def staged_fact_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    reload_day: dt.date = dt.date(2024, 6, 21),
) -> DataFrame:
    """Run a full load of the sales feed, reload ``reload_day``, and return the fact table.

    product_id is looked up by name. Sales missing a matching product, ID, customer or date are quarantined.
    """
    sales_df = read_table(spark, data_dir, "sales_feed")
    products = build_product_lookup(read_table(spark, data_dir, "products"))
    table = SalesFacts(Workspace(spark, output).store("staged_facts"))
    table.load_all(sales_df, products)
    table.load_days(sales_df, products, reload_day)
    return table.facts()


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of sales a fact load would quarantine, by month received and reason.

    Nothing is written, so this can be used as a dry run before loading.
    """
    sales_df = read_table(spark, data_dir, "sales_feed")
    return (
        validate_sales(
            sales_df, build_product_lookup(read_table(spark, data_dir, "products"))
        )
        .where(isnotnull("reason"))
        .groupBy(format_year_month("received_at").alias("received_month"), "reason")
        .agg(
            count("*").alias("sale_count"),
            as_money(F.sum("sales_amount")).alias("total_amount"),
        )
    )


def append_due_sales(store: TableStore, sales_df: DataFrame, run_date: dt.date) -> int:
    """Append sales that became due between the last run and the end of ``run_date`` to the ``sales`` table.

    A sale is due on the later of its received date and sales_date. The high-water mark tracks this due date rather
    than sales_date, so late-arriving rows are not lost and future-dated rows are deferred. The rows, high-water
    mark and audit entry are committed atomically. Returns the number of rows appended.
    """

    def is_due_by(cutoff_date: dt.date) -> Column:
        next_midnight = dt.datetime.combine(
            cutoff_date + dt.timedelta(days=1), dt.time()
        )
        return (col("sales_date") <= lit(cutoff_date)) & (
            col("received_at") < utc_timestamp_literal(next_midnight)
        )

    due_df = sales_df.dropna(subset=list(FACT_RULES.not_null)).where(
        is_due_by(run_date)
    )
    if high_water_mark := store.notes().get("loaded_through", ""):
        due_df = due_df.where(~is_due_by(dt.date.fromisoformat(high_water_mark)))
    with store.commit(
        loaded_through=max(high_water_mark, run_date.isoformat())
    ) as commit:
        row_count = commit.append(
            "sales", due_df.drop("received_at").withColumn("loaded_on", lit(run_date))
        )
        record_audit(
            store.spark,
            commit,
            "INSERT",
            {"sales": row_count},
            dt.datetime.combine(run_date, dt.time.max),
        )
    return row_count


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_days: Sequence[dt.date] = RUN_DAYS,
) -> DataFrame:
    """Run an end-of-day incremental load for each date in ``run_days`` and return the fact table.

    Each run appends new sales that were both received and dated on or before that day, and writes an audit_log
    entry. Sales missing an ID, customer or date are never loaded.
    """
    store = Workspace(spark, output).store("incremental_facts")
    sales_df = read_table(spark, data_dir, "sales_feed")
    for run_date in run_days:
        append_due_sales(store, sales_df, run_date)
    return store.read("sales")
