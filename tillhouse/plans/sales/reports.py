"""Reports over the sales feed. None of them deduplicates its input.

The walk-in customer is a hot key that accounts for a large share of the feed. To avoid skewed window partitions,
a hot customer's sales are either pre-aggregated by day or processed with a sliced window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    size,
    try_divide,
    unix_date,
    when,
    year,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import as_money, from_cents, rounded_percent, to_cents
from tillhouse.functions.text import decode, full_name, normalize_name
from tillhouse.operators.aggregates import salted_totals
from tillhouse.operators.joins import (
    HOT_KEY_ROWS,
    HOT_KEY_SAMPLE_FRACTION,
    MAX_HOT_KEYS,
    Lookup,
)
from tillhouse.operators.ordering import value_ranks
from tillhouse.operators.windows import SlicedWindow
from tillhouse.sources.tables import file_row_index, read_table

SALE_COLUMNS = ("sales_id", "customer_id", "sales_date", "sales_amount")

COUNTRY_NAMES = {
    "US": "United States",
    "UK": "United Kingdom",
    "DE": "Germany",
    "FR": "France",
}


def _customers_to_preaggregate(sales: DataFrame) -> list[int] | None:
    """Return the hot customer IDs to pre-aggregate by day before the window shuffle, or None for all customers.

    All customers are pre-aggregated if there are too many hot keys, or if each remaining sale shares its customer and
    day with more than one other sale on average. This is estimated from a sample and only affects performance.
    """
    sample = sales.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0)
    customer_stats = sample.groupBy("customer_id").agg(
        count("*").alias("sales"), collect_set("day").alias("days")
    )
    # Multiply by 2 because each sale in a sampled same-day pair counts the other as a peer.
    avg_same_day_peers = (
        2
        * F.sum(col("sales") - size("days"))
        / F.sum("sales")
        / HOT_KEY_SAMPLE_FRACTION
    )
    # Each hot customer gets its own group; all other customers are grouped under a null key.
    hot_id = when(
        col("sales") / HOT_KEY_SAMPLE_FRACTION >= HOT_KEY_ROWS, col("customer_id")
    )
    groups = customer_stats.groupBy(hot_id).agg(avg_same_day_peers > 1)
    has_high_reduction = dict(groups.limit(MAX_HOT_KEYS + 2).collect())
    hot_ids = sorted(has_high_reduction.keys() - {None})
    return (
        None if has_high_reduction.get(None) or len(hot_ids) > MAX_HOT_KEYS else hot_ids
    )


def _aggregate_by_customer_day(sales: DataFrame) -> DataFrame:
    """Sum ``day_sales`` and ``day_cents`` per customer and day, reusing the customer window's shuffle and sort."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    same_day_window = customer_window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = {
        name: F.sum(name).over(same_day_window) for name in ("day_sales", "day_cents")
    }
    is_first = ~lag("day").over(customer_window).eqNullSafe(col("day"))
    return (
        sales.withColumns({**totals, "is_first": is_first})
        .where("is_first")
        .drop("is_first")
    )


def _daily_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to one row per customer and day, which bounds each window partition by the number of days.

    When most customers buy at most once a day, aggregation barely reduces the row count. In that case it avoids a
    separate shuffle by sharing that of a window partitioned by customer and ordered by ``day`` (days since the epoch).
    """
    sales = (
        read_table(spark, data_dir, "sales_feed")
        .where(isnotnull("customer_id") & isnotnull("sales_date"))
        .withColumns(
            {"day": unix_date("sales_date"), "day_cents": to_cents("sales_amount")}
        )
        .select("customer_id", "day", "day_cents")
    )
    totals = count("*").alias("day_sales"), F.sum("day_cents").alias("day_cents")
    hot_ids = _customers_to_preaggregate(sales)
    if hot_ids is None:
        daily = sales.groupBy("customer_id", "day").agg(*totals)
    else:
        is_hot = col("customer_id").isin(hot_ids)
        hot_daily = sales.where(is_hot).groupBy("customer_id", "day").agg(*totals)
        daily = _aggregate_by_customer_day(
            hot_daily.unionByName(sales.where(~is_hot).withColumn("day_sales", lit(1)))
        )
    return daily.withColumn("sales_date", date_from_unix_date("day"))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, transactions with a customer ID and distinct products, for positive amounts only.

    Product names are compared ignoring case and surrounding spaces. Sales with a null date are grouped into a
    separate row.
    """
    return (
        read_table(spark, data_dir, "sales_feed")
        .where(col("sales_amount") > 0)
        .groupBy(
            year("sales_date").alias("sales_year"),
            F.month("sales_date").alias("sales_month"),
        )
        .agg(
            from_cents(F.sum(to_cents("sales_amount"))).alias("total_revenue"),
            count("customer_id").alias("total_transactions"),
            count_distinct(normalize_name("product_name")).alias("unique_products"),
        )
    )


def sales_running_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated sale with its customer's running total and its rank by amount within its month of the year.

    A customer's same-day sales share one running total. Sales with a null customer_id are treated as one customer.
    """
    sales = read_table(spark, data_dir, "sales_feed").where(isnotnull("sales_date"))
    month = F.month("sales_date").alias("month")

    def build_rank_lookup() -> Lookup:
        ranks = value_ranks(
            sales.select("*", month),
            "monthly_rank",
            "sales_amount",
            ["month"],
            descending=True,
        )
        return Lookup(
            ranks, ["month", "sales_amount"], null_safe=True, rows_per_key="ties"
        )

    def compute_running_totals() -> DataFrame:
        customer_window = SlicedWindow(
            sales, ["sales_date"], ["customer_id"], row_id=file_row_index()
        )
        return customer_window.with_columns(
            through_ties={"cents_so_far": to_cents("sales_amount")}
        )

    rank_lookup, sales_with_totals = run_concurrently(
        spark, build_rank_lookup, compute_running_totals
    )
    ranked = rank_lookup.attach_to(sales_with_totals.select("*", month))
    return ranked.select(
        *SALE_COLUMNS, from_cents("cents_so_far").alias("running_total"), "monthly_rank"
    )


def customer_sales_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positive sale with its customer's running total, previous amount and next purchase date.

    A customer's same-day sales share one running total and are ordered by sales_id, then by amount.
    """
    sales = read_table(spark, data_dir, "sales_feed").where(col("sales_amount") > 0)
    customer_window = SlicedWindow(
        sales,
        ["sales_date"],
        ["customer_id"],
        tie_break=["sales_id", "sales_amount"],
        row_id=file_row_index(),
    )
    sequenced = customer_window.with_columns(
        through_ties={"cents_so_far": to_cents("sales_amount")},
        nearby=lambda window: {
            "prev_sales_amount": lag("sales_amount").over(window),
            "next_sales_date": lead("sales_date").over(window),
        },
    )
    running_total = from_cents("cents_so_far").alias("running_total")
    return sequenced.select(
        *SALE_COLUMNS, running_total, "prev_sales_amount", "next_sales_date"
    )


def sales_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale as a percentage of the grand total (including refunds), or null if the total is zero."""
    sales = read_table(spark, data_dir, "sales_feed")
    total = lit(sales.agg(F.sum("sales_amount")).first()[0]).cast("decimal(20,2)")
    return sales.select(
        "sales_id",
        "sales_amount",
        try_divide(
            (col("sales_amount") * 100).cast("double"), total.cast("double")
        ).alias("share_pct"),
        rounded_percent("sales_amount", total)
        .cast("decimal(18,2)")
        .alias("rounded_pct"),
    )


def trailing_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily sales, with rolling totals over the seven calendar days ending on that day."""
    week_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rangeBetween(-6, Window.currentRow)
    )
    return _daily_customer_sales(spark, data_dir).select(
        "customer_id",
        "sales_date",
        "day_sales",
        from_cents("day_cents").alias("day_amount"),
        F.sum("day_sales").over(week_window).alias("week_sales"),
        from_cents(F.sum("day_cents").over(week_window)).alias("week_amount"),
    )


def forward_fill_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily amount, forward-filling nulls with the last non-null amount."""
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _daily_customer_sales(spark, data_dir).select(
        "customer_id",
        "sales_date",
        from_cents("day_cents").alias("day_amount"),
        from_cents(last("day_cents", ignorenulls=True).over(running_window)).alias(
            "filled_amount"
        ),
    )


def sales_customer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its customer's name and full country name, keeping sales with no matching customer.

    The lookup join is skew-aware, so the walk-in customer's sales are never shuffled to a single task. Unmapped
    country codes become Unknown.
    """
    customers = read_table(spark, data_dir, "retail_customers").select(
        "customer_id", full_name().alias("customer_name"), "country"
    )
    sales = read_table(spark, data_dir, "sales_feed").select(
        "sales_id", "customer_id", "sales_amount"
    )
    enriched = Lookup(customers, ["customer_id"], is_stored=True).attach_to(sales)
    return enriched.select(
        *sales.columns,
        "customer_name",
        "country",
        decode("country", COUNTRY_NAMES, "Unknown").alias("country_name"),
    )


def customer_sales_totals(
    spark: SparkSession, data_dir: str, *, salts: int = 20
) -> DataFrame:
    """Return each customer's sale count, total and mean amount, and number of active days.

    The walk-in customer's sales are pre-aggregated in ``salts`` buckets. Sales with a null customer_id form one row.
    """
    sales = read_table(spark, data_dir, "sales_feed")
    return salted_totals(
        sales, ["customer_id"], "sales_amount", "sales_date", salts=salts
    ).select(
        "customer_id",
        col("row_count").alias("sale_count"),
        as_money("total").alias("total_amount"),
        col("mean").alias("avg_amount"),
        col("distinct_count").alias("active_days"),
    )
