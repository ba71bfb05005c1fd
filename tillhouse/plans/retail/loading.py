"""Validate rows against the retail database's constraints and load them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.checkpoints import materialize
from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.functions.dates import DEFAULT_RUN_TIME, utc_timestamp_literal
from tillhouse.functions.text import match_key
from tillhouse.operators.constraints import (
    BROKEN_RULES,
    TableConstraints,
    validate_tables,
    describe_violations,
)
from tillhouse.operators.joins import lookup_join, flag_matches, union_all
from tillhouse.operators.mutations import assign_ids
from tillhouse.operators.schemas import conform_to_schema
from tillhouse.plans.retail.revenue import ORDER_STATUSES
from tillhouse.sources import catalog
from tillhouse.sources.csv_records import RAW_LINE, split_fields, extract_file_records
from tillhouse.sources.formats import write_files
from tillhouse.sources.landing import landing_lines
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import SCHEMAS, create_literal_df, read_table
from tillhouse.workspace import Workspace

LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")

RETAIL_RULES = {
    "departments": TableConstraints(
        nullable=[], unique=["department_id", "department_name"]
    ),
    "employees": TableConstraints(
        nullable=["phone", "manager_id"],
        unique=["employee_id", "email"],
        parents={
            "department_id": ("departments", "department_id"),
            "manager_id": ("employees", "employee_id"),
        },
    ),
    "retail_customers": TableConstraints(
        nullable=["phone", "is_active"],
        allowed={"loyalty_tier": LOYALTY_TIERS},
        unique=["customer_id", "email"],
    ),
    "products": TableConstraints(
        nullable=[], checks=["unit_price >= 0", "stock_qty >= 0"], unique=["product_id"]
    ),
    "retail_orders": TableConstraints(
        nullable=["ship_date"],
        allowed={"order_status": ORDER_STATUSES},
        checks=["discount BETWEEN 0 AND 100"],
        unique=["order_id"],
        parents={
            "customer_id": ("retail_customers", "customer_id"),
            "employee_id": ("employees", "employee_id"),
        },
    ),
    "order_items": TableConstraints(
        nullable=[],
        checks=["quantity > 0", "unit_price >= 0"],
        unique=["order_item_id"],
        parents={
            "order_id": ("retail_orders", "order_id"),
            "product_id": ("products", "product_id"),
        },
    ),
}

# Load parent tables before child tables. Tables within a step are independent of each other.
LOAD_ORDER = (
    ("departments", "retail_customers", "products"),
    ("employees",),
    ("retail_orders",),
    ("order_items",),
)

SIGNUP_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "country",
    "loyalty_tier",
)
SIGNUP_DEFAULTS = {"country": "USA", "loyalty_tier": "Bronze"}
SIGNUP_RULES = TableConstraints(
    not_null=[name for name in SIGNUP_FIELDS if name != "phone"],
    max_length={
        "first_name": 50,
        "last_name": 50,
        "email": 150,
        "phone": 20,
        "city": 100,
        "country": 100,
    },
    allowed={"loyalty_tier": LOYALTY_TIERS},
)


def load_retail_schema(
    sources: Mapping[str, DataFrame], workspace: Workspace
) -> DataFrame:
    """Recreate the six tables in the ``retail`` schema and load ``sources`` only if every row is valid.

    Invalid rows are written to the ``bad_rows`` directory with their constraint violations. Returns row_count,
    bad_rows and loaded_rows for each table.
    """
    spark = workspace.spark
    targets = {name: workspace.table("retail", name) for name in RETAIL_RULES}
    for name, target in targets.items():
        catalog.create_table(spark, target, SCHEMAS[name])

    violations = union_all(
        df.where(col(BROKEN_RULES).isNotNull()).select(
            lit(name).alias("table_name"),
            BROKEN_RULES,
            to_json(struct(*sources[name].columns)).alias("row"),
        )
        for name, df in validate_tables(sources, RETAIL_RULES).items()
    )
    bad_rows = write_files(violations, workspace.path("bad_rows"))
    if bad_rows.isEmpty():
        for step in LOAD_ORDER:
            map_concurrently(
                spark, lambda name: catalog.insert(sources[name], targets[name]), step
            )

    # Compute all counts in one aggregation. Placeholder rows ensure that empty tables still report zeros.
    metric_inputs = [
        create_literal_df(
            spark,
            [(name, None) for name in targets],
            "table_name string, figure string",
        ),
        bad_rows.select("table_name", lit("bad_rows").alias("figure")),
    ]
    for name, target in targets.items():
        for metric, df in (
            ("row_count", sources[name]),
            ("loaded_rows", spark.table(target)),
        ):
            metric_inputs.append(
                df.select(lit(name).alias("table_name"), lit(metric).alias("figure"))
            )
    metrics = [
        count_if(col("figure") == name).alias(name)
        for name in ("row_count", "bad_rows", "loaded_rows")
    ]
    return union_all(metric_inputs).groupBy("table_name").agg(*metrics)


def retail_schema_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Create, validate and load the six retail tables, and return their row counts.

    The tables are linked by foreign keys, so a single invalid row leaves all six empty. Invalid rows are written
    to the bad_rows directory with their constraint violations.
    """
    sources = {name: read_table(spark, data_dir, name) for name in RETAIL_RULES}
    return load_retail_schema(sources, Workspace(spark, output))


def read_signups(lines: DataFrame) -> DataFrame:
    """Parse signup records, using each file's header to map fields to columns.

    Columns missing from the header get their default value. Empty fields remain null.
    """

    def extract_field(name: str) -> Column:
        position = array_position("header", name).cast("int")
        default = lit(SIGNUP_DEFAULTS.get(name))
        return (
            when(position > 0, get("fields", position - 1))
            .otherwise(default)
            .alias(name)
        )

    records = extract_file_records(lines).withColumn("fields", split_fields(RAW_LINE))
    return records.select("file_name", "line_no", *map(extract_field, SIGNUP_FIELDS))


def validate_signups(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Add broken_rules to each signup, plus an ``inserted`` flag that is true if its entire file is valid.

    Emails must be unique across existing customers and all signups, ignoring case and trailing spaces.
    """
    emails = union_all(
        df.select(match_key("email").alias("email_key"), lit(is_new).alias("is_new"))
        for df, is_new in ((signups, True), (customers, False))
    )
    conflicts = emails.groupBy("email_key").agg(
        (bool_or("is_new") & (count("*") > 1)).alias("is_contested")
    )
    keyed_signups = signups.withColumn("email_key", match_key("email"))
    flagged = flag_matches(
        keyed_signups, conflicts.where("is_contested"), ["email_key"], "email_taken"
    )
    violations = describe_violations(
        {**SIGNUP_RULES.row_faults(signups), "email is not unique": col("email_taken")}
    )
    validated = materialize(
        flagged.select(*signups.columns, violations.alias(BROKEN_RULES))
    )
    with_file_status = flag_matches(
        validated,
        validated.where(col(BROKEN_RULES).isNotNull()),
        ["file_name"],
        "refused",
    )
    return with_file_status.withColumn("inserted", ~col("refused")).drop("refused")


def append_signups(
    store: TableStore, signups: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Append ``signups`` from fully valid files to the store's retail_customers, assigning consecutive IDs.

    Loaded files are tracked in the signup_files table so that later runs skip them. Invalid lines from rejected
    files are recorded in signup_rejects. Returns every processed signup with its broken_rules, ``inserted`` flag
    and new customer_id.
    """
    customers = store.read("retail_customers")
    if store.has("signup_files"):
        signups = lookup_join(
            signups, store.read("signup_files"), ["file_name"], "anti"
        )
    validated = validate_signups(signups, customers)
    with_ids = materialize(
        assign_ids(
            validated,
            customers,
            "customer_id",
            ["file_name", "line_no"],
            col("inserted"),
        )
    )
    inserted = with_ids.where("inserted")
    defaults = {"created_at": utc_timestamp_literal(run_time), "is_active": lit(True)}
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.append(
                "retail_customers",
                conform_to_schema(inserted, customers.schema, defaults),
            ),
            lambda: commit.append(
                "signup_files", inserted.select("file_name").distinct()
            ),
            lambda: commit.overwrite(
                "signup_rejects",
                with_ids.select("file_name", "line_no", BROKEN_RULES).dropna(),
            ),
        )
    return with_ids


def validated_signup_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append each fully valid signup file to the customers table and return the outcome of every record.

    A valid record has all fields except the optional phone, a known loyalty tier, strings within length limits, and
    an email unique across customers and signups. Inserted records get consecutive IDs, ordered by file and line.
    """
    store = Workspace(spark, output).store("retail")
    store.seed({"retail_customers": read_table(spark, data_dir, "retail_customers")})
    results = append_signups(
        store, read_signups(landing_lines(spark, data_dir, "signups")), run_time
    )
    return results.select(
        "file_name",
        "line_no",
        "email",
        "country",
        "loyalty_tier",
        col(BROKEN_RULES).isNull().alias("is_valid"),
        "inserted",
        "customer_id",
    )
