"""Workforce reports: staff directory, org hierarchy, salaries and sales performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    repeat,
    trunc,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import as_money, rounded_ratio
from tillhouse.functions.text import full_name
from tillhouse.operators.aggregates import with_subtotals
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.links import expand_hierarchy
from tillhouse.operators.ordering import top_per_group, with_global_rank
from tillhouse.operators.windows import SlicedWindow, descending_sort_keys
from tillhouse.plans.retail.revenue import orders_with_revenue
from tillhouse.sources.csv_records import extract_file_records, parse_records
from tillhouse.sources.landing import landing_lines
from tillhouse.sources.tables import read_table

TARGETS_FILE = "sales_targets.csv"
TARGET_FIELDS = "email string, sales_year bigint, target_amount decimal(15,2)"
QUARTERS = (1, 2, 3, 4)


def _department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments").select(
        "department_id", "department_name"
    )


def _active_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, "employees").where("is_active")
    return employees.join(
        _department_names(spark, data_dir), "department_id"
    ).withColumn("full_name", full_name())


def _mean_salary() -> Column:
    return rounded_ratio(F.sum("salary"), count("*")).cast("decimal(10,2)")


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees, sorted by department and last name."""
    return (
        _active_staff(spark, data_dir)
        .orderBy("department_name", "last_name", "employee_id")
        .select(
            "employee_id",
            "full_name",
            "email",
            "department_name",
            "salary",
            "hire_date",
        )
    )


def org_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth and management chain, excluding employees whose chain contains a cycle.

    hierarchy_path lists the chain from the root, truncated to 500 characters. org_chart is the employee's name
    indented by depth.
    """
    employees = read_table(spark, data_dir, "employees").withColumn("name", full_name())
    return expand_hierarchy(employees, "employee_id", "manager_id", "name").select(
        "employee_id",
        col("level").alias("org_level"),
        concat(repeat(lit("    "), "level"), "name").alias("org_chart"),
        col("path").alias("hierarchy_path"),
    )


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active employees by salary within each department, and add the department's mean and maximum salary.

    There are few departments and some are large, so a sliced window is used to avoid skewed partitions.
    """
    staff = read_table(spark, data_dir, "employees").where("is_active")
    salary_stats = staff.groupBy("department_id").agg(
        rounded_ratio(F.sum("salary"), count("*"), 6)
        .cast("decimal(18,6)")
        .alias("avg_dept_salary"),
        F.max("salary").alias("max_dept_salary"),
    )
    ranked = SlicedWindow(
        staff,
        descending_sort_keys("salary"),
        ["department_id"],
        row_id=col("employee_id"),
    ).with_ranks()
    departments = salary_stats.join(_department_names(spark, data_dir), "department_id")
    return lookup_join(ranked, departments, ["department_id"], "inner").select(
        "employee_id",
        "department_name",
        full_name().alias("full_name"),
        "salary",
        col("rank").alias("salary_rank"),
        col("dense_rank").alias("salary_dense_rank"),
        col("row_number").alias("row_num"),
        "avg_dept_salary",
        "max_dept_salary",
        (col("salary") - col("avg_dept_salary")).cast("decimal(18,6)").alias("vs_avg"),
    )


def top_earners(
    spark: SparkSession, data_dir: str, *, per_department: int = 2
) -> DataFrame:
    """Return the highest-paid employees in each department, with their company-wide rank."""
    employees = read_table(spark, data_dir, "employees").select(
        "employee_id", "department_id", "salary"
    )
    sort_keys = [*descending_sort_keys("salary"), "employee_id"]
    highest_paid = top_per_group(
        employees, ["department_id"], sort_keys, per_department, name="department_place"
    )
    return with_global_rank(highest_paid, employees, "company_place", sort_keys)


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active headcount and salaries by department and manager, with subtotals and a grand total.

    row_kind distinguishes employees without a manager from a department subtotal; both have a null manager_name.
    """
    managers = read_table(spark, data_dir, "employees").select(
        col("employee_id").alias("manager_id"), full_name().alias("manager_name")
    )
    manager_totals = (
        _active_staff(spark, data_dir)
        .join(managers, "manager_id", "left")
        .groupBy("department_name", "manager_name")
        .agg(count("*").alias("heads"), F.sum("salary").alias("pay"))
    )
    totals = with_subtotals(
        manager_totals,
        [["department_name", "manager_name"], ["department_name"]],
        zeroifnull(F.sum("heads")).alias("head_count"),
        as_money(F.sum("pay")).alias("total_salary"),
        rounded_ratio(F.sum("pay").cast("decimal(20,2)"), F.sum("heads"))
        .cast("decimal(10,2)")
        .alias("avg_salary"),
    )
    row_kind = when(col("all_department_name"), "total").when(
        col("all_manager_name"), "department"
    )
    output_columns = totals.drop("all_department_name", "all_manager_name").columns
    return totals.select(
        row_kind.otherwise("manager").alias("row_kind"), *output_columns
    )


def high_pay_departments(
    spark: SparkSession, data_dir: str, *, above: int = 80_000
) -> DataFrame:
    """Return salary statistics of active employees for departments whose unrounded mean exceeds ``above``."""
    return (
        _active_staff(spark, data_dir)
        .groupBy("department_name")
        .agg(
            count("*").alias("head_count"),
            _mean_salary().alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            as_money(F.sum("salary")).alias("total_salary_bill"),
        )
        .where(col("total_salary_bill") > col("head_count") * above)
    )


def department_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross sales by the sales rep's department, with period changes and running and moving aggregates.

    Orders of every status are included. Months without sales are omitted rather than zero-filled.
    """
    reps = read_table(spark, data_dir, "employees").select(
        "employee_id", "department_id"
    )
    monthly_gross = (
        orders_with_revenue(spark, data_dir, cancelled=True)
        .groupBy("employee_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("gross").alias("gross"))
        .join(reps, "employee_id")
        .join(_department_names(spark, data_dir), "department_id")
        .groupBy("department_name", format_year_month("month").alias("order_month"))
        .agg(as_money(F.sum("gross")).alias("gross"))
    )
    # Window partitions stay small: each department has one row per month.
    month_window = Window.partitionBy("department_name").orderBy("order_month")
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    moving_window = month_window.rowsBetween(-2, Window.currentRow)
    remaining_window = month_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly_gross.withColumns(
        {
            "prev_gross": lag("gross").over(month_window),
            "next_gross": lead("gross").over(month_window),
            "gross_change": as_money(col("gross") - lag("gross").over(month_window)),
            "running_total": F.sum("gross").over(running_window),
            "running_min": F.min("gross").over(running_window),
            "running_max": F.max("gross").over(running_window),
            "moving_avg_3": as_money(
                rounded_ratio(
                    F.sum("gross").over(moving_window), count("*").over(moving_window)
                )
            ),
            "remaining_total": F.sum("gross").over(remaining_window),
            "department_total": F.sum("gross").over(unbounded_window),
        }
    )


def actuals_against_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales rep's yearly net revenue to the last target for that rep and year in the targets file.

    Cancelled orders are excluded. A year with sales but no target has a null target_amount; targets without sales
    are omitted.
    """
    lines = landing_lines(spark, data_dir, "datasets").where(
        col("file_name") == TARGETS_FILE
    )
    records = parse_records(extract_file_records(lines), TARGET_FIELDS)
    valid_records = records.select(
        "email", "sales_year", "target_amount", "line_no"
    ).dropna()
    targets = (
        valid_records.groupBy("email", "sales_year")
        .agg(max_by("target_amount", "line_no").alias("target_amount"))
        .join(read_table(spark, data_dir, "employees"), "email")
        .select("employee_id", col("sales_year").try_cast("int"), "target_amount")
    )
    actuals = (
        orders_with_revenue(spark, data_dir)
        .groupBy("employee_id", year("order_date").alias("sales_year"))
        .agg(as_money(F.sum("net")).alias("sales_amount"))
    )
    return actuals.join(targets, ["employee_id", "sales_year"], "left")


def employee_quarter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for every employee and quarter, zero-filling quarters without orders.

    The four counts are computed as columns and unpivoted at the end, which avoids a cross join.
    """
    labels = [f"Q{quarter}" for quarter in QUARTERS]
    counts = (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("employee_id")
        .agg(
            *[
                count_if(F.quarter("order_date") == quarter).alias(label)
                for quarter, label in zip(QUARTERS, labels)
            ]
        )
    )
    grid = (
        read_table(spark, data_dir, "employees")
        .select("employee_id")
        .join(counts, "employee_id", "left")
    )
    return grid.fillna(0, labels).unpivot(
        "employee_id", labels, "quarter_label", "order_count"
    )
