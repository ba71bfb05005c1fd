"""Clean payroll records: handle missing values, duplicates and unknown departments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from tillhouse.operators.cleaning import (
    DropRule,
    drop_incomplete,
    imputation_expressions,
)
from tillhouse.sources.tables import read_table

CORE_COLUMNS = ("emp_id", "full_name", "department", "salary", "city", "bonus_pct")
FILL_VALUES = {
    "full_name": "N/A",
    "department": "Unknown",
    "salary": 0.0,
    "city": "Remote",
    "bonus_pct": 0.0,
}
RENAMED_DEPARTMENTS = {"Marketing": "Digital Marketing"}


def staff_drop_and_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: DropRule = 5,
    columns: Sequence[str] = CORE_COLUMNS,
) -> DataFrame:
    """Drop records with too many missing values in ``columns``, fill in defaults and apply department renames.

    ``rule`` is "any", "all", or the minimum number of non-missing values required to keep a record.
    """
    return (
        drop_incomplete(read_table(spark, data_dir, "staff_feed"), columns, rule)
        .select(
            "record_id",
            *CORE_COLUMNS,
            coalesce("city", "department").alias("location_fallback"),
        )
        .fillna(FILL_VALUES)
        .replace(RENAMED_DEPARTMENTS, subset=["department"])
    )


def impute_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salaries and bonuses using two strategies: the mean and the exact median.

    Null and NaN both count as missing. The median is more robust when salary outliers skew the mean.
    """
    staff = read_table(spark, data_dir, "staff_feed")
    by_mean, by_median = (
        imputation_expressions(staff, ["salary", "bonus_pct"], strategy)
        for strategy in ("mean", "median")
    )
    return staff.select(
        "record_id",
        by_mean["salary"].alias("salary_by_mean"),
        by_mean["bonus_pct"].alias("bonus_by_mean"),
        by_median["salary"].alias("salary_by_median"),
        by_median["bonus_pct"].alias("bonus_by_median"),
    )


def dedupe_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on name, department and salary, keeping the first record received and counting occurrences."""
    first_record = min_by(struct("record_id", "emp_id", "hire_date"), "record_id")
    return (
        read_table(spark, data_dir, "staff_feed")
        .groupBy("full_name", "department", "salary")
        .agg(first_record.alias("first"), count("*").alias("copies"))
        .select("full_name", "department", "salary", "first.*", "copies")
    )


def department_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staff records to departments by name, keeping unmatched rows from both sides.

    A full outer join supports neither broadcasting nor skew splitting, so the largest department would end up
    in a single task. A left join unioned with an anti join for unstaffed departments returns the same rows.
    """
    staff = read_table(spark, data_dir, "staff_feed").select(
        "record_id", "emp_id", "department"
    )
    departments = read_table(spark, data_dir, "departments").select(
        "department_id", col("department_name").alias("department"), "site"
    )
    match_kind = when(col("department_id").isNull(), "staff_only").otherwise("both")
    joined_staff = staff.join(departments, "department", "left").withColumn(
        "match_kind", match_kind
    )
    unmatched_departments = departments.join(
        staff.select("department").distinct(), "department", "anti"
    )
    return joined_staff.unionByName(
        unmatched_departments.withColumn("match_kind", lit("department_only")),
        allowMissingColumns=True,
    ).select("record_id", "department_id", "emp_id", "department", "site", "match_kind")
