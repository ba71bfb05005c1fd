"""Pay statistics over staff records. Null and NaN salaries are ignored, and null departments form their own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    grouping,
    max_by,
    min_by,
    sort_array,
    stddev_samp,
    try_divide,
    when,
)

from tillhouse.functions.fields import parse_iso_date
from tillhouse.functions.numbers import nan_to_null
from tillhouse.operators.aggregates import iter_distinct_values
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import read_table

HIRE_YEARS = tuple(range(2019, 2027))


def _staff_with_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staff records and add a ``pay`` column: the salary with NaN replaced by null."""
    return read_table(spark, data_dir, "staff_feed").withColumn(
        "pay", nan_to_null("salary")
    )


def _with_department_pay_stats(staff: DataFrame) -> DataFrame:
    """Add the department's ``mean`` pay and sample standard ``deviation`` (null if all its salaries are equal).

    The statistics are aggregated and joined back, since a window would put a whole department in one task.
    """
    # Floating-point error can make the mean of equal doubles differ from them, putting everyone above or below it.
    has_variance = F.min("pay") < F.max("pay")
    department_stats = staff.groupBy("department").agg(
        when(has_variance, avg("pay")).otherwise(F.max("pay")).alias("mean"),
        when(has_variance, stddev_samp("pay")).alias("deviation"),
    )
    return lookup_join(staff, department_stats, ["department"], null_safe=True)


def department_pay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's pay statistics, count of above-average earners, cities, and first and last employee."""
    is_above_mean = col("pay") > col("mean")
    return (
        _with_department_pay_stats(_staff_with_pay(spark, data_dir))
        .groupBy("department")
        .agg(
            count("*").alias("record_count"),
            F.sum("pay").alias("total_salary"),
            F.max("mean").alias("avg_salary"),
            F.min("pay").alias("min_salary"),
            F.max("pay").alias("max_salary"),
            stddev_samp("pay").alias("stddev_salary"),
            count_if(is_above_mean).alias("above_avg"),
            count_if(~is_above_mean).alias("not_above_avg"),
            sort_array(collect_set("city")).alias("cities"),
            min_by("full_name", "record_id").alias("first_employee"),
            max_by("full_name", "record_id").alias("last_employee"),
        )
    )


def salary_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary's z-score within its department, or null where it is undefined.

    Z-scores make salaries comparable across departments. They require at least two distinct salaries in a department.
    """
    zscore = try_divide(col("pay") - col("mean"), "deviation")
    return _with_department_pay_stats(_staff_with_pay(spark, data_dir)).select(
        "record_id",
        "department",
        "salary",
        nan_to_null(F.round(zscore, 4)).alias("salary_zscore"),
    )


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube record counts and total pay by department and city. Two flags distinguish subtotals from null keys."""

    def is_subtotal(column: str) -> Column:
        return grouping(column) == 1

    return (
        _staff_with_pay(spark, data_dir)
        .groupBy("department", "city")
        .agg(count("*").alias("records"), F.sum("pay").alias("pay"))
        .cube("department", "city")
        .agg(
            is_subtotal("department").alias("all_departments"),
            is_subtotal("city").alias("all_cities"),
            F.sum("records").alias("record_count"),
            F.sum("pay").alias("total_salary"),
        )
        .select(
            "all_departments",
            "all_cities",
            "department",
            "city",
            "record_count",
            "total_salary",
        )
    )


def pay_by_hire_year(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] | None = HIRE_YEARS
) -> DataFrame:
    """Pivot each department's total pay by hire year. With ``years=None``, the years are inferred from the data."""
    staff = _staff_with_pay(spark, data_dir).withColumn(
        "hire_year", F.year(parse_iso_date("hire_date"))
    )
    years = list(iter_distinct_values(staff, "hire_year") if years is None else years)
    pivoted = staff.groupBy("department").pivot("hire_year", years).agg(F.sum("pay"))
    return pivoted.toDF("department", *[f"pay_{year}" for year in years])
