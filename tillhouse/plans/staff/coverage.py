"""Headcount, pay range and skill coverage per department."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    sort_array,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.operators.aggregates import max_row_per_key
from tillhouse.operators.joins import Lookup
from tillhouse.sources.tables import read_table

TARGET_PAY = 80_000


def _to_thousands(amount: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Convert an amount to whole thousands, returning null if the result would overflow a 64-bit integer."""
    scaled = amount / 1000
    return when((scaled >= -(2.0**63)) & (scaled < 2.0**63), round_fn(scaled))


def department_skill_coverage(
    spark: SparkSession, data_dir: str, *, target_pay: float = TARGET_PAY
) -> DataFrame:
    """Return headcount, pay range, and current and historical skills for every department, even if unstaffed.

    Each employee's department and salary come from their latest record. rms_pay_gap is the root mean square deviation
    of finite salaries from ``target_pay``. ever_skills includes skills an employee listed in a previous department.
    """
    records = read_table(spark, data_dir, "staff_feed").where("emp_id IS NOT NULL")
    latest = max_row_per_key(
        records.select("emp_id", "record_id", "department", "salary"),
        ["emp_id"],
        ["record_id"],
    )
    latest_lookup = Lookup(
        latest.withColumnsRenamed(
            {"record_id": "latest_id", "department": "department_name"}
        ),
        ["emp_id"],
    )

    finite_salary = when(F.abs("salary") < float("inf"), col("salary"))
    department_stats = latest_lookup.table.groupBy("department_name").agg(
        count("*").alias("headcount"),
        _to_thousands(F.min(finite_salary), floor).alias("pay_floor_k"),
        _to_thousands(F.max(finite_salary), ceil).alias("pay_ceiling_k"),
        sqrt(avg(F.pow(finite_salary - target_pay, 2))).alias("rms_pay_gap"),
    )
    # Explode the arrays before collecting, so each group's aggregation buffer grows only with its distinct skills.
    is_current = (col("record_id") == col("latest_id")).alias("is_current")
    enriched_records = latest_lookup.attach_to(
        records.select("emp_id", "record_id", "skills"), "inner"
    )
    exploded_skills = enriched_records.select(
        "department_name", is_current, explode("skills").alias("skill")
    )
    skill_sets = exploded_skills.groupBy("department_name", "is_current").agg(
        collect_set("skill").alias("skills")
    )
    current_skills, past_skills = (
        flatten(collect_list(when(skill_sets.is_current == flag, skill_sets.skills)))
        for flag in (True, False)
    )
    department_skills = skill_sets.groupBy("department_name").agg(
        current_skills.alias("current_skills"),
        array_union(current_skills, past_skills).alias("ever_skills"),
    )

    staffed_departments = department_stats.join(
        department_skills, "department_name", "left"
    )
    return staffed_departments.join(
        read_table(spark, data_dir, "departments"), "department_name", "right"
    ).select(
        "department_id",
        "department_name",
        zeroifnull("headcount").alias("headcount"),
        "pay_floor_k",
        "pay_ceiling_k",
        "rms_pay_gap",
        *[
            sort_array(coalesce(name, array())).alias(name)
            for name in ("current_skills", "ever_skills")
        ],
    )
