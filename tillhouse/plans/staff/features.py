"""Features derived from the names, hire dates and skill arrays of staff records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_add,
    date_format,
    datediff,
    dayofweek,
    desc,
    explode,
    explode_outer,
    last_day,
    length,
    lit,
    locate,
    max_by,
    min_by,
    months_between,
    posexplode_outer,
    quarter,
    regexp_replace,
    size,
    sort_array,
    translate,
    trim,
    trunc,
    upper,
    weekofyear,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import DEFAULT_RUN_TIME, to_naive_utc
from tillhouse.functions.fields import parse_iso_date
from tillhouse.functions.text import after_first_word, first_word, pad_left, title_case
from tillhouse.sources.tables import read_table

PROBATION_DAYS = 90
REVIEW_AFTER_MONTHS = 6


def staff_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and split each record's name, and derive a department-city label and a zero-padded ID."""
    name = trim("full_name")
    return read_table(spark, data_dir, "staff_feed").select(
        "record_id",
        upper(name).alias("name_upper"),
        title_case(name).alias("name_title"),
        length(name).alias("name_length"),
        first_word(name).alias("first_name"),
        after_first_word(name).alias("last_name"),
        regexp_replace(name, r"\s+", "_").alias("name_underscored"),
        name.rlike("^[A-Z]").alias("starts_upper"),
        locate("a", translate(name, "A", "a")).alias("pos_of_a"),
        concat_ws(" - ", "department", "city").alias("dept_city"),
        pad_left("emp_id", 5, "0").alias("padded_id"),
    )


def staff_date_features(
    spark: SparkSession, data_dir: str, *, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Derive calendar fields, tenure and review dates from the hire date. All are null if the date is invalid."""
    hire_date = col("hire_day")
    run_date = lit(to_naive_utc(run_time).date())
    return (
        read_table(spark, data_dir, "staff_feed")
        .select("record_id", parse_iso_date("hire_date").alias("hire_day"))
        .withColumns(
            {
                "hire_year": year(hire_date),
                "hire_quarter": quarter(hire_date),
                "day_of_week": dayofweek(hire_date),
                "week_of_year": weekofyear(hire_date),
                "month_start": trunc(hire_date, "month"),
                "month_end": last_day(hire_date),
                "probation_end": date_add(hire_date, PROBATION_DAYS),
                "six_months_later": add_months(hire_date, REVIEW_AFTER_MONTHS),
                "days_employed": datediff(run_date, hire_date),
                "months_employed": months_between(run_date, hire_date, roundOff=False),
                "hire_text": date_format(hire_date, "dd-MMM-yyyy"),
            }
        )
    )


def staff_skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's skills into rows. A record without skills yields one row with a null skill and position."""
    exploded_skills = posexplode_outer("skills").alias("skill_pos", "skill")
    skill_rows = read_table(spark, data_dir, "staff_feed").select(
        "record_id", "emp_id", exploded_skills
    )
    return skill_rows.select("record_id", "skill_pos", "emp_id", "skill")


def staff_skill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills each employee kept, gained and lost between their first and latest record."""

    def normalize_skills(skills: Column) -> Column:
        return sort_array(array_distinct(array_compact(coalesce(skills, array()))))

    records = read_table(spark, data_dir, "staff_feed").where(col("emp_id").isNotNull())
    # Collecting exploded skills into a set bounds the buffer to the result size, however often a record is resent.
    # Only the first exploded row of each record retains the full array.
    is_first_row = zeroifnull("place") == 0
    employee_skills = (
        records.select("*", posexplode_outer("skills").alias("place", "skill"))
        .select(
            "emp_id",
            "skill",
            *[
                when(is_first_row, col(name)).alias(name)
                for name in ("record_id", "skills")
            ],
        )
        .groupBy("emp_id")
        .agg(
            sort_array(collect_set("skill")).alias("all_skills"),
            normalize_skills(min_by("skills", "record_id")).alias("first"),
            normalize_skills(max_by("skills", "record_id")).alias("latest"),
        )
    )
    return employee_skills.select(
        "emp_id",
        "all_skills",
        array_intersect("first", "latest").alias("kept"),
        array_except("latest", "first").alias("gained"),
        array_except("first", "latest").alias("lost"),
        size("latest").alias("skill_count"),
    )


def related_skills(
    spark: SparkSession, data_dir: str, *, skill: str | None = None
) -> DataFrame:
    """Count the records in which each other skill co-occurs with ``skill`` (by default, the most frequent skill).

    Records with no other skill are counted under a null related_skill. Records are filtered before their
    arrays are exploded, because Spark would not apply this optimization itself.
    """
    records = read_table(spark, data_dir, "staff_feed")
    skills = array_distinct(array_compact("skills"))
    if skill is None:
        skill_counts = (
            records.select(explode(skills).alias("skill")).groupBy("skill").count()
        )
        most_frequent = skill_counts.orderBy(desc("count"), "skill").first()
        skill = most_frequent.skill if most_frequent else ""
    return (
        records.where(array_contains("skills", skill))
        .select(
            lit(skill).alias("skill"),
            explode_outer(array_remove(skills, skill)).alias("related_skill"),
        )
        .groupBy("skill", "related_skill")
        .agg(count("*").alias("record_count"))
    )
