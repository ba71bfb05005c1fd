"""Business rules for staff pay.

The rules are column expressions, so they run inside the JVM. A rule that cannot be written that way can be
added as a Python UDF through ``functions.python_rules``.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, expr, lit, when

from tillhouse.functions.numbers import nan_to_null
from tillhouse.functions.python_rules import batch_rule
from tillhouse.functions.quoting import quote_sql_string
from tillhouse.sources.tables import read_table

# Minimum salary for each band and level, in descending order.
SALARY_BANDS = {"Band A": 100_000, "Band B": 80_000, "Band C": 70_000}
LOWEST_BAND, UNKNOWN_BAND = "Band D", "Unknown"
PAY_LEVELS = {"Senior": 95_000, "Mid": 75_000}
LOWEST_LEVEL = "Junior"

# Higher-rate tax threshold, followed by the net-to-gross ratios at or above it and below it.
HIGHER_RATE_FROM = 90_000
KEPT_AT_HIGHER_RATE = 0.70
KEPT_AT_LOWER_RATE = 0.78

# Annual multipliers for projecting a salary forward and backward.
YEAR_AHEAD = Decimal("1.05")
YEAR_BACK = Decimal("0.95")


def _band_sql(salary: str) -> str:
    band_cases = " ".join(
        f"WHEN {salary} >= {min_salary} THEN {quote_sql_string(band)}"
        for band, min_salary in SALARY_BANDS.items()
    )
    unknown_case = f"WHEN {salary} IS NULL OR isnan({salary}) THEN {quote_sql_string(UNKNOWN_BAND)}"
    return f"CASE {unknown_case} {band_cases} ELSE {quote_sql_string(LOWEST_BAND)} END"


def register_salary_band(spark: SparkSession) -> None:
    """Register ``salary_band(salary)`` as a temporary SQL function in this session."""
    signature = "salary_band(amount DOUBLE) RETURNS STRING"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {_band_sql('amount')}"
    )


def standard_rules() -> dict[str, Column]:
    """Return the built-in rules, keyed by output column. They read full_name, department and salary."""
    pay = nan_to_null("salary")
    level_cases = [
        when(pay >= min_salary, level) for level, min_salary in PAY_LEVELS.items()
    ]
    truncated_pay = (pay - pay % 1).try_cast("decimal(38,0)").cast("string")
    return {
        "salary_band": expr(_band_sql("salary")),
        "pay_level": coalesce(*level_cases, lit(LOWEST_LEVEL)),
        "net_salary": pay
        * when(pay >= HIGHER_RATE_FROM, KEPT_AT_HIGHER_RATE).otherwise(
            KEPT_AT_LOWER_RATE
        ),
        "salary_in_3_years": F.round(pay * float(YEAR_AHEAD**3), 2),
        "salary_1_year_ago": F.round(pay * float(YEAR_BACK), 2),
        "salary_2_years_ago": F.round(pay * float(YEAR_BACK**2), 2),
        "profile": concat(
            "full_name", lit(" ["), "department", lit("] $"), truncated_pay
        ),
    }


def apply_rules(staff: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate ``rules`` for each record, returning record_id and one column per rule."""
    return staff.select(
        "record_id", *[rule.alias(name) for name, rule in rules.items()]
    )


def staff_pay_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each record's salary band, level, net pay, projections and profile label, plus any ``extra_rules``.

    Also registers the band rule as a SQL function.
    """
    register_salary_band(spark)
    return apply_rules(
        read_table(spark, data_dir, "staff_feed"),
        {**standard_rules(), **(extra_rules or {})},
    )


def staff_python_rules(
    spark: SparkSession, data_dir: str, *, years: int = 3
) -> DataFrame:
    """Split each record's name and estimate its salary history over ``years`` years, using Python rules.

    The name rule returns a struct. The history rule returns an array, latest year first and empty if the salary is
    missing. Both are vectorized, and are the pattern to follow for a rule that needs NumPy or pandas.
    """

    def split_names(names: pd.Series) -> pd.DataFrame:
        return names.str.strip(" ").str.extract(
            r"(?s)(?P<first_name>[^ ]*)(?: (?P<last_name>.*))?"
        )

    def estimate_salary_history(salaries: pd.Series) -> pd.Series:
        histories = np.outer(
            salaries, [float(YEAR_BACK**years_ago) for years_ago in range(years)]
        )
        return pd.Series(list(histories)).where(salaries.notna(), None)

    rules = {
        "name": batch_rule(split_names, "first_name string, last_name string")(
            "full_name"
        ),
        "salary_history": coalesce(
            batch_rule(estimate_salary_history, "array<double>")("salary"), array()
        ),
    }
    return apply_rules(read_table(spark, data_dir, "staff_feed"), rules).select(
        "record_id", "name.*", "salary_history"
    )
