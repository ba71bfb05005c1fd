"""Cleaning, feature engineering, pay analysis and table management jobs for payroll records."""

from tillhouse.plans.staff.cleaning import (
    dedupe_staff,
    department_reconciliation,
    impute_pay,
    staff_drop_and_fill,
)
from tillhouse.plans.staff.coverage import department_skill_coverage
from tillhouse.plans.staff.features import (
    related_skills,
    staff_date_features,
    staff_skill_changes,
    staff_skill_rows,
    staff_text_features,
)
from tillhouse.plans.staff.pay import (
    department_pay_profile,
    pay_by_hire_year,
    pay_cube,
    salary_zscore,
)
from tillhouse.plans.staff.rules import staff_pay_rules, staff_python_rules
from tillhouse.plans.staff.tables import staff_merge_upsert, staff_table_lifecycle

JOBS = (
    staff_drop_and_fill,
    impute_pay,
    dedupe_staff,
    department_reconciliation,
    staff_text_features,
    staff_date_features,
    staff_skill_rows,
    staff_skill_changes,
    department_pay_profile,
    salary_zscore,
    pay_cube,
    pay_by_hire_year,
    staff_pay_rules,
    staff_merge_upsert,
    staff_table_lifecycle,
    staff_python_rules,
    related_skills,
    department_skill_coverage,
)
