"""DuckDB SQL reference queries for the staff jobs."""

from tillhouse.plans.shared_sql import day, null_safe_equals

_STAFF_CTE = f"""
    staff AS (
        SELECT *, CASE WHEN NOT isnan(salary) THEN salary END AS pay,
               CASE WHEN NOT isnan(bonus_pct) THEN bonus_pct END AS bonus, trim(full_name, ' ') AS name,
               {day("hire_date", padding="")} AS hire_day
        FROM staff_feed)"""

STAFF_DROP_AND_FILL = f"""
    WITH {_STAFF_CTE}
    SELECT record_id, emp_id, coalesce(full_name, 'N/A') AS full_name,
           CASE WHEN s.department = 'Marketing' THEN 'Digital Marketing' ELSE coalesce(s.department, 'Unknown') END
               AS department,
           coalesce(pay, 0) AS salary, coalesce(city, 'Remote') AS city, coalesce(bonus, 0) AS bonus_pct,
           coalesce(s.city, s.department) AS location_fallback
    FROM staff s
    WHERE 1 >= len(list_filter(
        [emp_id IS NULL, s.full_name IS NULL, s.department IS NULL, pay IS NULL, s.city IS NULL, bonus IS NULL],
        lambda is_missing: is_missing))"""

IMPUTE_PAY = f"""
    WITH {_STAFF_CTE}
    SELECT record_id, coalesce(pay, (SELECT round(avg(pay), 2) FROM staff)) AS salary_by_mean,
           coalesce(bonus, (SELECT round(avg(bonus), 2) FROM staff)) AS bonus_by_mean,
           coalesce(pay, (SELECT median(pay) FROM staff)) AS salary_by_median,
           coalesce(bonus, (SELECT median(bonus) FROM staff)) AS bonus_by_median
    FROM staff"""

DEDUPE_STAFF = """
    SELECT full_name, department, salary, record_id, emp_id, hire_date, count(*) OVER same AS copies
    FROM staff_feed WINDOW same AS (PARTITION BY full_name, department, salary)
    QUALIFY record_id = min(record_id) OVER same"""

DEPARTMENT_RECONCILIATION = """
    SELECT record_id, department_id, emp_id, coalesce(s.department, department_name) AS department, site,
           CASE WHEN record_id IS NULL THEN 'department_only' WHEN department_id IS NULL THEN 'staff_only'
                ELSE 'both' END AS match_kind
    FROM staff_feed s FULL JOIN departments ON s.department = department_name"""

STAFF_TEXT_FEATURES = rf"""
    WITH {_STAFF_CTE}
    SELECT record_id, upper(name) AS name_upper,
           array_to_string(
               list_transform(string_split(lower(name), ' '), lambda word: upper(word[1]) || word[2:]), ' ')
               AS name_title,
           CAST(length(name) AS INTEGER) AS name_length, string_split(name, ' ')[1] AS first_name,
           CASE WHEN contains(name, ' ') THEN name[instr(name, ' ') + 1:] END AS last_name,
           regexp_replace(name, '[ \t\n\v\f\r]+', '_', 'g') AS name_underscored,
           regexp_matches(name, '^[A-Z]') AS starts_upper,
           CAST(instr(replace(name, 'A', 'a'), 'a') AS INTEGER) AS pos_of_a,
           concat_ws(' - ', department, city) AS dept_city,
           repeat('0', 5 - length(CAST(emp_id AS VARCHAR))) || emp_id AS padded_id
    FROM staff"""

STAFF_DATE_FEATURES = f"""
    WITH {_STAFF_CTE}
    SELECT record_id, hire_day, CAST(year(hire_day) AS INTEGER) AS hire_year,
           CAST(quarter(hire_day) AS INTEGER) AS hire_quarter,
           CAST(dayofweek(hire_day) + 1 AS INTEGER) AS day_of_week, CAST(week(hire_day) AS INTEGER) AS week_of_year,
           CAST(date_trunc('month', hire_day) AS DATE) AS month_start, last_day(hire_day) AS month_end,
           hire_day + 90 AS probation_end, CAST(hire_day + INTERVAL 6 MONTHS AS DATE) AS six_months_later,
           CAST(DATE '2026-06-29' - hire_day AS INTEGER) AS days_employed,
           (2026 - year(hire_day)) * 12 + 6 - month(hire_day) + (29 - day(hire_day)) / 31 AS months_employed,
           strftime(hire_day, '%d-%b-%Y') AS hire_text
    FROM staff"""

STAFF_SKILL_ROWS = """
    SELECT record_id, CAST(generate_subscripts(skills, 1) - 1 AS INTEGER) AS skill_pos, emp_id,
           unnest(skills) AS skill
    FROM staff_feed
    UNION ALL SELECT record_id, NULL, emp_id, NULL FROM staff_feed WHERE coalesce(len(skills), 0) = 0"""


def _skill_list_sql(condition: str) -> str:
    return f"coalesce(list(skill ORDER BY skill) FILTER (skill IS NOT NULL AND {condition}), [])"


STAFF_SKILL_CHANGES = f"""
    WITH records AS (
        SELECT emp_id, list_append(skills, NULL) AS skills,
               record_id = min(record_id) OVER (PARTITION BY emp_id) AS is_first,
               record_id = max(record_id) OVER (PARTITION BY emp_id) AS is_latest
        FROM staff_feed WHERE emp_id IS NOT NULL),
    listed AS (
        SELECT emp_id, skill, bool_or(is_first) AS at_first, bool_or(is_latest) AS at_last
        FROM (SELECT *, unnest(skills) AS skill FROM records) GROUP BY ALL)
    SELECT emp_id, {_skill_list_sql("true")} AS all_skills, {_skill_list_sql("at_first AND at_last")} AS kept,
           {_skill_list_sql("NOT at_first AND at_last")} AS gained, {_skill_list_sql("at_first AND NOT at_last")} AS lost,
           CAST(count(skill) FILTER (at_last) AS INTEGER) AS skill_count
    FROM listed GROUP BY emp_id"""

_PAY_STATS_CTE = f"""{_STAFF_CTE},
    compared AS (
        SELECT *, min(pay) OVER colleagues < max(pay) OVER colleagues AS varies,
               CASE WHEN varies THEN favg(pay) OVER colleagues ELSE pay END AS mean,
               stddev_samp(pay) OVER colleagues AS deviation
        FROM staff WINDOW colleagues AS (PARTITION BY department))"""

DEPARTMENT_PAY_PROFILE = f"""
    WITH {_PAY_STATS_CTE}
    SELECT department, count(*) AS record_count, sum(pay) AS total_salary, avg(pay) AS avg_salary,
           min(pay) AS min_salary, max(pay) AS max_salary, stddev_samp(pay) AS stddev_salary,
           count(*) FILTER (pay > mean) AS above_avg, count(*) FILTER (pay <= mean) AS not_above_avg,
           list_sort(list_distinct(list(city))) AS cities,
           first(full_name ORDER BY record_id) AS first_employee,
           last(full_name ORDER BY record_id) AS last_employee
    FROM compared GROUP BY department"""

SALARY_ZSCORE = f"""
    WITH {_PAY_STATS_CTE}
    SELECT record_id, department, salary, CASE WHEN varies THEN round((pay - mean) / deviation, 4) END AS salary_zscore
    FROM compared"""

PAY_CUBE = f"""
    WITH {_STAFF_CTE}
    SELECT grouping(department) = 1 AS all_departments, grouping(city) = 1 AS all_cities, department, city,
           count(*) AS record_count, sum(pay) AS total_salary
    FROM staff GROUP BY CUBE (department, city) HAVING count(*) > 0"""

PAY_BY_HIRE_YEAR = f"""
    WITH {_STAFF_CTE}
    SELECT department,
           {", ".join(f"sum(pay) FILTER (year(hire_day) = {year}) AS pay_{year}" for year in range(2019, 2027))}
    FROM staff GROUP BY department"""


def _round_to_cents(amount: str) -> str:
    """Return SQL that rounds a double half up to cents, using its decimal rather than binary representation."""
    return (
        f"CAST(round(CAST(CAST({amount} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"
    )


STAFF_PAY_RULES = f"""
    WITH {_STAFF_CTE}
    SELECT record_id,
           CASE WHEN pay < 70000 THEN 'Band D' WHEN pay < 80000 THEN 'Band C' WHEN pay < 100000 THEN 'Band B'
                WHEN pay IS NOT NULL THEN 'Band A' ELSE 'Unknown' END AS salary_band,
           CASE WHEN pay >= 95000 THEN 'Senior' WHEN pay >= 75000 THEN 'Mid' ELSE 'Junior' END AS pay_level,
           CASE WHEN pay >= 90000 THEN pay * 0.70 ELSE pay * 0.78 END AS net_salary,
           {_round_to_cents("pay * 1.157625")} AS salary_in_3_years, {_round_to_cents("pay * 0.95")} AS salary_1_year_ago,
           {_round_to_cents("pay * 0.9025")} AS salary_2_years_ago,
           full_name || ' [' || department || '] $' || CAST(trunc(pay) AS HUGEINT) AS profile
    FROM staff"""

STAFF_MERGE_UPSERT = """
    SELECT emp_id, full_name, department, salary,
           first_value(hire_date) OVER (PARTITION BY emp_id ORDER BY batch_no, record_id DESC) AS hire_date,
           emp_status
    FROM staff_feed WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY batch_no DESC, record_id DESC) = 1"""


def _load(batch_filter: str) -> str:
    return f"""
        SELECT emp_id, full_name, department, salary, emp_status FROM staff_feed
        WHERE emp_id IS NOT NULL AND {batch_filter} QUALIFY record_id = max(record_id) OVER (PARTITION BY emp_id)"""


def _salary_raise_sql(source_table: str, department: str, salary_expr: str) -> str:
    return f"SELECT * REPLACE (if(department = '{department}', {salary_expr}, salary) AS salary) FROM {source_table}"


_UNCHANGED_CONDITION = null_safe_equals(
    "own", "other", "emp_id", "full_name", "department", "salary", "emp_status"
)
_ROW_IMAGE_COLUMNS = "own.full_name, own.department, own.salary, own.emp_status"

STAFF_TABLE_LIFECYCLE = f"""
    WITH v0 AS ({_load("batch_no = 0")}), later AS ({_load("batch_no > 0")}),
    v1 AS ({_salary_raise_sql("v0", "Engineering", "salary * 1.10")}),
    v2 AS ({_salary_raise_sql("v1", "HR", "salary * 1.05")}),
    v3 AS (SELECT * FROM v2 WHERE emp_status IS DISTINCT FROM 'Inactive'),
    v4 AS (SELECT * FROM v3 ANTI JOIN later USING (emp_id) UNION ALL SELECT * FROM later),
    v5 AS (SELECT * FROM v0),
    v6 AS ({_salary_raise_sql("v5", "Marketing", "salary + 1000")}),
    states AS ({" UNION ALL ".join(f"SELECT CAST({n} AS BIGINT) AS number, * FROM v{n}" for n in range(7))})
    SELECT own.number AS commit_version, own.emp_id,
           if(other.emp_id IS NULL, 'insert', 'update_postimage') AS change_type, {_ROW_IMAGE_COLUMNS}
    FROM states own LEFT JOIN states other ON other.emp_id = own.emp_id AND other.number = own.number - 1
    WHERE NOT {_UNCHANGED_CONDITION}
    UNION ALL
    SELECT own.number + 1, own.emp_id, if(other.emp_id IS NULL, 'delete', 'update_preimage'), {_ROW_IMAGE_COLUMNS}
    FROM states own LEFT JOIN states other ON other.emp_id = own.emp_id AND other.number = own.number + 1
    WHERE own.number < 6 AND NOT {_UNCHANGED_CONDITION}"""

STAFF_PYTHON_RULES = """
    SELECT record_id, split_part(name, ' ', 1) AS first_name,
           if(contains(name, ' '), substr(name, strpos(name, ' ') + 1), NULL) AS last_name,
           if(NOT isnan(salary), [salary, salary * 0.95, salary * 0.9025], []) AS salary_history
    FROM (SELECT *, trim(full_name, ' ') AS name FROM staff_feed)"""

RELATED_SKILLS = """
    WITH listed AS (
        SELECT DISTINCT * FROM (SELECT record_id, unnest(skills) AS skill FROM staff_feed) WHERE skill IS NOT NULL)
    SELECT own.skill, other.skill AS related_skill, count(*) AS record_count
    FROM listed own LEFT JOIN listed other ON own.record_id = other.record_id AND own.skill <> other.skill
    WHERE own.skill = (SELECT skill FROM listed GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 1)
    GROUP BY ALL"""

DEPARTMENT_SKILL_COVERAGE = """
    WITH latest AS (
        SELECT *, CASE WHEN isfinite(salary) THEN salary END AS pay FROM staff_feed WHERE emp_id IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY emp_id)),
    mentions AS (
        SELECT l.department, r.record_id = l.record_id AS is_current, unnest(r.skills) AS skill
        FROM latest l JOIN staff_feed r USING (emp_id)),
    lists AS (
        SELECT department, list_sort(list_distinct(list(skill) FILTER (is_current))) AS present,
               list_sort(list_distinct(list(skill))) AS ever
        FROM mentions GROUP BY department)
    SELECT department_id, department_name, count(emp_id) AS headcount,
           TRY_CAST(floor(min(pay) / 1000) AS BIGINT) AS pay_floor_k,
           TRY_CAST(ceil(max(pay) / 1000) AS BIGINT) AS pay_ceiling_k, sqrt(avg(pow(pay - 80000, 2))) AS rms_pay_gap,
           coalesce(any_value(present), []) AS current_skills, coalesce(any_value(ever), []) AS ever_skills
    FROM departments LEFT JOIN latest ON department = department_name LEFT JOIN lists USING (department)
    GROUP BY department_id, department_name"""
