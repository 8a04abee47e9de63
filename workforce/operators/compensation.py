"""Salary changes, seniority, tenure and performance bonuses.

Raises are projections over the employee table (no shuffle): every row is
returned, and only the rows the rules select get a new salary. Money is
computed in exact decimals and rounded half up to cents where the rules
assign a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import (dec, full_name, is_active, money, pct_lit,
                                             seniority, tenure_months, tenure_years)
from workforce.schemas import EMPLOYEES, MONEY_SUM

DEFAULT_AS_OF = dt.date(2025, 1, 1)

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEES.fields]


def _with_salary(employees: DataFrame, new_salary: Column) -> DataFrame:
    return employees.select(*[new_salary.alias("salary") if c == "salary" else F.col(c)
                              for c in EMPLOYEE_COLUMNS])


def adjusted_salary(pct, department_id=None, max_adjustment=None) -> Column:
    """New salary under a percentage raise; the old one where no raise applies."""
    p = pct_lit(pct)
    salary = F.col("salary")
    selected = is_active()
    if department_id is not None:
        selected = selected & (F.col("department_id") == F.lit(department_id).cast("bigint"))
    raised = money(salary * (F.lit(1) + p / F.lit(100)))
    if max_adjustment is not None:
        cap = dec(max_adjustment)
        raised = F.when(salary * p / F.lit(100) > cap, money(salary + cap)).otherwise(raised)
    return F.when(F.coalesce(selected, F.lit(False)), raised).otherwise(salary)


def adjust_salaries(employees: DataFrame, pct, department_id=None,
                    max_adjustment=None) -> DataFrame:
    """Percentage raise for active staff, optionally one department and capped.

    pct is a percentage (10.00 = 10%); negatives are allowed. With a cap,
    a raise above it becomes exactly the cap.
    """
    return _with_salary(employees, adjusted_salary(pct, department_id, max_adjustment))


def enhanced_salary(pct, as_of=DEFAULT_AS_OF, department_id=None, max_adjustment=None,
                    min_salary_threshold=None, max_salary_threshold=None,
                    tenure_years_min=None) -> Column:
    """New salary under the tiered raise; first matching branch wins.

    A row is selected only if active and passing every given filter. The
    branch tests repeat the filters, in the original order: cap, low
    salary (15%), high salary (2%), tenure (pct + 2), then plain pct.
    """
    p = pct_lit(pct)
    salary = F.col("salary")
    years = tenure_years(F.col("hire_date"), as_of)
    selected = is_active()
    if department_id is not None:
        selected = selected & (F.col("department_id") == F.lit(department_id).cast("bigint"))
    if min_salary_threshold is not None:
        selected = selected & (salary < dec(min_salary_threshold))
    if max_salary_threshold is not None:
        selected = selected & (salary > dec(max_salary_threshold))
    if tenure_years_min is not None:
        selected = selected & (years >= F.lit(int(tenure_years_min)))

    branches: list[tuple[Column, Column]] = []
    if max_adjustment is not None:
        cap = dec(max_adjustment)
        branches.append((salary * p / F.lit(100) > cap, money(salary + cap)))
    if min_salary_threshold is not None:
        branches.append((salary < dec(min_salary_threshold), money(salary * dec("1.15", 3, 2))))
    if max_salary_threshold is not None:
        branches.append((salary > dec(max_salary_threshold), money(salary * dec("1.02", 3, 2))))
    if tenure_years_min is not None:
        branches.append((years >= F.lit(int(tenure_years_min)),
                         money(salary * (F.lit(1) + (p + F.lit(2)) / F.lit(100)))))
    plain = money(salary * (F.lit(1) + p / F.lit(100)))
    new = plain
    for cond, value in reversed(branches):
        new = F.when(cond, value).otherwise(new)
    return F.when(F.coalesce(selected, F.lit(False)), new).otherwise(salary)


def enhanced_salary_adjustment(employees: DataFrame, pct, as_of=DEFAULT_AS_OF,
                               department_id=None, max_adjustment=None,
                               min_salary_threshold=None, max_salary_threshold=None,
                               tenure_years=None) -> DataFrame:
    """Tiered raise by salary thresholds and tenure; returns every employee."""
    return _with_salary(employees, enhanced_salary(
        pct, as_of, department_id, max_adjustment, min_salary_threshold,
        max_salary_threshold, tenure_years))


def tenure_profile(employees: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar-boundary tenure in years and months for every employee."""
    years = tenure_years(F.col("hire_date"), as_of)
    return employees.select(
        "employee_id", "hire_date", years.alias("tenure_years"),
        tenure_months(F.col("hire_date"), as_of).alias("tenure_months"),
        seniority(years).alias("tenure_band"))


def _promotion_rows(employees: DataFrame, departments: DataFrame, as_of) -> DataFrame:
    years = tenure_years(F.col("hire_date"), as_of)
    band = seniority(years)
    status = (F.when((band == "Senior") & (F.col("salary") < dec(80000)), "Eligible for Raise")
              .otherwise("No Action Needed"))
    return (employees.where(is_active())
            .join(departments.select("department_id", "department_name"), "department_id")
            .select("employee_id", "department_id", full_name().alias("full_name"),
                    "department_name", years.alias("years_of_service"),
                    band.alias("seniority"), status.alias("promotion_status"), "salary"))


def promotion_eligibility(employees: DataFrame, departments: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seniority band and raise eligibility of active staff with a department."""
    return _promotion_rows(employees, departments, as_of).select(
        "employee_id", "full_name", "department_name", "years_of_service",
        "seniority", "promotion_status")


def seniority_mix_by_department(employees: DataFrame, departments: DataFrame,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active staff per department and seniority band, with raise eligibility."""
    return (_promotion_rows(employees, departments, as_of)
            .groupBy("department_id", "seniority")
            .agg(F.count("*").alias("employees"),
                 F.count(F.when(F.col("promotion_status") == "Eligible for Raise", 1)).alias("eligible"),
                 F.sum("salary").cast(MONEY_SUM).alias("total_salary")))


def hires_by_department_year(employees: DataFrame) -> DataFrame:
    """Hiring cohorts per department and year, and how many are still active."""
    return (employees.groupBy("department_id", F.year("hire_date").alias("hire_year"))
            .agg(F.count("*").alias("hired"),
                 F.count(F.when(is_active(), 1)).alias("still_active")))


def adjustment_impact_by_department(employees: DataFrame, pct, department_id=None,
                                    max_adjustment=None) -> DataFrame:
    """Raised staff, added annual cost and capped raises per department.

    Old and new salary sit side by side in one projection, so the preview
    costs one aggregation and no join.
    """
    new = adjusted_salary(pct, department_id, max_adjustment)
    rows = employees.select("department_id", F.col("salary").alias("old"), new.alias("new"))
    changed = rows.where(F.col("new") != F.col("old"))
    capped = F.lit(False)
    if max_adjustment is not None:
        capped = (F.col("old") * pct_lit(pct) / F.lit(100) > dec(max_adjustment))
    return (changed.groupBy("department_id")
            .agg(F.count("*").alias("raised"),
                 F.sum(F.col("new") - F.col("old")).cast(MONEY_SUM).alias("added_cost"),
                 F.count(F.when(capped, 1)).alias("capped")))


def bonus_amount(salary: Column, rating: Column, years: Column, base_pct) -> Column:
    """Performance bonus of one rating request.

    The rate depends on the rating, the result is rounded to cents, scaled
    by a tenure multiplier and rounded again, then capped at 20% of salary.
    """
    base = pct_lit(base_pct)
    rate = (F.when(rating == 5, base + dec("5.0", 2, 1))
            .when(rating == 4, base + dec("2.5", 2, 1))
            .when(rating == 3, base)
            .when(rating == 2, base - F.lit(2)))
    b1 = F.when(rating.isin(2, 3, 4, 5), money(salary * rate / F.lit(100))).otherwise(dec(0))
    mult = (F.when(years >= 10, dec("1.2", 3, 2)).when(years >= 5, dec("1.1", 3, 2))
            .when(years >= 2, dec("1.05", 3, 2)).otherwise(dec("1.0", 3, 2)))
    b2 = money(b1 * mult)
    cap = salary * dec("0.2", 2, 1)
    return F.when(b2 > cap, money(cap)).otherwise(b2)


def bonus_status(bonus: Column, salary: Column) -> Column:
    return (F.when(bonus == dec(0), "No bonus - Poor Performance")
            .when(bonus == salary * dec("0.2", 2, 1), "Maximum Bonus Reached")
            .otherwise("Standard Bonus Calculation"))


def performance_bonus(employees: DataFrame, ratings: DataFrame, as_of=DEFAULT_AS_OF,
                      base_pct="5.0") -> DataFrame:
    """One bonus row per rating request; no active filter."""
    emp = employees.select("employee_id", F.col("salary").alias("current_salary"),
                           tenure_years(F.col("hire_date"), as_of).alias("tenure_years"))
    rated = ratings.join(emp, "employee_id", "left")
    bonus = bonus_amount(F.col("current_salary"), F.col("performance_rating"),
                         F.col("tenure_years"), base_pct)
    return (rated.withColumn("calculated_bonus", bonus)
            .select("employee_id", "current_salary", "performance_rating", "tenure_years",
                    "calculated_bonus",
                    bonus_status(F.col("calculated_bonus"), F.col("current_salary")).alias("bonus_status")))


def bonus_cost_by_department(employees: DataFrame, ratings: DataFrame, departments: DataFrame,
                             as_of=DEFAULT_AS_OF, base_pct="5.0") -> DataFrame:
    """Bonus cost per department against its budget.

    Each employee counts once, with the highest rating given; the per
    employee reduction is a partial aggregation, so repeated requests never
    gather in one task.
    """
    best = ratings.groupBy("employee_id").agg(F.max("performance_rating").alias("performance_rating"))
    emp = employees.select("employee_id", "department_id", "salary",
                           tenure_years(F.col("hire_date"), as_of).alias("years"))
    bonus = bonus_amount(F.col("salary"), F.col("performance_rating"), F.col("years"), base_pct)
    per_emp = best.join(emp, "employee_id").select("department_id", bonus.alias("bonus"))
    per_dept = (per_emp.groupBy("department_id")
                .agg(F.count("*").alias("rated_employees"),
                     F.sum("bonus").cast(MONEY_SUM).alias("total_bonus")))
    return (per_dept.join(departments.select("department_id", F.col("budget").alias("department_budget")),
                          "department_id")
            .select("department_id", "rated_employees", "total_bonus", "department_budget",
                    F.when(F.col("department_budget") != 0,
                           F.col("total_bonus").cast("double") / F.col("department_budget").cast("double"))
                    .alias("bonus_share_of_budget")))


# The same results as plain SQL, for the registered parameter sets: a 10% raise capped at
# 5000.00; a 5% tiered raise for staff of at least 5 years capped at
# 4000.00; bonuses at the default base of 5%.

ADJUST_SALARIES_SQL = """
SELECT employee_id, first_name, last_name, email, hire_date, department_id,
       CASE WHEN is_active THEN
            CASE WHEN salary * 0.1 > 5000.00 THEN CAST(salary + 5000.00 AS DECIMAL(18,2))
                 ELSE CAST(salary * 1.1 AS DECIMAL(18,2)) END
            ELSE salary END AS salary,
       is_active
FROM employees
"""

ENHANCED_SALARY_ADJUSTMENT_SQL = """
SELECT employee_id, first_name, last_name, email, hire_date, department_id,
       CASE WHEN is_active AND (2025 - year(hire_date)) >= 5 THEN
            CASE WHEN salary * 0.05 > 4000.00 THEN CAST(salary + 4000.00 AS DECIMAL(18,2))
                 WHEN (2025 - year(hire_date)) >= 5 THEN CAST(salary * 1.07 AS DECIMAL(18,2))
                 ELSE CAST(salary * 1.05 AS DECIMAL(18,2)) END
            ELSE salary END AS salary,
       is_active
FROM employees
"""

TENURE_PROFILE_SQL = """
SELECT employee_id, hire_date,
       CAST(2025 - year(hire_date) AS INTEGER) AS tenure_years,
       CAST(12 * (2025 - year(hire_date)) + 1 - month(hire_date) AS INTEGER) AS tenure_months,
       CASE WHEN 2025 - year(hire_date) >= 5 THEN 'Senior'
            WHEN 2025 - year(hire_date) >= 2 THEN 'Mid-Level' ELSE 'Junior' END AS tenure_band
FROM employees
"""

PROMOTION_ELIGIBILITY_SQL = """
WITH s AS (
  SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, d.department_name,
         CAST(2025 - year(e.hire_date) AS INTEGER) AS years_of_service, e.salary, d.department_id
  FROM employees e JOIN departments d ON e.department_id = d.department_id
  WHERE e.is_active
)
SELECT employee_id, full_name, department_name, years_of_service,
       CASE WHEN years_of_service >= 5 THEN 'Senior' WHEN years_of_service >= 2 THEN 'Mid-Level'
            ELSE 'Junior' END AS seniority,
       CASE WHEN years_of_service >= 5 AND salary < 80000 THEN 'Eligible for Raise'
            ELSE 'No Action Needed' END AS promotion_status
FROM s
"""

SENIORITY_MIX_BY_DEPARTMENT_SQL = """
WITH s AS (
  SELECT d.department_id, e.salary, 2025 - year(e.hire_date) AS y
  FROM employees e JOIN departments d ON e.department_id = d.department_id
  WHERE e.is_active
)
SELECT department_id,
       CASE WHEN y >= 5 THEN 'Senior' WHEN y >= 2 THEN 'Mid-Level' ELSE 'Junior' END AS seniority,
       CAST(COUNT(*) AS BIGINT) AS employees,
       CAST(COUNT(*) FILTER (WHERE y >= 5 AND salary < 80000) AS BIGINT) AS eligible,
       CAST(SUM(salary) AS DECIMAL(38,2)) AS total_salary
FROM s GROUP BY 1, 2
"""

HIRES_BY_DEPARTMENT_YEAR_SQL = """
SELECT department_id, CAST(year(hire_date) AS INTEGER) AS hire_year,
       CAST(COUNT(*) AS BIGINT) AS hired,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS still_active
FROM employees GROUP BY 1, 2
"""

ADJUSTMENT_IMPACT_BY_DEPARTMENT_SQL = f"""
WITH a AS (
  SELECT e.department_id, e.salary AS old, n.salary AS new, e.salary * 0.1 > 5000.00 AS capped
  FROM employees e JOIN ({ADJUST_SALARIES_SQL}) n ON n.employee_id = e.employee_id
)
SELECT department_id, CAST(COUNT(*) AS BIGINT) AS raised,
       CAST(SUM(new - old) AS DECIMAL(38,2)) AS added_cost,
       CAST(COUNT(*) FILTER (WHERE capped) AS BIGINT) AS capped
FROM a WHERE new <> old GROUP BY department_id
"""

PERFORMANCE_BONUS_SQL = """
WITH r AS (
  SELECT r.employee_id, e.salary, r.performance_rating AS rating,
         CAST(2025 - year(e.hire_date) AS INTEGER) AS years
  FROM ratings r LEFT JOIN employees e ON e.employee_id = r.employee_id
), b1 AS (
  SELECT *, CASE WHEN rating = 5 THEN CAST(salary * 0.10 AS DECIMAL(18,2))
                 WHEN rating = 4 THEN CAST(salary * 0.075 AS DECIMAL(18,2))
                 WHEN rating = 3 THEN CAST(salary * 0.05 AS DECIMAL(18,2))
                 WHEN rating = 2 THEN CAST(salary * 0.03 AS DECIMAL(18,2))
                 ELSE 0.00 END AS b1
  FROM r
), b2 AS (
  SELECT *, CAST(b1 * CASE WHEN years >= 10 THEN 1.2 WHEN years >= 5 THEN 1.1
                           WHEN years >= 2 THEN 1.05 ELSE 1.0 END AS DECIMAL(18,2)) AS b2
  FROM b1
), b AS (
  SELECT *, CASE WHEN b2 > salary * 0.2 THEN CAST(salary * 0.2 AS DECIMAL(18,2)) ELSE b2 END AS bonus
  FROM b2
)
SELECT employee_id, salary AS current_salary, rating AS performance_rating, years AS tenure_years,
       bonus AS calculated_bonus,
       CASE WHEN bonus = 0 THEN 'No bonus - Poor Performance'
            WHEN bonus = salary * 0.2 THEN 'Maximum Bonus Reached'
            ELSE 'Standard Bonus Calculation' END AS bonus_status
FROM b
"""

BONUS_COST_BY_DEPARTMENT_SQL = """
WITH best AS (SELECT employee_id, max(performance_rating) AS rating FROM ratings GROUP BY 1),
r AS (
  SELECT e.department_id, e.salary, b.rating, 2025 - year(e.hire_date) AS years
  FROM best b JOIN employees e ON e.employee_id = b.employee_id
), b1 AS (
  SELECT *, CASE WHEN rating = 5 THEN CAST(salary * 0.10 AS DECIMAL(18,2))
                 WHEN rating = 4 THEN CAST(salary * 0.075 AS DECIMAL(18,2))
                 WHEN rating = 3 THEN CAST(salary * 0.05 AS DECIMAL(18,2))
                 WHEN rating = 2 THEN CAST(salary * 0.03 AS DECIMAL(18,2))
                 ELSE 0.00 END AS b1
  FROM r
), b2 AS (
  SELECT *, CAST(b1 * CASE WHEN years >= 10 THEN 1.2 WHEN years >= 5 THEN 1.1
                           WHEN years >= 2 THEN 1.05 ELSE 1.0 END AS DECIMAL(18,2)) AS b2
  FROM b1
), b AS (
  SELECT department_id,
         CASE WHEN b2 > salary * 0.2 THEN CAST(salary * 0.2 AS DECIMAL(18,2)) ELSE b2 END AS bonus
  FROM b2
)
SELECT d.department_id, CAST(COUNT(*) AS BIGINT) AS rated_employees,
       CAST(SUM(b.bonus) AS DECIMAL(38,2)) AS total_bonus, d.budget AS department_budget,
       CASE WHEN d.budget <> 0 THEN CAST(SUM(b.bonus) AS DOUBLE) / CAST(d.budget AS DOUBLE) END
         AS bonus_share_of_budget
FROM b JOIN departments d ON d.department_id = b.department_id
GROUP BY d.department_id, d.budget
"""
