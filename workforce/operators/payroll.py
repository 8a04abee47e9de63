"""Pay-line building blocks shared by the payroll reports.

Payroll is the largest table and one record (the staff pool) holds a large
share of its lines. Every report therefore follows the same shape:

1. keep only the columns it needs, then drop re-posted copies by
   ``payroll_id`` (a shuffle on a uniformly spread key);
2. pre-aggregate per (employee, pay month) with map-side partial
   aggregation, which collapses a hot employee before any join;
3. join the much smaller per-employee result to employees and
   departments, and aggregate again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import (as_date, dec, is_active, money, month_start,
                                             utc_date)
from workforce.schemas import MONEY_SUM


def gross(base: str = "base_salary", bonus: str = "bonus") -> Column:
    return F.col(base) + F.col(bonus)


def deductions_total(ded: str = "deductions", tax: str = "tax") -> Column:
    return F.col(ded) + F.col(tax)


def net(base: str = "base_salary", bonus: str = "bonus",
        ded: str = "deductions", tax: str = "tax") -> Column:
    """Net pay of a line; NULL when any term is NULL (NULL is not zero)."""
    return F.col(base) + F.col(bonus) - F.col(ded) - F.col(tax)


def unique_lines(payroll: DataFrame, *cols: str) -> DataFrame:
    """Pay lines with re-posted copies removed (copies share payroll_id).

    Columns are pruned before the de-duplication so the shuffle carries
    only what the report reads. Lines are dealt by id before copies are
    looked for: few lines have any, so a table of ids per input split would
    take memory and drop next to nothing. Naming the number of partitions
    keeps them from being merged into a few large ones.
    """
    keep = ["payroll_id", *[c for c in cols if c != "payroll_id"]]
    parts = int(payroll.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return payroll.select(*keep).repartition(parts, "payroll_id").dropDuplicates(["payroll_id"])


def employee_month_pay(lines: DataFrame) -> DataFrame:
    """Per (employee_id, pay_month): gross, deductions and net sums.

    Each sum skips lines where one of its terms is NULL; a sum over no
    terms is NULL. Because sums of sums keep that rule, department totals
    can be built from these partial rows.
    """
    return (lines
            .groupBy("employee_id", month_start(F.col("pay_date")).alias("pay_month"))
            .agg(F.sum(gross()).alias("gross"),
                 F.sum(deductions_total()).alias("deductions"),
                 F.sum(net()).alias("net")))


def department_of_employee(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """employee_id -> department_id for employees whose department exists."""
    return (employees.select("employee_id", "department_id")
            .where(F.col("department_id").isNotNull())
            .join(departments.select("department_id"), "department_id", "left_semi"))


def department_month_totals(emp_month: DataFrame, employees: DataFrame,
                            departments: DataFrame) -> DataFrame:
    """Fold per-employee month rows into per-department month rows."""
    dept_of = department_of_employee(employees, departments)
    return (emp_month.join(dept_of, "employee_id")
            .groupBy("department_id", "pay_month")
            .agg(F.count("*").alias("employees_paid"),
                 F.sum("gross").cast(MONEY_SUM).alias("total_gross"),
                 F.sum("deductions").cast(MONEY_SUM).alias("total_deductions"),
                 F.sum("net").cast(MONEY_SUM).alias("total_net")))


def department_monthly_payroll_trend(payroll: DataFrame, employees: DataFrame,
                                     departments: DataFrame) -> DataFrame:
    """People paid, gross, deductions and net per department and pay month."""
    lines = unique_lines(payroll, "employee_id", "pay_date", "base_salary", "bonus",
                         "deductions", "tax")
    return department_month_totals(employee_month_pay(lines), employees, departments)


LINE_COLUMNS = ("employee_id", "pay_date", "base_salary", "bonus", "deductions", "tax")

DEPARTMENT_MONTHLY_PAYROLL_TREND_SQL = """
WITH lines AS (SELECT DISTINCT ON (payroll_id) * FROM payroll)
SELECT e.department_id AS department_id,
       CAST(date_trunc('month', p.pay_date) AS DATE) AS pay_month,
       CAST(COUNT(DISTINCT p.employee_id) AS BIGINT) AS employees_paid,
       CAST(SUM(p.base_salary + p.bonus) AS DECIMAL(38,2)) AS total_gross,
       CAST(SUM(p.deductions + p.tax) AS DECIMAL(38,2)) AS total_deductions,
       CAST(SUM(p.base_salary + p.bonus - p.deductions - p.tax) AS DECIMAL(38,2)) AS total_net
FROM lines p
JOIN employees e ON e.employee_id = p.employee_id
JOIN departments d ON d.department_id = e.department_id
GROUP BY 1, 2
"""


def employee_annual_pay(payroll: DataFrame) -> DataFrame:
    """Yearly totals per employee; lines without an employee form their own row."""
    lines = unique_lines(payroll, *LINE_COLUMNS)
    return (lines.groupBy("employee_id", F.year("pay_date").alias("pay_year"))
            .agg(F.count("*").alias("lines"),
                 *[F.sum(c).cast(MONEY_SUM).alias(n) for c, n in
                   [("base_salary", "base"), ("bonus", "bonus"), ("deductions", "deductions"),
                    ("tax", "tax")]],
                 F.sum(net()).cast(MONEY_SUM).alias("net")))


def year_to_date_pay(payroll: DataFrame) -> DataFrame:
    """Running gross pay per employee over the months of each calendar year.

    Months are first summed per employee (partial aggregation), so the
    running-sum window sees at most twelve rows per employee and year.
    """
    lines = unique_lines(payroll.where(F.col("employee_id").isNotNull()), *LINE_COLUMNS)
    monthly = (lines.groupBy("employee_id", month_start(F.col("pay_date")).alias("pay_month"))
               .agg(F.coalesce(F.sum(gross()), F.lit(0)).cast(MONEY_SUM).alias("month_gross")))
    ytd = Window.partitionBy("employee_id", F.year("pay_month")).orderBy("pay_month")
    return monthly.withColumn("ytd_gross", F.sum("month_gross").over(ytd).cast(MONEY_SUM))


def payroll_cost_vs_budget(payroll: DataFrame, employees: DataFrame,
                           departments: DataFrame) -> DataFrame:
    """Yearly payroll cost per department against its budget."""
    lines = unique_lines(payroll, *LINE_COLUMNS)
    per_emp = (lines.groupBy("employee_id", F.year("pay_date").alias("pay_year"))
               .agg(F.sum(gross()).alias("_cost")))
    dept_of = department_of_employee(employees, departments)
    cost = (per_emp.join(dept_of, "employee_id")
            .groupBy("department_id", "pay_year")
            .agg(F.sum("_cost").cast(MONEY_SUM).alias("cost")))
    return (cost.join(departments.select("department_id", "budget"), "department_id")
            .select("department_id", "pay_year", "cost", "budget",
                    F.when(F.col("budget") != 0, F.col("cost").cast("double") / F.col("budget").cast("double")).alias("used"),
                    (F.col("cost") > F.col("budget")).alias("over_budget")))


def multiple_payments_in_month(payroll: DataFrame) -> DataFrame:
    """Employees paid by two or more distinct lines in one calendar month."""
    lines = unique_lines(payroll.where(F.col("employee_id").isNotNull()), *LINE_COLUMNS)
    return (lines.groupBy("employee_id", month_start(F.col("pay_date")).alias("pay_month"))
            .agg(F.count("*").alias("payments"),
                 F.sum("base_salary").cast(MONEY_SUM).alias("total_base"),
                 F.max(F.col("base_salary") < 0).alias("has_reversal"))
            .where(F.col("payments") >= 2))


def posting_date(col: str = "posted_at") -> Column:
    return utc_date(F.col(col))


def late_payroll_postings(payroll: DataFrame, days: int = 30) -> DataFrame:
    """Lines per pay month and how many were posted more than ``days`` late."""
    lines = unique_lines(payroll, "pay_date", "posted_at")
    delay = F.datediff(posting_date(), F.col("pay_date"))
    return (lines.withColumn("_delay", delay)
            .groupBy(month_start(F.col("pay_date")).alias("pay_month"))
            .agg(F.count("*").alias("lines"),
                 F.count(F.when(F.col("_delay") > days, 1)).alias("late_lines"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def approx_employees_paid_by_month(payroll: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people paid per month, from mergeable HyperLogLog sketches."""
    return (payroll.groupBy(month_start(F.col("pay_date")).alias("pay_month"))
            .agg(F.approx_count_distinct("employee_id", rsd).alias("employees_paid"),
                 F.count("*").alias("lines"), F.count("employee_id").alias("_named"))
            .where("_named > 0").drop("_named"))


def payroll_net_reconciliation(payroll: DataFrame) -> DataFrame:
    """Per month, how NULL components make net differ from gross minus deductions."""
    lines = unique_lines(payroll, *LINE_COLUMNS)
    return (lines.groupBy(month_start(F.col("pay_date")).alias("pay_month"))
            .agg(F.sum(gross()).cast(MONEY_SUM).alias("gross"),
                 F.sum(deductions_total()).cast(MONEY_SUM).alias("deductions"),
                 F.sum(net()).cast(MONEY_SUM).alias("net"),
                 F.count(F.when(F.col("bonus").isNull() | F.col("deductions").isNull(), 1)).alias("null_lines"))
            .withColumn("gap", (F.coalesce(F.col("gross"), F.lit(0)) - F.coalesce(F.col("deductions"), F.lit(0))
                                - F.coalesce(F.col("net"), F.lit(0))).cast(MONEY_SUM))
            .select("pay_month", "gross", "deductions", "net", "gap", "null_lines"))


def stale_active_employees(employees: DataFrame, payroll: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Active employees hired before the cutoff and not paid since it."""
    cutoff = F.add_months(as_date(as_of), -months)
    last_pay = (payroll.where(F.col("employee_id").isNotNull())
                .groupBy("employee_id").agg(F.max("pay_date").alias("last_pay_date")))
    considered = employees.where(is_active() & (F.col("hire_date") < cutoff))
    a = as_date(as_of)
    since = (12 * (F.year(a) - F.year("last_pay_date")) + F.month(a) - F.month("last_pay_date")).cast("int")
    return (considered.join(last_pay, "employee_id", "left")
            .where(F.col("last_pay_date").isNull() | (F.col("last_pay_date") < cutoff))
            .select("employee_id", "department_id", "hire_date", "last_pay_date",
                    since.alias("months_since_pay")))


def salary_payroll_consistency(employees: DataFrame, payroll: DataFrame,
                               tolerance_pct: int = 5) -> DataFrame:
    """Active employees whose latest regular base pay is off a twelfth of salary."""
    regular = (payroll.where((F.dayofmonth("pay_date") == 15) & (F.col("base_salary") > 0)
                             & F.col("employee_id").isNotNull())
               .groupBy("employee_id")
               .agg(F.max(F.struct("pay_date", "payroll_id", "base_salary")).alias("_last")))
    emp = employees.where(is_active() & (F.col("salary") != 0)).select("employee_id", "salary")
    expected = money(F.col("salary") / F.lit(12))
    j = (emp.join(regular, "employee_id")
         .select("employee_id", "salary", expected.alias("expected"),
                 F.col("_last.base_salary").alias("last_base")))
    diff = F.col("last_base") - F.col("expected")
    return (j.where(F.abs(diff) > F.col("expected") * dec(tolerance_pct, 5, 2) / F.lit(100))
            .withColumn("deviation_pct",
                        (F.try_divide(diff.cast("double"), F.col("expected").cast("double")) * 100.0)))


def payroll_repeated_postings(payroll: DataFrame) -> DataFrame:
    """Pay lines held by several rows, with first and last posting time.

    All copies are equal exactly when the smallest and the largest row
    (compared column by column, NULL equal to NULL) coincide, so one
    aggregation with map-side partial results answers it.
    """
    row = F.struct(*[F.col(c) for c in payroll.columns])
    return (payroll.groupBy("payroll_id")
            .agg(F.count("*").alias("copies"), F.min("posted_at").alias("first_posted_at"),
                 F.max("posted_at").alias("last_posted_at"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select("payroll_id", "copies", "first_posted_at", "last_posted_at",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def orphan_payroll_spend(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Pay lines with no known employee, by pay month and kind.

    Lines are summed per (employee, pay month) first, so the lookup of
    employee ids joins one row per employee and month rather than every
    line of a heavily paid record.
    """
    lines = unique_lines(payroll, *LINE_COLUMNS)
    per_emp = (lines.groupBy("employee_id", month_start(F.col("pay_date")).alias("pay_month"))
               .agg(F.count("*").alias("lines"), F.sum(gross()).alias("gross")))
    known = employees.select(F.col("employee_id").alias("_eid"), F.lit(True).alias("_known")).distinct()
    j = per_emp.join(known, per_emp["employee_id"] == known["_eid"], "left")
    kind = F.when(F.col("employee_id").isNull(), "missing").when(F.col("_known").isNull(), "unknown")
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy("pay_month", "kind")
            .agg(F.sum("lines").alias("lines"), F.sum("gross").cast(MONEY_SUM).alias("gross")))


# The same results as plain SQL; parameters as registered: 30 days late, reference date
# 2025-01-01 with a 3-month cutoff, 5% tolerance.

_LINES = "WITH lines AS (SELECT DISTINCT ON (payroll_id) * FROM payroll)"

EMPLOYEE_ANNUAL_PAY_SQL = _LINES + """
SELECT employee_id, CAST(year(pay_date) AS INTEGER) AS pay_year, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(base_salary) AS DECIMAL(38,2)) AS base, CAST(SUM(bonus) AS DECIMAL(38,2)) AS bonus,
       CAST(SUM(deductions) AS DECIMAL(38,2)) AS deductions, CAST(SUM(tax) AS DECIMAL(38,2)) AS tax,
       CAST(SUM(base_salary + bonus - deductions - tax) AS DECIMAL(38,2)) AS net
FROM lines GROUP BY 1, 2
"""

YEAR_TO_DATE_PAY_SQL = _LINES + """
, m AS (
  SELECT employee_id, CAST(date_trunc('month', pay_date) AS DATE) AS pay_month,
         coalesce(SUM(base_salary + bonus), 0) AS month_gross
  FROM lines WHERE employee_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.employee_id, a.pay_month, CAST(a.month_gross AS DECIMAL(38,2)) AS month_gross,
       CAST(SUM(b.month_gross) AS DECIMAL(38,2)) AS ytd_gross
FROM m a JOIN m b ON a.employee_id = b.employee_id AND year(a.pay_month) = year(b.pay_month)
                 AND b.pay_month <= a.pay_month
GROUP BY a.employee_id, a.pay_month, a.month_gross
"""

PAYROLL_COST_VS_BUDGET_SQL = _LINES + """
, c AS (
  SELECT e.department_id, CAST(year(p.pay_date) AS INTEGER) AS pay_year,
         CAST(SUM(p.base_salary + p.bonus) AS DECIMAL(38,2)) AS cost
  FROM lines p JOIN employees e ON e.employee_id = p.employee_id
  JOIN departments d ON d.department_id = e.department_id GROUP BY 1, 2
)
SELECT c.department_id, c.pay_year, c.cost, d.budget,
       CASE WHEN d.budget <> 0 THEN CAST(c.cost AS DOUBLE) / CAST(d.budget AS DOUBLE) END AS used,
       c.cost > d.budget AS over_budget
FROM c JOIN departments d ON d.department_id = c.department_id
"""

MULTIPLE_PAYMENTS_IN_MONTH_SQL = _LINES + """
SELECT employee_id, CAST(date_trunc('month', pay_date) AS DATE) AS pay_month,
       CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(base_salary) AS DECIMAL(38,2)) AS total_base,
       bool_or(base_salary < 0) AS has_reversal
FROM lines WHERE employee_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

LATE_PAYROLL_POSTINGS_SQL = _LINES + """
, d AS (SELECT pay_date, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) - pay_date AS delay FROM lines)
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS pay_month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1
"""

PAYROLL_NET_RECONCILIATION_SQL = _LINES + """
, m AS (
  SELECT CAST(date_trunc('month', pay_date) AS DATE) AS pay_month,
         CAST(SUM(base_salary + bonus) AS DECIMAL(38,2)) AS gross,
         CAST(SUM(deductions + tax) AS DECIMAL(38,2)) AS deductions,
         CAST(SUM(base_salary + bonus - deductions - tax) AS DECIMAL(38,2)) AS net,
         CAST(COUNT(*) FILTER (WHERE bonus IS NULL OR deductions IS NULL) AS BIGINT) AS null_lines
  FROM lines GROUP BY 1
)
SELECT pay_month, gross, deductions, net,
       CAST(coalesce(gross, 0) - coalesce(deductions, 0) - coalesce(net, 0) AS DECIMAL(38,2)) AS gap,
       null_lines
FROM m
"""

STALE_ACTIVE_EMPLOYEES_SQL = """
WITH lp AS (SELECT employee_id, max(pay_date) AS last_pay_date FROM payroll GROUP BY 1)
SELECT e.employee_id, e.department_id, e.hire_date, lp.last_pay_date,
       CAST(12 * (2025 - year(lp.last_pay_date)) + 1 - month(lp.last_pay_date) AS INTEGER) AS months_since_pay
FROM employees e LEFT JOIN lp ON lp.employee_id = e.employee_id
WHERE e.is_active AND e.hire_date < DATE '2024-10-01'
  AND (lp.last_pay_date IS NULL OR lp.last_pay_date < DATE '2024-10-01')
"""

SALARY_PAYROLL_CONSISTENCY_SQL = """
WITH reg AS (
  SELECT employee_id, arg_max(base_salary, (pay_date, payroll_id)) AS last_base
  FROM payroll WHERE day(pay_date) = 15 AND base_salary > 0 AND employee_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT e.employee_id, e.salary,
         CAST(CAST((2 * CAST(e.salary * 100 AS HUGEINT) + 12) // 24 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS expected,
         r.last_base
  FROM employees e JOIN reg r ON r.employee_id = e.employee_id
  WHERE e.is_active AND e.salary <> 0
)
SELECT employee_id, salary, expected, last_base,
       CAST(last_base - expected AS DOUBLE) / CAST(expected AS DOUBLE) * 100 AS deviation_pct
FROM j WHERE abs(last_base - expected) > expected * 0.05
"""

PAYROLL_REPEATED_POSTINGS_SQL = """
SELECT payroll_id, CAST(COUNT(*) AS BIGINT) AS copies, min(posted_at) AS first_posted_at,
       max(posted_at) AS last_posted_at,
       COUNT(DISTINCT (employee_id, pay_date, base_salary, bonus, deductions, tax, posted_at)) = 1 AS identical
FROM payroll GROUP BY payroll_id HAVING COUNT(*) >= 2
"""

ORPHAN_PAYROLL_SPEND_SQL = _LINES + """
, k AS (
  SELECT p.*, CASE WHEN p.employee_id IS NULL THEN 'missing'
                   WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = p.employee_id)
                   THEN 'unknown' END AS kind
  FROM lines p
)
SELECT CAST(date_trunc('month', pay_date) AS DATE) AS pay_month, kind, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(base_salary + bonus) AS DECIMAL(38,2)) AS gross
FROM k WHERE kind IS NOT NULL GROUP BY 1, 2
"""
