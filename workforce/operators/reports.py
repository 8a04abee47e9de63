"""Read-only HR reports: staff directory, department summary, monthly payroll.

Every report is a declarative plan: filters reach the Parquet scan,
departments (a small dimension) are joined after aggregation, and no row
passes through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import (full_name, in_month, is_active, money_avg,
                                             money_sum)
from workforce.operators.payroll import (LINE_COLUMNS, department_month_totals,
                                         employee_month_pay, net, unique_lines)
from workforce.functions.sql import avg6
from workforce.schemas import MONEY_SUM

DEFAULT_REPORT_MONTH = dt.date(2024, 6, 20)


def active_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Directory of active staff with their department's name."""
    return (employees.where(is_active())
            .join(departments.select("department_id", "department_name"), "department_id")
            .select("employee_id", full_name().alias("full_name"), "email",
                    "department_name", "hire_date", "salary"))


def department_payroll_summary(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Active headcount, mean and total salary for every department.

    Salaries are aggregated per department first (partial aggregation per
    task), then the small result is joined to every department so that
    departments without active staff stay, with a zero count.
    """
    per_dept = (employees.where(is_active() & F.col("department_id").isNotNull())
                .groupBy("department_id")
                .agg(F.count("*").alias("employee_count"),
                     money_avg(F.col("salary")).alias("average_salary"),
                     money_sum(F.col("salary")).alias("total_salary_budget")))
    return (departments.select("department_id", "department_name")
            .join(per_dept, "department_id", "left")
            .select("department_id", "department_name",
                    F.coalesce(F.col("employee_count"), F.lit(0)).cast("bigint").alias("employee_count"),
                    "average_salary", "total_salary_budget"))


def _fold(col):
    """Text without surrounding white space, case folded.

    One change of case is not enough: the capital ẞ is only SS after lower and
    upper case, the Kelvin sign only a k in lower case. The empty texts keep
    the optimizer from merging the changes of case into one.
    """
    lower = F.concat(F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", "")), F.lit(""))
    return F.lower(F.concat(F.upper(lower), F.lit("")))


def employee_lookup(employees: DataFrame, last_name: str, first_name: str,
                    department_id=None) -> DataFrame:
    """Employees by name, ignoring surrounding spaces and case; inactive included."""
    cond = ((_fold(F.col("last_name")) == _fold(F.lit(last_name)))
            & (_fold(F.col("first_name")) == _fold(F.lit(first_name))))
    if department_id is not None:
        cond = cond & (F.col("department_id") == F.lit(department_id).cast("bigint"))
    return employees.where(cond)


def department_lookup(departments: DataFrame, department_name: str | None) -> DataFrame:
    """All departments of a name, ignoring case and trailing spaces; leading ones count."""
    wanted = F.upper(F.rtrim(F.lit(department_name).cast("string")))
    return departments.where(F.upper(F.rtrim(F.col("department_name"))) == wanted)


def employees_by_id(employees: DataFrame, employee_ids: list[int | None]) -> DataFrame:
    """The employees with the given ids, inactive included; unknown and missing ids give no row."""
    return employees.where(F.col("employee_id").isin([i for i in employee_ids if i is not None]))


def _month_lines(payroll: DataFrame, report_month) -> DataFrame:
    return unique_lines(payroll.where(in_month(F.col("pay_date"), report_month)), *LINE_COLUMNS)


def _sorted_report(df: DataFrame) -> DataFrame:
    return df.orderBy(F.lower(F.col("department_name")), F.col("department_id"))


def monthly_payroll_report(payroll: DataFrame, employees: DataFrame, departments: DataFrame,
                           report_month=DEFAULT_REPORT_MONTH, as_written: bool = False) -> DataFrame:
    """People paid, gross, deductions and net per department for one month.

    With ``as_written`` the company-wide totals are repeated on every
    department row, as the original report's self-referencing join did.
    """
    if as_written:
        return monthly_payroll_report_as_written(payroll, employees, departments, report_month)
    emp_month = employee_month_pay(_month_lines(payroll, report_month))
    totals = department_month_totals(emp_month, employees, departments)
    out = (totals.join(departments.select("department_id", "department_name"), "department_id")
           .select("department_id", "department_name", "employees_paid",
                   "total_gross", "total_deductions", "total_net"))
    return _sorted_report(out)


def monthly_payroll_report_as_written(payroll: DataFrame, employees: DataFrame,
                                      departments: DataFrame,
                                      report_month=DEFAULT_REPORT_MONTH) -> DataFrame:
    """Company totals of the month's lines, repeated for every department.

    Lines qualify when their employee has any department id. The totals are
    one row, so pairing it with the departments is a broadcast of a single
    row rather than a nested-loop join over pay lines.
    """
    emp_month = employee_month_pay(_month_lines(payroll, report_month))
    with_dept = employees.select("employee_id").where(
        F.col("department_id").isNotNull())
    company = (emp_month.join(with_dept, "employee_id", "left_semi")
               .agg(F.count("*").alias("employees_paid"),
                    F.sum("gross").cast(MONEY_SUM).alias("total_gross"),
                    F.sum("deductions").cast(MONEY_SUM).alias("total_deductions"),
                    F.sum("net").cast(MONEY_SUM).alias("total_net"))
               .where(F.col("employees_paid") > 0))
    out = (departments.select("department_id", "department_name")
           .crossJoin(F.broadcast(company))
           .select("department_id", "department_name",
                   F.col("employees_paid").cast("bigint").alias("employees_paid"),
                   "total_gross", "total_deductions", "total_net"))
    return _sorted_report(out)


def payroll_register_for_month(payroll: DataFrame, employees: DataFrame, departments: DataFrame,
                               report_month=DEFAULT_REPORT_MONTH) -> DataFrame:
    """Every distinct pay line of one month with employee and department."""
    lines = unique_lines(payroll.where(in_month(F.col("pay_date"), report_month)),
                         *LINE_COLUMNS)
    emp = employees.select("employee_id", full_name().alias("employee_name"),
                           F.col("department_id").alias("_emp_dept"))
    dept = departments.select(F.col("department_id").alias("_emp_dept"), "department_name",
                              F.col("department_id").alias("_known_dept"))
    return (lines.join(emp, "employee_id", "left")
            .join(dept, "_emp_dept", "left")
            .select("payroll_id", "employee_id", "employee_name",
                    F.col("_known_dept").alias("department_id"), "department_name",
                    "pay_date", "base_salary", "bonus", "deductions", "tax",
                    net().cast(MONEY_SUM).alias("net_pay")))


_M = DEFAULT_REPORT_MONTH.isoformat()

ACTIVE_EMPLOYEES_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.email,
       d.department_name, e.hire_date, e.salary
FROM employees e JOIN departments d ON e.department_id = d.department_id
WHERE e.is_active
"""

DEPARTMENT_PAYROLL_SUMMARY_SQL = f"""
SELECT d.department_id, d.department_name,
       CAST(COUNT(e.employee_id) AS BIGINT) AS employee_count,
       {avg6("e.salary")} AS average_salary,
       CAST(SUM(e.salary) AS DECIMAL(38,2)) AS total_salary_budget
FROM departments d
LEFT JOIN employees e ON e.department_id = d.department_id AND e.is_active
GROUP BY d.department_id, d.department_name
"""

MONTHLY_PAYROLL_REPORT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (payroll_id) * FROM payroll
  WHERE year(pay_date) = year(DATE '{_M}') AND month(pay_date) = month(DATE '{_M}')
)
SELECT d.department_id, d.department_name,
       CAST(COUNT(DISTINCT p.employee_id) AS BIGINT) AS employees_paid,
       CAST(SUM(p.base_salary + p.bonus) AS DECIMAL(38,2)) AS total_gross,
       CAST(SUM(p.deductions + p.tax) AS DECIMAL(38,2)) AS total_deductions,
       CAST(SUM(p.base_salary + p.bonus - p.deductions - p.tax) AS DECIMAL(38,2)) AS total_net
FROM lines p
JOIN employees e ON e.employee_id = p.employee_id
JOIN departments d ON d.department_id = e.department_id
GROUP BY d.department_id, d.department_name
ORDER BY lower(d.department_name), d.department_id
"""

MONTHLY_PAYROLL_REPORT_AS_WRITTEN_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (payroll_id) * FROM payroll
  WHERE year(pay_date) = year(DATE '{_M}') AND month(pay_date) = month(DATE '{_M}')
), cte AS (
  SELECT COUNT(DISTINCT p.employee_id) AS employees_paid,
         SUM(p.base_salary + p.bonus) AS total_gross,
         SUM(p.deductions + p.tax) AS total_deductions,
         SUM(p.base_salary + p.bonus - p.deductions - p.tax) AS total_net
  FROM lines p JOIN employees e ON e.employee_id = p.employee_id
  WHERE e.department_id IS NOT NULL
  HAVING COUNT(*) > 0
)
SELECT d.department_id, d.department_name, CAST(c.employees_paid AS BIGINT) AS employees_paid,
       CAST(c.total_gross AS DECIMAL(38,2)) AS total_gross,
       CAST(c.total_deductions AS DECIMAL(38,2)) AS total_deductions,
       CAST(c.total_net AS DECIMAL(38,2)) AS total_net
FROM departments d CROSS JOIN cte c
ORDER BY lower(d.department_name), d.department_id
"""

PAYROLL_REGISTER_FOR_MONTH_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (payroll_id) * FROM payroll
  WHERE year(pay_date) = year(DATE '{_M}') AND month(pay_date) = month(DATE '{_M}')
)
SELECT p.payroll_id, p.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       d.department_id, d.department_name, p.pay_date, p.base_salary, p.bonus, p.deductions, p.tax,
       CAST(p.base_salary + p.bonus - p.deductions - p.tax AS DECIMAL(38,2)) AS net_pay
FROM lines p
LEFT JOIN employees e ON e.employee_id = p.employee_id
LEFT JOIN departments d ON d.department_id = e.department_id
"""
