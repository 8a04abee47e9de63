"""Named SQL views of the HR tables and reports, and parameterised SQL.

Registering the tables and the directory, summary and retention-risk
reports as temporary views makes them queryable by name from SQL. Reports
then run from SQL text whose parameters are bound by name and type, never
spliced into the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import planning, reports
from workforce.sources.tables import read_tables

MONTHLY_PAYROLL_REPORT_TEXT = """
WITH lines AS (
  SELECT payroll_id, first(employee_id) AS employee_id, first(base_salary) AS base_salary,
         first(bonus) AS bonus, first(deductions) AS deductions, first(tax) AS tax
  FROM payroll
  WHERE pay_date >= trunc(:report_month, 'MM') AND pay_date < add_months(trunc(:report_month, 'MM'), 1)
  GROUP BY payroll_id
)
SELECT d.department_id, d.department_name,
       count(DISTINCT p.employee_id) AS employees_paid,
       CAST(sum(p.base_salary + p.bonus) AS DECIMAL(38,2)) AS total_gross,
       CAST(sum(p.deductions + p.tax) AS DECIMAL(38,2)) AS total_deductions,
       CAST(sum(p.base_salary + p.bonus - p.deductions - p.tax) AS DECIMAL(38,2)) AS total_net
FROM lines p
JOIN employees e ON e.employee_id = p.employee_id
JOIN departments d ON d.department_id = e.department_id
GROUP BY d.department_id, d.department_name
ORDER BY lower(d.department_name), d.department_id
"""


def register_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register the HR tables as temporary views; no job runs."""
    t = read_tables(spark, data_dir, "employees", "departments", "payroll", "projects")
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    return t


def register_views(spark: SparkSession, data_dir: str, as_of=dt.date(2025, 1, 1)) -> dict[str, DataFrame]:
    """Register the HR tables and three reports; ranking salaries for the retention report runs a job."""
    t = register_tables(spark, data_dir)
    reports.active_employees(t["employees"], t["departments"]).createOrReplaceTempView("active_employees")
    reports.department_payroll_summary(t["employees"], t["departments"]).createOrReplaceTempView(
        "department_payroll_summary")
    planning.retention_risk(t["employees"], t["departments"], as_of).select(
        *planning.RETENTION_RISK_COLUMNS).createOrReplaceTempView("retention_risk")
    return t


def run_monthly_report_sql(spark: SparkSession, report_month: dt.date) -> DataFrame:
    """The monthly payroll report from SQL text with a typed date parameter."""
    return spark.sql(MONTHLY_PAYROLL_REPORT_TEXT, args={"report_month": report_month})


def parameterized_report_entry(spark: SparkSession, data_dir: str,
                               report_month: dt.date = reports.DEFAULT_REPORT_MONTH) -> DataFrame:
    register_tables(spark, data_dir)
    return run_monthly_report_sql(spark, report_month)
