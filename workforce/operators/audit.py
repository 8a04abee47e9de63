"""Audit rows for salary and department changes between two snapshots.

The original logs changes with a trigger on every statement. Here the
same rows come from comparing the employee table before and after a change:
one full outer join on employee_id (both sides unique), no per-row code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import audit_value, null_as_zero_differs
from workforce.operators.sequence import global_positions

DEFAULT_MODIFIED_BY = "hr_admin"
DEFAULT_MODIFIED_DATE = dt.datetime(2025, 1, 1, 9, 0, 0, tzinfo=dt.timezone.utc)

AUDIT_COLUMNS = ["table_name", "record_id", "operation_type", "old_value", "new_value",
                 "modified_by", "modified_date"]


def salary_audit_log(before: DataFrame, after: DataFrame, modified_by: str | None = None,
                     modified_date=None) -> DataFrame:
    """INSERT, UPDATE and DELETE rows for changed salary or department.

    They carry the session's user and the current time unless others are given.
    """
    user = F.session_user() if modified_by is None else F.lit(modified_by)
    time = F.current_timestamp() if modified_date is None else F.lit(modified_date)
    b = before.select("employee_id", F.col("salary").alias("_bs"),
                      F.col("department_id").alias("_bd"), F.lit(True).alias("_b"))
    a = after.select("employee_id", F.col("salary").alias("_as"),
                     F.col("department_id").alias("_ad"), F.lit(True).alias("_a"))
    j = b.join(a, "employee_id", "full_outer")
    had, has = F.col("_b").isNotNull(), F.col("_a").isNotNull()
    differs = (null_as_zero_differs(F.col("_bs"), F.col("_as"))
               | null_as_zero_differs(F.col("_bd"), F.col("_ad")))
    empty = F.lit("Salary:; Department:")
    return j.where(differs).select(
        F.lit("Employees").alias("table_name"),
        F.col("employee_id").alias("record_id"),
        F.when(had & has, "UPDATE").when(has, "INSERT").otherwise("DELETE").alias("operation_type"),
        F.when(had, audit_value(F.col("_bs"), F.col("_bd"))).otherwise(empty).alias("old_value"),
        F.when(has, audit_value(F.col("_as"), F.col("_ad"))).otherwise(empty).alias("new_value"),
        user.alias("modified_by"),
        time.cast("timestamp").alias("modified_date"))


def number_audit_rows(rows: DataFrame, first_audit_id: int) -> DataFrame:
    """Consecutive audit ids from first_audit_id in record_id order."""
    numbered = global_positions(rows, ["record_id"], start=first_audit_id)
    return numbered.select(F.col("_pos").cast("bigint").alias("audit_id"), *AUDIT_COLUMNS)


def audit_value_sql(salary: str, dept: str) -> str:
    return (f"'Salary:' || coalesce(CAST(CAST({salary} AS DECIMAL(18,2)) AS VARCHAR), '') || "
            f"'; Department:' || coalesce(CAST({dept} AS VARCHAR), '')")
