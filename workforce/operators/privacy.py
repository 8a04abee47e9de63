"""Erasing personal data that is no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import as_date, is_active

ERASED = "Erased"


def erase_former_staff(employees: DataFrame, payroll: DataFrame, keep_from) -> DataFrame:
    """The employee table without names and emails of people who left and are no longer paid.

    Someone is erased who is not active, was hired before ``keep_from`` and has
    no pay line dated from then on. Ids, departments, salaries and dates stay,
    and with them every headcount and payroll figure.
    """
    paid = (payroll.where((F.col("pay_date") >= as_date(keep_from)) & F.col("employee_id").isNotNull())
            .select("employee_id").distinct().withColumn("_paid", F.lit(True)))
    former = ~is_active() & (F.col("hire_date") < as_date(keep_from)) & F.col("_paid").isNull()
    erased = {"first_name": F.lit(ERASED), "last_name": F.lit(ERASED), "email": F.lit(None).cast("string")}
    return employees.join(paid, "employee_id", "left").select(*[
        F.when(former, erased[c]).otherwise(F.col(c)).alias(c) if c in erased else F.col(c) for c in employees.columns])
