"""Give raises person by person, as far as each department's budget reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import is_active
from workforce.operators.compensation import adjusted_salary
from workforce.operators.planning import retention_risk
from workforce.operators.sequence import running
from workforce.schemas import MONEY, MONEY_SUM

# Those most likely to leave come first.
PRIORITY = ["High Risk", "Medium Risk", "Potential Risk", "Low Risk"]


def prioritised_raise(employees: DataFrame, departments: DataFrame, pct, as_of) -> DataFrame:
    """Active staff with their ``new_salary`` and whether they are ``raised``, by retention risk and then salary.

    Who would take the department's active salaries above its budget is
    passed over. Within a label salaries ascend, and so do their raises: once
    one doesn't fit, none after it does. Each label's raises are thus the
    first so many of a running sum, cut off at what the labels before it
    left, and a department may be of any size. ``pct`` is not negative.
    """
    risk = retention_risk(employees, departments, as_of).select("employee_id", "retention_risk")
    label = F.array_position(F.array(*[F.lit(p) for p in PRIORITY]), F.col("retention_risk")).cast("int")
    staff = (employees.join(risk, "employee_id")
             .withColumns({"label": label, "offered": adjusted_salary(pct).cast(MONEY)})
             .select("employee_id", "department_id", "retention_risk", "salary", "label", "offered",
                     F.struct("department_id", "label").alias("turn")))
    asked = running(staff, "turn", ["salary", "employee_id"], {"asked": F.col("offered") - F.col("salary")}).checkpoint()
    paid = employees.where(is_active()).groupBy("department_id").agg(F.sum("salary").alias("paid"))
    room = departments.join(paid, "department_id").select("department_id", (F.col("budget") - F.col("paid")).cast(MONEY_SUM).alias("room"))
    cuts = None
    for turn in range(1, len(PRIORITY) + 1):
        fitting = asked.where(F.col("label") == turn).join(room, "department_id").where("asked <= room")
        given = fitting.groupBy("department_id").agg(F.max("asked").alias("given"))
        cut = room.select("department_id", F.lit(turn).alias("label"), "room")
        cuts = cut if cuts is None else cuts.union(cut)
        room = room.join(given, "department_id", "left").select(
            "department_id", (F.col("room") - F.coalesce("given", F.lit(0))).cast(MONEY_SUM).alias("room")).checkpoint()
    raised = F.col("asked") <= F.col("room")
    return asked.join(cuts, ["department_id", "label"]).select(
        "employee_id", "department_id", "retention_risk", "salary",
        F.when(raised, F.col("offered")).otherwise(F.col("salary")).alias("new_salary"), raised.alias("raised"))
