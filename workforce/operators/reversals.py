"""Match reversal lines to the pay lines that they cancel, oldest first.

All pay of an employee lies end to end on one axis of money, and what is
cancelled so far is a point on it: a reversal moves it on, but never past the
pay taken before. With running sums P of pay and X of pay less reversals,
that point is P - X plus the least X so far if that is below 0. A reversal
then cancels the stretch that the point moves over, and the pay lines under
it are found by counting, so neither an employee with a tenth of all lines
nor a reversal of many lines needs all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.operators.groups import stored
from workforce.operators.payroll import unique_lines
from workforce.operators.sequence import running
from workforce.schemas import MONEY


def match_payroll_reversals(payroll: DataFrame) -> DataFrame:
    """One row per reversal and pay line it cancels, with the ``amount`` cancelled.

    What a reversal can't cancel gives a row without ``payroll_id``; so does
    all of a reversal without an employee. Lines are taken by pay date, pay
    before reversals, then by ``payroll_id``.
    """
    # Only employees with a reversal have anything to match, so other lines are left out before they are ordered.
    reversed_staff = stored(payroll.where("base_salary < 0 and employee_id is not null").select("employee_id").distinct(), "reversed-staff")
    lines = unique_lines(payroll.where("base_salary <> 0").join(reversed_staff, "employee_id", "left_semi"),
                         "employee_id", "pay_date", "base_salary").withColumn("is_reversal", F.col("base_salary") < 0)
    unnamed = unique_lines(payroll.where("base_salary < 0 and employee_id is null"), "employee_id", "base_salary")
    zero = F.lit(0).cast(MONEY)
    known = running(lines, "employee_id", ["pay_date", "is_reversal", "payroll_id"],
                    {"paid": F.greatest("base_salary", zero), "left": F.col("base_salary")}, lowest="left")
    size = -F.col("base_salary")
    reversals = (known.where("is_reversal").withColumn("high", F.col("paid") - F.col("left") + F.least("_lowest", "left"))
                 .withColumn("low", F.col("paid") - (F.col("left") + size) + F.col("_lowest"))
                 .select("employee_id", F.col("payroll_id").alias("reversal_id"), size.alias("size"), "low", "high"))
    pay = known.where("not is_reversal").select("employee_id", "payroll_id", "base_salary", F.col("paid").alias("at"))

    # Pay lines that end before a stretch's end, and up to its start, in one order with the lines themselves.
    cancelling = reversals.where("high > low")
    marks = (pay.select("employee_id", "at", F.lit(1).alias("kind"), F.col("payroll_id").alias("id"), "base_salary")
             .union(cancelling.select("employee_id", "high", F.lit(0), "reversal_id", F.lit(None).cast(MONEY)))
             .union(cancelling.select("employee_id", "low", F.lit(2), "reversal_id", F.lit(None).cast(MONEY))))
    counted = running(marks, "employee_id", ["at", "kind", "id"], {"lines": (F.col("kind") == 1).cast("long")})
    pay = counted.where("kind = 1").select("employee_id", F.col("lines").alias("number"), F.col("id").alias("payroll_id"),
                                           "at", "base_salary")
    stretches = (counted.where("kind <> 1").groupBy(F.col("id").alias("reversal_id"))
                 .agg(F.max(F.when(F.col("kind") == 2, F.col("lines"))).alias("first"),
                      F.max(F.when(F.col("kind") == 0, F.col("lines"))).alias("last")))
    numbered = cancelling.join(stretches, "reversal_id").withColumn("number", F.explode(F.sequence(F.col("first") + 1, F.col("last") + 1)))
    amount = F.least("high", "at") - F.greatest("low", F.col("at") - F.col("base_salary"))
    matched = numbered.join(pay, ["employee_id", "number"]).select(
        "reversal_id", "payroll_id", "employee_id", amount.cast(MONEY).alias("amount"))
    rest = reversals.select("reversal_id", "employee_id", (F.col("size") - (F.col("high") - F.col("low"))).alias("amount")).union(
        unnamed.select("payroll_id", "employee_id", size))
    return matched.unionByName(rest.where("amount > 0").select(
        "reversal_id", F.lit(None).cast("bigint").alias("payroll_id"), "employee_id", F.col("amount").cast(MONEY).alias("amount")))
