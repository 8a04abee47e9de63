"""How long people stay, from those who left and those who are still there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import as_date, tenure_months, utc_date
from workforce.operators.feed import applied_events
from workforce.operators.planning import retention_risk


def staying_curves(employees: DataFrame, updates: DataFrame, departments: DataFrame, as_of, until) -> DataFrame:
    """The chance to stay up to each month of tenure, per retention risk label at ``as_of``.

    People are followed from their tenure on ``as_of`` to their tenure on the
    day they first leave, or on ``until`` if they don't. ``staying`` is the
    product of the shares that stayed over all tenures at which anyone with
    the label left. People are counted by tenure before the curves are made,
    so those have a row per label and month only.
    """
    staff = retention_risk(employees, departments, as_of).select(
        "employee_id", "retention_risk", "hire_date", F.col("tenure_months").alias("start"))
    day = utc_date(F.col("changed_at"))
    leaving = (F.col("op") == "DELETE") | ~F.coalesce(F.col("is_active"), F.lit(False))
    left = (applied_events(updates, departments).where(leaving & day.between(as_date(as_of), as_date(until)))
            .groupBy("employee_id").agg(F.min(day).alias("left_on")))
    last_day = F.coalesce("left_on", as_date(until))
    end = tenure_months(F.col("hire_date"), as_of) + (12 * (F.year(last_day) - F.year(as_date(as_of)))
                                                      + F.month(last_day) - F.month(as_date(as_of)))
    followed = staff.join(left, "employee_id", "left").select(
        "retention_risk", "start", end.cast("int").alias("end"), F.col("left_on").isNotNull().alias("leaver"))
    one = F.lit(1).cast("long")
    changes = followed.select("retention_risk", F.col("start").alias("tenure_months"), one.alias("joins"), F.lit(0).cast("long").alias("ends"),
                              F.lit(0).cast("long").alias("leavers")).union(
        followed.select("retention_risk", "end", F.lit(0).cast("long"), one, F.col("leaver").cast("long")))
    by_tenure = changes.groupBy("retention_risk", "tenure_months").agg(*[F.sum(c).alias(c) for c in ("joins", "ends", "leavers")])
    so_far = Window.partitionBy("retention_risk").orderBy("tenure_months")
    at_risk = F.sum("joins").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    rows = by_tenure.withColumn("at_risk", at_risk).where("leavers > 0")
    stayed = F.collect_list(1 - F.col("leavers") / F.col("at_risk")).over(so_far)
    return rows.select("retention_risk", "tenure_months", "at_risk", "leavers",
                       F.aggregate(stayed, F.lit(1.0), lambda product, share: product * share).alias("staying"))
