"""Pay that is still to come: late lines of recent months, and the months ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import as_date, month_start, utc_date
from workforce.operators.payroll import department_monthly_payroll_trend, gross, unique_lines
from workforce.schemas import MONEY_SUM


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def payroll_still_to_post(payroll: DataFrame, closing_month) -> DataFrame:
    """What each pay month will come to once its late lines are posted, as known at the end of ``closing_month``.

    Earlier months show by which factor pay grows from one month of delay to
    the next; a month is multiplied by the factors of all delays that it has
    yet to go through. ``posted_later`` is what was in fact posted afterwards
    and takes no part in the estimate. Lines are summed per pay month and
    delay first, so all that follows works on a few rows per calendar month.
    """
    closing = month_number(as_date(closing_month))
    lines = unique_lines(payroll, "pay_date", "base_salary", "bonus", "posted_at").where("bonus is not null")
    posting = month_number(utc_date(F.col("posted_at")))
    sums = (lines.select(month_start(F.col("pay_date")).alias("pay_month"), (posting <= closing).alias("known"),
                         F.greatest(posting - month_number(F.col("pay_date")), F.lit(0)).alias("delay"), gross().alias("amount"))
            .groupBy("pay_month", "known", "delay").agg(F.sum("amount").alias("amount"))
            .withColumn("age", closing - month_number(F.col("pay_month"))).where("age >= 0").checkpoint())
    reached = sums.where("known").select("age", "amount", F.explode(F.sequence("delay", "age")).alias("delay"))
    into = reached.where("delay > 0").groupBy((F.col("delay") - 1).alias("delay")).agg(F.sum("amount").alias("after"))
    growth = reached.where("delay < age").groupBy("delay").agg(F.sum("amount").alias("before")).join(into, "delay")
    factor = F.when(F.col("before") == 0, 1.0).otherwise(F.col("after").cast("double") / F.col("before").cast("double"))
    to_come = growth.select(F.col("delay").alias("age"), F.product(factor).over(
        Window.orderBy(F.desc("delay"))).alias("factor"))  # a row per calendar month
    zero = F.lit(0).cast(MONEY_SUM)
    months = sums.groupBy("pay_month", "age").agg(
        F.sum(F.when(F.col("known"), F.col("amount"))).cast(MONEY_SUM).alias("posted"),
        F.coalesce(F.sum(F.when(~F.col("known"), F.col("amount"))).cast(MONEY_SUM), zero).alias("posted_later"))
    expected = F.col("posted").cast("double") * F.coalesce("factor", F.lit(1.0))
    return (months.where("posted is not null").join(to_come, "age", "left").withColumn("expected", expected)
            .select("pay_month", "posted", "expected", (F.col("expected") - F.col("posted").cast("double")).alias("still_to_post"),
                    "posted_later"))


def department_payroll_forecast(payroll: DataFrame, employees: DataFrame, departments: DataFrame, first_month) -> DataFrame:
    """Each department's gross pay expected in the twelve months from ``first_month``, beside last year's and the actual pay.

    A department's average month of the last year is carried on by the
    organisation's growth over the year before, and by how far each calendar
    month usually lies from the organisation's moving average. Growth and season
    come from the organisation's totals, as one department's are too few to
    tell them from chance. Only pay before ``first_month`` counts.
    """
    first = as_date(first_month)
    pay = department_monthly_payroll_trend(payroll, employees, departments).select(
        "department_id", (month_number(F.col("pay_month")) - month_number(first)).alias("month"),
        F.coalesce("total_gross", F.lit(0)).cast(MONEY_SUM).alias("pay")).checkpoint()
    known = pay.where("month < 0")

    # Everything about the organisation is a row per calendar month or less.
    total = known.groupBy("month").agg(F.sum("pay").cast("double").alias("pay"))
    near = lambda low, high: Window.orderBy("month").rangeBetween(low, high)
    average = (F.sum("pay").over(near(-6, 5)) + F.sum("pay").over(near(-5, 6))) / 24
    season = (total.select("month", "pay", average.alias("average"), F.count("*").over(near(-6, 6)).alias("months"))
              .where("months = 13 and average > 0").groupBy(F.pmod("month", F.lit(12)).alias("month"))
              .agg(F.avg(F.col("pay") / F.col("average")).alias("season")))
    year, before = (F.sum(F.when(F.col("month").between(a, a + 11), F.col("pay"))) for a in (-12, -24))
    growth = total.agg(F.least(-F.min("month"), F.lit(12)).alias("months"),
                       F.when((F.min("month") <= -24) & (year > 0) & (before > 0), year / before).otherwise(1.0).alias("growth"))
    last = payroll.agg((month_number(F.max("pay_date")) - month_number(first)).alias("last"))

    rows = (known.groupBy("department_id").agg(F.sum(F.when(F.col("month") >= -12, F.col("pay"))).cast("double").alias("year"))
            .crossJoin(F.broadcast(growth)).crossJoin(F.broadcast(last))
            .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11)))).join(F.broadcast(season), "month", "left"))
    ahead = (F.col("month") + (F.col("months") + 1) / 2) / 12
    forecast = (F.coalesce("year", F.lit(0.0)) / F.col("months") * F.pow("growth", ahead) * F.coalesce("season", F.lit(1.0)))
    zero = F.lit(0).cast(MONEY_SUM)
    return (rows.join(pay.select("department_id", (F.col("month") + 12).alias("month"), F.col("pay").alias("last_year")),
                      ["department_id", "month"], "left")
            .join(pay.select("department_id", "month", F.col("pay").alias("actual")), ["department_id", "month"], "left")
            .select("department_id", F.add_months(F.trunc(first, "month"), F.col("month")).alias("pay_month"),
                    forecast.alias("forecast"), F.coalesce("last_year", zero).alias("last_year"),
                    F.when(F.col("month") <= F.col("last"), F.coalesce("actual", zero)).alias("actual")))
