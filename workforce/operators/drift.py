"""How far the pay amounts of a month differ from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import month_start
from workforce.operators.payroll import unique_lines
from workforce.operators.sequence import running

AMOUNTS = ["base_salary", "bonus", "deductions", "tax"]


def payroll_drift(payroll: DataFrame) -> DataFrame:
    """The greatest difference of two months' distributions, per month and amount column.

    For any amount, the share of the month's lines up to it is set against
    the same share of the latest earlier month with lines; ``distance`` is the
    greatest difference, exact over all lines, and NULL if a month has only
    NULLs. ``null_share`` is the month's share of NULLs. Lines are counted per
    distinct amount before anything is ordered.
    """
    lines = unique_lines(payroll, "pay_date", *AMOUNTS)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("amount")) for c in AMOUNTS]))
    counts = (lines.select(month_start(F.col("pay_date")).alias("pay_month"), values.alias("v"))
              .groupBy("pay_month", "v.column_name", "v.amount").agg(F.count("*").alias("n")).checkpoint())
    months = counts.groupBy("pay_month", "column_name").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("amount").isNotNull(), F.col("n"))), F.lit(0)).alias("known"))
    in_order = Window.partitionBy("column_name").orderBy("pay_month")  # a row per calendar month
    pairs = months.withColumns({"compared_with": F.lag("pay_month").over(in_order), "known_before": F.lag("known").over(in_order)}
                               ).where("compared_with is not null")
    own = counts.where("amount is not null").select("pay_month", "column_name", "amount", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    earlier = own.withColumnRenamed("pay_month", "compared_with").join(
        pairs.select("pay_month", "column_name", "compared_with"), ["compared_with", "column_name"]).select(
        "pay_month", "column_name", "amount", "before", "now")
    both = (own.unionAll(earlier).groupBy("pay_month", "column_name", "amount")
            .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
            .withColumn("pair", F.struct("pay_month", "column_name")))
    shares = running(both.drop("pay_month", "column_name"), "pair", ["amount"],
                     {"now_up_to": F.col("now"), "before_up_to": F.col("before")})
    apart = F.abs(F.col("now_up_to") / F.col("known") - F.col("before_up_to") / F.col("known_before"))
    distance = (shares.select("pair.*", "now_up_to", "before_up_to").join(pairs, ["pay_month", "column_name"])
                .where("known > 0 and known_before > 0").groupBy("pay_month", "column_name").agg(F.max(apart).alias("distance")))
    return pairs.join(distance, ["pay_month", "column_name"], "left").select(
        "pay_month", "column_name", "compared_with", "distance", (1 - F.col("known") / F.col("lines")).alias("null_share"))
