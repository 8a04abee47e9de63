"""Monthly department payroll totals kept current as pay lines arrive.

The store holds its own copy of the pay lines and the totals, both by pay
month. Applying a batch appends its new lines only (a re-posted copy is
known by its payroll_id) and writes the totals of the months they fall in
anew; one commit publishes both. Nothing stored is rewritten, so a stop at
any point loses nothing, and applying the same batch twice changes nothing.
Late postings simply touch an older month again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.expressions import month_start
from workforce.operators.payroll import LINE_COLUMNS, department_month_totals, employee_month_pay, unique_lines
from workforce.schemas import PAYROLL
from workforce.session import checkpoint_root, join_path, path_exists
from workforce.sources.batches import BatchStore
from workforce.sources.tables import by_month_slices


TOTALS_COLUMNS = ["department_id", "pay_month", "employees_paid", "total_gross",
                  "total_deductions", "total_net"]
TOTALS_SCHEMA = ("department_id long, pay_month date, employees_paid long, total_gross decimal(38,2), "
                 "total_deductions decimal(38,2), total_net decimal(38,2)")


class PayrollMonthStore:
    def __init__(self, spark: SparkSession, root: str, employees: DataFrame, departments: DataFrame):
        self.spark = spark
        self.root = root
        self.employees = employees
        self.departments = departments
        self.store = BatchStore(spark, root)
        self.progress_path = join_path(root, "progress")
        checkpoint_root(spark)

    def apply(self, new_lines: DataFrame) -> int:
        """Merge a batch of pay lines; returns the number of months touched.

        Fails if another writer has changed the store meanwhile; the batch can then be applied again.
        """
        self.store.start()
        cols = [f.name for f in PAYROLL.fields]
        batch = unique_lines(new_lines, *cols).withColumn("pay_month", month_start(F.col("pay_date")))
        months = [r[0] for r in new_lines.select(month_start(F.col("pay_date"))).distinct().collect()]
        in_months = F.col("pay_month").isin(months)
        stored = self.store.every("lines")
        if stored is not None:
            batch = batch.join(stored.where(in_months).select("payroll_id"), "payroll_id", "left_anti")
        lines = self.store.write(by_month_slices(batch.select(*cols, "pay_month")), "lines", "pay_month")
        months = [r[0] for r in lines.select("pay_month").distinct().collect()]
        if not months:
            return 0
        if stored is not None:
            lines = lines.unionByName(stored.where(F.col("pay_month").isin(months)).select(lines.columns))
        totals = department_month_totals(
            employee_month_pay(lines.select("payroll_id", *LINE_COLUMNS)),
            self.employees, self.departments)
        self.store.write(totals.select(*TOTALS_COLUMNS).repartition("pay_month"), "totals", "pay_month")
        self.store.commit()
        return len(months)

    def totals(self) -> DataFrame:
        df = self.store.latest("totals")
        if df is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return df.select(*[F.col(c) for c in TOTALS_COLUMNS]).withColumn(
            "pay_month", F.col("pay_month").cast("date"))

    def progress(self):
        if not path_exists(self.spark, self.progress_path):
            return None
        row = self.spark.read.parquet(self.progress_path).agg(F.max("posted_through")).first()
        return row[0] if row else None

    def record_progress(self, through: dt.datetime) -> None:
        self.spark.createDataFrame([(through,)], "posted_through timestamp").write.mode(
            "append").parquet(self.progress_path)


def close_months(spark: SparkSession, payroll: DataFrame, employees: DataFrame,
                 departments: DataFrame, root: str, cutoffs: list[dt.datetime]) -> DataFrame:
    """Run the month close once per cutoff, each run taking the lines posted
    since the previous run, and return the stored summary.

    Progress (the posted_at reached) is recorded after each run; a re-run
    starts from the recorded point and repeats no line.
    """
    store = PayrollMonthStore(spark, root, employees, departments)
    for cutoff in [*cutoffs, None]:
        done = store.progress()
        batch = payroll
        if done is not None:
            batch = batch.where(F.col("posted_at") > F.lit(done))
        if cutoff is not None:
            batch = batch.where(F.col("posted_at") <= F.lit(cutoff))
            store.apply(batch)
            store.record_progress(cutoff)
        else:
            through = batch.agg(F.max("posted_at")).first()[0]
            if through is not None:
                store.apply(batch)
                store.record_progress(through)
    return store.totals()
