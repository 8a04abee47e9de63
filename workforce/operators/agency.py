"""Agency staff: which departments use them, how many at once, and what share of their pay each bears.

Agency staff are paid through one staff pool record. What links them to
departments are their placements on projects, each from a first to a last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import month_start
from workforce.operators.payroll import LINE_COLUMNS, gross, unique_lines
from workforce.operators.sequence import running
from workforce.schemas import MONEY_SUM


def placements(assignments: DataFrame, projects: DataFrame, departments: DataFrame) -> DataFrame:
    """``department_id``, ``first_day``, ``last_day`` (NULL while it runs) and how many placements share them.

    Copies of an assignment count once. One that ends before it starts, or
    whose project or department is unknown, is left out.
    """
    owner = (projects.select("project_id", "department_id")
             .join(departments.select("department_id"), "department_id", "left_semi"))
    return (assignments.dropDuplicates(["assignment_id"])
            .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
            .join(owner, "project_id")
            .groupBy("department_id", F.col("start_date").alias("first_day"), F.col("end_date").alias("last_day"))
            .agg(F.count("*").alias("placements")))


def peak_agency_staff(assignments: DataFrame, projects: DataFrame, departments: DataFrame) -> DataFrame:
    """The most placements each department had on one day, and the first such day.

    Starts and the days after ends are summed per department and day, so the
    running sum has at most one row per calendar day and department.
    """
    periods = placements(assignments, projects, departments)
    changes = periods.select("department_id", F.col("first_day").alias("day"), F.col("placements").alias("change")).union(
        periods.where("last_day is not null").select("department_id", F.date_add("last_day", 1), -F.col("placements")))
    at_once = F.sum("change").over(Window.partitionBy("department_id").orderBy("day"))
    return (changes.groupBy("department_id", "day").agg(F.sum("change").alias("change"))
            .select("department_id", "day", at_once.alias("at_once"))
            .groupBy("department_id").agg(F.max("at_once").alias("peak"), F.min_by("day", F.struct(-F.col("at_once"), "day")).alias("peak_day")))


def agency_days(periods: DataFrame, months: DataFrame) -> DataFrame:
    """Days of placement per department and each of the ``pay_month`` rows."""
    span = months.agg(F.min("pay_month").alias("low"), F.last_day(F.max("pay_month")).alias("high"))
    within = (periods.crossJoin(F.broadcast(span)).select(
        "department_id", "placements", F.greatest("first_day", "low").alias("a"),
        F.least(F.coalesce("last_day", "high"), "high").alias("b")).where("a <= b"))
    by_month = within.withColumn("pay_month", F.explode(F.sequence(month_start(F.col("a")), F.col("b"), F.expr("interval 1 month"))))
    days = F.datediff(F.least("b", F.last_day("pay_month")), F.greatest("a", "pay_month")) + 1
    return by_month.groupBy("pay_month", "department_id").agg(F.sum(days * F.col("placements")).alias("agency_days"))


def staff_pool_allocation(payroll: DataFrame, assignments: DataFrame, projects: DataFrame, departments: DataFrame,
                          pool_employee_id: int = 1) -> DataFrame:
    """Each month's pay of the staff pool record, shared by days of agency placement.

    Columns: ``pay_month``, ``department_id``, ``agency_days``, their ``share``
    of the month's, ``pool_gross`` and ``allocated_gross``. A department gets
    what the rounded running total of the month's shares grows by, so the
    parts differ from exact shares by less than a cent and add up exactly.
    The pay of a month without any placement stays with no department.
    """
    lines = unique_lines(payroll.where(F.col("employee_id") == F.lit(pool_employee_id)), *LINE_COLUMNS)
    pool = (lines.groupBy(month_start(F.col("pay_date")).alias("pay_month"))
            .agg(F.coalesce(F.sum(gross()), F.lit(0)).cast("decimal(24,2)").alias("pool_gross")))
    days = agency_days(placements(assignments, projects, departments), pool)
    total = days.groupBy("pay_month").agg(F.sum("agency_days").alias("all_days"))
    months = pool.join(total, "pay_month", "left")
    rows = running(days, "pay_month", ["department_id"], {"days_so_far": F.col("agency_days")}).join(months, "pay_month")
    cents = F.abs(F.col("pool_gross") * 100).cast("decimal(24,0)")

    def share_of(so_far):
        return F.call_function("div", cents * so_far.cast("decimal(12,0)"), F.col("all_days"))

    part = share_of(F.col("days_so_far")) - share_of(F.col("days_so_far") - F.col("agency_days"))
    allocated = F.signum("pool_gross").cast("int") * part.cast("decimal(24,0)") * F.lit("0.01").cast("decimal(3,2)")
    given = rows.select("pay_month", "department_id", "agency_days", (F.col("agency_days") / F.col("all_days")).alias("share"),
                        "pool_gross", allocated.cast(MONEY_SUM).alias("allocated_gross"))
    return given.unionByName(months.where("all_days is null").select(
        "pay_month", F.lit(None).cast("bigint").alias("department_id"), F.lit(0).cast("bigint").alias("agency_days"),
        F.lit(None).cast("double").alias("share"), "pool_gross", F.col("pool_gross").cast(MONEY_SUM).alias("allocated_gross")))


PEAK_AGENCY_STAFF_SQL = """
WITH a AS (
  SELECT DISTINCT ON (x.assignment_id) x.assignment_id, d.department_id, x.start_date, coalesce(x.end_date, DATE '9999-12-31') AS end_date
  FROM agency_assignments x JOIN projects p ON p.project_id = x.project_id
  JOIN departments d ON d.department_id = p.department_id
  WHERE x.end_date IS NULL OR x.end_date >= x.start_date
), c AS (
  SELECT s.department_id, s.start_date AS day, COUNT(*) AS n
  FROM (SELECT DISTINCT department_id, start_date FROM a) s
  JOIN a ON a.department_id = s.department_id AND s.start_date BETWEEN a.start_date AND a.end_date GROUP BY 1, 2
)
SELECT department_id, CAST(max(n) AS BIGINT) AS peak, arg_min(day, (-n, day)) AS peak_day FROM c GROUP BY 1
"""
