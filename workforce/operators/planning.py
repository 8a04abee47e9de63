"""Department planning: budget tests, headcount advice, salary standing.

Calculators that the original ran for one department per call run here for
every department in one job. Aggregates are computed per department with
partial aggregation and joined to the department list, so departments
without staff still get their row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import (dec, full_name, is_active, money_mean,
                                             norm_status, norm_text, pct_lit, tenure_months)
from workforce.operators.ranking import percent_rank_col, value_positions
from workforce.schemas import MONEY, MONEY_AVG, MONEY_SUM

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _requested(departments: DataFrame, department_id) -> DataFrame:
    """The department rows to report: all, or exactly the one id asked for."""
    listed = departments.select("department_id", "budget", F.lit(True).alias("listed"))
    if department_id is None:
        return listed
    spark: SparkSession = departments.sparkSession
    ids = spark.range(1).select(F.lit(department_id).cast("bigint").alias("department_id"))
    return ids.join(listed, "department_id", "left")


def _active_staff(employees: DataFrame) -> DataFrame:
    return employees.where(is_active() & F.col("department_id").isNotNull())


def budget_compliance(employees: DataFrame, departments: DataFrame, pct,
                      department_id=None) -> DataFrame:
    """Proposed raise of active salaries tested against each budget."""
    current = (_active_staff(employees).groupBy("department_id")
               .agg(F.sum("salary").cast(MONEY_SUM).alias("current_total_salary")))
    rows = (_requested(departments, department_id).join(current, "department_id", "left")
            .withColumn("current_total_salary", F.when(F.col("listed"), F.col("current_total_salary"))))
    proposed = (F.col("current_total_salary") * (F.lit(1) + pct_lit(pct) / F.lit(100))).cast(MONEY_SUM)
    budget = F.when(F.col("current_total_salary").isNotNull(), F.col("budget"))
    out = rows.select("department_id", "current_total_salary",
                      proposed.alias("proposed_total_salary"),
                      budget.alias("department_budget"))
    p, b = F.col("proposed_total_salary"), F.col("department_budget")
    return out.select(
        "*",
        F.when(p > b * dec("0.9", 2, 1), "Warning: Exceeds 90% of Budget")
         .when(p > b * dec("0.8", 2, 1), "Caution: Exceeds 80% of Budget")
         .otherwise("Within Safe Limits").alias("budget_status"),
        F.when(p > b, 0).otherwise(1).cast("int").alias("is_within_budget"))


def active_project_counts(projects: DataFrame) -> DataFrame:
    """Projects whose status, trimmed and case-folded, is 'active', per department."""
    return (projects.where(norm_status(F.col("status")) == "active")
            .groupBy("department_id").agg(F.count("*").alias("active_projects")))


def _recommendation(rec, n):
    return (F.when(rec > n, "Recommend Hiring")
            .when(rec < n, "Recommend Reducing Staff")
            .otherwise("HeadCount appears optimal"))


def optimal_headcount(employees: DataFrame, departments: DataFrame, projects: DataFrame,
                      department_id=None, as_written: bool = False) -> DataFrame:
    """Workload score and hire-or-reduce advice per department.

    The workload is active projects times ten, integer-divided by the
    active headcount; what the budget affords caps any growth. With
    ``as_written`` the original's behaviour is kept: projects are counted
    over the whole company, the lowest band is unreachable and departments
    without active staff get no figures.
    """
    staff = (_active_staff(employees).groupBy("department_id")
             .agg(F.count("*").alias("n"), money_mean(F.col("salary")).alias("avg_salary")))
    rows = _requested(departments, department_id).join(staff, "department_id", "left")
    if as_written:
        company = active_project_counts(projects).agg(
            F.coalesce(F.sum("active_projects"), F.lit(0)).alias("active_projects"))
        rows = rows.crossJoin(F.broadcast(company))
    else:
        rows = rows.join(active_project_counts(projects), "department_id", "left")
    n = F.col("n")
    ap = F.coalesce(F.col("active_projects"), F.lit(0))
    known = F.coalesce("listed", F.lit(False))
    staffed = known & (F.coalesce(n, F.lit(0)) > 0)
    rows = rows.withColumn("_ap", ap)
    score = F.when(staffed, F.expr("(_ap * 10) div n").cast("bigint"))
    afford = F.floor(F.try_divide("budget", F.col("avg_salary") * dec("1.1", 2, 1))).cast("bigint")
    s = F.col("workload_score")
    if as_written:
        rec = (F.when(s > 150, F.least(n + 2, afford))
               .when(s > 120, F.least(n + 1, afford))
               .when(s < 80, F.greatest(n - 1, F.lit(1)))
               .otherwise(n))
        out = rows.select(
            "department_id",
            F.when(staffed, n).cast("bigint").alias("current_head_count"),
            F.when(staffed, F.col("avg_salary")).alias("avg_salary"),
            F.when(staffed, F.col("budget")).alias("total_budget"),
            score.alias("workload_score"), "budget", "n", "listed")
        out = out.withColumn("recommended_head_count",
                             F.when(staffed, rec).cast("bigint"))
    else:
        rec = (F.when(s > 150, F.least(n + 2, afford))
               .when(s > 120, F.least(n + 1, afford))
               .when(s >= 80, n)
               .when(s >= 50, F.greatest(n - 1, F.lit(1)))
               .otherwise(F.greatest(n - 2, F.lit(1))))
        out = rows.select(
            "department_id",
            F.when(known, F.coalesce(n, F.lit(0))).cast("bigint").alias("current_head_count"),
            F.when(staffed, F.col("avg_salary")).alias("avg_salary"),
            F.col("budget").alias("total_budget"),
            F.when(staffed, score).when(known, F.lit(100)).cast("bigint").alias("workload_score"),
            "budget", "n", "listed")
        out = out.withColumn("recommended_head_count",
                             F.when(staffed, rec).when(known, F.lit(0)).cast("bigint"))
    return out.select(
        "department_id", "current_head_count", F.col("avg_salary").cast(MONEY).alias("avg_salary"),
        F.col("total_budget").cast(MONEY).alias("total_budget"), "workload_score",
        "recommended_head_count",
        _recommendation(F.col("recommended_head_count"), F.col("current_head_count")).alias("recommendation"))


def workforce_plan(employees: DataFrame, departments: DataFrame, projects: DataFrame,
                   pct) -> DataFrame:
    """Headcount advice and the budget test of a raise, one row per department."""
    head = optimal_headcount(employees, departments, projects)
    budget = budget_compliance(employees, departments, pct).select(
        "department_id", "proposed_total_salary", "budget_status", "is_within_budget")
    dept_budget = departments.select("department_id", "budget")
    n, rec, prop = (F.col("current_head_count"), F.col("recommended_head_count"),
                    F.col("proposed_total_salary"))
    cents = (prop * 100).cast("decimal(38,0)") * rec
    rounded = F.call_function("div", 2 * cents + n, 2 * n)  # half up, from whole cents
    planned = F.when(n > 0, (rounded.cast("decimal(20,0)") * dec("0.01", 3, 2)).cast(MONEY_SUM))
    return (head.join(budget, "department_id").join(dept_budget, "department_id")
            .select("department_id", "current_head_count", "workload_score",
                    "recommended_head_count", "recommendation", "proposed_total_salary",
                    "budget_status", "is_within_budget", planned.alias("planned_cost"), "budget")
            .withColumn("planned_within_budget", F.col("planned_cost") <= F.col("budget"))
            .drop("budget"))


def _population(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Active employees whose department exists."""
    return (employees.where(is_active())
            .join(departments.select("department_id", "department_name"), "department_id"))


def retention_risk(employees: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Leaving risk from salary standing in the department and tenure.

    The salary percentile is an exact percent rank computed with the
    distributed ranking of ``value_positions``, so a very large department
    is ranked by many tasks, not one.
    """
    pop = _population(employees, departments)
    pos = value_positions(pop, "department_id", "salary")
    dept_avg = (pop.groupBy("department_id")
                .agg(F.avg("salary").cast(MONEY_AVG).alias("dept_avg_salary")))
    months = tenure_months(F.col("hire_date"), as_of)
    ranked = (pop.join(pos.select("department_id", "salary", "n_before", "n_group"),
                       ["department_id", "salary"])
              .join(dept_avg, "department_id"))
    pr = percent_rank_col(F.col("n_before"), F.col("n_group"))
    transition = F.when(months.between(12, 24) | months.between(36, 48), 1).otherwise(0)
    out = ranked.select(
        "employee_id", full_name().alias("employee_name"), "department_name", "hire_date",
        "salary", "dept_avg_salary", pr.alias("salary_percentile"),
        months.alias("tenure_months"), transition.cast("int").alias("in_common_transition_period"),
        "department_id")
    p, t = F.col("salary_percentile"), F.col("in_common_transition_period") == 1
    risk = (F.when((p < 0.3) & t, "High Risk").when((p < 0.5) & t, "Medium Risk")
            .when(p < 0.3, "Potential Risk").otherwise("Low Risk"))
    return out.withColumn("retention_risk", risk)


RETENTION_RISK_COLUMNS = ["employee_id", "employee_name", "department_name", "hire_date", "salary",
                          "dept_avg_salary", "salary_percentile", "tenure_months",
                          "in_common_transition_period", "retention_risk"]


def retention_risk_summary(employees: DataFrame, departments: DataFrame,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active employees per department and retention risk label."""
    return (retention_risk(employees, departments, as_of)
            .groupBy("department_id", "retention_risk")
            .agg(F.count("*").alias("employees"),
                 money_mean(F.col("salary")).alias("avg_salary")))


def retention_risk_backtest(employees: DataFrame, departments: DataFrame, later: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many employees of each retention risk label are gone or inactive in a ``later`` table."""
    stays = later.where(is_active()).select("employee_id", F.lit(True).alias("stays")).distinct()
    return (retention_risk(employees, departments, as_of).select("employee_id", "retention_risk")
            .join(stays, "employee_id", "left").groupBy("retention_risk")
            .agg(F.count("*").alias("employees"), F.count_if(F.col("stays").isNull()).alias("leavers"))
            .withColumn("leaving_rate", F.col("leavers") / F.col("employees")))


def pay_equity_review(employees: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF, gap_pct=20) -> DataFrame:
    """Active employees' salaries against their department's straight line of salary over tenure.

    Without different tenures in a department, its mean salary is expected.
    """
    paid = (_population(employees, departments).where("salary > 0")
            .select("employee_id", "department_id",
                    (F.lit(as_of.year) - F.year("hire_date")).cast("int").alias("tenure_years"), "salary"))
    pay, years = F.col("salary").cast("double"), F.col("tenure_years").cast("double")
    lines = paid.groupBy("department_id").agg(
        F.avg(pay).alias("mean_pay"), F.avg(years).alias("mean_years"), F.regr_slope(pay, years).alias("slope"))
    expected = F.col("mean_pay") + F.coalesce("slope", F.lit(0.0)) * (years - F.col("mean_years"))
    return (paid.join(lines, "department_id").withColumn("expected_salary", expected)
            .select("employee_id", "department_id", "tenure_years", "salary", "expected_salary",
                    (F.col("expected_salary") - pay > F.col("expected_salary") * F.lit(float(gap_pct) / 100)).alias("underpaid")))


def department_salary_quantiles(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Exact lower-nearest-rank quartiles and median of active salaries."""
    pop = _population(employees, departments)
    pos = value_positions(pop, "department_id", "salary")
    cum = F.col("n_before") + F.col("n_at")

    def q(frac):
        need = F.greatest(F.ceil(F.col("n_group") * F.lit(frac)), F.lit(1))
        return F.min(F.when(cum >= need, F.col("salary")))

    return (pos.groupBy("department_id")
            .agg(F.first("n_group").alias("employee_count"),
                 F.min("salary").alias("min_salary"), q(0.25).alias("p25_salary"),
                 q(0.5).alias("median_salary"), q(0.75).alias("p75_salary"),
                 F.max("salary").alias("max_salary"))
            .select("department_id", F.col("employee_count").cast("bigint"),
                    *[F.col(c).cast(MONEY).alias(c) for c in
                      ["min_salary", "p25_salary", "median_salary", "p75_salary", "max_salary"]]))


def approx_department_salary_quantiles(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Salary quartiles from counts by salary band, without ordering all staff.

    A first count finds the bands that hold a department's quartiles, a
    second one counts the single salaries of those bands only. Bands are
    steps of a 64th of a power of two, so a department has a few hundred at
    most. The quartiles are exact, whatever the department's size.
    """
    cents = (F.col("salary") * 100).cast("long")
    size = F.greatest(F.floor(F.log2(F.abs(cents) + 1)) - 6, F.lit(0)).cast("int")
    staff = _population(employees, departments).select("department_id", "salary", F.struct(
        F.signum(cents).alias("sign"), (F.signum(cents) * size).alias("size"), F.floor(cents / F.pow(F.lit(2), size)).alias("step")).alias("band"))
    running_count = Window.partitionBy("department_id").orderBy("band")
    bands = (staff.groupBy("department_id", "band").agg(F.count("*").alias("n"))
             .withColumn("up_to", F.sum("n").over(running_count))
             .withColumn("employee_count", F.sum("n").over(Window.partitionBy("department_id"))))
    quartiles = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("employee_count") * q).alias("rank"))
                                    for q, name in ((0.25, "p25"), (0.5, "median"), (0.75, "p75"))]))
    held = (bands.withColumn("q", quartiles).where((F.col("q.rank") <= F.col("up_to")) & (F.col("q.rank") > F.col("up_to") - F.col("n")))
            .select("department_id", "band", "employee_count", "q.name", (F.col("q.rank") - F.col("up_to") + F.col("n")).alias("rank")))
    salaries = (staff.join(held.select("department_id", "band").distinct(), ["department_id", "band"], "left_semi")
                .groupBy("department_id", "band", "salary").agg(F.count("*").alias("n"))
                .withColumn("up_to", F.sum("n").over(Window.partitionBy("department_id", "band").orderBy("salary"))))
    found = held.join(salaries, ["department_id", "band"]).where("up_to >= rank")
    return found.groupBy("department_id").agg(
        F.first("employee_count").cast("bigint").alias("employee_count"),
        *[F.min(F.when(F.col("name") == name, F.col("salary"))).cast(MONEY).alias(f"{name}_salary") for name in ("p25", "median", "p75")])


def top_earners_by_department(employees: DataFrame, departments: DataFrame, k: int = 5) -> DataFrame:
    """The k best-paid active employees of each department, ties included."""
    pop = (employees.where(is_active())
           .join(departments.select("department_id"), "department_id", "left_semi"))
    pos = value_positions(pop, "department_id", "salary", descending=True)
    top = (pos.where(F.col("n_before") < k)
           .select("department_id", "salary", (F.col("n_before") + 1).cast("int").alias("salary_rank")))
    return (pop.join(top, ["department_id", "salary"])
            .select("department_id", "employee_id", "salary", "salary_rank"))


def department_name_conflicts(departments: DataFrame) -> DataFrame:
    """Departments whose name, ignoring case and trailing spaces, is shared."""
    named = departments.select("department_id", "department_name",
                               norm_text(F.col("department_name")).alias("normalized_name"))
    shared = (named.groupBy("normalized_name").agg(F.count("*").alias("departments"))
              .where(F.col("departments") > 1))
    return named.join(shared, "normalized_name").select(
        "department_id", "department_name", "normalized_name", "departments")


def active_projects_by_department(projects: DataFrame, departments: DataFrame) -> DataFrame:
    """Projects per department and normalised status; flags unknown departments."""
    counts = (projects.groupBy("department_id",
                               F.coalesce(norm_status(F.col("status")), F.lit("unknown")).alias("status"))
              .agg(F.count("*").alias("projects")))
    known = departments.select("department_id", F.lit(True).alias("_known")).distinct()
    return (counts.join(known, "department_id", "left")
            .select("department_id", "status",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known"), "projects"))


# The same results as plain SQL in the relational shape (self-join for the salary
# standing), for the registered parameters: a 10% raise, reference date
# 2025-01-01, top 5 earners.

RETENTION_RISK_SQL = """
WITH pop AS (
  SELECT e.*, d.department_name FROM employees e
  JOIN departments d ON d.department_id = e.department_id WHERE e.is_active
), sal AS (
  SELECT a.employee_id,
         CAST(CAST((2 * CAST(SUM(b.salary) * 1000000 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))
              AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS dept_avg_salary,
         COUNT(*) FILTER (WHERE b.salary < a.salary) AS below, COUNT(*) AS n
  FROM pop a JOIN pop b ON a.department_id = b.department_id
  GROUP BY a.employee_id
), t AS (
  SELECT p.*, s.dept_avg_salary,
         CASE WHEN s.n = 1 THEN 0.0 ELSE CAST(s.below AS DOUBLE) / (s.n - 1) END AS salary_percentile,
         CAST(12 * (2025 - year(p.hire_date)) + 1 - month(p.hire_date) AS INTEGER) AS tenure_months
  FROM pop p JOIN sal s ON s.employee_id = p.employee_id
)
SELECT employee_id, first_name || ' ' || last_name AS employee_name, department_name, hire_date, salary,
       dept_avg_salary, salary_percentile, tenure_months,
       CASE WHEN tenure_months BETWEEN 12 AND 24 OR tenure_months BETWEEN 36 AND 48 THEN 1 ELSE 0 END
         AS in_common_transition_period,
       CASE WHEN salary_percentile < 0.3 AND (tenure_months BETWEEN 12 AND 24 OR tenure_months BETWEEN 36 AND 48) THEN 'High Risk'
            WHEN salary_percentile < 0.5 AND (tenure_months BETWEEN 12 AND 24 OR tenure_months BETWEEN 36 AND 48) THEN 'Medium Risk'
            WHEN salary_percentile < 0.3 THEN 'Potential Risk' ELSE 'Low Risk' END AS retention_risk
FROM t
"""

RETENTION_RISK_SUMMARY_SQL = f"""
WITH r AS ({RETENTION_RISK_SQL}), k AS (
  SELECT r.*, e.department_id FROM r JOIN employees e ON e.employee_id = r.employee_id
)
SELECT department_id, retention_risk, CAST(COUNT(*) AS BIGINT) AS employees,
       CAST(CAST((2 * CAST(SUM(salary) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(18,2)) AS avg_salary
FROM k GROUP BY 1, 2
"""

BUDGET_COMPLIANCE_SQL = """
WITH c AS (
  SELECT department_id, SUM(salary) AS cur FROM employees WHERE is_active GROUP BY 1
), r AS (
  SELECT d.department_id, CAST(c.cur AS DECIMAL(38,2)) AS current_total_salary,
         CAST(c.cur * 1.1 AS DECIMAL(38,2)) AS proposed_total_salary,
         CASE WHEN c.cur IS NOT NULL THEN d.budget END AS department_budget
  FROM departments d LEFT JOIN c ON c.department_id = d.department_id
)
SELECT *, CASE WHEN proposed_total_salary > department_budget * 0.9 THEN 'Warning: Exceeds 90% of Budget'
               WHEN proposed_total_salary > department_budget * 0.8 THEN 'Caution: Exceeds 80% of Budget'
               ELSE 'Within Safe Limits' END AS budget_status,
          CAST(CASE WHEN proposed_total_salary > department_budget THEN 0 ELSE 1 END AS INTEGER) AS is_within_budget
FROM r
"""

_HEADCOUNT_BASE = """
WITH s AS (
  SELECT department_id, COUNT(*) AS n,
         CAST(CAST((2 * CAST(SUM(salary) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0))
              * 0.01 AS DECIMAL(18,2)) AS avg_salary
  FROM employees WHERE is_active AND department_id IS NOT NULL GROUP BY 1
), p AS (
  SELECT department_id, COUNT(*) AS ap FROM projects WHERE lower(trim(status)) = 'active' GROUP BY 1
), cp AS (SELECT COUNT(*) AS ap FROM projects WHERE lower(trim(status)) = 'active')
"""

OPTIMAL_HEADCOUNT_SQL = _HEADCOUNT_BASE + """
, x AS (
  SELECT d.department_id, d.budget, coalesce(s.n, 0) AS n, s.avg_salary,
         CASE WHEN coalesce(s.n, 0) = 0 THEN 100 ELSE (coalesce(p.ap, 0) * 10) // s.n END AS score,
         CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(floor(d.budget / (s.avg_salary * 1.1)) AS BIGINT) END AS afford
  FROM departments d LEFT JOIN s ON s.department_id = d.department_id
  LEFT JOIN p ON p.department_id = d.department_id
), y AS (
  SELECT *, CASE WHEN n = 0 THEN 0
                 WHEN score > 150 THEN least(n + 2, afford)
                 WHEN score > 120 THEN least(n + 1, afford)
                 WHEN score >= 80 THEN n
                 WHEN score >= 50 THEN greatest(n - 1, 1)
                 ELSE greatest(n - 2, 1) END AS rec
  FROM x
)
SELECT department_id, CAST(n AS BIGINT) AS current_head_count, avg_salary, budget AS total_budget,
       CAST(score AS BIGINT) AS workload_score, CAST(rec AS BIGINT) AS recommended_head_count,
       CASE WHEN rec > n THEN 'Recommend Hiring' WHEN rec < n THEN 'Recommend Reducing Staff'
            ELSE 'HeadCount appears optimal' END AS recommendation
FROM y
"""

OPTIMAL_HEADCOUNT_AS_WRITTEN_SQL = _HEADCOUNT_BASE + """
, x AS (
  SELECT d.department_id, d.budget, s.n, s.avg_salary,
         (cp.ap * 10) // s.n AS score,
         CAST(floor(d.budget / (s.avg_salary * 1.1)) AS BIGINT) AS afford
  FROM departments d JOIN s ON s.department_id = d.department_id CROSS JOIN cp
), y AS (
  SELECT *, CASE WHEN score > 150 THEN least(n + 2, afford)
                 WHEN score > 120 THEN least(n + 1, afford)
                 WHEN score < 80 THEN greatest(n - 1, 1)
                 ELSE n END AS rec
  FROM x
)
SELECT d.department_id, CAST(y.n AS BIGINT) AS current_head_count, y.avg_salary,
       y.budget AS total_budget, CAST(y.score AS BIGINT) AS workload_score,
       CAST(y.rec AS BIGINT) AS recommended_head_count,
       CASE WHEN y.rec > y.n THEN 'Recommend Hiring' WHEN y.rec < y.n THEN 'Recommend Reducing Staff'
            ELSE 'HeadCount appears optimal' END AS recommendation
FROM departments d LEFT JOIN y ON y.department_id = d.department_id
"""

WORKFORCE_PLAN_SQL = f"""
WITH h AS ({OPTIMAL_HEADCOUNT_SQL}), b AS ({BUDGET_COMPLIANCE_SQL}), j AS (
  SELECT h.department_id, h.current_head_count, h.workload_score, h.recommended_head_count,
         h.recommendation, b.proposed_total_salary, b.budget_status, b.is_within_budget,
         CASE WHEN h.current_head_count > 0 THEN
           CAST(b.proposed_total_salary * 100 AS HUGEINT) * h.recommended_head_count * 10
                // h.current_head_count END AS mills,
         d.budget
  FROM h JOIN b ON b.department_id = h.department_id JOIN departments d ON d.department_id = h.department_id
)
SELECT department_id, current_head_count, workload_score, recommended_head_count, recommendation,
       proposed_total_salary, budget_status, is_within_budget,
       CAST(CAST((mills + 5) // 10 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS planned_cost,
       CAST(CAST((mills + 5) // 10 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) <= budget AS planned_within_budget
FROM j
"""

DEPARTMENT_SALARY_QUANTILES_SQL = """
WITH pop AS (
  SELECT e.department_id, e.salary,
         ROW_NUMBER() OVER (PARTITION BY e.department_id ORDER BY e.salary) AS i,
         COUNT(*) OVER (PARTITION BY e.department_id) AS n
  FROM employees e JOIN departments d ON d.department_id = e.department_id WHERE e.is_active
)
SELECT department_id, CAST(max(n) AS BIGINT) AS employee_count, min(salary) AS min_salary,
       min(salary) FILTER (WHERE i >= 0.25 * n) AS p25_salary,
       min(salary) FILTER (WHERE i >= 0.5 * n) AS median_salary,
       min(salary) FILTER (WHERE i >= 0.75 * n) AS p75_salary,
       max(salary) AS max_salary
FROM pop GROUP BY department_id
"""

TOP_EARNERS_BY_DEPARTMENT_SQL = """
WITH pop AS (
  SELECT e.department_id, e.employee_id, e.salary
  FROM employees e JOIN departments d ON d.department_id = e.department_id WHERE e.is_active
), r AS (
  SELECT a.department_id, a.employee_id, a.salary,
         CAST(1 + (SELECT COUNT(*) FROM pop b WHERE b.department_id = a.department_id
                   AND b.salary > a.salary) AS INTEGER) AS salary_rank
  FROM pop a
)
SELECT * FROM r WHERE salary_rank <= 5
"""

DEPARTMENT_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT department_id, department_name, lower(rtrim(department_name)) AS normalized_name
           FROM departments),
c AS (SELECT normalized_name, COUNT(*) AS departments FROM n GROUP BY 1 HAVING COUNT(*) > 1)
SELECT n.department_id, n.department_name, n.normalized_name, CAST(c.departments AS BIGINT) AS departments
FROM n JOIN c USING (normalized_name)
"""

ACTIVE_PROJECTS_BY_DEPARTMENT_SQL = """
SELECT p.department_id, coalesce(lower(trim(p.status)), 'unknown') AS status,
       bool_or(d.department_id IS NOT NULL) AS known, CAST(COUNT(*) AS BIGINT) AS projects
FROM projects p LEFT JOIN departments d ON d.department_id = p.department_id
GROUP BY 1, 2
"""
