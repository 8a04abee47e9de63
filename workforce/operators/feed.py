"""The employee change feed: validation, merge, point-in-time views, history.

The feed carries full row images. An INSERT or UPDATE makes the employee's
row equal to its image and a DELETE removes the employee, so the state of
an employee after a set of events is decided by the last valid event in
(changed_at, update_id) order alone. The merge is therefore one
aggregation (the greatest event per employee, with map-side partial
aggregation for employees that change often) and one join with the
snapshot; only the history-style outputs need the ordered sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import (audit_value, is_active, month_start,
                                             null_as_zero_differs, utc_date)
from workforce.operators.sequence import neighbours
from workforce.schemas import EMPLOYEES

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEES.fields]
IMAGE_COLUMNS = [c for c in EMPLOYEE_COLUMNS if c != "employee_id"]

# Reasons an event cannot be applied, in the order they are checked.
REASONS = ["missing_first_name", "missing_last_name", "missing_hire_date", "missing_salary",
           "name_too_long", "unknown_department"]


def unique_events(updates: DataFrame) -> DataFrame:
    """The feed with re-delivered copies (same update_id) removed."""
    return updates.dropDuplicates(["update_id"])


def with_reason(events: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule an event breaks, NULL if it can be applied."""
    known = departments.select(F.col("department_id").alias("_dept"),
                               F.lit(True).alias("_known")).distinct()
    joined = events.join(known, events["department_id"] == known["_dept"], "left")
    reason = (F.when(F.col("op") == "DELETE", F.lit(None))
              .when(F.col("first_name").isNull(), "missing_first_name")
              .when(F.col("last_name").isNull(), "missing_last_name")
              .when(F.col("hire_date").isNull(), "missing_hire_date")
              .when(F.col("salary").isNull(), "missing_salary")
              .when((F.length("first_name") > 50) | (F.length("last_name") > 50), "name_too_long")
              .when(F.col("department_id").isNotNull() & F.col("_known").isNull(), "unknown_department"))
    return joined.withColumn("reason", reason).drop("_dept", "_known")


def applied_events(updates: DataFrame, departments: DataFrame, at=None) -> DataFrame:
    """Distinct valid events, optionally only those changed at or before ``at``."""
    events = unique_events(updates)
    if at is not None:
        events = events.where(F.col("changed_at") <= F.lit(at))
    return with_reason(events, departments).where(F.col("reason").isNull()).drop("reason")


def feed_event_quarantine(updates: DataFrame, departments: DataFrame) -> DataFrame:
    """Events that cannot be applied, with the first rule they break."""
    return (with_reason(unique_events(updates), departments)
            .where(F.col("reason").isNotNull())
            .select("update_id", "employee_id", "changed_at", "reason"))


def last_events(events: DataFrame) -> DataFrame:
    """Per employee the last event as ``change``; changes compare by (changed_at, update_id)."""
    return events.groupBy("employee_id").agg(
        F.max(F.struct("changed_at", "update_id", "op", *[F.col(c) for c in IMAGE_COLUMNS])).alias("change"))


def rows_after(changes: DataFrame) -> DataFrame:
    """The employee rows that last events leave behind; none after a DELETE."""
    return changes.where("change.op <> 'DELETE'").select("employee_id", *[F.col(f"change.{c}") for c in IMAGE_COLUMNS])


def merge_events(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Apply already validated events to a snapshot.

    The greatest (changed_at, update_id) event per employee decides: a
    DELETE removes the employee, any other op replaces the row with the
    image. Untouched employees keep their snapshot row.
    """
    last = (events.groupBy("employee_id")
            .agg(F.max(F.struct("changed_at", "update_id", "op",
                                *[F.col(c) for c in IMAGE_COLUMNS])).alias("_e")))
    merged = snapshot.join(last, "employee_id", "full_outer")
    touched = F.col("_e").isNotNull()
    out = merged.where(~touched | (F.col("_e.op") != "DELETE"))
    return out.select("employee_id", *[
        F.when(touched, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS])


def employee_change_merge(employees: DataFrame, updates: DataFrame,
                          departments: DataFrame) -> DataFrame:
    """The employee master after every valid event of the feed."""
    return merge_events(employees, applied_events(updates, departments))


def employee_snapshot_as_of(employees: DataFrame, updates: DataFrame, departments: DataFrame,
                            at) -> DataFrame:
    """The employee master as it stood at instant ``at``."""
    return merge_events(employees, applied_events(updates, departments, at))


def sequence_of(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Snapshot rows and validated events per employee, with their neighbours.

    Snapshot rows enter as events with op 'SNAPSHOT' and no changed_at, so
    they sort first. Each row gets ``_prev`` and ``_next`` (op, changed_at,
    salary, department_id and is_active of the adjacent row) and ``_run``
    (versions so far: snapshot rows and images, not DELETEs).
    """
    snap = snapshot.select(
        "employee_id", F.lit(None).cast("bigint").alias("update_id"),
        F.lit("SNAPSHOT").alias("op"), *IMAGE_COLUMNS,
        F.lit(None).cast("string").alias("changed_by"),
        F.lit(None).cast("timestamp").alias("changed_at"))
    ev = events.select("employee_id", "update_id", "op", *IMAGE_COLUMNS, "changed_by", "changed_at")
    rows = snap.unionByName(ev)
    # Neighbours carry only what the history and the transitions read.
    carry = ["op", "changed_at", "salary", "department_id", "is_active"]
    return neighbours(rows, "employee_id", ["changed_at", "update_id"], carry,
                      weight=F.when(F.col("op") != "DELETE", 1).otherwise(0))


def event_sequence(employees: DataFrame, updates: DataFrame, departments: DataFrame) -> DataFrame:
    return sequence_of(employees, applied_events(updates, departments))


def employee_history_intervals(employees: DataFrame, updates: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Validity interval of every row version of every employee."""
    seq = event_sequence(employees, updates, departments)
    return (seq.where(F.col("op") != "DELETE")
            .select(F.col("_run").cast("int").alias("version"),
                    F.col("changed_at").alias("valid_from"),
                    F.col("_next.changed_at").alias("valid_to"),
                    *EMPLOYEE_COLUMNS))


def _state_present(prefix: str) -> Column:
    return F.col(f"{prefix}").isNotNull() & (F.col(f"{prefix}.op") != "DELETE")


def transitions_of(seq: DataFrame) -> DataFrame:
    """Applied events with the employee's state just before and just after.

    Columns: update_id, employee_id, op, changed_by, changed_at, before_*
    and after_* for salary, department_id and is_active, and presence flags.
    """
    seq = seq.where(F.col("op") != "SNAPSHOT")
    before = _state_present("_prev")
    after = F.col("op") != "DELETE"
    return seq.select(
        "update_id", "employee_id", "op", "changed_by", "changed_at",
        before.alias("had_before"), after.alias("has_after"),
        F.when(before, F.col("_prev.salary")).alias("before_salary"),
        F.when(before, F.col("_prev.department_id")).alias("before_department_id"),
        F.when(before, F.col("_prev.is_active")).alias("before_is_active"),
        F.when(after, F.col("salary")).alias("after_salary"),
        F.when(after, F.col("department_id")).alias("after_department_id"),
        F.when(after, F.col("is_active")).alias("after_is_active"))


def event_transitions(employees: DataFrame, updates: DataFrame, departments: DataFrame) -> DataFrame:
    return transitions_of(event_sequence(employees, updates, departments))


def audit_rows_from_transitions(tr: DataFrame) -> DataFrame:
    """Audit rows for transitions that change salary or department."""
    differs = (null_as_zero_differs(F.col("before_salary"), F.col("after_salary"))
               | null_as_zero_differs(F.col("before_department_id"), F.col("after_department_id")))
    kept = tr.where((F.col("had_before") | F.col("has_after")) & differs)
    op = (F.when(F.col("had_before") & F.col("has_after"), "UPDATE")
          .when(F.col("has_after"), "INSERT").otherwise("DELETE"))
    empty = F.lit("Salary:; Department:")
    return kept.select(
        "update_id", F.lit("Employees").alias("table_name"),
        F.col("employee_id").alias("record_id"), op.alias("operation_type"),
        F.when(F.col("had_before"), audit_value(F.col("before_salary"), F.col("before_department_id")))
         .otherwise(empty).alias("old_value"),
        F.when(F.col("has_after"), audit_value(F.col("after_salary"), F.col("after_department_id")))
         .otherwise(empty).alias("new_value"),
        F.col("changed_by").alias("modified_by"), F.col("changed_at").alias("modified_date"))


def employee_change_audit(employees: DataFrame, updates: DataFrame, departments: DataFrame) -> DataFrame:
    """One audit row per applied event that changes salary or department."""
    return audit_rows_from_transitions(event_transitions(employees, updates, departments))


def department_headcount_movement(employees: DataFrame, updates: DataFrame,
                                  departments: DataFrame) -> DataFrame:
    """Monthly joiners and leavers per department from applied events."""
    tr = event_transitions(employees, updates, departments)
    month = month_start(utc_date(F.col("changed_at")))
    was = F.col("had_before") & is_active("before_is_active")
    now = F.col("has_after") & is_active("after_is_active")
    b, a = F.col("before_department_id"), F.col("after_department_id")
    joined = (tr.where(now & ~(was & b.eqNullSafe(a)))
              .select(a.alias("department_id"), month.alias("month"),
                      F.lit(1).alias("joined"), F.lit(0).alias("left")))
    left = (tr.where(was & ~(now & a.eqNullSafe(b)))
            .select(b.alias("department_id"), month.alias("month"),
                    F.lit(0).alias("joined"), F.lit(1).alias("left")))
    return (joined.unionByName(left).where(F.col("department_id").isNotNull())
            .groupBy("department_id", "month")
            .agg(F.sum("joined").cast("bigint").alias("joined"),
                 F.sum("left").cast("bigint").alias("left")))


def _month_index(ts: Column) -> Column:
    """Months since year 0 of a timestamp's UTC calendar month."""
    d = utc_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


def active_headcount_month_end(employees: DataFrame, updates: DataFrame, departments: DataFrame,
                               year: int = 2025) -> DataFrame:
    """Active headcount and salary per department at each month end of a year.

    A version valid from ``f`` until ``t`` is in force at the last instant
    of every month from the month of ``f`` up to the month before the month
    of ``t``; each version is expanded into exactly those months (clipped to
    the year), so no pairing of versions with month ends is needed.
    """
    hist = employee_history_intervals(employees, updates, departments)
    live = (hist.where(is_active())
            .join(departments.select("department_id"), "department_id", "left_semi"))
    first, last = year * 12, year * 12 + 11
    lo = F.when(F.col("valid_from").isNull(), F.lit(first)).otherwise(
        F.greatest(_month_index(F.col("valid_from")), F.lit(first)))
    hi = F.when(F.col("valid_to").isNull(), F.lit(last)).otherwise(
        F.least(_month_index(F.col("valid_to")) - 1, F.lit(last)))
    months = (live.select("department_id", "salary", lo.alias("_lo"), hi.alias("_hi"))
              .where(F.col("_lo") <= F.col("_hi"))
              .select("department_id", "salary", F.explode(F.sequence("_lo", "_hi")).alias("_m")))
    month = F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    return (months.groupBy(month.alias("month"), "department_id")
            .agg(F.count("*").alias("headcount"),
                 F.sum("salary").cast("decimal(38,2)").alias("total_salary")))


def late_change_report(updates: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC day of change: events, late arrivals, re-deliveries, worst delay."""
    per_event = (updates.groupBy("update_id")
                 .agg(F.count("*").alias("_copies"), F.first("changed_at").alias("changed_at"),
                      F.first("received_at").alias("received_at")))
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (per_event.withColumn("_delay", delay)
            .groupBy(utc_date(F.col("changed_at")).alias("change_day"))
            .agg(F.count("*").alias("events"),
                 F.count(F.when(F.col("_delay") > F.lit(threshold_seconds * 1_000_000), 1)).alias("late_events"),
                 F.count(F.when(F.col("_copies") > 1, 1)).alias("redelivered"),
                 F.max("_delay").alias("_max"))
            .select("change_day", "events", "late_events", "redelivered",
                    F.expr("_max div 1000000").cast("bigint").alias("max_delay_seconds")))


# The same results as plain SQL with explicit per-employee windows; the snapshot instant is
# 2025-06-30 12:00 UTC and the late threshold one hour, as registered.

_VALID_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (update_id) * FROM employee_updates),
valid AS (
  SELECT * FROM ev
  WHERE op = 'DELETE'
     OR (first_name IS NOT NULL AND last_name IS NOT NULL AND hire_date IS NOT NULL
         AND salary IS NOT NULL AND length(first_name) <= 50 AND length(last_name) <= 50
         AND (department_id IS NULL OR department_id IN (SELECT department_id FROM departments)))
)"""


def _merge_sql(where: str = "") -> str:
    return _VALID_EVENTS_SQL + f"""
, last AS (
  SELECT * FROM valid {where}
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT e.* FROM employees e WHERE e.employee_id NOT IN (SELECT employee_id FROM last)
UNION ALL
SELECT employee_id, first_name, last_name, email, hire_date, department_id, salary, is_active
FROM last WHERE op <> 'DELETE'
"""


EMPLOYEE_CHANGE_MERGE_SQL = _merge_sql()

EMPLOYEE_SNAPSHOT_AS_OF_SQL = _merge_sql("WHERE changed_at <= TIMESTAMPTZ '2025-06-30 12:00:00+00'")

_SEQUENCE_SQL = _VALID_EVENTS_SQL + """
, seq AS (
  SELECT employee_id, CAST(NULL AS BIGINT) AS update_id, 'SNAPSHOT' AS op, first_name, last_name, email,
         hire_date, department_id, salary, is_active, CAST(NULL AS VARCHAR) AS changed_by,
         CAST(NULL AS TIMESTAMPTZ) AS changed_at
  FROM employees
  UNION ALL
  SELECT employee_id, update_id, op, first_name, last_name, email, hire_date, department_id, salary,
         is_active, changed_by, changed_at
  FROM valid
), o AS (
  SELECT *,
         lead(changed_at) OVER w AS next_at,
         lag(op) OVER w AS prev_op, lag(salary) OVER w AS prev_salary,
         lag(department_id) OVER w AS prev_dept, lag(is_active) OVER w AS prev_active,
         SUM(CASE WHEN op <> 'DELETE' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS version
  FROM seq
  WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at ASC NULLS FIRST, update_id ASC NULLS FIRST)
), tr AS (
  SELECT *, prev_op IS NOT NULL AND prev_op <> 'DELETE' AS had_before, op <> 'DELETE' AS has_after
  FROM o WHERE op <> 'SNAPSHOT'
)"""

EMPLOYEE_HISTORY_INTERVALS_SQL = _SEQUENCE_SQL + """
SELECT CAST(version AS INTEGER) AS version, changed_at AS valid_from, next_at AS valid_to,
       employee_id, first_name, last_name, email, hire_date, department_id, salary, is_active
FROM o WHERE op <> 'DELETE'
"""

_AV = ("'Salary:' || coalesce(CAST({s} AS VARCHAR), '') || '; Department:' || "
       "coalesce(CAST({d} AS VARCHAR), '')")

EMPLOYEE_CHANGE_AUDIT_SQL = _SEQUENCE_SQL + f"""
SELECT update_id, 'Employees' AS table_name, employee_id AS record_id,
       CASE WHEN had_before AND has_after THEN 'UPDATE' WHEN has_after THEN 'INSERT' ELSE 'DELETE' END
         AS operation_type,
       CASE WHEN had_before THEN {_AV.format(s='prev_salary', d='prev_dept')}
            ELSE 'Salary:; Department:' END AS old_value,
       CASE WHEN has_after THEN {_AV.format(s='salary', d='department_id')}
            ELSE 'Salary:; Department:' END AS new_value,
       changed_by AS modified_by, changed_at AS modified_date
FROM tr
WHERE (had_before OR has_after)
  AND (coalesce(CASE WHEN had_before THEN prev_salary END, 0) <> coalesce(CASE WHEN has_after THEN salary END, 0)
    OR coalesce(CASE WHEN had_before THEN prev_dept END, 0) <> coalesce(CASE WHEN has_after THEN department_id END, 0))
"""

DEPARTMENT_HEADCOUNT_MOVEMENT_SQL = _SEQUENCE_SQL + """
, f AS (
  SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month,
         had_before AND coalesce(prev_active, false) AS was, prev_dept AS b,
         has_after AND coalesce(is_active, false) AS now, department_id AS a
  FROM tr
), m AS (
  SELECT a AS department_id, month, 1 AS joined, 0 AS "left" FROM f
  WHERE now AND NOT (was AND b IS NOT DISTINCT FROM a)
  UNION ALL
  SELECT b, month, 0, 1 FROM f WHERE was AND NOT (now AND a IS NOT DISTINCT FROM b)
)
SELECT department_id, month, CAST(SUM(joined) AS BIGINT) AS joined, CAST(SUM("left") AS BIGINT) AS "left"
FROM m WHERE department_id IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_HEADCOUNT_MONTH_END_SQL = _SEQUENCE_SQL + """
, h AS (SELECT * FROM o WHERE op <> 'DELETE'),
ends AS (
  SELECT CAST(m AS DATE) AS month, (m + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' - INTERVAL 1 MICROSECOND AS at
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)
)
SELECT ends.month, h.department_id, CAST(COUNT(*) AS BIGINT) AS headcount,
       CAST(SUM(h.salary) AS DECIMAL(38,2)) AS total_salary
FROM h JOIN ends ON (h.changed_at IS NULL OR h.changed_at <= ends.at)
               AND (h.next_at IS NULL OR h.next_at > ends.at)
WHERE h.is_active AND h.department_id IN (SELECT department_id FROM departments)
GROUP BY 1, 2
"""

LATE_CHANGE_REPORT_SQL = """
WITH u AS (
  SELECT update_id, COUNT(*) AS copies, any_value(changed_at) AS changed_at,
         any_value(received_at) AS received_at
  FROM employee_updates GROUP BY update_id
), d AS (
  SELECT *, epoch_us(received_at) - epoch_us(changed_at) AS delay_us FROM u
)
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS change_day, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS late_events,
       CAST(COUNT(*) FILTER (WHERE copies > 1) AS BIGINT) AS redelivered,
       CAST(trunc(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
"""

FEED_EVENT_QUARANTINE_SQL = """
WITH ev AS (SELECT DISTINCT ON (update_id) * FROM employee_updates),
r AS (
  SELECT update_id, employee_id, changed_at,
         CASE WHEN op = 'DELETE' THEN NULL
              WHEN first_name IS NULL THEN 'missing_first_name'
              WHEN last_name IS NULL THEN 'missing_last_name'
              WHEN hire_date IS NULL THEN 'missing_hire_date'
              WHEN salary IS NULL THEN 'missing_salary'
              WHEN length(first_name) > 50 OR length(last_name) > 50 THEN 'name_too_long'
              WHEN department_id IS NOT NULL
                   AND department_id NOT IN (SELECT department_id FROM departments) THEN 'unknown_department'
         END AS reason
  FROM ev
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

SALARY_AUDIT_LOG_OF_FEED_SQL = f"""
WITH after AS ({EMPLOYEE_CHANGE_MERGE_SQL})
SELECT 'Employees' AS table_name, coalesce(a.employee_id, b.employee_id) AS record_id,
       CASE WHEN b.employee_id IS NOT NULL AND a.employee_id IS NOT NULL THEN 'UPDATE'
            WHEN a.employee_id IS NOT NULL THEN 'INSERT' ELSE 'DELETE' END AS operation_type,
       CASE WHEN b.employee_id IS NULL THEN 'Salary:; Department:'
            ELSE {_AV.format(s='b.salary', d='b.department_id')} END AS old_value,
       CASE WHEN a.employee_id IS NULL THEN 'Salary:; Department:'
            ELSE {_AV.format(s='a.salary', d='a.department_id')} END AS new_value,
       'hr_admin' AS modified_by, TIMESTAMPTZ '2025-01-01 09:00:00+00' AS modified_date
FROM employees b FULL OUTER JOIN after a ON a.employee_id = b.employee_id
WHERE coalesce(b.salary, 0) <> coalesce(a.salary, 0)
   OR coalesce(b.department_id, 0) <> coalesce(a.department_id, 0)
"""
