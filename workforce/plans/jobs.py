"""Jobs that change or store tables: merges, audited raises, loads, streams.

Each ``(spark, data_dir)`` function reads the HR tables of a data folder,
writes its outputs to a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``, shared by the cluster) and returns what it
stored, read back. The library functions they call take explicit paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.expressions import audit_value, month_start, null_as_zero_differs, utc_date
from workforce.operators import compensation, feed, planning, privacy, raises
from workforce.operators.audit import (AUDIT_COLUMNS, DEFAULT_MODIFIED_BY, DEFAULT_MODIFIED_DATE,
                                       number_audit_rows, salary_audit_log)
from workforce.operators.quality import all_violations, new_violations, row_checks
from workforce.operators.sequence import global_positions
from workforce.plans import month_close
from workforce.plans.reports import (AS_OF, RAISE_CAP, RAISE_PCT, TIERED_CAP, TIERED_PCT,
                                     TIERED_TENURE)
from workforce.schemas import HR_TABLES, MONEY
from workforce.session import checkpoint_root, fresh_dir, join_path
from workforce.sources.batches import BatchStore
from workforce.sources import loading, snapshots
from workforce.sources.tables import (append_table, read_payroll_layout, read_table, read_tables,
                                      table_path, update_where, write_payroll, write_staged)
from workforce.streaming import change_bursts, employee_feed, payroll_totals


KEEP_NAMES_FROM = dt.date(2024, 1, 1)


class ValidationFailed(ValueError):
    """A table failed its integrity checks; nothing was written."""


# Employee master from the change feed.

def write_employee_change_merge(spark: SparkSession, employees: DataFrame, updates: DataFrame,
                                departments: DataFrame, out_dir: str) -> DataFrame:
    """Merge the feed into a new employee master under ``out_dir``.

    Writes ``employees`` (the new master) and ``quarantine`` (invalid
    events with their reason), each staged and renamed into place; the old
    snapshot is only read. The validated events are checkpointed once and
    feed both writes. A re-run finds the outputs in place and keeps them,
    so it is idempotent.
    """
    checkpoint_root(spark)
    events = feed.with_reason(feed.unique_events(updates), departments).checkpoint()
    new_master = feed.merge_events(employees, events.where(F.col("reason").isNull()).drop("reason"))
    write_staged(spark, events.where(F.col("reason").isNotNull())
                 .select("update_id", "employee_id", "changed_at", "reason", "changed_by"),
                 join_path(out_dir, "quarantine"), skip_existing=True)
    write_staged(spark, new_master.sortWithinPartitions("employee_id"),
                 join_path(out_dir, "employees"), skip_existing=True)
    return read_table(spark, join_path(out_dir, "employees"), "employees")


def employee_change_merge(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "employee_updates", "departments")
    return write_employee_change_merge(spark, t["employees"], t["employee_updates"],
                                       t["departments"], fresh_dir(spark, "employee-master"))


def erase_former_staff(spark, data_dir):
    """Write the current master with former staff erased; nothing else is stored, so no erased name is left behind."""
    t = read_tables(spark, data_dir, "employees", "employee_updates", "departments", "payroll")
    master = feed.employee_change_merge(t["employees"], t["employee_updates"], t["departments"])
    path = join_path(fresh_dir(spark, "erased-staff"), "employees")
    write_staged(spark, privacy.erase_former_staff(master, t["payroll"], KEEP_NAMES_FROM), path)
    return read_table(spark, path, "employees")


# Audited raises.

def audited_change(spark: SparkSession, before: DataFrame, after: DataFrame, out_dir: str,
                   modified_by: str | None = None, modified_date=None, first_audit_id: int | None = None) -> DataFrame:
    """Validate, then publish the new employee table and its audit rows by one commit.

    NULLs in required columns, over-wide texts and too large amounts stop the
    job only if ``before`` did not have them.
    ``out_dir`` may hold earlier changes: audit ids start at ``first_audit_id``,
    by default one above the largest stored one. The rows carry the session's
    user and the current time unless others are given. Returns the new audit rows.
    """
    bad = new_violations({"employees": before}, {"employees": after}, "employees",
                         lambda tables, table: row_checks(tables[table], table)).count()
    if bad:
        raise ValidationFailed(f"{bad} new violations in the changed employee table; nothing written")
    store = BatchStore(spark, out_dir)
    if first_audit_id is None:
        log = store.every("audit_log")
        first_audit_id = 1 + ((log.agg(F.max("audit_id")).first()[0] or 0) if log is not None else 0)
    whole = F.lit(0).alias("part")
    written = store.write(after.select("*", whole), "employees", "part")
    rows = number_audit_rows(salary_audit_log(before, written, modified_by, modified_date), first_audit_id)
    added = store.write(rows.select("*", whole), "audit_log", "part")
    store.commit()
    return added.drop("part")


def audited_salary_adjustment(spark, data_dir):
    emp = read_tables(spark, data_dir, "employees")["employees"]
    after = compensation.adjust_salaries(emp, RAISE_PCT, max_adjustment=RAISE_CAP)
    return audited_change(spark, emp, after, fresh_dir(spark, "audited-raise"))


def audited_enhanced_adjustment(spark, data_dir):
    emp = read_tables(spark, data_dir, "employees")["employees"]
    after = compensation.enhanced_salary_adjustment(emp, TIERED_PCT, AS_OF, max_adjustment=TIERED_CAP,
                                                    tenure_years=TIERED_TENURE)
    return audited_change(spark, emp, after, fresh_dir(spark, "audited-tiered-raise"))


def write_budgeted_raise(spark: SparkSession, employees: DataFrame, departments: DataFrame, pct,
                         out_dir: str) -> DataFrame:
    """Raise active staff where the department's budget allows it; one row per department.

    The new employee table and its audit rows are published together in ``out_dir``.
    """
    tested = planning.budget_compliance(employees, departments, pct).select("department_id", "is_within_budget")
    passing = tested.where("is_within_budget = 1").select("department_id", F.lit(True).alias("passes"))
    raised = F.when(F.col("passes"), compensation.adjusted_salary(pct)).otherwise(F.col("salary"))
    after = (employees.join(passing, "department_id", "left").withColumn("salary", raised.cast(MONEY))
             .select(employees.columns))
    audited_change(spark, employees, after, out_dir)
    written = BatchStore(spark, out_dir).latest("employees").select("employee_id", F.col("salary").alias("new_salary"))
    active = F.coalesce("is_active", F.lit(False))
    totals = employees.join(written, "employee_id").groupBy("department_id").agg(
        F.count_if(F.col("salary") != F.col("new_salary")).alias("employees_raised"),
        F.sum(F.when(active, F.col("salary"))).alias("total_before"),
        F.sum(F.when(active, F.col("new_salary"))).alias("total_after"))
    none = F.lit(0)
    return (departments.join(tested, "department_id").join(totals, "department_id", "left")
            .select("department_id", "budget", "is_within_budget",
                    F.coalesce("employees_raised", none.cast("long")).alias("employees_raised"),
                    *[F.coalesce(F.col(c), none).cast("decimal(38,2)").alias(c) for c in ("total_before", "total_after")]))


def budgeted_raise(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "departments")
    return write_budgeted_raise(spark, t["employees"], t["departments"], RAISE_PCT, fresh_dir(spark, "budgeted-raise"))


def write_prioritised_raise(spark: SparkSession, employees: DataFrame, departments: DataFrame, pct, as_of,
                            out_dir: str) -> DataFrame:
    """Raise those most likely to leave first, within budgets; the new table and its audit rows are published together."""
    rows = raises.prioritised_raise(employees, departments, pct, as_of).checkpoint()
    after = (employees.join(rows.select("employee_id", "new_salary"), "employee_id", "left")
             .withColumn("salary", F.coalesce("new_salary", "salary")).select(employees.columns))
    audited_change(spark, employees, after, out_dir)
    return rows


def prioritised_raise(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "departments")
    return write_prioritised_raise(spark, t["employees"], t["departments"], RAISE_PCT, AS_OF, fresh_dir(spark, "prioritised-raise"))


# Monthly update of the employee master.

def update_master_by_month(spark: SparkSession, employees: DataFrame, updates: DataFrame, departments: DataFrame,
                           out_dir: str) -> DataFrame:
    """Apply the feed one month of arrival (UTC) after the other; returns the whole audit log.

    A run reads only the events received in its month. The store keeps each
    touched employee's row with the event that made it, so a late event never
    undoes a newer change. A run's changes, audit rows and month are published
    by one commit; after a stop, a further call goes on with the next month.
    """
    store = BatchStore(spark, out_dir)
    month = month_start(utc_date(F.col("received_at")))
    months = [r[0] for r in updates.select(month.alias("m")).where("m is not null").distinct().orderBy("m").collect()]
    runs = store.every("runs")
    done = runs.agg(F.max("run_month").cast("date")).first()[0] if runs is not None else None
    for run_month in [m for m in months if done is None or m > done]:
        log = store.every("audit_log")
        last_id, last_time = log.agg(F.max("audit_id"), F.max("modified_date")).first() if log is not None else (None, None)
        now = spark.range(1).select(F.greatest(F.current_timestamp(), F.lit(last_time).cast("timestamp"))).first()[0]
        label = F.lit(run_month).alias("run_month")
        start = dt.datetime(run_month.year, run_month.month, 1, tzinfo=dt.timezone.utc)
        received = updates.where((F.col("received_at") >= start) & (F.col("received_at") < (start + dt.timedelta(32)).replace(day=1)))
        found = feed.last_events(feed.applied_events(received, departments))
        before = _last_changes(store, found)
        newer = found.join(before.withColumnRenamed("change", "old"), "employee_id", "left").where(
            F.col("old").isNull() | (F.col("change") > F.col("old"))).select("employee_id", "change")
        newer = store.write(newer.select("*", label), "changes", "run_month")
        touched = newer.select("employee_id")
        known = before.join(touched, "employee_id", "left_semi")
        rows = salary_audit_log(
            feed.rows_after(known).unionByName(employees.join(touched, "employee_id", "left_semi")
                                               .join(known, "employee_id", "left_anti").select(feed.EMPLOYEE_COLUMNS)),
            feed.rows_after(newer), None, now)
        store.write(number_audit_rows(rows, (last_id or 0) + 1).select("*", label), "audit_log", "run_month")
        store.write(spark.range(1).select("id", label), "runs", "run_month")
        store.commit()
    log = store.every("audit_log")
    if log is None:
        log = number_audit_rows(salary_audit_log(employees.limit(0), employees.limit(0)), 1).withColumn("run_month", F.lit(None))
    return log.select("audit_id", F.col("run_month").cast("date").alias("run_month"), *AUDIT_COLUMNS)


def _last_changes(store: BatchStore, of: DataFrame) -> DataFrame:
    """The stored ``change`` of those employees in ``of`` that have one."""
    changes = store.every("changes")
    if changes is None:
        return of.limit(0)
    return (changes.join(of.select("employee_id"), "employee_id", "left_semi")
            .groupBy("employee_id").agg(F.max("change").alias("change")))


def read_updated_master(spark: SparkSession, employees: DataFrame, out_dir: str) -> DataFrame:
    """The employee master after all months applied so far to ``employees``."""
    changes = BatchStore(spark, out_dir).every("changes")
    if changes is None:
        return employees
    last = changes.groupBy("employee_id").agg(F.max("change").alias("change"))
    return employees.join(last, "employee_id", "left_anti").select(feed.EMPLOYEE_COLUMNS).unionByName(feed.rows_after(last))


def monthly_master_update(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "employee_updates", "departments")
    return update_master_by_month(spark, t["employees"], t["employee_updates"], t["departments"],
                                  fresh_dir(spark, "monthly-master"))


# Per-statement audit of a sequence of raises.

def per_statement_audit_replay(employees: DataFrame, calls: list[dict]) -> DataFrame:
    """Audit rows after each call of a sequence of raises.

    A raise only rewrites salary, so state i's salary is an expression of
    state i-1's; all states are columns of one projection, and the audit
    rows of step i are the rows whose salary changed between the two
    columns. One pass over the table, no join, whatever the number of calls.
    """
    df = employees.select("employee_id", "department_id", "hire_date", "is_active",
                          F.col("salary").alias("s0"))
    for i, call in enumerate(calls, start=1):
        kind, args = call["kind"], dict(call.get("arguments", {}))
        prev = df.withColumn("salary", F.col(f"s{i - 1}"))
        if kind == "adjust_salaries":
            new = compensation.adjusted_salary(**args)
        elif kind == "enhanced_salary_adjustment":
            tenure = args.pop("tenure_years", None)
            new = compensation.enhanced_salary(tenure_years_min=tenure, **args)
        else:
            raise ValueError(f"unknown call kind {kind}")
        df = prev.withColumn(f"s{i}", new).drop("salary")
    steps = []
    for i, call in enumerate(calls, start=1):
        old, new = F.col(f"s{i - 1}"), F.col(f"s{i}")
        steps.append(F.when(null_as_zero_differs(old, new), F.struct(
            F.lit(i).alias("step"),
            audit_value(old, F.col("department_id")).alias("old_value"),
            audit_value(new, F.col("department_id")).alias("new_value"),
            F.lit(call.get("modified_by", DEFAULT_MODIFIED_BY)).alias("modified_by"),
            F.lit(call.get("modified_date", DEFAULT_MODIFIED_DATE)).cast("timestamp").alias("modified_date"))))
    changed = df.select("employee_id", F.explode(F.filter(F.array(*steps), lambda x: x.isNotNull())).alias("_s"))
    return changed.select(
        F.col("_s.step").cast("int").alias("step"), F.lit("Employees").alias("table_name"),
        F.col("employee_id").alias("record_id"), F.lit("UPDATE").alias("operation_type"),
        "_s.old_value", "_s.new_value", "_s.modified_by", "_s.modified_date")


REPLAY_CALLS = [
    {"kind": "adjust_salaries", "arguments": {"pct": "5.00"}, "modified_by": "hr_admin",
     "modified_date": dt.datetime(2025, 1, 1, 9, 0, tzinfo=dt.timezone.utc)},
    {"kind": "enhanced_salary_adjustment",
     "arguments": {"pct": "3.00", "as_of": AS_OF, "tenure_years": 5, "max_adjustment": "4000.00"},
     "modified_by": "payroll_manager",
     "modified_date": dt.datetime(2025, 2, 1, 9, 0, tzinfo=dt.timezone.utc)},
    {"kind": "adjust_salaries", "arguments": {"pct": "2.00", "department_id": 1},
     "modified_by": "dept_lead", "modified_date": dt.datetime(2025, 3, 1, 9, 0, tzinfo=dt.timezone.utc)},
]


def per_statement_audit_replay_job(spark, data_dir):
    emp = read_tables(spark, data_dir, "employees")["employees"]
    return per_statement_audit_replay(emp, REPLAY_CALLS)


# Checked write and appends.

def write_checked(spark: SparkSession, before: DataFrame, after: DataFrame, departments: DataFrame,
                  path: str) -> DataFrame:
    """Write a changed employee table only if the change breaks no integrity check.

    Faults that the table before the change already has don't stop the
    write, and their rows are written like all others.
    """
    bad = new_violations({"employees": before, "departments": departments},
                         {"employees": after, "departments": departments}, "employees",
                         lambda tables, table: all_violations(tables, [table])).count()
    if bad:
        raise ValidationFailed(f"{bad} new integrity violations; nothing written to {path}")
    write_staged(spark, after, path)
    return read_table(spark, path, "employees")


def checked_write(spark, data_dir):
    """Raise all staff, then write the table if the raise breaks no check."""
    t = read_tables(spark, data_dir, "employees", "departments")
    raised = compensation.adjust_salaries(t["employees"], RAISE_PCT, max_adjustment=RAISE_CAP)
    return write_checked(spark, t["employees"], raised, t["departments"],
                         join_path(fresh_dir(spark, "checked-write"), "employees"))


def insert_select_append(spark, data_dir):
    """Append the feed's audit rows to a stored (here fresh, empty) audit log."""
    t = read_tables(spark, data_dir, "employees", "employee_updates", "departments")
    log = join_path(fresh_dir(spark, "audit-log"), "audit_log")
    spark.createDataFrame([], salary_audit_log(t["employees"], t["employees"]).schema).write.parquet(log)
    after = feed.employee_change_merge(t["employees"], t["employee_updates"], t["departments"])
    append_table(salary_audit_log(t["employees"], after, DEFAULT_MODIFIED_BY, DEFAULT_MODIFIED_DATE), log)
    return spark.read.parquet(log).select(*AUDIT_COLUMNS)


def update_where_job(spark, data_dir):
    emp = read_tables(spark, data_dir, "employees")["employees"]
    return update_where(emp, F.col("department_id") == F.lit(1), {"is_active": F.lit(False)})


def typed_scan(spark, data_dir):
    return read_table(spark, table_path(data_dir, "payroll"), "payroll")


def assign_identity(spark, data_dir):
    """Consecutive sequence numbers for distinct change events, start 1."""
    events = read_tables(spark, data_dir, "employee_updates")["employee_updates"]
    distinct = events.select("update_id", "changed_at").dropDuplicates(["update_id"])
    return global_positions(distinct, ["changed_at", "update_id"], start=1).select(
        "update_id", F.col("_pos").cast("bigint").alias("seq"))


# Layout, snapshot and loads.

def partitioned_payroll_write(spark, data_dir):
    path = join_path(fresh_dir(spark, "payroll-by-month"), "payroll")
    write_payroll(read_tables(spark, data_dir, "payroll")["payroll"], path)
    return read_payroll_layout(spark, path)


def table_snapshot_backup(spark, data_dir):
    tables = read_tables(spark, data_dir, *HR_TABLES)
    return snapshots.table_snapshot_backup(spark, tables, fresh_dir(spark, "snapshots"), "2025-01-01")


def hr_load_validate(spark, data_dir):
    return loading.hr_load_validate(spark, data_dir, join_path(fresh_dir(spark, "hr-load"), "tables"))


def payroll_ingest(spark, data_dir):
    t = read_tables(spark, data_dir, "payroll", "employees")
    return loading.payroll_ingest(spark, t["payroll"], t["employees"], fresh_dir(spark, "payroll-ingest"))


# Month close and streams.

CLOSE_CUTOFFS = [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2021, 2023, 2025)]


def payroll_month_close_incremental(spark, data_dir):
    t = read_tables(spark, data_dir, "payroll", "employees", "departments")
    return month_close.close_months(spark, t["payroll"], t["employees"], t["departments"],
                                    fresh_dir(spark, "month-close"), CLOSE_CUTOFFS)


def payroll_stream_department_totals(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "departments")
    return payroll_totals.payroll_stream_department_totals(
        spark, table_path(data_dir, "payroll"), t["employees"], t["departments"],
        fresh_dir(spark, "payroll-stream"))


def employee_change_stream_merge(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "departments")
    return employee_feed.employee_change_stream_merge(
        spark, table_path(data_dir, "employee_updates"), t["employees"], t["departments"],
        fresh_dir(spark, "employee-stream"))


def employee_change_audit_stream(spark, data_dir):
    t = read_tables(spark, data_dir, "employees", "departments")
    return employee_feed.employee_change_audit_stream(
        spark, table_path(data_dir, "employee_updates"), t["employees"], t["departments"],
        fresh_dir(spark, "employee-audit-stream"))



def employee_change_bursts(spark, data_dir):
    return change_bursts.employee_change_bursts(spark, table_path(data_dir, "employee_updates"), fresh_dir(spark, "change-bursts"))
