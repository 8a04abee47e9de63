"""Storing jobs, streams and approximations, checked against exact or batch results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.seed import tables
from workforce.operators import feed, payroll, planning
from workforce.plans import jobs, month_close, views
from workforce.schemas import EMPLOYEES
from workforce.sources import loading, snapshots
from workforce.sources.tables import (AmbiguousName, apply_defaults, insert_rows, read_payroll_layout,
                                      read_tables, resolve_department, write_payroll)
from workforce.streaming import employee_feed, payroll_totals


def same_rows(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_month_close_in_batches_equals_trend(spark, sf001, scratch):
    t = read_tables(spark, sf001, "payroll", "employees", "departments")
    cutoffs = [dt.datetime(y, 7, 1, tzinfo=dt.timezone.utc) for y in (2019, 2021, 2022, 2024)]
    got = month_close.close_months(spark, t["payroll"], t["employees"], t["departments"],
                                   os.path.join(scratch, "close"), cutoffs)
    expected = payroll.department_monthly_payroll_trend(t["payroll"], t["employees"], t["departments"])
    assert same_rows(got, expected)
    again = month_close.close_months(spark, t["payroll"], t["employees"], t["departments"],
                                     os.path.join(scratch, "close"), cutoffs)
    assert same_rows(again, expected)


def _split_files(df, folder, key, parts):
    """Write a table as several files in arrival order (made up for the test)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))
    return folder


def test_payroll_stream_with_late_and_repeated_lines(spark, sf001, scratch):
    t = read_tables(spark, sf001, "payroll", "employees", "departments")
    src = os.path.join(scratch, "payroll-src")
    _split_files(t["payroll"], src, "posted_at", 4)
    got = payroll_totals.payroll_stream_department_totals(
        spark, src + "/*", t["employees"], t["departments"], os.path.join(scratch, "ps"),
        max_files_per_trigger=1)
    assert same_rows(got, payroll.department_monthly_payroll_trend(t["payroll"], t["employees"],
                                                                   t["departments"]))


def test_payroll_stream_restart_counts_nothing_twice(spark, sf001, scratch):
    """Stop after two files, add two more, restart from the same checkpoint."""
    t = read_tables(spark, sf001, "payroll", "employees", "departments")
    src = os.path.join(scratch, "arrivals")
    ordered = t["payroll"].withColumn("_part", F.ntile(4).over(Window.orderBy("posted_at")))
    root = os.path.join(scratch, "restart")
    for first, last in ((1, 2), (3, 4)):
        for i in range(first, last + 1):
            ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                os.path.join(src, f"part-{i:03d}"))
        got = payroll_totals.payroll_stream_department_totals(
            spark, src + "/*", t["employees"], t["departments"], root, max_files_per_trigger=1)
    assert same_rows(got, payroll.department_monthly_payroll_trend(t["payroll"], t["employees"],
                                                                   t["departments"]))


def test_feed_stream_merge_and_audit_equal_batch(spark, sf001, scratch):
    t = read_tables(spark, sf001, "employees", "employee_updates", "departments")
    src = os.path.join(scratch, "feed-src")
    _split_files(t["employee_updates"], src, "received_at", 5)
    store = employee_feed.EmployeeFeedStore(spark, os.path.join(scratch, "fs"), t["employees"],
                                            t["departments"], buckets=8)
    employee_feed.run_feed_stream(spark, src + "/*", store, os.path.join(scratch, "fs-ck"),
                                  max_files_per_trigger=1)
    assert same_rows(store.master(), feed.employee_change_merge(
        t["employees"], t["employee_updates"], t["departments"]))
    batch_audit = feed.employee_change_audit(t["employees"], t["employee_updates"], t["departments"])
    assert same_rows(store.audit_log(), batch_audit)
    # A replayed batch (restart) changes nothing.
    store.apply(t["employee_updates"], 0)
    assert same_rows(store.audit_log(), batch_audit)


def test_history_matches_snapshot_as_of(spark, sf001):
    t = read_tables(spark, sf001, "employees", "employee_updates", "departments")
    at = dt.datetime(2025, 8, 15, tzinfo=dt.timezone.utc)
    hist = feed.employee_history_intervals(t["employees"], t["employee_updates"], t["departments"])
    live = hist.where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(at)))
                      & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
    snap = feed.employee_snapshot_as_of(t["employees"], t["employee_updates"], t["departments"], at)
    assert same_rows(live.select(*snap.columns), snap)


def test_banded_quantiles_are_exact(spark, sf001):
    t = read_tables(spark, sf001, "employees", "departments")
    approx = {r["department_id"]: r for r in
              planning.approx_department_salary_quantiles(t["employees"], t["departments"]).collect()}
    pop = (t["employees"].where(F.col("is_active"))
           .join(t["departments"].select("department_id"), "department_id", "left_semi"))
    groups = {}
    for r in pop.select("department_id", "salary").collect():
        groups.setdefault(r[0], []).append(r[1])
    for dept, sal in groups.items():
        sal.sort()
        n = len(sal)
        for q, col in ((0.25, "p25_salary"), (0.5, "median_salary"), (0.75, "p75_salary")):
            assert approx[dept][col] == sal[math.ceil(q * n) - 1], (dept, col)
        assert approx[dept]["employee_count"] == n


def test_approximate_people_paid_within_five_percent(spark, sf001):
    pay = read_tables(spark, sf001, "payroll")["payroll"]
    approx = {r["pay_month"]: r["employees_paid"] for r in
              payroll.approx_employees_paid_by_month(pay).collect()}
    exact = {r[0]: r[1] for r in pay.where(F.col("employee_id").isNotNull())
             .groupBy(F.trunc("pay_date", "month")).agg(F.countDistinct("employee_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_partitioned_payroll_round_trip(spark, sf001, scratch):
    pay = read_tables(spark, sf001, "payroll")["payroll"]
    path = os.path.join(scratch, "by-month")
    write_payroll(pay, path)
    back = read_payroll_layout(spark, path)
    assert same_rows(back.drop("pay_month"), pay)
    june = back.where(F.col("pay_month") == F.lit(dt.date(2024, 6, 1)))
    assert same_rows(june.drop("pay_month"),
                     pay.where((F.col("pay_date") >= "2024-06-01") & (F.col("pay_date") < "2024-07-01")))
    assert os.path.isdir(os.path.join(path, "pay_month=2024-06-01"))


def test_snapshot_backup_round_trip_and_refusal(spark, sf001, scratch):
    t = read_tables(spark, sf001, "departments", "employees", "payroll", "projects")
    root = os.path.join(scratch, "snaps")
    rows = snapshots.table_snapshot_backup(spark, t, root, "2025-01-01").collect()
    assert {r["table_name"] for r in rows} == {"departments", "employees", "payroll", "projects"}
    assert all(r["matches"] and r["rows_written"] == r["rows_restored"] for r in rows)
    with pytest.raises(snapshots.SnapshotExists):
        snapshots.write_snapshot(spark, t, root, "2025-01-01")


def test_load_counts_add_up(spark, sf001, scratch):
    out = os.path.join(scratch, "load")
    rows = loading.hr_load_validate(spark, sf001, out).collect()
    raw = read_tables(spark, sf001, "departments", "employees", "payroll", "projects")
    for r in rows:
        assert r["rows_read"] == r["rows_repeated"] + r["rows_quarantined"] + r["rows_loaded"]
        table = raw[r["table_name"]]
        assert r["rows_read"] == table.count()
        assert r["rows_repeated"] == table.count() - table.distinct().count()
    emp = loading.read_loaded(spark, out, "employees")
    from workforce.operators.quality import all_violations
    dept = loading.read_loaded(spark, out, "departments")
    assert all_violations({"employees": emp, "departments": dept}, ["employees"]).count() == 0


def test_payroll_ingest_counts_and_rerun(spark, sf001, scratch):
    t = read_tables(spark, sf001, "payroll", "employees")
    out = os.path.join(scratch, "ingest")
    first = {r["pay_month"]: r for r in loading.payroll_ingest(spark, t["payroll"], t["employees"], out).collect()}
    loaded = loading.read_ingested_payroll(spark, out).count()
    loading.payroll_ingest(spark, t["payroll"], t["employees"], out).collect()
    assert loading.read_ingested_payroll(spark, out).count() == loaded
    assert loaded == sum(r["lines_loaded"] for r in first.values())
    assert all(r["lines_read"] == r["lines_repeated"] + r["lines_quarantined"] + r["lines_loaded"]
               for r in first.values())


def test_checked_write_refuses_new_faults_only(spark, sf0001, scratch):
    """The stored staff have faults of their own; only those that a change adds stop the write."""
    t = read_tables(spark, sf0001, "employees", "departments")
    emp, target = t["employees"], os.path.join(scratch, "emp")
    first = emp.agg(F.min("employee_id")).first()[0]
    here = F.col("employee_id") == first
    for column, value in (("first_name", F.lit(None)), ("last_name", F.repeat(F.lit("x"), F.lit(51))),
                          ("department_id", F.lit(-7))):
        spoiled = emp.withColumn(column, F.when(here, value).otherwise(F.col(column)))
        with pytest.raises(jobs.ValidationFailed, match="^1 new"):
            jobs.write_checked(spark, emp, spoiled, t["departments"], target)
        assert not os.path.exists(target)
    raised = emp.withColumn("salary", (F.col("salary") + 1).cast("decimal(18,2)"))
    assert same_rows(jobs.write_checked(spark, emp, raised, t["departments"], target), raised)


def test_checked_write_counts_a_changed_fault_as_new(spark, scratch):
    t = tables(spark)
    wide = t["employees"].withColumn("last_name", F.repeat(F.lit("x"), F.lit(60)))
    wider = t["employees"].withColumn("last_name", F.repeat(F.lit("x"), F.lit(61)))
    with pytest.raises(jobs.ValidationFailed):
        jobs.write_checked(spark, wide, wider, t["departments"], os.path.join(scratch, "no"))
    assert same_rows(jobs.write_checked(spark, wide, wide, t["departments"], os.path.join(scratch, "ok")), wide)


def test_audited_raise_ids_are_consecutive(spark, scratch):
    t = tables(spark)
    from workforce.operators import compensation
    after = compensation.adjust_salaries(t["employees"], "10")
    rows = jobs.audited_change(spark, t["employees"], after, os.path.join(scratch, "aud"),
                               "tester", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 500).collect()
    assert sorted(r["audit_id"] for r in rows) == [500, 501, 502, 503, 504]
    assert [r["record_id"] for r in sorted(rows, key=lambda r: r["audit_id"])] == [1, 2, 3, 4, 5]


def test_per_statement_replay_chains(spark):
    t = tables(spark)
    calls = [{"kind": "adjust_salaries", "arguments": {"pct": "10", "department_id": 1}},
             {"kind": "adjust_salaries", "arguments": {"pct": "10", "department_id": 1}}]
    rows = sorted(jobs.per_statement_audit_replay(t["employees"], calls).collect(), key=lambda r: (r["step"], r["record_id"]))
    assert [(r["step"], r["old_value"], r["new_value"]) for r in rows] == [
        (1, "Salary:41200.00; Department:1", "Salary:45320.00; Department:1"),
        (1, "Salary:58800.00; Department:1", "Salary:64680.00; Department:1"),
        (2, "Salary:45320.00; Department:1", "Salary:49852.00; Department:1"),
        (2, "Salary:64680.00; Department:1", "Salary:71148.00; Department:1")]


def test_global_positions_consecutive(spark, sf001):
    rows = jobs.assign_identity(spark, sf001).collect()
    assert sorted(r["seq"] for r in rows) == list(range(1, len(rows) + 1))


def test_defaults_only_fill_absent_columns(spark):
    t = tables(spark)
    pay = t["payroll"].withColumn("bonus", F.lit(None).cast("decimal(18,2)")).drop("deductions")
    out = apply_defaults(pay, "payroll").collect()
    assert all(r["bonus"] is None and r["deductions"] == D("0.00") for r in out)


def test_department_name_lookup(spark):
    t = tables(spark)
    rows = (t["employees"].join(t["departments"].select("department_id", "department_name"), "department_id")
            .select("employee_id", "first_name", "last_name", "email", "hire_date",
                    F.upper("department_name").alias("department_name"), "salary", "is_active"))
    got = {r["employee_id"]: r["department_id"] for r in resolve_department(rows, t["departments"]).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 2}
    twice = insert_rows(spark, t["departments"], [(6, "ferries ", D("1.00"), None)], "departments")
    with pytest.raises(AmbiguousName):
        resolve_department(rows, twice).count()


def test_parameterized_sql_matches_report(spark, sf001):
    df = views.parameterized_report_entry(spark, sf001, dt.date(2024, 3, 9))
    from workforce.operators.reports import monthly_payroll_report
    t = read_tables(spark, sf001, "payroll", "employees", "departments")
    assert df.collect() == monthly_payroll_report(t["payroll"], t["employees"], t["departments"],
                                                  dt.date(2024, 3, 1)).collect()
    views.register_views(spark, sf001)
    assert spark.sql("SELECT count(*) FROM retention_risk").first()[0] > 0



def test_attrition_model_learns_a_planted_signal(spark):
    """Made-up staff where short tenure means leaving: held-out AUC must be high."""
    from workforce.operators.attrition import attrition_model
    t = tables(spark)
    emps = []
    for i in range(1, 801):
        hired = dt.date(2024 - (i % 12), 1 + i % 12, 1)
        left = (2025 - hired.year) <= 2 if i % 10 else (2025 - hired.year) > 2
        emps.append((i, "A", "B", None, hired, 1 + i % 5, D(40000 + 37 * i), not left))
    df = attrition_model(spark.createDataFrame(emps, EMPLOYEES), t["departments"])
    r = df.agg(F.min("leave_probability"), F.max("leave_probability"), F.first("holdout_auc")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] > 0.8


def test_attrition_model_scores_every_employee(spark, sf001):
    from workforce.operators.attrition import attrition_model
    t = read_tables(spark, sf001, "employees", "departments")
    df = attrition_model(t["employees"], t["departments"])
    known = t["employees"].join(t["departments"].select("department_id"), "department_id", "left_semi")
    assert df.count() == known.count()
    auc = df.first()["holdout_auc"]
    assert 0.0 <= auc <= 1.0


def test_feed_stream_restart_from_checkpoint(spark, sf001, scratch):
    """Stop after part of the feed has arrived, then restart with the rest."""
    t = read_tables(spark, sf001, "employees", "employee_updates", "departments")
    src = os.path.join(scratch, "feed-arrivals")
    ordered = t["employee_updates"].withColumn("_part", F.ntile(4).over(Window.orderBy("received_at")))
    root = os.path.join(scratch, "feed-restart")
    for first, last in ((1, 2), (3, 4)):
        for i in range(first, last + 1):
            ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                os.path.join(src, f"part-{i:03d}"))
        got = employee_feed.employee_change_audit_stream(spark, src + "/*", t["employees"],
                                                         t["departments"], root, buckets=4)
    assert same_rows(got, feed.employee_change_audit(t["employees"], t["employee_updates"],
                                                     t["departments"]))


def test_change_merge_rerun_is_idempotent(spark, sf001, scratch):
    t = read_tables(spark, sf001, "employees", "employee_updates", "departments")
    out = os.path.join(scratch, "master")
    first = jobs.write_employee_change_merge(spark, t["employees"], t["employee_updates"],
                                             t["departments"], out)
    again = jobs.write_employee_change_merge(spark, t["employees"], t["employee_updates"],
                                             t["departments"], out)
    assert same_rows(first, again)
    assert same_rows(again, feed.employee_change_merge(t["employees"], t["employee_updates"],
                                                       t["departments"]))
