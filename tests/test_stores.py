"""Stores keep what they have, survive a stop, and exact rules hold in odd cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.seed import pay_rows, tables
from workforce.operators import compensation, planning, payroll, reports
from workforce.plans import jobs
from workforce.plans.month_close import PayrollMonthStore
from workforce.schemas import PAYROLL
from workforce.session import create_file
from workforce.sources import loading
from workforce.sources.batches import BatchStore, StaleBatch
from workforce.sources.tables import SchemaMismatch, insert_rows, update_where, write_payroll

WHEN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_second_ingest_of_a_month_keeps_the_first_lines(spark, scratch):
    t, out = tables(spark), os.path.join(scratch, "ingest")
    first, later = t["payroll"].where("payroll_id <= 4"), t["payroll"].where("payroll_id > 3")
    loading.payroll_ingest(spark, first, t["employees"], out).collect()
    counts = loading.payroll_ingest(spark, later, t["employees"], out).collect()
    ids = [r["payroll_id"] for r in loading.read_ingested_payroll(spark, out).collect()]
    assert sorted(ids) == [r[0] for r in pay_rows()]
    assert sum(r["lines_repeated"] for r in counts) == 1


def test_an_uncommitted_batch_is_never_read(spark, scratch):
    t, root = tables(spark), os.path.join(scratch, "months")
    store = PayrollMonthStore(spark, root, t["employees"], t["departments"])
    store.apply(t["payroll"].where("payroll_id <= 6"))
    before = sorted(store.totals().collect())
    stopped = BatchStore(spark, root)
    stopped.write(t["payroll"].withColumn("pay_month", F.trunc("pay_date", "MM")), "lines", "pay_month")  # no commit
    assert sorted(store.totals().collect()) == before and store.store.every("lines").count() == 6
    store.apply(t["payroll"])
    store.apply(t["payroll"])
    whole = payroll.department_month_totals(payroll.employee_month_pay(t["payroll"]), t["employees"], t["departments"])
    assert sorted(store.totals().collect()) == sorted(whole.select(store.totals().columns).collect())


def test_two_raises_share_one_log(spark, scratch):
    t, out = tables(spark), os.path.join(scratch, "raises")
    once = compensation.adjust_salaries(t["employees"], "10")
    jobs.audited_change(spark, t["employees"], once, out, "tester", WHEN, 500).collect()
    jobs.audited_change(spark, once, compensation.adjust_salaries(once, "5"), out).collect()
    log = BatchStore(spark, out).every("audit_log").collect()
    assert sorted(r["audit_id"] for r in log) == list(range(500, 510))


def test_of_two_writers_the_second_repeats_its_batch(spark, scratch):
    t, root = tables(spark), os.path.join(scratch, "shared")
    first, second = (PayrollMonthStore(spark, root, t["employees"], t["departments"]) for _ in range(2))
    write = first.store.write

    def interrupted(df, table, key):
        if table == "totals" and not second.store.seen:
            second.apply(t["payroll"].where("payroll_id > 5"))
        return write(df, table, key)

    first.store.write = interrupted
    with pytest.raises(StaleBatch):
        first.apply(t["payroll"].where("payroll_id <= 6"))
    first.apply(t["payroll"].where("payroll_id <= 6"))
    whole = payroll.department_monthly_payroll_trend(t["payroll"], t["employees"], t["departments"])
    assert sorted(first.totals().collect()) == sorted(whole.select(first.totals().columns).collect())


def test_two_raises_of_one_state_share_no_audit_id(spark, scratch):
    t, out = tables(spark), os.path.join(scratch, "raises")
    once = compensation.adjust_salaries(t["employees"], "10")
    late = BatchStore(spark, out)
    rows = jobs.audited_change(spark, t["employees"], once, out).collect()
    assert sorted(r["audit_id"] for r in rows) == [1, 2, 3, 4, 5]
    assert {r["modified_by"] for r in rows} == {spark.range(1).select(F.session_user()).first()[0]}
    assert all(abs((r["modified_date"] - dt.datetime.now()).total_seconds()) < 86400 for r in rows)
    late.write(once.withColumn("part", F.lit(0)), "employees", "part")
    with pytest.raises(StaleBatch):
        late.commit()


def test_a_commit_file_without_content_is_passed_over(spark, scratch):
    root = os.path.join(scratch, "stopped")
    assert create_file(spark, os.path.join(root, "_commits", "00000001"), "")
    store = BatchStore(spark, root)
    store.write(spark.range(3).withColumn("part", F.lit(0)), "rows", "part")
    store.commit()
    assert BatchStore(spark, root).every("rows").count() == 3


def test_staff_of_an_unknown_department_gives_no_figures(spark):
    t = tables(spark)
    staff = t["employees"].withColumn("department_id", F.lit(99).cast("bigint"))
    row = planning.budget_compliance(staff, t["departments"], "10", 99).first()
    assert (row["current_total_salary"], row["proposed_total_salary"], row["department_budget"]) == (None, None, None)
    for as_written in (False, True):
        row = planning.optimal_headcount(staff, t["departments"], t["projects"], 99, as_written).first()
        assert [row[c] for c in row.__fields__[1:6]] == [None] * 5 and row["recommendation"] == "HeadCount appears optimal"


def test_unpaid_staff_with_many_projects(spark):
    t = tables(spark, projects=[(i, 1, "p", "active") for i in range(20)])
    rows = planning.optimal_headcount(t["employees"].withColumn("salary", F.lit("0.00").cast("decimal(18,2)")),
                                      t["departments"], t["projects"]).collect()
    assert len(rows) == 4


def test_planned_cost_is_rounded_once(spark):
    staff = [(i, "A", "B", None, dt.date(2020, 1, 1), 1, D("50000.00") if i else D("49999.99"), True) for i in range(20001)]
    t = tables(spark, employees=staff)
    row = planning.workforce_plan(t["employees"], t["departments"], t["projects"], "0").where("department_id = 1").first()
    exact = row["proposed_total_salary"] * row["recommended_head_count"] / row["current_head_count"]
    assert row["planned_cost"] == exact.quantize(D("0.01"), "ROUND_HALF_UP")


def test_lookup_folds_case(spark):
    staff = tables(spark, employees=[(1, "Åsa", "Groß", None, None, 1, D("1.00"), True)])["employees"]
    assert reports.employee_lookup(staff, " GROSS", "åSA ").count() == 1


def test_paid_lines_without_employee_are_counted(spark):
    t = tables(spark)
    lines = t["payroll"].withColumn("employee_id", F.when(F.col("payroll_id") != 1, F.col("employee_id")))
    assert sum(r["lines"] for r in payroll.approx_employees_paid_by_month(lines).collect()) == len(pay_rows())


def test_mistyped_column_is_refused_though_another_is_omitted(spark, scratch):
    t = tables(spark)
    t["payroll"].drop("bonus").withColumn("base_salary", F.col("base_salary").cast("string")).write.parquet(
        os.path.join(scratch, "payroll.parquet"))
    with pytest.raises(SchemaMismatch):
        loading.read_raw(spark, scratch, "payroll")


def test_update_and_insert_change_only_what_they_name(spark):
    t = tables(spark)
    changed = {r["employee_id"]: r["is_active"] for r in
               update_where(t["employees"], F.col("department_id") == 1, {"is_active": F.lit(False)}).collect()}
    assert changed == {1: False, 2: False, 3: True, 4: True, 5: True, 6: False}
    rows = insert_rows(spark, t["departments"], [(6, "New", D("1.00"), None)], "departments").collect()
    assert len(rows) == 5 and tuple(rows[-1]) == (6, "New", D("1.00"), None)


def test_one_employees_month_is_split_over_files(spark, scratch):
    lines = spark.range(20000).select(
        F.col("id").alias("payroll_id"), F.lit(1).cast("bigint").alias("employee_id"), F.lit(dt.date(2024, 1, 15)).alias("pay_date"),
        *[F.lit("1.00").cast("decimal(18,2)").alias(c) for c in ("base_salary", "bonus", "deductions", "tax")],
        F.lit(WHEN).alias("posted_at")).select([f.name for f in PAYROLL.fields])
    path = os.path.join(scratch, "split")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_payroll(lines, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    month = os.path.join(path, "pay_month=2024-01-01")
    assert len([f for f in os.listdir(month) if f.endswith(".parquet")]) > 1
