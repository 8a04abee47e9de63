"""Duplicate people, pay equity, lookups, budgeted raises and the monthly master, on stored tables and made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from workforce.operators import groups, planning, reports
from workforce.plans import jobs
from workforce.plans import reports as report_jobs
from workforce.sources.tables import read_tables

DAY = dt.date(2020, 1, 1)


def test_duplicate_people_are_grouped_through_others(spark):
    rows = [(1, "Ana", "Ruiz", "a@x.test", DAY), (2, "Bo", "Lin", " A@x.test", DAY), (3, "bo ", "LIN", None, DAY),
            (4, "Cy", "Orr", "", DAY), (5, "Di", "Poe", " ", DAY), (6, "Bo", "Lin", None, dt.date(2021, 1, 1))]
    staff = spark.createDataFrame(rows, "employee_id long, first_name string, last_name string, email string, hire_date date")
    found = groups.duplicate_person_groups(staff)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert groups.duplicate_person_groups(staff.where("employee_id > 3")).count() == 0


def test_expected_pay_is_the_least_squares_line(spark, sf001):
    found = defaultdict(list)
    for r in report_jobs.pay_equity_review(spark, sf001).collect():
        found[r["department_id"]].append(r)
    for staff in found.values():
        years, pay = [r["tenure_years"] for r in staff], [float(r["salary"]) for r in staff]
        line = np.polyfit(years, pay, 1) if len(set(years)) > 1 else [0, np.mean(pay)]
        assert np.allclose([r["expected_salary"] for r in staff], np.polyval(line, years))
        assert all(r["underpaid"] == (float(r["salary"]) < 0.8 * r["expected_salary"]) for r in staff)


def test_departments_and_employees_are_found_by_key(spark):
    dept = spark.createDataFrame([(1, "Été"), (2, "ÉTÉ  "), (3, " Été"), (4, "Étés")], "department_id long, department_name string")
    assert sorted(r[0] for r in reports.department_lookup(dept, "été").collect()) == [1, 2]
    assert reports.department_lookup(dept, None).count() == 0
    staff = spark.range(5).withColumnRenamed("id", "employee_id")
    assert sorted(r[0] for r in reports.employees_by_id(staff, [3, 3, None, 1, 99]).collect()) == [1, 3]
    assert reports.employees_by_id(staff, []).count() == 0


def test_only_departments_within_budget_get_raises(spark, sf001, scratch):
    t = read_tables(spark, sf001, "employees", "departments")
    found = jobs.write_budgeted_raise(spark, t["employees"], t["departments"], "10.00", os.path.join(scratch, "raise")).collect()
    assert len(found) == t["departments"].count() and {r["is_within_budget"] for r in found} == {0, 1}
    for r in found:
        assert r["is_within_budget"] or not r["employees_raised"] and r["total_before"] == r["total_after"]
        assert abs(r["total_after"] - r["total_before"] * Decimal("1.1")) < 10 or not r["is_within_budget"]
    same = jobs.write_budgeted_raise(spark, t["employees"], t["departments"], "0.00", os.path.join(scratch, "none"))
    assert same.where("employees_raised > 0 or total_before != total_after").count() == 0


def test_risk_labels_are_held_against_who_left(spark, sf001):
    t = read_tables(spark, sf001, "employees", "departments")
    gone = t["employees"].where("employee_id % 2 = 0")
    found = planning.retention_risk_backtest(t["employees"], t["departments"], gone).collect()
    risk = planning.retention_risk(t["employees"], t["departments"])
    assert sum(r["employees"] for r in found) == risk.count()
    assert sum(r["leavers"] for r in found) == risk.where("employee_id % 2 = 1").count()


def test_monthly_master_goes_on_after_a_stop(spark, scratch):
    staff = spark.createDataFrame([(i, "A", "B", None, DAY, 1, Decimal("100.00"), True) for i in (1, 2, 3)],
                                  "employee_id long, first_name string, last_name string, email string, hire_date date, "
                                  "department_id long, salary decimal(18,2), is_active boolean")

    def event(number, who, op, salary, changed, received):
        at = [dt.datetime(2025, m, 5, tzinfo=dt.timezone.utc) for m in (changed, received)]
        image = (None,) * 7 if op == "DELETE" else ("A", "B", None, DAY, 1, Decimal(salary), True)
        return number, who, op, *image, "hr", *at

    feed = spark.createDataFrame(
        [event(1, 1, "UPDATE", "110.00", 1, 1), event(2, 2, "DELETE", None, 2, 2), event(3, 1, "UPDATE", "130.00", 2, 2),
         event(4, 1, "UPDATE", "120.00", 1, 3), event(5, 3, "UPDATE", "90.00", 3, 3)],
        "update_id long, employee_id long, op string, first_name string, last_name string, email string, hire_date date, "
        "department_id long, salary decimal(18,2), is_active boolean, changed_by string, changed_at timestamp, received_at timestamp")
    departments = spark.createDataFrame([(1, "D")], "department_id long, department_name string")
    out = os.path.join(scratch, "master")
    jobs.update_master_by_month(spark, staff, feed.where("update_id <= 3"), departments, out).collect()
    log = jobs.update_master_by_month(spark, staff, feed, departments, out)
    rows = log.orderBy("audit_id").select("audit_id", F.month("run_month"), "record_id", "operation_type").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, "UPDATE"), (2, 2, 1, "UPDATE"), (3, 2, 2, "DELETE"), (4, 3, 3, "UPDATE")]
    assert log.groupBy("run_month").agg(F.countDistinct("modified_date").alias("n")).where("n > 1").count() == 0
    assert jobs.update_master_by_month(spark, staff, feed, departments, out).count() == 4
