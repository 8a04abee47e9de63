"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import pytest

from workforce.plans import reports as jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "active_employees", "department_payroll_summary", "monthly_payroll_report",
    "department_monthly_payroll_trend", "retention_risk", "department_salary_quantiles",
    "top_earners_by_department", "performance_bonus", "optimal_headcount", "employee_change_merge_view",
    "employee_history_intervals", "check_unique", "employee_annual_pay", "payroll_register_for_month",
])
def test_no_python_udf(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_month_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(jobs.monthly_payroll_report(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "payroll" in line]
    assert scan and all("GreaterThanOrEqual(pay_date" in line and "LessThan(pay_date" in line
                        for line in scan)
    assert all("posted_at" not in line.split("ReadSchema:")[1] for line in scan)


def test_retention_risk_ranks_by_slices_without_self_join(spark, sf0001):
    plan = plan_of(jobs.retention_risk(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window ")]
    assert any("_pid" in line for line in windows)


def test_payroll_is_pre_aggregated_before_the_employee_join(spark, sf0001):
    plan = plan_of(jobs.department_monthly_payroll_trend(spark, sf0001))
    assert "partial_sum" in plan
