"""Runnable report jobs: each reads the HR tables of one data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs under
their declared schemas and returns the report as a DataFrame. Parameters
are fixed to the values an HR team runs by default (reference date
2025-01-01, report month June 2024, a 10% raise capped at 5000.00).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import (agency, changes, compensation, drift, feed, forecast, groups, payroll, planning, quality, reports,
                                 retention, reversals)
from workforce.operators.audit import DEFAULT_MODIFIED_BY, DEFAULT_MODIFIED_DATE, salary_audit_log
from workforce.sources.tables import read_tables

AS_OF = dt.date(2025, 1, 1)
FEED_END = dt.date(2025, 12, 31)
CLOSING_MONTH = dt.date(2024, 12, 1)
FORECAST_FROM = dt.date(2024, 1, 1)
REPORT_MONTH = reports.DEFAULT_REPORT_MONTH
RAISE_PCT = "10.00"
RAISE_CAP = "5000.00"
TIERED_PCT = "5.00"
TIERED_CAP = "4000.00"
TIERED_TENURE = 5
SNAPSHOT_AT = dt.datetime(2025, 6, 30, 12, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *names)


def active_employees(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return reports.active_employees(t["employees"], t["departments"])


def department_payroll_summary(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return reports.department_payroll_summary(t["employees"], t["departments"])


def monthly_payroll_report(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees", "departments")
    return reports.monthly_payroll_report(t["payroll"], t["employees"], t["departments"], REPORT_MONTH)


def monthly_payroll_report_as_written(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees", "departments")
    return reports.monthly_payroll_report(t["payroll"], t["employees"], t["departments"],
                                          REPORT_MONTH, as_written=True)


def payroll_register_for_month(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees", "departments")
    return reports.payroll_register_for_month(t["payroll"], t["employees"], t["departments"],
                                              REPORT_MONTH)


def department_monthly_payroll_trend(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees", "departments")
    return payroll.department_monthly_payroll_trend(t["payroll"], t["employees"], t["departments"])


def adjust_salaries(spark, data_dir):
    t = _t(spark, data_dir, "employees")
    return compensation.adjust_salaries(t["employees"], RAISE_PCT, max_adjustment=RAISE_CAP)


def enhanced_salary_adjustment(spark, data_dir):
    t = _t(spark, data_dir, "employees")
    return compensation.enhanced_salary_adjustment(
        t["employees"], TIERED_PCT, AS_OF, max_adjustment=TIERED_CAP, tenure_years=TIERED_TENURE)


def tenure_profile(spark, data_dir):
    return compensation.tenure_profile(_t(spark, data_dir, "employees")["employees"], AS_OF)


def promotion_eligibility(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return compensation.promotion_eligibility(t["employees"], t["departments"], AS_OF)


def seniority_mix_by_department(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return compensation.seniority_mix_by_department(t["employees"], t["departments"], AS_OF)


def hires_by_department_year(spark, data_dir):
    return compensation.hires_by_department_year(_t(spark, data_dir, "employees")["employees"])


def adjustment_impact_by_department(spark, data_dir):
    t = _t(spark, data_dir, "employees")
    return compensation.adjustment_impact_by_department(t["employees"], RAISE_PCT,
                                                        max_adjustment=RAISE_CAP)


def performance_bonus(spark, data_dir):
    t = _t(spark, data_dir, "employees", "ratings")
    return compensation.performance_bonus(t["employees"], t["ratings"], AS_OF)


def bonus_cost_by_department(spark, data_dir):
    t = _t(spark, data_dir, "employees", "ratings", "departments")
    return compensation.bonus_cost_by_department(t["employees"], t["ratings"], t["departments"], AS_OF)


def budget_compliance(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.budget_compliance(t["employees"], t["departments"], RAISE_PCT)


def optimal_headcount(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments", "projects")
    return planning.optimal_headcount(t["employees"], t["departments"], t["projects"])


def optimal_headcount_as_written(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments", "projects")
    return planning.optimal_headcount(t["employees"], t["departments"], t["projects"], as_written=True)


def workforce_plan(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments", "projects")
    return planning.workforce_plan(t["employees"], t["departments"], t["projects"], RAISE_PCT)


def retention_risk(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.retention_risk(t["employees"], t["departments"], AS_OF).select(
        *planning.RETENTION_RISK_COLUMNS)


def retention_risk_summary(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.retention_risk_summary(t["employees"], t["departments"], AS_OF)


def retention_risk_backtest(spark, data_dir):
    later = employee_change_merge_view(spark, data_dir)
    t = _t(spark, data_dir, "employees", "departments")
    return planning.retention_risk_backtest(t["employees"], t["departments"], later, AS_OF)


def pay_equity_review(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.pay_equity_review(t["employees"], t["departments"], AS_OF)


def duplicate_person_groups(spark, data_dir):
    return groups.duplicate_person_groups(_t(spark, data_dir, "employees")["employees"])


def department_lookup(spark, data_dir, department_name="Field Operations"):
    return reports.department_lookup(_t(spark, data_dir, "departments")["departments"], department_name)


def employee_by_id(spark, data_dir, employee_ids=(1,)):
    return reports.employees_by_id(_t(spark, data_dir, "employees")["employees"], employee_ids)


def department_salary_quantiles(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.department_salary_quantiles(t["employees"], t["departments"])


def approx_department_salary_quantiles(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.approx_department_salary_quantiles(t["employees"], t["departments"])


def top_earners_by_department(spark, data_dir):
    t = _t(spark, data_dir, "employees", "departments")
    return planning.top_earners_by_department(t["employees"], t["departments"], 5)


def department_name_conflicts(spark, data_dir):
    return planning.department_name_conflicts(_t(spark, data_dir, "departments")["departments"])


def active_projects_by_department(spark, data_dir):
    t = _t(spark, data_dir, "projects", "departments")
    return planning.active_projects_by_department(t["projects"], t["departments"])


def employee_annual_pay(spark, data_dir):
    return payroll.employee_annual_pay(_t(spark, data_dir, "payroll")["payroll"])


def year_to_date_pay(spark, data_dir):
    return payroll.year_to_date_pay(_t(spark, data_dir, "payroll")["payroll"])


def payroll_cost_vs_budget(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees", "departments")
    return payroll.payroll_cost_vs_budget(t["payroll"], t["employees"], t["departments"])


def multiple_payments_in_month(spark, data_dir):
    return payroll.multiple_payments_in_month(_t(spark, data_dir, "payroll")["payroll"])


def late_payroll_postings(spark, data_dir):
    return payroll.late_payroll_postings(_t(spark, data_dir, "payroll")["payroll"], 30)


def approx_employees_paid_by_month(spark, data_dir):
    return payroll.approx_employees_paid_by_month(_t(spark, data_dir, "payroll")["payroll"])


def payroll_net_reconciliation(spark, data_dir):
    return payroll.payroll_net_reconciliation(_t(spark, data_dir, "payroll")["payroll"])


def stale_active_employees(spark, data_dir):
    t = _t(spark, data_dir, "employees", "payroll")
    return payroll.stale_active_employees(t["employees"], t["payroll"], AS_OF, 3)


def salary_payroll_consistency(spark, data_dir):
    t = _t(spark, data_dir, "employees", "payroll")
    return payroll.salary_payroll_consistency(t["employees"], t["payroll"], 5)


def payroll_repeated_postings(spark, data_dir):
    return payroll.payroll_repeated_postings(_t(spark, data_dir, "payroll")["payroll"])


def orphan_payroll_spend(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees")
    return payroll.orphan_payroll_spend(t["payroll"], t["employees"])


def _hr(spark, data_dir):
    return _t(spark, data_dir, "departments", "employees", "payroll", "projects")


def check_not_null(spark, data_dir):
    t = _hr(spark, data_dir)
    from functools import reduce
    return reduce(DataFrame.unionByName, [quality.check_not_null(t[n], n) for n in t])


def check_unique(spark, data_dir):
    t = _hr(spark, data_dir)
    from functools import reduce
    return reduce(DataFrame.unionByName, [quality.check_unique(t[n], n) for n in t])


def check_foreign_keys(spark, data_dir):
    t = _hr(spark, data_dir)
    from functools import reduce
    return reduce(DataFrame.unionByName, [quality.check_foreign_keys(t[n], n, t) for n in t])


def check_value_limits(spark, data_dir):
    t = _hr(spark, data_dir)
    from functools import reduce
    return reduce(DataFrame.unionByName, [quality.check_value_limits(t[n], n) for n in t])


def data_quality_scorecard(spark, data_dir):
    return quality.data_quality_scorecard(_hr(spark, data_dir))


def _feed(spark, data_dir):
    return _t(spark, data_dir, "employees", "employee_updates", "departments")


def employee_change_merge_view(spark, data_dir):
    t = _feed(spark, data_dir)
    return feed.employee_change_merge(t["employees"], t["employee_updates"], t["departments"])


def employee_snapshot_as_of(spark, data_dir):
    t = _feed(spark, data_dir)
    return feed.employee_snapshot_as_of(t["employees"], t["employee_updates"], t["departments"],
                                        SNAPSHOT_AT)


def employee_history_intervals(spark, data_dir):
    t = _feed(spark, data_dir)
    return feed.employee_history_intervals(t["employees"], t["employee_updates"], t["departments"])


def department_headcount_movement(spark, data_dir):
    t = _feed(spark, data_dir)
    return feed.department_headcount_movement(t["employees"], t["employee_updates"], t["departments"])


def active_headcount_month_end(spark, data_dir):
    t = _feed(spark, data_dir)
    return feed.active_headcount_month_end(t["employees"], t["employee_updates"], t["departments"], 2025)


def late_change_report(spark, data_dir):
    return feed.late_change_report(_t(spark, data_dir, "employee_updates")["employee_updates"], 3600)


def feed_event_quarantine(spark, data_dir):
    t = _t(spark, data_dir, "employee_updates", "departments")
    return feed.feed_event_quarantine(t["employee_updates"], t["departments"])


def salary_audit_log_of_feed(spark, data_dir):
    t = _feed(spark, data_dir)
    after = feed.employee_change_merge(t["employees"], t["employee_updates"], t["departments"])
    return salary_audit_log(t["employees"], after, DEFAULT_MODIFIED_BY, DEFAULT_MODIFIED_DATE)


def employee_change_audit(spark, data_dir):
    t = _feed(spark, data_dir)
    return feed.employee_change_audit(t["employees"], t["employee_updates"], t["departments"])


def attrition_model(spark, data_dir):
    from workforce.operators import attrition
    t = _t(spark, data_dir, "employees", "departments")
    return attrition.attrition_model(t["employees"], t["departments"], AS_OF)


def attrition_scores_vs_rules(spark, data_dir):
    from workforce.operators import attrition
    t = _t(spark, data_dir, "employees", "departments")
    return attrition.attrition_scores_vs_rules(t["employees"], t["departments"], AS_OF)


def staff_pool_allocation(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "agency_assignments", "projects", "departments")
    return agency.staff_pool_allocation(t["payroll"], t["agency_assignments"], t["projects"], t["departments"])


def peak_agency_staff(spark, data_dir):
    t = _t(spark, data_dir, "agency_assignments", "projects", "departments")
    return agency.peak_agency_staff(t["agency_assignments"], t["projects"], t["departments"])


def match_payroll_reversals(spark, data_dir):
    return reversals.match_payroll_reversals(_t(spark, data_dir, "payroll")["payroll"])


def payroll_drift(spark, data_dir):
    return drift.payroll_drift(_t(spark, data_dir, "payroll")["payroll"])


def staying_curves(spark, data_dir):
    t = _t(spark, data_dir, "employees", "employee_updates", "departments")
    return retention.staying_curves(t["employees"], t["employee_updates"], t["departments"], AS_OF, FEED_END)


def raises_taken_back(spark, data_dir):
    t = _feed(spark, data_dir)
    return changes.raises_taken_back(t["employees"], t["employee_updates"], t["departments"])


def payroll_still_to_post(spark, data_dir):
    return forecast.payroll_still_to_post(_t(spark, data_dir, "payroll")["payroll"], CLOSING_MONTH)


def department_payroll_forecast(spark, data_dir):
    t = _t(spark, data_dir, "payroll", "employees", "departments")
    return forecast.department_payroll_forecast(t["payroll"], t["employees"], t["departments"], FORECAST_FROM)
