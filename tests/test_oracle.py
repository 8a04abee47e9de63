"""Every report against the same result stated in plain SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.oracle import compare, duck
from workforce.operators import agency, compensation, feed, payroll, planning, quality, reports
from workforce.plans import reports as jobs

CASES = {
    "active_employees": (jobs.active_employees, reports.ACTIVE_EMPLOYEES_SQL),
    "department_payroll_summary": (jobs.department_payroll_summary, reports.DEPARTMENT_PAYROLL_SUMMARY_SQL),
    "monthly_payroll_report": (jobs.monthly_payroll_report, reports.MONTHLY_PAYROLL_REPORT_SQL),
    "monthly_payroll_report_as_written": (jobs.monthly_payroll_report_as_written,
                                          reports.MONTHLY_PAYROLL_REPORT_AS_WRITTEN_SQL),
    "payroll_register_for_month": (jobs.payroll_register_for_month, reports.PAYROLL_REGISTER_FOR_MONTH_SQL),
    "department_monthly_payroll_trend": (jobs.department_monthly_payroll_trend,
                                         payroll.DEPARTMENT_MONTHLY_PAYROLL_TREND_SQL),
    "peak_agency_staff": (jobs.peak_agency_staff, agency.PEAK_AGENCY_STAFF_SQL),
    "adjust_salaries": (jobs.adjust_salaries, compensation.ADJUST_SALARIES_SQL),
    "enhanced_salary_adjustment": (jobs.enhanced_salary_adjustment, compensation.ENHANCED_SALARY_ADJUSTMENT_SQL),
    "tenure_profile": (jobs.tenure_profile, compensation.TENURE_PROFILE_SQL),
    "promotion_eligibility": (jobs.promotion_eligibility, compensation.PROMOTION_ELIGIBILITY_SQL),
    "seniority_mix_by_department": (jobs.seniority_mix_by_department,
                                    compensation.SENIORITY_MIX_BY_DEPARTMENT_SQL),
    "hires_by_department_year": (jobs.hires_by_department_year, compensation.HIRES_BY_DEPARTMENT_YEAR_SQL),
    "adjustment_impact_by_department": (jobs.adjustment_impact_by_department,
                                        compensation.ADJUSTMENT_IMPACT_BY_DEPARTMENT_SQL),
    "performance_bonus": (jobs.performance_bonus, compensation.PERFORMANCE_BONUS_SQL),
    "bonus_cost_by_department": (jobs.bonus_cost_by_department, compensation.BONUS_COST_BY_DEPARTMENT_SQL),
    "budget_compliance": (jobs.budget_compliance, planning.BUDGET_COMPLIANCE_SQL),
    "optimal_headcount": (jobs.optimal_headcount, planning.OPTIMAL_HEADCOUNT_SQL),
    "optimal_headcount_as_written": (jobs.optimal_headcount_as_written,
                                     planning.OPTIMAL_HEADCOUNT_AS_WRITTEN_SQL),
    "workforce_plan": (jobs.workforce_plan, planning.WORKFORCE_PLAN_SQL),
    "retention_risk": (jobs.retention_risk, planning.RETENTION_RISK_SQL),
    "retention_risk_summary": (jobs.retention_risk_summary, planning.RETENTION_RISK_SUMMARY_SQL),
    "department_salary_quantiles": (jobs.department_salary_quantiles,
                                    planning.DEPARTMENT_SALARY_QUANTILES_SQL),
    "top_earners_by_department": (jobs.top_earners_by_department, planning.TOP_EARNERS_BY_DEPARTMENT_SQL),
    "department_name_conflicts": (jobs.department_name_conflicts, planning.DEPARTMENT_NAME_CONFLICTS_SQL),
    "active_projects_by_department": (jobs.active_projects_by_department,
                                      planning.ACTIVE_PROJECTS_BY_DEPARTMENT_SQL),
    "employee_annual_pay": (jobs.employee_annual_pay, payroll.EMPLOYEE_ANNUAL_PAY_SQL),
    "year_to_date_pay": (jobs.year_to_date_pay, payroll.YEAR_TO_DATE_PAY_SQL),
    "payroll_cost_vs_budget": (jobs.payroll_cost_vs_budget, payroll.PAYROLL_COST_VS_BUDGET_SQL),
    "multiple_payments_in_month": (jobs.multiple_payments_in_month, payroll.MULTIPLE_PAYMENTS_IN_MONTH_SQL),
    "late_payroll_postings": (jobs.late_payroll_postings, payroll.LATE_PAYROLL_POSTINGS_SQL),
    "payroll_net_reconciliation": (jobs.payroll_net_reconciliation, payroll.PAYROLL_NET_RECONCILIATION_SQL),
    "stale_active_employees": (jobs.stale_active_employees, payroll.STALE_ACTIVE_EMPLOYEES_SQL),
    "salary_payroll_consistency": (jobs.salary_payroll_consistency, payroll.SALARY_PAYROLL_CONSISTENCY_SQL),
    "payroll_repeated_postings": (jobs.payroll_repeated_postings, payroll.PAYROLL_REPEATED_POSTINGS_SQL),
    "orphan_payroll_spend": (jobs.orphan_payroll_spend, payroll.ORPHAN_PAYROLL_SPEND_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "check_value_limits": (jobs.check_value_limits, quality.CHECK_VALUE_LIMITS_SQL),
    "data_quality_scorecard": (jobs.data_quality_scorecard, quality.DATA_QUALITY_SCORECARD_SQL),
    "employee_change_merge": (jobs.employee_change_merge_view, feed.EMPLOYEE_CHANGE_MERGE_SQL),
    "employee_snapshot_as_of": (jobs.employee_snapshot_as_of, feed.EMPLOYEE_SNAPSHOT_AS_OF_SQL),
    "employee_history_intervals": (jobs.employee_history_intervals, feed.EMPLOYEE_HISTORY_INTERVALS_SQL),
    "employee_change_audit": (jobs.employee_change_audit, feed.EMPLOYEE_CHANGE_AUDIT_SQL),
    "department_headcount_movement": (jobs.department_headcount_movement,
                                      feed.DEPARTMENT_HEADCOUNT_MOVEMENT_SQL),
    "active_headcount_month_end": (jobs.active_headcount_month_end, feed.ACTIVE_HEADCOUNT_MONTH_END_SQL),
    "late_change_report": (jobs.late_change_report, feed.LATE_CHANGE_REPORT_SQL),
    "feed_event_quarantine": (jobs.feed_event_quarantine, feed.FEED_EVENT_QUARANTINE_SQL),
}

ORDERED = {"monthly_payroll_report", "monthly_payroll_report_as_written"}


def _dirs():
    root = data_root()
    return [d for d in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data_dir):
    run, sql = CASES[name]
    n = compare(run(spark, data_dir), duck(data_dir), sql, ordered=name in ORDERED)
    assert n >= 0
