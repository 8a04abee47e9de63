"""Hand-derived results on the seed organisation, and edge cases of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.seed import EMPS, tables
from workforce.operators import audit, compensation, planning, reports
from workforce.schemas import EMPLOYEES, PROJECTS, RATINGS

AS_OF = dt.date(2025, 1, 1)


def salaries(df):
    return {r["employee_id"]: r["salary"] for r in df.collect()}


def test_directory_and_summary(spark):
    t = tables(spark)
    rows = reports.active_employees(t["employees"], t["departments"]).orderBy("employee_id").collect()
    assert [r["full_name"] for r in rows] == ["Ines Varga", "Tomas Okoro", "Lena Brandt", "Oskar Lind", "Mira Costa"]
    s = {r["department_name"]: (r["employee_count"], r["average_salary"], r["total_salary_budget"])
         for r in reports.department_payroll_summary(t["employees"], t["departments"]).collect()}
    assert s["Harbour"] == (2, D("50000.00"), D("100000.00")) and s["Ferries"] == (2, D("86250.00"), D("172500.00"))
    assert s["Lighthouse"] == (1, D("36400.00"), D("36400.00")) and s["Chandlery"][0] == 0


def test_monthly_report_of_june(spark):
    t = tables(spark)
    rows = reports.monthly_payroll_report(t["payroll"], t["employees"], t["departments"], dt.date(2024, 6, 1)).collect()
    got = [(r["department_name"], r["employees_paid"], r["total_gross"], r["total_deductions"], r["total_net"]) for r in rows]
    assert got == [("Ferries", 2, D("11630.00"), D("2345.00"), D("9285.00")),
                   ("Harbour", 1, D("3430.00"), D("690.50"), D("2739.50"))]


def test_monthly_report_as_written(spark):
    t = tables(spark)

    def company(day):
        return [(r["employees_paid"], r["total_gross"], r["total_deductions"]) for r in
                reports.monthly_payroll_report_as_written(t["payroll"], t["employees"], t["departments"], day).collect()]
    assert company(dt.date(2024, 6, 1)) == [(3, D("15060.00"), D("3035.50"))] * 4
    assert company(dt.date(2024, 4, 20)) == [(3, D("18105.00"), D("4175.50"))] * 4
    assert company(dt.date(2024, 11, 1)) == []


def test_adjust_salaries(spark):
    t = tables(spark)
    one = salaries(compensation.adjust_salaries(t["employees"], "10", department_id=1, max_adjustment="10000"))
    assert one[1] == D("45320.00") and one[3] == D("73500.00")
    capped = salaries(compensation.adjust_salaries(t["employees"], "10", max_adjustment="7000"))
    assert [capped[i] for i in range(1, 7)] == [D("45320.00"), D("64680.00"), D("80500.00"), D("106000.00"),
                                                D("40040.00"), D("61000.00")]
    same = salaries(compensation.adjust_salaries(t["employees"], "0"))
    assert same == {e[0]: e[6] for e in EMPS}


def test_rounding_half_up(spark):
    emp = spark.createDataFrame(
        [(1, "A", "B", None, dt.date(2020, 1, 1), 1, D("100.10"), True)], EMPLOYEES)
    assert salaries(compensation.adjust_salaries(emp, "5"))[1] == D("105.11")


def test_enhanced_adjustment(spark):
    t = tables(spark)
    low = salaries(compensation.enhanced_salary_adjustment(
        t["employees"], "5", AS_OF, min_salary_threshold="50000", max_adjustment="5000"))
    assert low[1] == D("47380.00") and low[5] == D("41860.00") and low[3] == D("73500.00")
    high = salaries(compensation.enhanced_salary_adjustment(t["employees"], "5", AS_OF,
                                                            max_salary_threshold="70000"))
    assert high[3] == D("74970.00") and high[4] == D("100980.00")
    tenure = salaries(compensation.enhanced_salary_adjustment(t["employees"], "5", AS_OF, tenure_years=5))
    assert [tenure[i] for i in (1, 4)] == [D("44084.00"), D("105930.00")]


def test_promotion_and_tenure(spark):
    t = tables(spark)
    rows = {r["employee_id"]: r for r in
            compensation.promotion_eligibility(t["employees"], t["departments"], AS_OF).collect()}
    assert [rows[i]["years_of_service"] for i in range(1, 6)] == [9, 2, 4, 13, 1]
    assert {i for i in rows if rows[i]["promotion_status"] == "Eligible for Raise"} == {1}
    edge = spark.createDataFrame(
        [(9, "A", "B", None, dt.date(2024, 12, 31), 1, D("1.00"), True)], EMPLOYEES)
    r = compensation.tenure_profile(edge, AS_OF).first()
    assert (r["tenure_years"], r["tenure_months"]) == (1, 1)


def test_eighty_thousand_is_not_eligible(spark):
    emp = spark.createDataFrame(
        [(1, "A", "B", None, dt.date(2010, 1, 1), 1, D("80000.00"), True)], EMPLOYEES)
    t = tables(spark)
    r = compensation.promotion_eligibility(emp, t["departments"], AS_OF).first()
    assert r["seniority"] == "Senior" and r["promotion_status"] == "No Action Needed"


def test_budget_compliance(spark):
    t = tables(spark)
    for pct, proposed, status, ok in [("10", "110000.00", "Within Safe Limits", 1),
                                      ("150", "250000.00", "Caution: Exceeds 80% of Budget", 1),
                                      ("180", "280000.00", "Warning: Exceeds 90% of Budget", 1),
                                      ("215", "315000.00", "Warning: Exceeds 90% of Budget", 0)]:
        r = planning.budget_compliance(t["employees"], t["departments"], pct, department_id=1).first()
        assert (r["proposed_total_salary"], r["budget_status"], r["is_within_budget"]) == (
            D(proposed), status, ok)
    unknown = planning.budget_compliance(t["employees"], t["departments"], "10", department_id=99).collect()
    assert len(unknown) == 1 and unknown[0]["department_budget"] is None
    assert (unknown[0]["budget_status"], unknown[0]["is_within_budget"]) == ("Within Safe Limits", 1)


def test_performance_bonus(spark):
    t = tables(spark)
    ratings = spark.createDataFrame([(1, 5), (1, 1), (42, 5), (42, None), (1, 6)], RATINGS)
    rows = compensation.performance_bonus(t["employees"], ratings, AS_OF).collect()
    by = {(r["employee_id"], r["performance_rating"]): r for r in rows}
    assert by[(1, 5)]["calculated_bonus"] == D("4532.00")
    assert by[(1, 5)]["bonus_status"] == "Standard Bonus Calculation"
    assert by[(1, 1)]["calculated_bonus"] == D("0.00")
    assert by[(1, 6)]["bonus_status"] == "No bonus - Poor Performance"
    assert by[(42, 5)]["calculated_bonus"] is None and by[(42, None)]["calculated_bonus"] == D("0.00")
    top = compensation.performance_bonus(t["employees"], spark.createDataFrame([(1, 5)], RATINGS),
                                         AS_OF, base_pct="15").first()
    assert (top["calculated_bonus"], top["bonus_status"]) == (D("8240.00"), "Maximum Bonus Reached")


def test_headcount_bands(spark):
    t = tables(spark)
    projects = spark.createDataFrame([(i, 1, f"P{i}", " Active") for i in range(16)], PROJECTS)
    fixed = {r["department_id"]: r for r in
             planning.optimal_headcount(t["employees"], t["departments"], projects).collect()}
    as_written = {r["department_id"]: r for r in
                  planning.optimal_headcount(t["employees"], t["departments"], projects,
                                             as_written=True).collect()}
    assert (fixed[3]["workload_score"], fixed[3]["recommended_head_count"]) == (0, 1)
    assert (as_written[3]["workload_score"], as_written[3]["recommended_head_count"],
            as_written[3]["recommendation"]) == (160, 2, "Recommend Hiring")  # the budget affords two
    empty = planning.optimal_headcount(t["employees"].where("employee_id <> 5"), t["departments"],
                                       projects, department_id=3).first()
    assert (empty["current_head_count"], empty["workload_score"], empty["recommended_head_count"]) == (0, 100, 0)
    unknown = planning.optimal_headcount(t["employees"], t["departments"], projects, department_id=99).first()
    assert unknown["current_head_count"] is None and unknown["recommendation"] == "HeadCount appears optimal"


def test_retention_risk_seed(spark):
    t = tables(spark)
    rows = {r["employee_id"]: r for r in planning.retention_risk(t["employees"], t["departments"], AS_OF).collect()}
    assert [rows[i]["tenure_months"] for i in range(1, 6)] == [100, 20, 48, 145, 3]
    assert [rows[i]["salary_percentile"] for i in range(1, 6)] == [0.0, 1.0, 0.0, 1.0, 0.0]
    assert [rows[i]["retention_risk"] for i in range(1, 6)] == [
        "Potential Risk", "Low Risk", "High Risk", "Low Risk", "Potential Risk"]


def test_percentile_ties_and_bounds(spark):
    t = tables(spark)
    sal = [100, 110, 120, 130, 140, 150, 160, 170, 180, 190, 200, 200]
    emps = [(i + 1, "A", "B", None, dt.date(2023, 1, 1), 1, D(s), True) for i, s in enumerate(sal)]
    rows = {r["employee_id"]: r["salary_percentile"] for r in
            planning.retention_risk(spark.createDataFrame(emps, EMPLOYEES), t["departments"], AS_OF).collect()}
    assert rows[1] == 0.0 and rows[11] == rows[12] == 10 / 11
    assert abs(rows[2] - 1 / 11) < 1e-12


def test_audit_log_seed(spark):
    t = tables(spark)
    after = compensation.adjust_salaries(t["employees"], "10", department_id=1, max_adjustment="10000")
    rows = {r["record_id"]: r for r in audit.salary_audit_log(t["employees"], after).collect()}
    assert set(rows) == {1, 2} and rows[1]["operation_type"] == "UPDATE"
    assert (rows[1]["old_value"], rows[1]["new_value"]) == (
        "Salary:41200.00; Department:1", "Salary:45320.00; Department:1")
    inserts = audit.salary_audit_log(t["employees"].where("false"), t["employees"]).collect()
    assert len(inserts) == 6 and {r["old_value"] for r in inserts} == {"Salary:; Department:"}
    assert audit.salary_audit_log(t["employees"], t["employees"]).count() == 0


def test_lookup_folds_case_and_spaces(spark):
    emp = spark.createDataFrame(
        [(1, " Ånna", "Lind ", None, dt.date(2020, 1, 1), 2, D("1.00"), False),
         (2, "Anna", "Lind", None, dt.date(2020, 1, 1), 3, D("1.00"), True)], EMPLOYEES)
    got = reports.employee_lookup(emp, "LIND", "ÅNNA").collect()
    assert [r["employee_id"] for r in got] == [1]
    assert reports.employee_lookup(emp.withColumn("last_name", F.lit("Groß")), "GROẞ", "Anna").count() == 1
    assert reports.employee_lookup(emp.withColumn("last_name", F.lit("Kelvin")), "\u212aelvin", "anna").count() == 1
    assert reports.employee_lookup(emp, "lind", "anna", department_id=2).count() == 0


def test_headcount_score_bands(spark):
    """Ten active staff per department; the score equals the active project count."""
    scores = [49, 50, 79, 80, 120, 121, 150, 151]
    depts = [(i + 1, f"D{i + 1}", D("100000000.00"), None) for i in range(len(scores))]
    emps = [(d * 100 + k, "A", "B", None, dt.date(2020, 1, 1), d, D("50000.00"), True)
            for d in range(1, len(scores) + 1) for k in range(10)]
    projects = [(d * 1000 + p, d, "P", "active") for d, s in enumerate(scores, start=1) for p in range(s)]
    t = tables(spark, employees=emps, departments=depts)
    pj = spark.createDataFrame(projects, PROJECTS)
    fixed = {r["department_id"]: r for r in planning.optimal_headcount(t["employees"], t["departments"], pj).collect()}
    assert [fixed[d]["workload_score"] for d in range(1, 9)] == scores
    assert [fixed[d]["recommended_head_count"] for d in range(1, 9)] == [8, 9, 9, 10, 10, 11, 11, 12]
    written = {r["department_id"]: r for r in
               planning.optimal_headcount(t["employees"], t["departments"], pj, as_written=True).collect()}
    company = sum(scores)
    assert {r["workload_score"] for r in written.values()} == {company * 10 // 10}


def test_budget_thresholds_are_strict(spark):
    """Proposed totals of exactly 80%, 90% and 100% of the budget do not exceed it."""
    depts = [(1, "A", D("1000.00"), None), (2, "B", D("1000.00"), None), (3, "C", D("1000.00"), None)]
    emps = [(1, "A", "B", None, dt.date(2020, 1, 1), 1, D("800.00"), True),
            (2, "A", "B", None, dt.date(2020, 1, 1), 2, D("900.00"), True),
            (3, "A", "B", None, dt.date(2020, 1, 1), 3, D("1000.00"), True)]
    t = tables(spark, employees=emps, departments=depts)
    got = {r["department_id"]: (r["budget_status"], r["is_within_budget"]) for r in
           planning.budget_compliance(t["employees"], t["departments"], "0").collect()}
    assert got == {1: ("Within Safe Limits", 1), 2: ("Caution: Exceeds 80% of Budget", 1),
                   3: ("Warning: Exceeds 90% of Budget", 1)}


def test_capped_bonus_labelled_standard_when_not_whole_cents(spark):
    emp = spark.createDataFrame(
        [(1, "A", "B", None, dt.date(2010, 1, 1), 1, D("68000.01"), True)], EMPLOYEES)
    r = compensation.performance_bonus(emp, spark.createDataFrame([(1, 5)], RATINGS), AS_OF,
                                       base_pct="20").first()
    assert r["calculated_bonus"] == D("13600.00") and r["bonus_status"] == "Standard Bonus Calculation"


def test_transition_bands(spark):
    t = tables(spark)
    months = [11, 12, 24, 25, 35, 36, 48, 49]
    hires = []
    for m in months:
        total = 2025 * 12 - m
        hires.append(dt.date(total // 12, total % 12 + 1, 1))
    emps = [(i + 1, "A", "B", None, h, 1, D("1000.00"), True) for i, h in enumerate(hires)]
    rows = {r["tenure_months"]: r["in_common_transition_period"] for r in
            planning.retention_risk(spark.createDataFrame(emps, EMPLOYEES), t["departments"], AS_OF).collect()}
    assert rows == {11: 0, 12: 1, 24: 1, 25: 0, 35: 0, 36: 1, 48: 1, 49: 0}


def test_audit_logs_salary_and_department_changes_only(spark):
    t = tables(spark)
    before = t["employees"]
    after_rows = [list(e) for e in EMPS if e[0] != 5]   # employee 5 deleted
    after_rows[1][5] = 3                                 # employee 2 moves to department 3
    after_rows[2][7] = False                             # employee 3 deactivated only
    after_rows[3][1] = "Dave"                            # employee 4 renamed only
    after = spark.createDataFrame([tuple(r) for r in after_rows], EMPLOYEES)
    rows = {r["record_id"]: r for r in audit.salary_audit_log(before, after).collect()}
    assert set(rows) == {2, 5}
    assert rows[5]["operation_type"] == "DELETE" and rows[5]["new_value"] == "Salary:; Department:"
    assert rows[2]["new_value"] == "Salary:58800.00; Department:3"


def test_checks_report_made_up_bad_rows(spark):
    """Made-up broken rows: duplicate id, two NULL emails, orphan, long name, NULL salary."""
    from workforce.operators import quality
    t = tables(spark)
    bad = spark.createDataFrame([
        (10, "A", "B", None, dt.date(2020, 1, 1), 1, D("1.00"), True),
        (10, "A", "B", "x@y.z", dt.date(2020, 1, 1), 1, D("1.00"), True),
        (11, "A", "B", None, dt.date(2020, 1, 1), 77, D("1.00"), True),
        (12, "A", "B" * 51, "q@y.z", dt.date(2020, 1, 1), 1, D("1.00"), True),
        (13, "A", "B", "Q@Y.Z ", dt.date(2020, 1, 1), 1, None, True),
    ], EMPLOYEES)
    found = {(r["rule"], r["column_name"], r["record_id"]) for r in
             quality.all_violations({"employees": bad, "departments": t["departments"]}, ["employees"]).collect()}
    assert ("unique", "employee_id", 10) in found
    assert {("unique", "email", 10), ("unique", "email", 11)} <= found
    assert ("foreign_key", "department_id", 11) in found
    assert ("width", "last_name", 12) in found
    assert {("unique", "email", 12), ("unique", "email", 13)} <= found
    assert ("not_null", "salary", 13) in found
