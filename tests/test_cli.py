"""The command-line runner finds the jobs of every kind."""

from workforce.__main__ import available


def test_jobs_are_listed():
    names = available()
    for name in ("monthly_payroll_report", "employee_change_merge", "parameterized_report_entry",
                 "payroll_stream_department_totals", "retention_risk", "hr_load_validate"):
        assert name in names
    assert "write_checked" not in names
