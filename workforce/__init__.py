"""Workforce and payroll analytics on Spark.

DataFrame-in, DataFrame-out jobs over the HR tables (departments,
employees, the employee change feed, payroll, projects and ratings):
staff directories and payroll reports, rule-based raises and bonuses,
budget and headcount planning, audit logs, data-quality checks, loading
and streaming upkeep of the employee master and payroll totals.
"""
