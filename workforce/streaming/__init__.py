"""Structured Streaming upkeep of the employee master, audit log and payroll totals."""
