"""Declared schemas of the HR tables.

Every table has a fixed schema; nothing is inferred. Alongside the Spark
types this module records what the load-time checks need: the key column,
required (NOT NULL) columns, declared text widths, money columns, defaults
of omittable columns and the foreign keys between tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
MONEY_AVG = T.DecimalType(38, 6)

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("budget", MONEY),
    T.StructField("location", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("salary", MONEY),
    T.StructField("is_active", T.BooleanType()),
])

EMPLOYEE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
    + [f for f in EMPLOYEES.fields if f.name != "employee_id"]
    + [
        T.StructField("changed_by", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PAYROLL = T.StructType([
    T.StructField("payroll_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("pay_date", T.DateType()),
    T.StructField("base_salary", MONEY),
    T.StructField("bonus", MONEY),
    T.StructField("deductions", MONEY),
    T.StructField("tax", MONEY),
    T.StructField("posted_at", T.TimestampType()),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("performance_rating", T.IntegerType()),
])

AGENCY_ASSIGNMENTS = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("modified_by", T.StringType()),
    T.StructField("modified_date", T.TimestampType()),
])

AUDIT_LOG_WITH_ID = T.StructType(
    [T.StructField("audit_id", T.LongType())] + list(AUDIT_LOG.fields)
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "employee_updates": EMPLOYEE_UPDATES,
    "payroll": PAYROLL,
    "projects": PROJECTS,
    "ratings": RATINGS,
    "agency_assignments": AGENCY_ASSIGNMENTS,
    "audit_log": AUDIT_LOG,
}

# Identity key (first column) of each keyed table.
KEYS = {
    "departments": "department_id",
    "employees": "employee_id",
    "payroll": "payroll_id",
    "projects": "project_id",
}

# Columns declared NOT NULL, key included.
REQUIRED = {
    "departments": ["department_id", "department_name", "budget"],
    "employees": ["employee_id", "first_name", "last_name", "hire_date", "salary"],
    "payroll": ["payroll_id", "pay_date", "base_salary", "tax"],
    "projects": ["project_id"],
}

# Declared widths of text columns, in characters.
WIDTHS = {
    "departments": {"department_name": 100, "location": 100},
    "employees": {"first_name": 50, "last_name": 50, "email": 100},
    "payroll": {},
    "projects": {"project_name": 100, "status": 50},
}

# decimal(18,2) amounts that must fit their declared type.
AMOUNTS = {
    "departments": ["budget"],
    "employees": ["salary"],
    "payroll": ["base_salary", "bonus", "deductions", "tax"],
    "projects": [],
}

# Declared defaults, applied only to columns that incoming rows omit.
DEFAULTS = {
    "employees": {"is_active": True},
    "payroll": {"bonus": Decimal("0.00"), "deductions": Decimal("0.00")},
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("employees", "department_id", "departments", "department_id"),
    ("payroll", "employee_id", "employees", "employee_id"),
]

# Tables that the loading and checking jobs handle.
HR_TABLES = ["departments", "employees", "payroll", "projects"]
