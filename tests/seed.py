"""A small ferry company made up for the tests: four departments, six people and three months of pay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from workforce.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL, PROJECTS, RATINGS

DEPTS = [
    (1, "Harbour", D("310000.00"), "Quay"),
    (2, "Ferries", D("640000.00"), None),
    (3, "Lighthouse", D("95000.00"), "Cape"),
    (4, "Chandlery", D("27000.00"), "Quay"),  # nobody works there
]

EMPS = [
    (1, "Ines", "Varga", "ines@example.org", dt.date(2016, 9, 5), 1, D("41200.00"), True),
    (2, "Tomas", "Okoro", None, dt.date(2023, 5, 20), 1, D("58800.00"), True),
    (3, "Lena", "Brandt", "lena@example.org", dt.date(2021, 1, 11), 2, D("73500.00"), True),
    (4, "Oskar", "Lind", "oskar@example.org", dt.date(2012, 12, 30), 2, D("99000.00"), True),
    (5, "Mira", "Costa", "mira@example.org", dt.date(2024, 10, 2), 3, D("36400.00"), True),
    (6, "Juno", "Park", "juno@example.org", dt.date(2019, 4, 17), 2, D("61000.00"), False),
]

PAY = [  # month of 2024, employee, base, bonus, deductions, tax
    (4, 1, "3430", "0", "80.50", "610"), (4, 3, "6125", "300", "95", "1290"), (4, 4, "8250", "0", "0", "2100"),
    (5, 1, "3430", "150", "80.50", "610"), (5, 3, "6125", "0", "95", "1290"), (5, 4, "8250", "900", "0", "2100"),
    (6, 1, "3430", "0", "80.50", "610"), (6, 3, "6125", "425", "95", "1290"), (6, 6, "5080", "0", "60", "900"),
]


def pay_rows():
    return [(i, employee, dt.date(2024, month, 15), *map(D, amounts), dt.datetime(2024, month, 15, 12, tzinfo=dt.timezone.utc))
            for i, (month, employee, *amounts) in enumerate(PAY, start=1)]


def tables(spark, employees=None, departments=None, payroll=None, projects=None, ratings=None):
    return {
        "departments": spark.createDataFrame(departments if departments is not None else DEPTS, DEPARTMENTS),
        "employees": spark.createDataFrame(employees if employees is not None else EMPS, EMPLOYEES),
        "payroll": spark.createDataFrame(payroll if payroll is not None else pay_rows(), PAYROLL),
        "projects": spark.createDataFrame(projects or [], PROJECTS),
        "ratings": spark.createDataFrame(ratings or [], RATINGS),
    }
