"""Erasing former staff, on made-up people."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from workforce.operators.privacy import erase_former_staff
from workforce.schemas import EMPLOYEES, PAYROLL


def test_only_unpaid_former_staff_is_erased(spark):
    old, new = dt.date(2020, 5, 1), dt.date(2024, 1, 1)
    people = [(1, True, old), (2, False, old), (3, None, old), (4, False, old), (5, False, new), (6, False, old)]
    rows = [(i, f" F{i}", f"L{i} ", f"{i}@example.org", hired, 1, D(9), active) for i, active, hired in people]
    pay = [(4, dt.date(2024, 1, 1)), (6, dt.date(2023, 12, 31)), (None, dt.date(2024, 6, 1)), (4, dt.date(2024, 1, 1))]
    payroll = spark.createDataFrame([(i, who, day, D(1), None, None, D(0), dt.datetime(2024, 7, 1)) for i, (who, day) in enumerate(pay)], PAYROLL)
    once = erase_former_staff(spark.createDataFrame(rows, EMPLOYEES), payroll, "2024-01-01")
    want = {r if r[0] not in (2, 3, 6) else (r[0], "Erased", "Erased", None, *r[4:]) for r in rows}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in erase_former_staff(once, payroll, "2024-01-01").collect()} == want
