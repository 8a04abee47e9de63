"""Late pay and payroll forecasts against plain Python on made-up pay lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from workforce.operators import forecast
from workforce.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL
from workforce.sources.tables import read_tables


def number(day):
    return 12 * day.year + day.month


def late_lines(rng, n):
    rows = []
    for i in range(n):
        day = dt.date(2024, rng.randint(1, 9), rng.choice([3, 15]))
        posted = dt.datetime(2024, day.month, 20, tzinfo=dt.timezone.utc) + dt.timedelta(30 * rng.choice([-1, 0, 0, 0, 1, 2, 4]))
        rows.append((i, rng.choice([1, 2, None]), day, D(rng.choice([100, 250, -40])), rng.choice([None, D(5), D(0)]), None, D(1), posted))
    return rows + rows[:7]


def test_late_pay_follows_earlier_delays(spark):
    rows = late_lines(random.Random(1), 300)
    closing = number(dt.date(2024, 7, 1))
    known, later = defaultdict(D), defaultdict(D)
    for r in {r[0]: r for r in rows if r[4] is not None}.values():
        month = number(r[2])
        if month <= closing and number(r[7]) <= closing:
            known[month, max(number(r[7]) - month, 0)] += r[3] + r[4]
        elif month <= closing:
            later[month] += r[3] + r[4]
    total = lambda m, d: sum(v for (month, delay), v in known.items() if month == m and delay <= d)
    months = {m for m, _ in known}

    def factor(d):
        old = [m for m in months if m <= closing - d - 1]
        before = sum(total(m, d) for m in old)
        return float(sum(total(m, d + 1) for m in old)) / float(before) if before else 1.0
    got = {number(r["pay_month"]): r for r in forecast.payroll_still_to_post(spark.createDataFrame(rows, PAYROLL), "2024-07-01").collect()}
    assert set(got) == months
    for m, row in got.items():
        want = float(total(m, 99))
        for d in range(closing - m, 12):
            want *= factor(d)
        assert row["posted"] == total(m, 99) and row["posted_later"] == later[m]
        assert row["expected"] == pytest.approx(want) and row["still_to_post"] == pytest.approx(want - float(row["posted"]))
    assert any(later.values()) and any(abs(r["still_to_post"]) > 1 for r in got.values())


def test_forecast_beats_last_year(spark, sf001):
    t = read_tables(spark, sf001, "payroll", "employees", "departments")
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("actual").cast("double")))
    rows = forecast.department_payroll_forecast(t["payroll"], t["employees"], t["departments"], "2024-01-01")
    by_forecast, by_last_year, n, departments = rows.agg(off("forecast"), off("last_year"), F.count("forecast"),
                                                         F.countDistinct("department_id")).first()
    assert by_forecast < by_last_year and n == 12 * departments


def test_forecast_follows_growth_and_season_and_ignores_later_pay(spark):
    """Pay grows by a fifth a year and doubles each December."""
    month = lambda i: dt.date(2021 + i // 12, i % 12 + 1, 15)
    pay = lambda i, who: round(1000 * who * 1.2 ** (i / 12) * (2 if i % 12 == 11 else 1), 2)
    rows = [(2 * i + who, who, month(i), D(str(pay(i, who))), D(0), D(0), D(0), dt.datetime(2021, 1, 1)) for i in range(40) for who in (1, 2)]
    staff = spark.createDataFrame([(i, "A", "B", None, dt.date(2020, 1, 1), i, D(1), True) for i in (1, 2)], EMPLOYEES)
    departments = spark.createDataFrame([(i, "D", D(1), None) for i in (1, 2, 3)], DEPARTMENTS)

    def run(lines):
        found = forecast.department_payroll_forecast(spark.createDataFrame(lines, PAYROLL), staff, departments, "2024-01-01").collect()
        return {(r["department_id"], r["pay_month"]): r for r in found}
    got, without = run(rows), run([r for r in rows if r[2].year < 2024])
    assert len(got) == 24 and {k: r["forecast"] for k, r in got.items()} == {k: pytest.approx(r["forecast"]) for k, r in without.items()}
    for (who, day), r in got.items():
        i = 36 + day.month - 1
        assert r["forecast"] == pytest.approx(pay(i, who), rel=0.05)
        assert float(r["last_year"]) == pay(i - 12, who)
        assert r["actual"] is None if i >= 40 else float(r["actual"]) == pay(i, who)
    assert all(r["actual"] is None for r in without.values())
