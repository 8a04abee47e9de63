"""Agency staff, reversals, raises within budgets, drift and staying curves against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal as D

import pytest
from pyspark.sql import functions as F

from workforce.operators import agency, drift, payroll, planning, raises, retention, reversals
from workforce.operators.sequence import running
from workforce.plans import month_close
from workforce.schemas import AGENCY_ASSIGNMENTS, DEPARTMENTS, EMPLOYEE_UPDATES, EMPLOYEES, PAYROLL, PROJECTS
from workforce.sources.tables import by_month_slices

DAY = dt.timedelta(1)
AS_OF = dt.date(2025, 1, 1)


def pay_lines(rng, n, employees):
    rows = []
    for i in range(n):
        day = dt.date(2024, rng.randint(1, 4), rng.choice([3, 15, 15, 28]))
        base = D(rng.choice([-900, -250, -100, 0, 100, 100, 300, 700])) + D(rng.choice(["0.00", "0.07"]))
        rows.append((i, rng.choice(employees), day, base, rng.choice([None, D(5), D(9)]), D(rng.randint(0, 3)), D(1),
                     dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)))
    return rows + rows[:5]  # some are posted twice


def test_running_sums_cross_tasks(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randint(-5, 5)) for i in range(400)]
    got = running(spark.createDataFrame(rows, "g string, i int, v int").repartition(7), "g", ["i"], {"s": F.col("v")}, "s").collect()
    state = defaultdict(lambda: (0, 0))
    want = {}
    for g, i, v in rows:
        total, least = state[g]
        want[i] = (total + v, least)
        state[g] = (total + v, min(least, total + v))
    assert {r["i"]: (r["s"], r["_lowest"]) for r in got} == want


def test_copies_are_looked_for_in_parts_of_even_size(spark):
    lines = spark.createDataFrame(pay_lines(random.Random(4), 200, [1, 2, None]), PAYROLL)
    unique = payroll.unique_lines(lines, "employee_id").rdd.glom().map(len).collect()
    assert len(unique) == 8 and sum(unique) == 200 and max(unique) < 100


def test_month_totals_look_for_copies_in_parts_of_even_size(spark, scratch, monkeypatch):
    parts = []
    monkeypatch.setattr(month_close, "by_month_slices", lambda lines: parts.append(lines.rdd.getNumPartitions()) or by_month_slices(lines))
    lines = spark.createDataFrame(pay_lines(random.Random(5), 200, [1, 2]), PAYROLL)
    store = month_close.PayrollMonthStore(spark, scratch, spark.createDataFrame([], EMPLOYEES), spark.createDataFrame([], DEPARTMENTS))
    assert store.apply(lines) == 4 and parts == [8]


def test_only_staff_with_reversals_are_put_in_order(spark, monkeypatch):
    ordered = []
    monkeypatch.setattr(reversals, "running", lambda lines, *a, **k: ordered.append(
        {r[0] for r in lines.select("employee_id").distinct().collect()}) or running(lines, *a, **k))
    rows = [r for r in pay_lines(random.Random(6), 200, [1, 2, 3, None]) if r[1] != 3 or r[3] > 0]
    reversals.match_payroll_reversals(spark.createDataFrame(rows, PAYROLL))
    assert ordered == [{1, 2}, {1, 2}]


@pytest.mark.parametrize("seed", [1, 2])
def test_reversals_cancel_the_oldest_pay(spark, seed):
    rows = pay_lines(random.Random(seed), 120, [1, 1, 1, 2, None])
    want, open_pay = [], defaultdict(list)
    for i, who, day, base, *_ in sorted(rows[:120], key=lambda r: (r[2], r[3] < 0, r[0])):
        if base > 0:
            open_pay[who].append([i, base])
        left = -base
        while base < 0 and left and who is not None and open_pay[who]:
            part = min(left, open_pay[who][0][1])
            want.append((i, open_pay[who][0][0], who, part))
            left -= part
            open_pay[who][0][1] -= part
            if not open_pay[who][0][1]:
                open_pay[who].pop(0)
        if base < 0 and left:
            want.append((i, None, who, left))
    got = [tuple(r) for r in reversals.match_payroll_reversals(spark.createDataFrame(rows, PAYROLL)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, [(a, b, c, D(d).quantize(D("0.01"))) for a, b, c, d in want]))


def agency_tables(spark, rng):
    departments = [(i, f"D{i}", D(1), None) for i in (1, 2, 3)]
    projects = [(i, rng.choice([1, 1, 2, 3, 9, None]), "p", "x") for i in range(12)]
    rows = []
    for i in range(60):
        start = dt.date(2024, 1, 20) + rng.randint(0, 70) * DAY
        rows.append((i, rng.choice([*range(12), 99, None]), start, rng.choice([None, start + rng.randint(-2, 40) * DAY])))
    tables = (spark.createDataFrame(rows + rows[:4], AGENCY_ASSIGNMENTS), spark.createDataFrame(projects, PROJECTS),
              spark.createDataFrame(departments, DEPARTMENTS))
    owner = {p: d for p, d, *_ in projects if d in (1, 2, 3)}
    days = Counter()  # placements per department and day
    for _, project, start, end in rows:
        day = start
        while project in owner and day <= (end or dt.date(2024, 6, 30)):
            days[owner[project], day] += 1
            day += DAY
    return tables, days


def test_peak_agency_staff(spark):
    tables, days = agency_tables(spark, random.Random(5))
    want = {}
    for (department, day), n in sorted(days.items()):
        if n > want.get(department, (0, None))[0]:
            want[department] = (n, day)
    got = {r["department_id"]: (r["peak"], r["peak_day"]) for r in agency.peak_agency_staff(*tables).collect()}
    assert got == want


def test_staff_pool_is_shared_by_days_of_placement(spark):
    rng = random.Random(6)
    tables, days = agency_tables(spark, rng)
    lines = pay_lines(rng, 80, [1, 1, 2])
    early = (900, 1, dt.date(2023, 11, 15), D("12.34"), D(0), D(0), D(0), None)  # before any placement
    pool = defaultdict(D)
    for _, who, day, base, bonus, *_ in [*lines[:80], early]:
        if who == 1 and bonus is not None:
            pool[day.replace(day=1)] += base + bonus
    got = agency.staff_pool_allocation(spark.createDataFrame([*lines, early], PAYROLL), *tables).collect()
    by_month = defaultdict(list)
    for r in got:
        by_month[r["pay_month"]].append(r)
    assert set(by_month) == set(pool)
    for month, rows in by_month.items():
        worked = Counter()
        for (department, day), n in days.items():
            if day.replace(day=1) == month:
                worked[department] += n
        assert sum(r["allocated_gross"] for r in rows) == pool[month] == rows[0]["pool_gross"]
        assert {r["department_id"]: r["agency_days"] for r in rows} == (dict(worked) or {None: 0})
        for r in rows:
            if worked:
                exact = pool[month] * worked[r["department_id"]] / sum(worked.values())
                assert abs(r["allocated_gross"] - exact) < D("0.01") + D("1e-9")


def staff_rows(rng, n):
    return [(i, "A", f"N{i}", None, dt.date(rng.randint(2019, 2024), rng.randint(1, 12), 9), rng.choice([1, 1, 2, 3, None]),
             D(rng.choice([0, 30000, 41000, 41000, 52000])) + rng.randint(0, 40) * D("10.25"), rng.choice([True, True, True, False, None]))
            for i in range(n)]


def test_raises_go_to_the_likeliest_leavers_within_budget(spark):
    rng = random.Random(7)
    rows = staff_rows(rng, 150)
    paid = Counter()
    for r in rows:
        paid[r[5]] += r[6] if r[7] else 0
    budgets = {1: paid[1] * D("1.04"), 2: paid[2] * D("1.5"), 3: paid[3] - 1}
    staff = spark.createDataFrame(rows, EMPLOYEES)
    departments = spark.createDataFrame([(i, "D", D(b).quantize(D("0.01")), None) for i, b in budgets.items()], DEPARTMENTS)
    labels = {r["employee_id"]: r["retention_risk"] for r in planning.retention_risk(staff, departments, AS_OF).collect()}
    want = {}
    for r in sorted((r for r in rows if r[0] in labels), key=lambda r: (raises.PRIORITY.index(labels[r[0]]), r[6], r[0])):
        new = (r[6] * D("1.10")).quantize(D("0.01"), ROUND_HALF_UP)
        fits = paid[r[5]] + new - r[6] <= D(budgets[r[5]]).quantize(D("0.01"))
        paid[r[5]] += new - r[6] if fits else 0
        want[r[0]] = (new if fits else r[6], fits)
    got = {r["employee_id"]: (r["new_salary"], r["raised"]) for r in raises.prioritised_raise(staff, departments, "10.00", AS_OF).collect()}
    assert got == want and len({fits for _, fits in want.values()}) == 2


def test_drift_is_the_greatest_difference_of_shares(spark):
    rows = pay_lines(random.Random(8), 200, [1, 2])
    by_month = defaultdict(list)
    for r in rows[:200]:
        by_month[r[2].replace(day=1)].append(r)
    got = {(r["pay_month"], r["column_name"]): r for r in drift.payroll_drift(spark.createDataFrame(rows, PAYROLL)).collect()}
    months = sorted(by_month)
    assert len(got) == 4 * (len(months) - 1)
    for before, now in zip(months, months[1:]):
        for i, name in enumerate(drift.AMOUNTS, start=3):
            a, b = ([r[i] for r in by_month[m] if r[i] is not None] for m in (now, before))
            want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
            row = got[now, name]
            assert row["distance"] == pytest.approx(want) and row["compared_with"] == before
            assert row["null_share"] == pytest.approx(1 - len(a) / len(by_month[now]))


def test_staying_curves_match_the_product_limit(spark):
    rng = random.Random(9)
    rows = staff_rows(rng, 120)
    staff = spark.createDataFrame(rows, EMPLOYEES)
    departments = spark.createDataFrame([(i, "D", D(1), None) for i in (1, 2, 3)], DEPARTMENTS)
    events = []
    for i in range(90):
        who, when = rng.choice(rows), dt.datetime(2024, 12, 1, 12, tzinfo=dt.timezone.utc) + rng.randint(0, 420) * DAY
        op = rng.choice(["DELETE", "UPDATE", "UPDATE"])
        image = (None,) * 7 if op == "DELETE" else (*who[1:5], 1, who[6], rng.choice([True, False, None]))
        events.append((i, who[0], op, *image, "x", when, when))
    updates = spark.createDataFrame(events, EMPLOYEE_UPDATES)
    until = dt.date(2025, 12, 31)

    def tenure(hired, day):
        return 12 * (day.year - hired.year) + day.month - hired.month
    left = {}
    for _, who, op, *image, _, when, _ in events:
        if (op == "DELETE" or not image[-1]) and AS_OF <= when.date() <= until:
            left[who] = min(left.get(who, until), when.date())
    people = defaultdict(list)
    for r in planning.retention_risk(staff, departments, AS_OF).collect():
        people[r["retention_risk"]].append((tenure(r["hire_date"], AS_OF), tenure(r["hire_date"], left.get(r["employee_id"], until)),
                                            r["employee_id"] in left))
    want = {}
    for label, followed in people.items():
        staying = 1.0
        for t in sorted({end for _, end, leaver in followed if leaver}):
            at_risk = sum(a <= t <= b for a, b, _ in followed)
            leavers = sum(b == t and leaver for _, b, leaver in followed)
            staying *= 1 - leavers / at_risk
            want[label, t] = (at_risk, leavers, pytest.approx(staying))
    got = {(r["retention_risk"], r["tenure_months"]): (r["at_risk"], r["leavers"], r["staying"]) for r in
           retention.staying_curves(staff, updates, departments, AS_OF, until).collect()}
    assert got == want and want
