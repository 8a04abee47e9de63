"""Raises taken back and bursts of changes against plain Python on made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from workforce.operators import changes, feed
from workforce.operators.sequence import next_at_most
from workforce.schemas import DEPARTMENTS, EMPLOYEE_UPDATES, EMPLOYEES
from workforce.streaming.change_bursts import employee_change_bursts

START = dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def made_up_events(rng, n, step):
    """Events of a busy employee 1 and some others; a few are delivered twice or can't be applied."""
    rows, at = [], defaultdict(lambda: START)
    for i in range(n):
        who = rng.choice([1, 1, 1, 2, 3, 4])
        at[who] += rng.choice(step) * HOUR
        op = rng.choice(["UPDATE"] * 6 + ["DELETE"])
        salary = rng.choice([D(100), D(100), D(110), D(120), D(130), None])
        image = (None,) * 7 if op == "DELETE" else ("A", "B", None, dt.date(2020, 1, 1), 1, salary, True)
        rows.append((i, who, op, *image, rng.choice(["Ann", " ann", "BOB\t", "Cy"]), at[who], at[who]))
    return rows + rows[:9]


def expected_bursts(rows):
    mine, want = defaultdict(list), set()
    for r in {r[0]: r for r in rows}.values():
        mine[r[1]].append((r[11], r[10].strip().lower()))
    for who, events in mine.items():
        run = []
        for event in [*sorted(events), (dt.datetime.max.replace(tzinfo=dt.timezone.utc), "")]:
            if run and event[0] - run[-1][0] > 24 * HOUR:
                if len(run) > 1:
                    want.add((who, run[0][0], run[-1][0], len(run), len({name for _, name in run})))
                run = []
            run.append(event)
    return want


def found_bursts(df):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    return {(r["employee_id"], utc(r["first_change"]), utc(r["last_change"]), r["changes"], r["editors"]) for r in df.collect()}


@pytest.mark.parametrize("width", [2, 5, 64])
def test_next_item_at_most_a_limit(spark, width):
    rng = random.Random(width)
    rows = [(g, i, rng.randint(0, 60)) for g, n in ((1, 150), (2, 7), (3, 1)) for i in range(1, n + 1)]
    items = spark.createDataFrame(rows, "g long, at long, value int")
    limits = items.select("g", "at", (F.col("value") - 5).alias("limit"), F.struct("value").alias("row"))
    got = {(r["g"], r["at"]): r["found"] for r in next_at_most(items, limits, "g", width).collect()}
    want = {(g, i): min(later) for g, i, v in rows if (later := [j for h, j, x in rows if h == g and j > i and x <= v - 5])}
    assert got == want


def test_raises_taken_back(spark):
    rows = made_up_events(random.Random(4), 400, [20, 90, 300])
    staff = spark.createDataFrame([(i, "A", "B", None, dt.date(2020, 1, 1), 1, D(100), True) for i in (1, 2, 3)], EMPLOYEES)
    departments = spark.createDataFrame([(1, "D", D(1), None)], DEPARTMENTS)
    updates = spark.createDataFrame(rows, EMPLOYEE_UPDATES)
    versions = defaultdict(list)
    for r in feed.employee_history_intervals(staff, updates, departments).orderBy("employee_id", "version").collect():
        versions[r["employee_id"]].append(r)
    want = set()
    for who, rows in versions.items():
        for i in range(1, len(rows)):
            before, now = rows[i - 1]["salary"], rows[i]
            back = next((r for r in rows[i + 1:] if r["salary"] <= before), None)
            if now["salary"] > before and back and back["valid_from"] - now["valid_from"] <= 720 * HOUR:
                want.add((who, now["version"], now["valid_from"], back["valid_from"], before, now["salary"], back["salary"]))
    assert {tuple(r) for r in changes.raises_taken_back(staff, updates, departments).collect()} == want and want


def test_bursts_of_changes(spark):
    rows = made_up_events(random.Random(5), 300, [0, 5, 24, 25, 80])
    updates = spark.createDataFrame(rows, EMPLOYEE_UPDATES)
    assert found_bursts(changes.change_bursts(updates.repartition(5))) == expected_bursts(rows) != set()
    assert changes.change_bursts(updates.limit(0)).count() == 0


def test_streamed_bursts_take_in_late_events(spark, scratch):
    rows = made_up_events(random.Random(6), 120, [5, 24, 30])
    random.Random(7).shuffle(rows)  # any event may come late
    for part in (rows[:40], rows[40:90], rows[80:]):
        spark.createDataFrame(part, EMPLOYEE_UPDATES).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        got = employee_change_bursts(spark, f"{scratch}/feed", f"{scratch}/state", max_files_per_trigger=1)
    assert found_bursts(got) == expected_bursts(rows)
