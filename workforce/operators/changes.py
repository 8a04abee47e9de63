"""Patterns in the employee change history: raises soon undone, and many changes in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import plain_text
from workforce.operators.feed import employee_history_intervals, unique_events
from workforce.operators.sequence import neighbours, next_at_most, running

HOUR = 3_600_000_000  # microseconds


def raises_taken_back(employees: DataFrame, updates: DataFrame, departments: DataFrame, days: int = 30) -> DataFrame:
    """Raises after which the salary fell back to its old level, or below, within ``days``.

    A raise is a version of an employee's row with a higher salary than the
    version before; the first later version at or below the old salary takes
    it back. One version may take back several raises.
    """
    versions = employee_history_intervals(employees, updates, departments).select(
        "employee_id", "version", "valid_from", "salary").checkpoint()
    before = versions.select("employee_id", (F.col("version") + 1).alias("version"), F.col("salary").alias("salary_before"))
    raises = versions.join(before, ["employee_id", "version"]).where("salary > salary_before")
    undone = next_at_most(
        versions.select("employee_id", F.col("version").alias("at"), F.col("salary").alias("value")),
        raises.select("employee_id", F.col("version").alias("at"), F.col("salary_before").alias("limit"),
                      F.struct("valid_from", "salary").alias("row")), "employee_id")
    later = versions.select("employee_id", F.col("version").alias("found"), F.col("valid_from").alias("taken_back_at"),
                            F.col("salary").alias("salary_after"))
    return (undone.join(later, ["employee_id", "found"])
            .where(F.unix_micros("taken_back_at") - F.unix_micros("row.valid_from") <= F.lit(days * 24 * HOUR))
            .select("employee_id", F.col("at").alias("version"), F.col("row.valid_from").alias("raised_at"), "taken_back_at",
                    F.col("limit").alias("salary_before"), F.col("row.salary").alias("salary_raised"), "salary_after"))


def change_bursts(updates: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Runs of two or more changes of one employee, each at most ``gap_hours`` after the one before.

    All distinct events count, also those that can't be applied. ``editors``
    counts who made them, whatever the case or outer white space of their names.
    """
    events = unique_events(updates.select("update_id", "employee_id", "changed_at", plain_text(F.col("changed_by")).alias("editor")))
    order = ["changed_at", "update_id"]
    waited = F.unix_micros("changed_at") - F.unix_micros("_prev.changed_at")
    starts = neighbours(events, "employee_id", order, ["changed_at"]).select(
        *events.columns, F.coalesce(waited > F.lit(gap_hours * HOUR), F.lit(True)).cast("long").alias("starts"))
    return (running(starts, "employee_id", order, {"burst": F.col("starts")}).groupBy("employee_id", "burst")
            .agg(F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change"),
                 F.count("*").alias("changes"), F.countDistinct("editor").alias("editors"))
            .where("changes > 1").drop("burst"))
