"""Column expressions shared by the HR jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce.schemas import MONEY, MONEY_AVG, MONEY_SUM


def dec(value, precision: int = 18, scale: int = 2) -> Column:
    """An exact decimal literal; never goes through a binary float."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def pct_lit(value) -> Column:
    """A percentage parameter as declared: decimal(5,2), 10.00 meaning 10%."""
    return dec(value, 5, 2)


def money(col: Column) -> Column:
    """Round to cents, half up, as an assignment to decimal(18,2) does."""
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def money_mean(col: Column) -> Column:
    """Mean rounded half up to cents, from the exact sum and count."""
    return (F.sum(col) / F.count(col)).cast(MONEY)


def money_avg(col: Column) -> Column:
    """Mean at six decimals, rounded half up."""
    return F.avg(col).cast(MONEY_AVG)


def is_active(col: str = "is_active") -> Column:
    """True only for is_active true; NULL counts as not active."""
    return F.coalesce(F.col(col), F.lit(False))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name as stored; NULL if a part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def as_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def tenure_years(hire: Column, as_of) -> Column:
    """Calendar-year boundaries crossed between hire and as_of."""
    return (F.year(as_date(as_of)) - F.year(hire)).cast("int")


def tenure_months(hire: Column, as_of) -> Column:
    """Calendar-month boundaries crossed between hire and as_of."""
    a = as_date(as_of)
    return (12 * (F.year(a) - F.year(hire)) + F.month(a) - F.month(hire)).cast("int")


def seniority(years: Column) -> Column:
    return (F.when(years >= 5, "Senior")
            .when(years >= 2, "Mid-Level")
            .otherwise("Junior"))


def month_start(date_col: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date_col, "month")


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_range(report_month) -> tuple[Column, Column]:
    """Half-open [first day, first day of next month) for a calendar month.

    A range on the raw column is pushed to the Parquet scan, unlike a test
    on year() and month().
    """
    if isinstance(report_month, str):
        report_month = dt.date.fromisoformat(report_month)
    first = report_month.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return F.lit(first), F.lit(nxt)


def in_month(date_col: Column, report_month) -> Column:
    lo, hi = month_range(report_month)
    return (date_col >= lo) & (date_col < hi)


def norm_text(col: Column) -> Column:
    """Text key compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(col))


def plain_text(col: Column) -> Column:
    """Text in lower case without surrounding white space of any kind."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def norm_status(col: Column) -> Column:
    """Project status trimmed and lower-cased."""
    return F.lower(F.trim(col))


def audit_value(salary: Column, department_id: Column) -> Column:
    """Audit text 'Salary:<two decimals>; Department:<id>', NULL parts empty."""
    return F.concat_ws(
        "",
        F.lit("Salary:"),
        F.coalesce(salary.cast(MONEY).cast("string"), F.lit("")),
        F.lit("; Department:"),
        F.coalesce(department_id.cast("string"), F.lit("")),
    )


def null_as_zero_differs(a: Column, b: Column) -> Column:
    """a <> b with NULL read as 0 on both sides."""
    return F.coalesce(a, F.lit(0)) != F.coalesce(b, F.lit(0))
