"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["departments", "employees", "employee_updates", "payroll", "projects", "ratings",
          "agency_assignments"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def compare(df, con, sql: str, ordered: bool = False):
    """Assert the Spark DataFrame and the SQL result hold the same rows."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = [dict(zip(cols, r)) for r in res.fetchall()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    spark_rows = [r.asDict() for r in df.collect()]
    if ordered:
        a = [tuple(norm(r[c]) for c in cols) for r in spark_rows]
        b = [tuple(norm(r[c]) for c in cols) for r in duck_rows]
        assert a == b
        return len(a)
    a, b = rows_of(spark_rows, cols), rows_of(duck_rows, cols)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{len(list((a - b).elements()))} rows only in Spark, e.g. {only_spark}; "
                             f"{len(list((b - a).elements()))} only in SQL, e.g. {only_duck}")
    return sum(a.values())
