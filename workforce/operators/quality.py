"""Integrity checks of the HR tables, run as queries.

Parquet tables enforce no keys or NOT NULL constraints, so each declared
constraint becomes a job that returns its violations as
``(table_name, rule, column_name, record_id)``. Every check is one pass over
the table plus, for keys, one aggregation; outputs are sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.functions.expressions import norm_text
from workforce.schemas import AMOUNTS, FOREIGN_KEYS, KEYS, REQUIRED, WIDTHS

EMPTY_VIOLATIONS_DDL = "table_name string, rule string, column_name string, record_id bigint"


def _explode_flags(df: DataFrame, table: str, flags: list[tuple[str, str, object]]) -> DataFrame:
    """Violation rows from per-row (rule, column, condition) flags, one scan.

    Rows are first filtered on "any flag is set" (a plain predicate inside
    generated code); only those rows are exploded into one row per flag.
    """
    key = KEYS[table]
    if not flags:
        return df.sparkSession.createDataFrame([], EMPTY_VIOLATIONS_DDL)
    any_hit = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in flags])
    hits = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                     for rule, col, cond in flags])
    return (df.where(any_hit)
              .select(F.col(key).cast("bigint").alias("record_id"), F.explode(hits).alias("_h"))
              .where(F.col("_h").isNotNull())
              .select(F.lit(table).alias("table_name"), "_h.rule", "_h.column_name", "record_id"))


def _flag_columns(df: DataFrame, table: str, rule: str, flags: dict) -> DataFrame:
    return _explode_flags(df, table, [(rule, c, cond) for c, cond in flags.items()]).distinct()


def _overflow_flags(df: DataFrame, table: str) -> dict:
    """Overflow tests of the amount columns that their stored type allows.

    A column stored as decimal(p, s) with s <= 2 and p - s <= 16 cannot hold
    a value beyond decimal(18,2), so it needs no per-row test.
    """
    out = {}
    for c in AMOUNTS[table]:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.DecimalType) and dtype.scale <= 2 and dtype.precision - dtype.scale <= 16:
            continue
        out[c] = (F.abs(F.col(c)) >= F.lit(10 ** 16)) | (F.col(c) != F.round(F.col(c), 2))
    return out


def check_not_null(df: DataFrame, table: str) -> DataFrame:
    """NULLs in the columns the schema declares required."""
    flags = {c: F.col(c).isNull() for c in REQUIRED[table]}
    return _flag_columns(df, table, "not_null", flags)


def check_unique(df: DataFrame, table: str) -> DataFrame:
    """Duplicate keys, and for employees duplicate emails.

    Emails compare ignoring case and trailing spaces; NULL emails collide
    with each other. NULL emails are counted with a one-row aggregate
    instead of a join key, so their group never lands in a single task.
    """
    key = KEYS[table]
    dup_keys = (df.groupBy(F.col(key).alias("record_id"))
                  .count().where(F.col("count") > 1)
                  .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                          F.lit(key).alias("column_name"), F.col("record_id").cast("bigint")))
    if table != "employees":
        return dup_keys
    emails = df.select("employee_id", norm_text(F.col("email")).alias("_email"))
    dup_emails = (emails.where(F.col("_email").isNotNull())
                  .groupBy("_email").agg(F.count("*").alias("_n"))
                  .where(F.col("_n") > 1).select("_email"))
    clash = emails.join(dup_emails, "_email", "left_semi").select("employee_id")
    null_count = emails.where(F.col("_email").isNull()).agg(F.count("*").alias("_nulls"))
    null_clash = (emails.where(F.col("_email").isNull())
                  .crossJoin(F.broadcast(null_count))
                  .where(F.col("_nulls") > 1).select("employee_id"))
    email_rows = (clash.unionByName(null_clash)
                  .select(F.lit("employees").alias("table_name"), F.lit("unique").alias("rule"),
                          F.lit("email").alias("column_name"),
                          F.col("employee_id").cast("bigint").alias("record_id")))
    return dup_keys.unionByName(email_rows).distinct()


def check_foreign_keys(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows whose declared reference is not NULL and matches no parent row."""
    key = KEYS[table]
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table or parent not in parents:
            continue
        parent_keys = parents[parent].select(F.col(pcol).alias("_ref")).distinct()
        orphans = (df.where(F.col(col).isNotNull())
                     .select(F.col(key).cast("bigint").alias("record_id"), F.col(col).alias("_ref"))
                     .join(parent_keys, "_ref", "left_anti"))
        out.append(orphans.select(F.lit(table).alias("table_name"),
                                  F.lit("foreign_key").alias("rule"),
                                  F.lit(col).alias("column_name"), "record_id"))
    if not out:
        return df.sparkSession.createDataFrame([], EMPTY_VIOLATIONS_DDL)
    return reduce(DataFrame.unionByName, out).distinct()


def check_value_limits(df: DataFrame, table: str) -> DataFrame:
    """Text wider than declared (in characters) and amounts beyond decimal(18,2)."""
    width_flags = {c: F.length(F.col(c)) > w for c, w in WIDTHS[table].items()}
    amount_flags = _overflow_flags(df, table)
    parts = []
    if width_flags:
        parts.append(_flag_columns(df, table, "width", width_flags))
    if amount_flags:
        parts.append(_flag_columns(df, table, "overflow", amount_flags))
    if not parts:
        return df.sparkSession.createDataFrame([], EMPTY_VIOLATIONS_DDL)
    return reduce(DataFrame.unionByName, parts)


def row_checks(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL, width and overflow violations of a table in one scan.

    These rules look at one row at a time, so their flags are evaluated side
    by side; callers that need a set de-duplicate once.
    """
    flags = ([("not_null", c, F.col(c).isNull()) for c in REQUIRED[table]]
             + [("width", c, F.length(F.col(c)) > w) for c, w in WIDTHS[table].items()]
             + [("overflow", c, cond) for c, cond in _overflow_flags(df, table).items()])
    return _explode_flags(df, table, flags)


def all_violations(tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """The four checks over every named table, with the others as parents.

    The row-level rules share one scan per table; keys and references add
    one aggregation or anti-join each. The result is a set.
    """
    names = names or [t for t in ("departments", "employees", "payroll", "projects") if t in tables]
    parts = []
    for t in names:
        df = tables[t]
        parts += [row_checks(df, t), check_unique(df, t), check_foreign_keys(df, t, tables)]
    return reduce(DataFrame.unionByName, parts).distinct()


def new_violations(before: dict[str, DataFrame], after: dict[str, DataFrame], table: str, checks) -> DataFrame:
    """Violations of a changed table that the table before the change did not have.

    ``checks(tables, table)`` gives the violations of one version. One that
    both versions have still counts as new if the row's value in that column
    is another one now.
    """
    def with_values(tables):
        df, found = tables[table], checks(tables, table)
        values = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.col(c).cast("string"))])
        rows = df.select(F.col(KEYS[table]).cast("bigint").alias("_key"), values.alias("_values"))
        return (found.join(rows, found["record_id"].eqNullSafe(rows["_key"]))
                .select(*found.columns, F.col("_values")[F.col("column_name")].alias("_value")))

    return with_values(after).subtract(with_values(before)).drop("_value").distinct()


def data_quality_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule, column) with the table's stored row count."""
    names = ["departments", "employees", "payroll", "projects"]
    viol = (all_violations(tables, names)
            .groupBy("table_name", "rule", "column_name")
            .agg(F.countDistinct("record_id").alias("violations")))
    sizes = reduce(DataFrame.unionByName, [
        tables[t].agg(F.count("*").alias("table_rows")).select(F.lit(t).alias("table_name"), "table_rows")
        for t in names])
    return (viol.join(sizes, "table_name")
                .select("table_name", "rule", "column_name", "violations", "table_rows",
                        (F.col("violations") / F.col("table_rows")).cast("double").alias("share")))


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'departments' AS table_name, 'not_null' AS rule, c AS column_name, CAST(department_id AS BIGINT) AS record_id
  FROM (SELECT department_id, UNNEST([
      CASE WHEN department_id IS NULL THEN 'department_id' END,
      CASE WHEN department_name IS NULL THEN 'department_name' END,
      CASE WHEN budget IS NULL THEN 'budget' END]) AS c FROM departments) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'employees', 'not_null', c, CAST(employee_id AS BIGINT)
  FROM (SELECT employee_id, UNNEST([
      CASE WHEN employee_id IS NULL THEN 'employee_id' END,
      CASE WHEN first_name IS NULL THEN 'first_name' END,
      CASE WHEN last_name IS NULL THEN 'last_name' END,
      CASE WHEN hire_date IS NULL THEN 'hire_date' END,
      CASE WHEN salary IS NULL THEN 'salary' END]) AS c FROM employees) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'payroll', 'not_null', c, CAST(payroll_id AS BIGINT)
  FROM (SELECT payroll_id, UNNEST([
      CASE WHEN payroll_id IS NULL THEN 'payroll_id' END,
      CASE WHEN pay_date IS NULL THEN 'pay_date' END,
      CASE WHEN base_salary IS NULL THEN 'base_salary' END,
      CASE WHEN tax IS NULL THEN 'tax' END]) AS c FROM payroll) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'projects', 'not_null', 'project_id', CAST(project_id AS BIGINT) FROM projects WHERE project_id IS NULL
)
"""

CHECK_UNIQUE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'departments' AS table_name, 'unique' AS rule, 'department_id' AS column_name,
         CAST(department_id AS BIGINT) AS record_id
  FROM departments GROUP BY department_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'employees', 'unique', 'employee_id', CAST(employee_id AS BIGINT)
  FROM employees GROUP BY employee_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'payroll', 'unique', 'payroll_id', CAST(payroll_id AS BIGINT)
  FROM payroll GROUP BY payroll_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'projects', 'unique', 'project_id', CAST(project_id AS BIGINT)
  FROM projects GROUP BY project_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'employees', 'unique', 'email', CAST(a.employee_id AS BIGINT)
  FROM employees a JOIN employees b
    ON lower(rtrim(a.email)) IS NOT DISTINCT FROM lower(rtrim(b.email))
  GROUP BY a.employee_id, lower(rtrim(a.email))
  HAVING COUNT(*) > 1
)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, 'foreign_key' AS rule, 'department_id' AS column_name,
         CAST(e.employee_id AS BIGINT) AS record_id
  FROM employees e
  WHERE e.department_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
  UNION ALL
  SELECT 'payroll', 'foreign_key', 'employee_id', CAST(p.payroll_id AS BIGINT)
  FROM payroll p
  WHERE p.employee_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = p.employee_id)
)
"""

CHECK_VALUE_LIMITS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'departments' AS table_name, 'width' AS rule, 'department_name' AS column_name,
         CAST(department_id AS BIGINT) AS record_id FROM departments WHERE length(department_name) > 100
  UNION ALL SELECT 'departments', 'width', 'location', department_id FROM departments WHERE length(location) > 100
  UNION ALL SELECT 'employees', 'width', 'first_name', employee_id FROM employees WHERE length(first_name) > 50
  UNION ALL SELECT 'employees', 'width', 'last_name', employee_id FROM employees WHERE length(last_name) > 50
  UNION ALL SELECT 'employees', 'width', 'email', employee_id FROM employees WHERE length(email) > 100
  UNION ALL SELECT 'projects', 'width', 'project_name', project_id FROM projects WHERE length(project_name) > 100
  UNION ALL SELECT 'projects', 'width', 'status', project_id FROM projects WHERE length(status) > 50
  UNION ALL SELECT 'departments', 'overflow', 'budget', department_id FROM departments WHERE abs(budget) >= 1e16
  UNION ALL SELECT 'employees', 'overflow', 'salary', employee_id FROM employees WHERE abs(salary) >= 1e16
  UNION ALL SELECT 'payroll', 'overflow', 'base_salary', payroll_id FROM payroll WHERE abs(base_salary) >= 1e16
  UNION ALL SELECT 'payroll', 'overflow', 'bonus', payroll_id FROM payroll WHERE abs(bonus) >= 1e16
  UNION ALL SELECT 'payroll', 'overflow', 'deductions', payroll_id FROM payroll WHERE abs(deductions) >= 1e16
  UNION ALL SELECT 'payroll', 'overflow', 'tax', payroll_id FROM payroll WHERE abs(tax) >= 1e16
)
"""

DATA_QUALITY_SCORECARD_SQL = f"""
WITH v AS (
  {CHECK_NOT_NULL_SQL} UNION ALL {CHECK_UNIQUE_SQL} UNION ALL {CHECK_FOREIGN_KEYS_SQL}
  UNION ALL {CHECK_VALUE_LIMITS_SQL}
), sizes AS (
  SELECT 'departments' AS table_name, COUNT(*) AS table_rows FROM departments
  UNION ALL SELECT 'employees', COUNT(*) FROM employees
  UNION ALL SELECT 'payroll', COUNT(*) FROM payroll
  UNION ALL SELECT 'projects', COUNT(*) FROM projects
)
SELECT v.table_name, v.rule, v.column_name, CAST(COUNT(DISTINCT v.record_id) AS BIGINT) AS violations,
       CAST(s.table_rows AS BIGINT) AS table_rows,
       CAST(COUNT(DISTINCT v.record_id) AS DOUBLE) / s.table_rows AS share
FROM v JOIN sizes s ON s.table_name = v.table_name
GROUP BY v.table_name, v.rule, v.column_name, s.table_rows
"""
