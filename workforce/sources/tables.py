"""Reading, appending and writing the HR tables.

Tables are immutable Parquet snapshots: a change produces a new snapshot at
a new location, never an in-place rewrite of a table being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.functions.expressions import month_start, norm_text
from workforce.schemas import DEFAULTS, SCHEMAS
from workforce.session import join_path, path_exists, rename_path


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ShortType, T.ByteType))
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale == declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, T.TimestampNTZType)
    return False


def table_path(data_dir: str, table: str) -> str:
    return join_path(data_dir, f"{table}.parquet")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in declared order, checking their types."""
    schema = SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{table}: declared column {field.name} is missing")
        if not _compatible(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name} is stored as "
                f"{stored[field.name].simpleString()}, declared {field.dataType.simpleString()}")
        col = F.col(field.name)
        if stored[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stored table under its declared schema.

    Only the file footers are read to check the schema; the data scan stays
    lazy, so later filters and projections still reach the Parquet reader.
    """
    return conform(spark.read.parquet(path), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, table_path(data_dir, t), t) for t in tables}


def insert_rows(spark: SparkSession, target: DataFrame, rows: list[tuple], table: str) -> DataFrame:
    """Append literal rows (given with exact Decimal amounts) to a table."""
    schema = SCHEMAS[table]
    new = spark.createDataFrame(rows, schema)
    return target.unionByName(new)


def add_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add omitted defaulted columns with their declared default, others as stored."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    fills = {}
    for name, value in DEFAULTS.get(table, {}).items():
        if name not in present:
            fills[name] = F.lit(value).cast(schema[name].dataType)
    return df.withColumns(fills) if fills else df


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add omitted defaulted columns with their declared default.

    A column that is present keeps its values, explicit NULLs included;
    this is not a fillna.
    """
    filled = add_defaults(df, table)
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


class AmbiguousName(ValueError):
    """A department name on load matches more than one department."""


def resolve_department(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Replace department_name by the matching department_id.

    Names match ignoring case and trailing spaces. No match gives NULL; a
    name matching several departments fails the job before any row is
    returned (an eager check that fetches at most one offending name). The
    name-to-id table is aggregated first, so the join side has one row per
    distinct name and the lookup needs no driver-side dictionary.
    """
    by_name = (departments
               .groupBy(norm_text(F.col("department_name")).alias("_name"))
               .agg(F.min("department_id").alias("_dept_id"),
                    F.count("*").alias("_matches")))
    joined = rows.join(by_name, norm_text(F.col("department_name")) == F.col("_name"), "left")
    clash = joined.where(F.col("_matches") > 1).select("department_name").limit(1).collect()
    if clash:
        raise AmbiguousName(f"department name {clash[0][0]!r} matches several departments")
    checked = joined.withColumn(
        "_dept_id",
        F.when(F.col("_matches") > 1,
               F.raise_error(F.concat(F.lit("ambiguous department name: "),
                                      F.col("department_name"))).cast("bigint"))
        .otherwise(F.col("_dept_id")))
    out = checked.withColumn("department_id", F.col("_dept_id"))
    return out.select(*[F.col(f.name) for f in SCHEMAS["employees"].fields])


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rewrite columns where cond is true; false or NULL leaves the row alone."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a stored table; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)


def write_staged(spark: SparkSession, df: DataFrame, path: str, skip_existing: bool = False) -> bool:
    """Write to a fresh staging folder, then rename it into place.

    Readers never see a half-written table: either the folder is absent or
    it holds the complete output. If the target exists the write is refused,
    or with ``skip_existing`` treated as already done (an idempotent re-run);
    returns whether this call wrote the table.
    """
    if path_exists(spark, path):
        if skip_existing:
            return False
        raise FileExistsError(path)
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    if not rename_path(spark, staging, path):
        if skip_existing and path_exists(spark, path):
            return False
        raise OSError(f"could not publish {path}")
    return True


def payroll_layout(df: DataFrame) -> DataFrame:
    """Payroll with pay_month, ready for a month-partitioned write."""
    return df.select(month_start(F.col("pay_date")).alias("pay_month"), *df.columns)


def by_month_slices(laid: DataFrame) -> DataFrame:
    """Rows dealt and sorted by pay month, employee and line.

    The line id is part of the range, so an employee with a large share of a
    month's lines is split over several tasks and files.
    """
    keys = ["pay_month", "employee_id", "payroll_id"]
    return laid.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_payroll(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store payroll with one folder per pay month, rows sorted by employee.

    A month-filtered read prunes to one folder; within it, sorted row
    groups let an employee filter skip data by min/max statistics. Range
    partitioning splits a large month over many tasks, each writing one
    sorted file. With
    mode "overwrite" and dynamic partition overwrite, re-writing a month
    replaces only that month's folder.
    """
    laid = payroll_layout(df) if "pay_month" not in df.columns else df
    (by_month_slices(laid).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("pay_month")
         .parquet(path))


def read_payroll_layout(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    cols = ["pay_month"] + [f.name for f in SCHEMAS["payroll"].fields]
    return df.select(F.col("pay_month").cast("date").alias("pay_month"),
                     *[F.col(c) for c in cols[1:]])
