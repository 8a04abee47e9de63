"""Loading raw HR tables: schema check, de-duplication, quarantine, typed write.

Loads are all-or-nothing per run: every output is written under a fresh
staging folder that is renamed into place only when all tables are done,
so a failed run leaves earlier tables untouched. Re-running a load whose
output already exists is a no-op.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.expressions import month_start
from workforce.operators.payroll import net
from workforce.operators.quality import all_violations
from workforce.schemas import HR_TABLES, KEYS, SCHEMAS
from workforce.session import checkpoint_root, join_path, path_exists, rename_path
from workforce.sources.batches import BatchStore
from workforce.sources.tables import add_defaults, by_month_slices, conform, table_path


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table: defaulted columns may be omitted, others must exist."""
    return conform(add_defaults(spark.read.parquet(table_path(data_dir, table)), table), table)


def hr_load_validate(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load departments, employees, payroll and projects into ``out_dir``.

    Per table: exact repeated rows are kept once; a row named by any of the
    four integrity checks (on the de-duplicated tables, parents as read)
    is quarantined with its rule and column; the rest is written typed.
    Returns per table the rows read, repeated, quarantined and loaded.
    """
    if path_exists(spark, out_dir):
        return spark.read.parquet(join_path(out_dir, "_summary"))
    raw = {t: read_raw(spark, data_dir, t) for t in HR_TABLES}
    unique = {t: raw[t].distinct() for t in HR_TABLES}
    checkpoint_root(spark)
    violations = all_violations(unique, HR_TABLES).checkpoint()
    staging_root = f"{out_dir.rstrip('/')}._loading-{uuid.uuid4().hex[:12]}"
    for t in HR_TABLES:
        key = KEYS[t]
        bad = violations.where(F.col("table_name") == t).select(
            F.col("record_id").alias("_rid"), "rule", "column_name")
        flagged = unique[t].join(bad, unique[t][key].eqNullSafe(bad["_rid"]), "left")
        loaded = flagged.where(F.col("_rid").isNull() & F.col("rule").isNull()).select(*unique[t].columns)
        quarantined = flagged.where(F.col("rule").isNotNull()).drop("_rid")
        loaded.sortWithinPartitions(key).write.mode("errorifexists").parquet(
            join_path(staging_root, t))
        quarantined.write.mode("errorifexists").parquet(join_path(staging_root, "quarantine", t))
    rows = []
    for t in HR_TABLES:
        # The distinct rows are exactly the loaded ones plus the quarantined
        # ones, so the repeated copies follow from the stored outputs.
        written = spark.read.parquet(join_path(staging_root, t))
        q = spark.read.parquet(join_path(staging_root, "quarantine", t)).drop("rule", "column_name").distinct()
        rows.append(
            raw[t].agg(F.count("*").alias("rows_read"))
            .crossJoin(q.agg(F.count("*").alias("rows_quarantined")))
            .crossJoin(written.agg(F.count("*").alias("rows_loaded")))
            .select(F.lit(t).alias("table_name"), "rows_read",
                    (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_loaded"))
                    .alias("rows_repeated"),
                    "rows_quarantined", "rows_loaded"))
    summary = reduce(DataFrame.unionByName, rows)
    summary.coalesce(1).write.mode("errorifexists").parquet(join_path(staging_root, "_summary"))
    write_staged_root(spark, staging_root, out_dir)
    return spark.read.parquet(join_path(out_dir, "_summary"))


def write_staged_root(spark: SparkSession, staging_root: str, out_dir: str) -> None:
    if not rename_path(spark, staging_root, out_dir):
        raise OSError(f"could not publish {out_dir}")


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(join_path(out_dir, table)), table)


def payroll_quarantine_reason():
    return (F.when(F.col("pay_date").isNull(), "missing_pay_date")
            .when(F.col("base_salary").isNull(), "missing_base_salary")
            .when(F.col("tax").isNull(), "missing_tax")
            .when(F.col("employee_id").isNotNull() & F.col("_unknown"), "unknown_employee"))


def in_months_of(payroll: DataFrame) -> Column:
    """Whether ``pay_month`` is a month of these lines, as a filter that skips the folders of all others."""
    months = [r[0] for r in payroll.select(month_start(F.col("pay_date"))).distinct().collect()]  # calendar months
    known = F.col("pay_month").isin([m for m in months if m is not None])
    return known | F.col("pay_month").isNull() if None in months else known


def payroll_ingest(spark: SparkSession, payroll: DataFrame, employees: DataFrame,
                   out_dir: str) -> DataFrame:
    """Add raw pay lines to a store kept by pay month.

    Exact repeated lines count once, whether repeated in this input or
    stored by an earlier one; as copies share their pay date, only the months
    of this input are searched for them. Lines with an unknown employee or a missing
    required amount are stored as quarantined, with the reason; the others,
    NULL employee included, as loaded, under their pay month however late
    they were posted. Each input is one batch published by one commit, so
    earlier lines are never touched and a stopped run leaves nothing behind
    that is read. Returns per pay month of this input the lines read,
    repeated, quarantined and loaded.
    """
    store = BatchStore(spark, out_dir)
    unknown = (payroll.select("employee_id").distinct()
               .join(employees.select("employee_id"), "employee_id", "left_anti")
               .select(F.col("employee_id").alias("_eid"), F.lit(True).alias("_unknown")))
    content = F.xxhash64(*[F.col(c) for c in payroll.columns])
    copies = (payroll.groupBy(*payroll.columns).agg(F.count("*").alias("copies"))
              .withColumn("content", content))
    before = store.every("postings")
    known = spark.createDataFrame([], "payroll_id long, content long") if before is None else before.select(
        "pay_month", "payroll_id", "content").where(in_months_of(payroll)).drop("pay_month")
    known = known.distinct().withColumn("stored_before", F.lit(True))
    flagged = (copies.join(unknown, copies["employee_id"] == unknown["_eid"], "left")
               .join(known, ["payroll_id", "content"], "left")
               .select(*payroll.columns, "copies", "content", payroll_quarantine_reason().alias("reason"),
                       F.coalesce("stored_before", F.lit(False)).alias("stored_before"),
                       month_start(F.col("pay_date")).alias("pay_month")))
    written = store.write(by_month_slices(flagged), "postings", "pay_month")
    store.commit()
    new = ~F.col("stored_before")
    loaded = new & F.col("reason").isNull()
    return (written.groupBy("pay_month")
            .agg(F.sum("copies").alias("lines_read"),
                 F.sum(F.col("copies") - new.cast("int")).alias("lines_repeated"),
                 F.count(F.when(new & ~loaded, 1)).alias("lines_quarantined"),
                 F.count(F.when(loaded, 1)).alias("lines_loaded"),
                 F.sum(F.when(loaded, net())).cast("decimal(38,2)").alias("loaded_net")))


def read_ingested_payroll(spark: SparkSession, out_dir: str, quarantined: bool = False) -> DataFrame:
    """The loaded lines of all batches with their pay month, or the quarantined ones with their reason."""
    columns = ["pay_month", *[f.name for f in SCHEMAS["payroll"].fields]]
    postings = BatchStore(spark, out_dir).every("postings").where("not stored_before")
    if quarantined:
        return postings.where("reason is not null").select(*columns, "reason")
    return postings.where("reason is null").select(*columns)
