"""Point-in-time copies of the stored HR tables, in place of a backup file.

A snapshot is a folder named by its label holding one Parquet table per HR
table, written as stored (repeated and dirty rows included). It is staged
and renamed into place, so a failed run leaves no partial snapshot, and an
existing label is never overwritten. Later changes to the source tables do
not touch it: the snapshot holds its own copy of the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.schemas import HR_TABLES
from workforce.session import join_path, path_exists, rename_path
from workforce.sources.tables import conform, read_table


class SnapshotExists(FileExistsError):
    """A snapshot with this label already exists."""


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, label: str) -> str:
    target = join_path(root, label)
    if path_exists(spark, target):
        raise SnapshotExists(target)
    staging = join_path(root, f".{label}._staging-{uuid.uuid4().hex[:12]}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(join_path(staging, name))
    if not rename_path(spark, staging, target):
        raise OSError(f"could not publish snapshot {target}")
    return target


def restore_snapshot(spark: SparkSession, root: str, label: str, table: str) -> DataFrame:
    """Read one table of a snapshot back under its declared schema."""
    return read_table(spark, join_path(root, label, table), table)


def multiset_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: whether a and b hold the same rows with multiplicity.

    Rows are counted per distinct value (NULL equal to NULL) on both sides
    and the counts compared with a full outer join, all in Spark.
    """
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count("*").alias("_na"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count("*").alias("_nb"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in cols]
    j = ca.join(cb, cond, "full_outer")
    return j.agg(F.count(F.when(~F.coalesce(F.col("_na") == F.col("_nb"), F.lit(False)), 1))
                 .alias("_diff")).select((F.col("_diff") == 0).alias("matches"))


def table_snapshot_backup(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                          label: str) -> DataFrame:
    """Write a labelled snapshot of the HR tables and verify its restore."""
    write_snapshot(spark, tables, root, label)
    rows = []
    for name in HR_TABLES:
        if name not in tables:
            continue
        src = conform(tables[name], name)
        back = restore_snapshot(spark, root, label, name)
        rows.append(src.agg(F.count("*").alias("rows_written"))
                    .crossJoin(back.agg(F.count("*").alias("rows_restored")))
                    .crossJoin(multiset_equal(src, back))
                    .select(F.lit(name).alias("table_name"), "rows_written", "rows_restored", "matches"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
