"""Keeping the employee master and its audit log current from the change feed.

The feed is read with Structured Streaming and every micro-batch is merged
with ``foreachBatch`` into stored tables partitioned by an employee bucket
(a hash of employee_id). A batch rewrites only the buckets its events
touch, as a new copy published by one commit:

* the master keeps, per employee, the row image and the (changed_at,
  update_id) of the event that produced it, and a tombstone for deleted
  employees, so a late event older than the applied one never overrides it;
* the event store keeps every applied event; the audit rows of every
  employee a batch touches are recomputed from that employee's snapshot row
  and events, so a late event takes its changed_at place and the rows
  after it are corrected, while other employees' rows are kept as stored.

Every write is a function of the stored state and the batch, and the
stored state already contains a replayed batch's events, so re-running a
batch after a restart from the checkpoint changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators.feed import (EMPLOYEE_COLUMNS, IMAGE_COLUMNS, audit_rows_from_transitions,
                                      sequence_of, transitions_of, with_reason)
from workforce.schemas import EMPLOYEE_UPDATES
from workforce.session import checkpoint_root, join_path, stream_source_path
from workforce.sources.batches import BatchStore

AUDIT_STREAM_COLUMNS = ["update_id", "table_name", "record_id", "operation_type", "old_value",
                        "new_value", "modified_by", "modified_date"]
AUDIT_LOG_SCHEMA = ("update_id long, table_name string, record_id long, operation_type string, old_value string, "
                    "new_value string, modified_by string, modified_date timestamp")


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class EmployeeFeedStore:
    """Stored employee master, applied events, quarantine and audit log."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame, departments: DataFrame,
                 buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.snapshot = snapshot
        self.departments = departments
        self.store = BatchStore(spark, root)
        checkpoint_root(spark)
        if self.store.latest("master") is None:
            init = snapshot.select(
                *EMPLOYEE_COLUMNS, F.lit(None).cast("timestamp").alias("_changed_at"),
                F.lit(None).cast("bigint").alias("_update_id"), F.lit(False).alias("_deleted"),
                bucket_of("employee_id", buckets).alias("bucket"))
            self._write(init, "master")
            self.store.commit()

    def _write(self, df: DataFrame, table: str) -> None:
        self.store.write(df.repartition("bucket"), table, "bucket")

    def _read(self, table: str, buckets: list[int]) -> DataFrame | None:
        stored = self.store.latest(table)
        return None if stored is None else stored.where(F.col("bucket").isin(buckets))

    def apply(self, batch: DataFrame, batch_id: int, audit: bool = True) -> None:
        events = with_reason(batch.dropDuplicates(["update_id"]), self.departments).withColumn(
            "bucket", bucket_of("employee_id", self.buckets)).checkpoint()
        self.store.start()
        self.store.write(events.where(F.col("reason").isNotNull()).select(
            "update_id", "employee_id", "changed_at", "reason", F.lit(batch_id).alias("stream_batch")),
            "quarantine", "stream_batch")
        valid = events.where(F.col("reason").isNull()).drop("reason")
        touched = [r[0] for r in valid.select("bucket").distinct().collect()]
        if touched:
            self._merge_master(valid, touched)
            if audit:
                self._merge_audit(valid, touched)
        self.store.commit()

    def _merge_master(self, valid: DataFrame, touched: list[int]) -> None:
        last = (valid.groupBy("employee_id")
                .agg(F.max(F.struct("changed_at", "update_id", "op",
                                    *[F.col(c) for c in IMAGE_COLUMNS])).alias("_e")))
        current = self._read("master", touched)
        j = current.join(last, "employee_id", "full_outer")
        newer = F.col("_e").isNotNull() & (
            F.col("_changed_at").isNull()
            | (F.struct(F.col("_e.changed_at"), F.col("_e.update_id"))
               > F.struct(F.col("_changed_at"), F.col("_update_id"))))
        merged = j.select(
            "employee_id",
            *[F.when(newer, F.col(f"_e.{c}")).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS],
            F.when(newer, F.col("_e.changed_at")).otherwise(F.col("_changed_at")).alias("_changed_at"),
            F.when(newer, F.col("_e.update_id")).otherwise(F.col("_update_id")).alias("_update_id"),
            F.when(newer, F.col("_e.op") == "DELETE").otherwise(F.col("_deleted")).alias("_deleted"),
            bucket_of("employee_id", self.buckets).alias("bucket"))
        self._write(merged, "master")

    def _merge_audit(self, valid: DataFrame, touched: list[int]) -> None:
        cols = ["update_id", "employee_id", "op", *IMAGE_COLUMNS, "changed_by", "changed_at", "bucket"]
        stored = self._read("events", touched)
        events = valid.select(*cols)
        if stored is not None:
            events = stored.select(*cols).unionByName(events).dropDuplicates(["update_id"])
        events = events.checkpoint()
        self._write(events, "events")
        # Only the employees this batch touches get new audit rows; the other
        # rows of their buckets are kept as stored.
        who = valid.select("employee_id").distinct()
        snap = self.snapshot.join(who, "employee_id", "left_semi")
        mine = events.join(who, "employee_id", "left_semi").drop("bucket")
        rows = audit_rows_from_transitions(transitions_of(sequence_of(snap, mine)))
        rows = rows.withColumn("bucket", bucket_of("record_id", self.buckets))
        kept = self._read("audit_log", touched)
        if kept is not None:
            kept = kept.join(who.withColumnRenamed("employee_id", "record_id"), "record_id", "left_anti")
            rows = kept.select(*rows.columns).unionByName(rows)
        self._write(rows, "audit_log")

    def master(self) -> DataFrame:
        return (self.store.latest("master").where(~F.col("_deleted"))
                .select(*EMPLOYEE_COLUMNS))

    def audit_log(self) -> DataFrame:
        log = self.store.latest("audit_log")
        if log is None:
            log = self.spark.createDataFrame([], AUDIT_LOG_SCHEMA)
        return log.select(*AUDIT_STREAM_COLUMNS)


def run_feed_stream(spark: SparkSession, updates_path: str, store: EmployeeFeedStore,
                    checkpoint: str, audit: bool = True, max_files_per_trigger: int | None = None) -> None:
    """Drain the feed as a stream into the store (restartable from checkpoint)."""
    reader = spark.readStream.schema(EMPLOYEE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, updates_path))
    q = (stream.writeStream
         .foreachBatch(lambda df, batch_id: store.apply(df, batch_id, audit))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def employee_change_stream_merge(spark: SparkSession, updates_path: str, snapshot: DataFrame,
                                 departments: DataFrame, root: str, buckets: int = 16) -> DataFrame:
    """The employee master maintained from the feed read as a stream."""
    store = EmployeeFeedStore(spark, root, snapshot, departments, buckets)
    run_feed_stream(spark, updates_path, store, join_path(root, "_checkpoint"), audit=False)
    return store.master()


def employee_change_audit_stream(spark: SparkSession, updates_path: str, snapshot: DataFrame,
                                 departments: DataFrame, root: str, buckets: int = 16) -> DataFrame:
    """Audit rows of every applied salary or department change, from the feed stream."""
    store = EmployeeFeedStore(spark, root, snapshot, departments, buckets)
    run_feed_stream(spark, updates_path, store, join_path(root, "_checkpoint"), audit=True)
    return store.audit_log()
