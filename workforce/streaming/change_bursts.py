"""Bursts of changes per employee, watched while the change feed arrives.

Every micro-batch appends its events to a store, by month of change, and
costs no more than that. Bursts are read from all stored events, so one that
arrives weeks late still counts and may join two bursts into one. A batch
that is repeated after a stop adds only copies, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.expressions import month_start, utc_date
from workforce.operators.changes import change_bursts
from workforce.schemas import EMPLOYEE_UPDATES
from workforce.session import join_path, stream_source_path
from workforce.sources.batches import BatchStore

EVENT_COLUMNS = ["update_id", "employee_id", "changed_at", "changed_by"]


def employee_change_bursts(spark: SparkSession, updates_path: str, root: str, gap_hours: int = 24,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what is new in the feed and return the bursts of all events so far; ``root`` keeps the state."""
    store = BatchStore(spark, root)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        store.start()
        store.write(batch.select(*EVENT_COLUMNS, month_start(utc_date(F.col("changed_at"))).alias("change_month")),
                    "events", "change_month")
        store.commit()

    reader = spark.readStream.schema(EMPLOYEE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(stream_source_path(spark, updates_path)).writeStream.foreachBatch(take_in)
             .option("checkpointLocation", join_path(root, "_checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    events = store.every("events")
    return change_bursts(spark.createDataFrame([], EMPLOYEE_UPDATES) if events is None else events, gap_hours)
