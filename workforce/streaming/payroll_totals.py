"""Monthly department payroll totals maintained from pay lines as a stream.

Pay lines are read with Structured Streaming in posting order; each
micro-batch is merged into a ``PayrollMonthStore`` with ``foreachBatch``.
The store de-duplicates re-posted copies by payroll_id and recomputes only
the months a batch touches, so late postings land in their pay month and a
batch replayed after a restart from the checkpoint counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.plans.month_close import PayrollMonthStore
from workforce.schemas import PAYROLL
from workforce.session import join_path, stream_source_path


def payroll_stream_department_totals(spark: SparkSession, payroll_path: str, employees: DataFrame,
                                     departments: DataFrame, root: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    store = PayrollMonthStore(spark, root, employees, departments)
    reader = spark.readStream.schema(PAYROLL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source_path(spark, payroll_path))
    q = (stream.writeStream
         .foreachBatch(lambda df, batch_id: store.apply(df))
         .option("checkpointLocation", join_path(root, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.totals()
