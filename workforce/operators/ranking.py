"""Exact ranks and quantiles within groups that may be very large.

A window partitioned by department sends a whole department to one task,
and one department can hold a large share of all staff. These helpers rank
values instead with a distributed prefix sum:

1. count rows per distinct (group, value), with map-side partial
   aggregation;
2. range-partition those counts on (group, value), which spreads a large
   group over many tasks while keeping equal keys together;
3. inside each task, a running sum gives the rows below each value within
   that task's slice of the group (the slice is bounded by the task size);
4. a small table of per-task slice totals, with a running sum over task
   order, gives each slice's offset within its group.

Every step is a bounded aggregation or window, so no group, however hot,
is gathered into a single task. The range-partitioned counts, with each
row's task number, are checkpointed to the shared checkpoint folder: both
the slice windows and the slice totals read that one copy, and a task
re-run after a lost executor sees the same task numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.session import checkpoint_root


def value_positions(df: DataFrame, group: str, value: str, descending: bool = False) -> DataFrame:
    """Per distinct (group, value): rows strictly before it and rows equal.

    Output columns: group, value, ``n_at`` (rows with this value),
    ``n_before`` (rows of the group ordered strictly before the value) and
    ``n_group`` (rows in the group). Ordering is ascending, or descending
    when asked. NULL values are not ranked.
    """
    key = F.col(value) if not descending else -F.col(value)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count("*").alias("n_at"))
              .withColumn("_key", key))
    checkpoint_root(df.sparkSession)
    ranged = (counts.repartitionByRange(F.col(group), F.col("_key"))
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    before = Window.partitionBy("_pid", group).orderBy("_key").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_before",
                              F.coalesce(F.sum("n_at").over(before), F.lit(0)))
    slices = ranged.groupBy("_pid", group).agg(F.sum("n_at").alias("_slice_n"))
    by_task = Window.partitionBy(group).orderBy("_pid")
    offsets = (slices
               .withColumn("_offset", F.coalesce(
                   F.sum("_slice_n").over(by_task.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .withColumn("n_group", F.sum("_slice_n").over(Window.partitionBy(group))))
    return (local.join(offsets, ["_pid", group])
            .select(group, value, "n_at",
                    (F.col("_offset") + F.col("_local_before")).alias("n_before"),
                    "n_group"))


def percent_rank_col(n_before: Column, n_group: Column) -> Column:
    """(rank - 1) / (n - 1); 0 for a group of one."""
    return F.when(n_group <= 1, F.lit(0.0)).otherwise(
        n_before.cast("double") / (n_group - 1).cast("double"))
