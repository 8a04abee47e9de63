"""Ordered neighbours and running sums within groups of any size.

The change feed is ordered per employee, and one employee can own a large
share of all events. A window partitioned by employee would give that
employee's whole history to one task. Instead the rows are range
partitioned on (group, order keys), so a long group is cut into slices held
by consecutive tasks. Windows run per (task, group) slice, bounded by the
task size, and a small table with one row per slice stitches the slices
back together: the previous slice's last row, the next slice's first row
and the running total before each slice. The range-partitioned rows and
their task numbers are checkpointed to the shared checkpoint folder, so the
slice windows and the slice table read one copy, and a task re-run after a
lost executor sees the same task numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.session import checkpoint_root


def neighbours(df: DataFrame, group: str, order: list[str], carry: list[str],
               weight: Column | None = None) -> DataFrame:
    """Add ``_prev`` and ``_next`` (structs of ``carry`` from the adjacent rows
    of the same group in ``order``, NULL at the ends) and ``_run`` (running
    sum of ``weight`` up to and including the row; row number if no weight).

    ``order`` must make rows unique within a group; ascending, NULLs first.
    """
    w = weight if weight is not None else F.lit(1)
    keyed = df.withColumn("_c", F.struct(*[F.col(c) for c in carry])).withColumn("_w", w.cast("bigint"))
    checkpoint_root(df.sparkSession)
    ranged = (keyed.repartitionByRange(F.col(group), *[F.col(c) for c in order])
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    in_slice = Window.partitionBy("_pid", group).orderBy(*order)
    local = (ranged
             .withColumn("_lprev", F.lag("_c").over(in_slice))
             .withColumn("_lnext", F.lead("_c").over(in_slice))
             .withColumn("_lrun", F.sum("_w").over(
                 in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    order_key = F.struct(*[F.col(c) for c in order])
    slices = (ranged.groupBy("_pid", group)
              .agg(F.min_by("_c", order_key).alias("_first"),
                   F.max_by("_c", order_key).alias("_last"),
                   F.sum("_w").alias("_slice_w")))
    across = Window.partitionBy(group).orderBy("_pid")
    slices = slices.select(
        "_pid", group,
        F.lag("_last").over(across).alias("_before_slice"),
        F.lead("_first").over(across).alias("_after_slice"),
        F.coalesce(F.sum("_slice_w").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (local.join(slices, ["_pid", group])
            .withColumn("_prev", F.coalesce(F.col("_lprev"), F.col("_before_slice")))
            .withColumn("_next", F.coalesce(F.col("_lnext"), F.col("_after_slice")))
            .withColumn("_run", F.col("_offset") + F.col("_lrun"))
            .drop("_c", "_w", "_pid", "_lprev", "_lnext", "_lrun", "_before_slice",
                  "_after_slice", "_offset"))


def global_positions(df: DataFrame, order: list[str], start: int = 1) -> DataFrame:
    """Consecutive positions over the whole table in ``order`` (unique keys).

    Range partitioning spreads the rows; each task numbers its own rows,
    and a running sum over the per-task counts (one row per task) gives
    each task's offset. No single task ever sees the whole table.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*[F.col(c) for c in order])
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn("_lpos", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn("_pos", F.col("_offset") + F.col("_lpos") + F.lit(start - 1))
            .drop("_pid", "_lpos", "_offset"))


def running(df: DataFrame, group: str, order: list[str], sums: dict[str, Column], lowest: str | None = None) -> DataFrame:
    """Add running sums within groups of any size, each row included.

    ``lowest`` names one of the sums: ``_lowest`` is then the least value it
    had before the row, and 0 if it never was below that. ``order`` must make
    rows unique within a group.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.withColumns(sums).repartitionByRange(F.col(group), *[F.col(c) for c in order])
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    in_slice = Window.partitionBy("_pid", group).orderBy(*order)
    local = ranged.withColumns({f"_run_{name}": F.sum(name).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) for name in sums})
    least = F.col(f"_run_{lowest}") if lowest else F.lit(0)
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.coalesce(F.sum(f"_of_{name}").over(earlier), F.lit(0)) for name in sums}
    slices = (local.groupBy(F.col("_pid").alias("_slice"), F.col(group).alias("_group"))
              .agg(F.min(least).alias("_least"), *[F.sum(name).alias(f"_of_{name}") for name in sums])
              .withColumns({f"_to_{name}": total for name, total in before.items()}))
    if lowest:
        local = local.withColumn("_low", F.min(least).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)))
        slices = slices.withColumn("_before", F.min(F.col("_least") + F.col(f"_to_{lowest}")).over(earlier))
    joined = local.join(slices, (F.col("_pid") == F.col("_slice")) & F.col(group).eqNullSafe(F.col("_group")))
    added = {name: F.col(f"_run_{name}") + F.col(f"_to_{name}") for name in sums}
    if lowest:
        added["_lowest"] = F.least("_before", F.col("_low") + F.col(f"_to_{lowest}"), F.lit(0))
    return joined.select(*[c for c in df.columns if c not in added], *[c.alias(name) for name, c in added.items()])


def next_at_most(items: DataFrame, limits: DataFrame, group: str, width: int = 64) -> DataFrame:
    """For each limit the first later item of its group that does not exceed it.

    ``items`` has the group, ``at`` (whole numbers from 0, at most one item each)
    and ``value``; ``limits`` has the group, the ``at`` of an item, ``limit`` and
    a struct ``row``. The result adds ``found``, the item's place; limits
    without such an item are left out. Items are searched in blocks of
    ``width``; a limit that its own block can't settle is looked for among the
    blocks' least values in the same way, so no task holds a whole group.
    """
    checkpoint_root(items.sparkSession)
    block = F.expr(f"at div {width}")
    blocks = (items.groupBy(group, block.alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("members"), F.min("value").alias("value")))

    def first_where(fits) -> Column:
        return F.get(F.filter("members", fits), F.lit(0))["at"]

    inside = (limits.withColumn("block", block).join(blocks.select(group, "block", "members"), [group, "block"])
              .withColumn("found", first_where(lambda m: (m["at"] > F.col("at")) & (m["value"] <= F.col("limit"))))
              .drop("members").checkpoint())
    settled = inside.where("found is not null").select(group, "at", "limit", "row", "found")
    long_groups = blocks.where("block > 0").select(group).distinct()
    if long_groups.isEmpty():
        return settled
    above = next_at_most(blocks.select(group, F.col("block").alias("at"), "value"),
                         inside.where("found is null").join(long_groups, group, "left_semi").select(
                             group, F.col("block").alias("at"), "limit", F.struct("at", "row").alias("row")), group, width)
    later = (above.join(blocks.select(group, F.col("block").alias("found"), "members"), [group, "found"])
             .select(group, "row.at", "limit", "row.row", first_where(lambda m: m["value"] <= F.col("limit")).alias("found")))
    return settled.unionByName(later)
