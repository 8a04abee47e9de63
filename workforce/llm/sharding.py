"""Deal documents into shards by a keyed permutation of their row numbers.

Rows are numbered over the whole table in a fixed order. A Feistel network
permutes the numbers 0..n-1, and a row whose permuted number is p goes to
shard ``p mod shards`` at slot ``p div shards``. Shard and slot of any row
number can so be computed without a lookup, the order inside a shard is a
shuffle that every run repeats, and shard counts differ by one at most.

The network works on a rectangle of ``a * b`` numbers, chosen to exceed n by
as few as possible. A number that lands above n-1 is permuted again (cycle
walking), which keeps the map one-to-one; as only ``a * b - n`` numbers lie
above, that many repeats always suffice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.common import column, stored, whole_row

ROUNDS = 4


def rectangle(n: int) -> tuple[int, int]:
    """Sides a <= b with a * b >= n, the least surplus, and a at least half the root of n."""
    root = max(1, math.isqrt(max(n, 1)))
    return min(((a, -(-n // a)) for a in range(max(1, root // 2), root + 1)),
               key=lambda s: (s[0] * s[1] - n, -s[0]), default=(1, 1))


def permuted(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """Replace ``number`` by its place in the keyed permutation of 0..n-1."""
    a, b = rectangle(n)
    for step in range(a * b - n + 1):
        once = rows.withColumn("_right", F.pmod("number", F.lit(b)))
        once = once.withColumn("_left", ((F.col("number") - F.col("_right")) / F.lit(b)).cast("long"))
        for k in range(ROUNDS):
            to, by, side = ("_left", "_right", a) if k % 2 == 0 else ("_right", "_left", b)
            once = once.withColumn(to, F.pmod(
                F.col(to) + F.pmod(F.xxhash64(F.col(by), F.lit(seed + k)), F.lit(side)), F.lit(side)))
        moved = F.col("_left") * F.lit(b) + F.col("_right")
        if step:
            moved = F.when(F.col("number") >= n, moved).otherwise(F.col("number"))
        rows = once.withColumn("number", moved).drop("_left", "_right")
    return rows


def numbered(docs: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Rows as ``row`` with their ``number`` (from 0) by ``order``, and how many there are.

    Tasks hold ranges of the order; each numbers its own rows, and the row
    counts of the tasks before it (one row per task) give its offset.
    """
    keys = [f"k{i}" for i in range(len(order))]
    keyed = docs.select(whole_row(docs).alias("row"), *[column(c).alias(k) for c, k in zip(order, keys)])
    placed = stored(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "row", F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "numbered-rows")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("task").agg(F.count("*").alias("n"))
    offsets = counts.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = placed.join(offsets, "task").select("row", (F.col("offset") + F.col("at")).alias("number"))
    return rows, placed.count()


def shard(docs: DataFrame, shards: int, order: list[str], seed: int = 29) -> DataFrame:
    """Each row of ``docs`` as ``row`` with its ``shard`` and its ``slot`` there, both from 0.

    ``order`` names the columns that number the rows. Nulls come first, and
    rows equal in all of them are interchangeable. Slots have no gaps. An
    empty table gives an empty result.
    """
    rows, n = numbered(docs, order)
    return permuted(rows, n, seed).select(
        "row", F.pmod("number", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("number") / F.lit(shards)).cast("long").alias("slot"))
