"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import plain_text
from workforce.session import fresh_dir


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read back.

    Later steps read the copy, so a lost executor costs no recomputation of
    the steps before it and every reader sees the same rows. ``options`` are
    the Parquet writer's.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the least node of its component as ``label``.

    ``links`` has columns ``a`` and ``b``. Stars are contracted in turns:
    larger neighbours move to the least neighbour, then smaller ones do,
    until the links no longer change. Each turn only takes minima by node.
    """
    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    seen = None
    while (now := fingerprint(edges)) != seen:
        seen = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.union(edges.join(least, "a").where("m < b").select("a", F.col("m").alias("b")))
                       .union(edges.join(least, "a").where("m = b").select("a", "b")).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def duplicate_person_groups(employees: DataFrame) -> DataFrame:
    """Employees on file under several ids, with their group's least id and size.

    Equal emails link two employees, and so do equal first and last names with
    the same hire date. Missing or blank emails link nobody. Each employee is
    linked to the first of those who share a key, never to all of them.
    """
    email, text = plain_text(F.col("email")), F.lit(None).cast("string")
    by_email = employees.where(email != "").select("employee_id", email.alias("k1"), text.alias("k2"), F.lit("").alias("k3"))
    by_name = employees.dropna(subset=["first_name", "last_name", "hire_date"]).select(
        "employee_id", plain_text(F.col("first_name")).alias("k1"), plain_text(F.col("last_name")).alias("k2"),
        F.col("hire_date").cast("string").alias("k3"))
    keyed = by_email.union(by_name).select("employee_id", F.struct("k1", "k2", "k3").alias("key"))
    first = (keyed.groupBy("key").agg(F.min("employee_id").alias("b"), F.max("employee_id").alias("last"))
             .where("last > b").select("key", "b"))
    groups = components(keyed.join(first, "key").select(F.col("employee_id").alias("a"), "b"))
    sizes = groups.groupBy("label").agg(F.count("*").alias("members"))
    return groups.join(sizes, "label").select(F.col("node").alias("employee_id"), F.col("label").alias("group_id"), "members")
