"""Helpers that the corpus operators share: columns, words and stored steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators import groups

# Texts that Spark hands to a Python task at once. Its own limit of 64 MB lies in an executor's memory
# several times for each task, outside the heap, and much of it is never given back.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """``groups.stored`` with batches of at most about ``BATCH_BYTES`` for Python tasks."""
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING, None)
    conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        return groups.stored(df, name, **options)
    finally:
        if before is None:
            conf.unset(BATCH_SETTING)
        else:
            conf.set(BATCH_SETTING, before)


def column(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so added columns can't clash with them."""
    return F.struct(*[column(c) for c in df.columns])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ``SPACES``."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")
