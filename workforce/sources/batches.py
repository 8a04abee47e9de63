"""Tables that grow by whole batches and survive a stop at any point.

A batch writes its files to folders of its own and is published by creating
one commit file, which lists them. Readers only follow commit files, so they
see all of a batch or nothing, and no stored copy is ever overwritten. What a
stopped run left behind is never read. Commit files are numbered, and a
batch takes the number after the last one it has seen: of two writers that
read the same state only one can publish, and the other must repeat its
batch on the new state. Creating a file works the same on HDFS and on object
stores, which have no atomic folder rename.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from workforce.session import create_file, join_path, list_names, read_text

# Seconds until a commit file without content counts as left by a writer that died.
UNFINISHED = 5.0


class StaleBatch(RuntimeError):
    """Another batch was committed since this one read the store; repeat it."""


class BatchStore:
    """Tables under ``root``, each partitioned by one key column."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.known: dict[int, dict] = {}
        self.start()

    def start(self) -> None:
        """Begin a new batch before reading what it builds on; what an uncommitted one wrote stays unread."""
        self.batch = f"b{uuid.uuid4().hex[:16]}"
        self.parts: dict[str, list[str]] = {}
        self.seen = max(self._numbers(), default=0)

    def _commit_file(self, number: int) -> str:
        return join_path(self.root, "_commits", f"{number:08d}")

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in list_names(self.spark, join_path(self.root, "_commits")) if name.isdigit())

    def _commit_record(self, number: int) -> dict:
        """A commit's batch and, per table, the key folders it wrote."""
        deadline = time.monotonic() + UNFINISHED
        while number not in self.known:
            text = read_text(self.spark, self._commit_file(number))
            if text.endswith("}"):
                self.known[number] = json.loads(text)
            elif time.monotonic() > deadline:
                self.known[number] = {"batch": "", "parts": {}}
            else:
                time.sleep(0.2)
        return self.known[number]

    def write(self, df: DataFrame, table: str, key: str) -> DataFrame:
        """Write a table's part of this batch and read it back."""
        path = join_path(self.root, table, f"batch={self.batch}")
        df.write.mode("append").partitionBy(key).parquet(path)
        self.parts[table] = [name for name in list_names(self.spark, path) if "=" in name]
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        """Publish the batch; fails if another writer has committed since it started."""
        record = json.dumps({"batch": self.batch, "parts": self.parts})
        if not create_file(self.spark, self._commit_file(self.seen + 1), record):
            raise StaleBatch(f"another batch was committed to {self.root}")
        self.start()

    def _read(self, table: str, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        return self.spark.read.option("basePath", join_path(self.root, table)).parquet(*paths).drop("batch")

    def _parts(self, table: str) -> list[tuple[str, str]]:
        """(key folder, path) of each committed part, in the order of the commits."""
        commits = map(self._commit_record, self._numbers())
        return [(name, join_path(self.root, table, f"batch={c['batch']}", name)) for c in commits for name in c["parts"].get(table, [])]

    def every(self, table: str) -> DataFrame | None:
        """All rows of all batches; None before the first."""
        return self._read(table, [path for _, path in self._parts(table)])

    def latest(self, table: str) -> DataFrame | None:
        """For each key value, the rows of the last batch that wrote it; None before the first."""
        return self._read(table, list(dict(self._parts(table)).values()))
