"""Where jobs keep the tables they write between steps.

Jobs that write (checked writes, audit logs, streaming checkpoints) place
their output under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local run without one gets a fresh temporary
folder, registered as the checkpoint folder; on a cluster a missing setting
is an error, as executors could not read each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a local one only if unset."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="workforce-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    root = checkpoint_root(spark)
    return join_path(root, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename of a folder this job wrote (commit of a staged write)."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file that holds ``text``; False if it exists already."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        out = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jpath)
    text = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    stream.close()
    return text


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    A stream source needs a folder or a glob; a single stored file is named
    by a one-file glob of itself.
    """
    if not is_file(spark, path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"
