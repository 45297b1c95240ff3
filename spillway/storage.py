"""Where jobs keep their own files, and the few file-system calls they need.

Work folders live under the session's ``spark.checkpoint.dir``, the shared
folder every executor can reach. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (not created here)."""
    return f"{checkpoint_root(spark)}/spillway/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches ``pattern``, a path with wildcards."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders that lie directly in ``path``."""
    fs, p = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)]


def create_exclusive(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file; False if it already exists."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def remove_marker(spark: SparkSession, path: str) -> None:
    """Remove a marker file this process created with create_exclusive."""
    fs, p = _fs(spark, path)
    fs.delete(p, False)


def move_into_place(spark: SparkSession, written: str, path: str) -> None:
    """Give a folder that this process has written its final name, so that readers see all of it or nothing."""
    fs, source = _fs(spark, written)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} could not be put in place; the finished folder is {written}")
