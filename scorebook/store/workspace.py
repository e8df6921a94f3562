"""Shared working folders and small file-system helpers.

Intermediate tables that must survive the loss of an executor (staged change
sets, cut lineage) are written under the folder the cluster names in
``spark.checkpoint.dir``, which every node can reach.  Only a local session
with no such setting gets a temporary folder of its own, since there the one
machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any data file (names starting with ``_`` or ``.`` do not count)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    pending = [p]
    while pending:
        for status in fs.listStatus(pending.pop()):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                return True
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data), recursively."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one of that name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders directly under ``path`` whose names start with ``prefix``, in order."""
    fs, p = _fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return sorted(f.toString() for f in found if f.getName().startswith(prefix))
