"""Intermediate tables on the folder that every executor can reach."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.store.workspace import fresh_dir, remove_own


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table under ``root``: a Parquet file or a folder of them."""
    return spark.read.option("mergeSchema", "true").parquet(f"{root.rstrip('/')}/{name}.parquet")


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read from there.

    Later steps neither repeat its work nor depend on the executors that did it, so
    its shuffle files go as soon as it is written.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, label), spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`saved` wrote, once nothing reads them any more."""
    for df in tables:
        remove_own(df.sparkSession, _folders.pop(df))


BROADCAST_ROWS = 500_000  # of a few numbers or a word each


def few_or_shuffled(df: DataFrame) -> DataFrame:
    """A saved table, marked for broadcast only if its files count at most ``BROADCAST_ROWS`` rows.

    A larger one is joined by shuffling both sides.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


_forget: Callable[[], None] | None = None


def remember_only(forget: Callable[[], None] | None = None) -> None:
    """Make room in a Python worker, which outlives the stage it was started for.

    An operator that keeps things between tasks passes a function that drops them; it is
    called when another operator starts work in the same worker.
    """
    global _forget
    if forget != _forget:
        if _forget is not None:
            _forget()
        _forget = forget
