"""Keep one row per key, chosen by a total order over the other columns.

A keyed store holds one document per key.  When several built rows share a
key, the survivor is the row that sorts last by the given leading columns,
then by every other column in output order, NULL lowest and text by code
point (Spark compares strings as UTF-8 bytes, which is code-point order).
The choice therefore never depends on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Rows that one task sorts in memory; game documents take about 350 bytes each there.
ROWS_PER_TASK = 1_000_000

# With more tasks than this to send rows to, Spark sorts them before the shuffle too.
MOST_TASKS = 200


def _q(c: str) -> str:
    return f"`{c}`"


def last_per_key(df: DataFrame, keys, lead=(), in_order: bool = False, tasks: int | None = None) -> DataFrame:
    """One row per ``keys`` plus ``colliding``, true when the key's rows differ.

    The survivor sorts last by ``lead`` then by every other column in order.
    It comes from ``max`` over a struct, which Spark aggregates in sorted order.
    So rows are dealt by key first and sorted once, in parts of a bounded size;
    otherwise each task would sort all it reads.  A key's rows differ when the
    smallest and the largest of them do.

    With ``in_order`` rows are dealt by ranges of the keys, so the result comes sorted
    by them and can be written in folders of the first key without another shuffle.
    ``tasks`` says to how many tasks they are dealt (see :func:`enough_tasks`).
    """
    keys = tuple(keys)
    lead = [c for c in lead if c in df.columns]
    order = lead + [c for c in df.columns if c not in keys and c not in lead]
    packed = F.struct(*[F.col(_q(c)).alias(f"c{i}") for i, c in enumerate(order)])
    agg = dealt(df, keys, in_order, tasks).groupBy(*[F.col(_q(k)) for k in keys]).agg(
        F.max(packed).alias("last"), F.min(packed).alias("first"))
    return agg.select(
        *[F.col(_q(c)) if c in keys else F.col("last").getField(f"c{order.index(c)}").alias(c)
          for c in df.columns],
        (F.col("first") != F.col("last")).alias("colliding"),
    )


def dealt(df: DataFrame, keys, in_order: bool = False, tasks: int | None = None) -> DataFrame:
    """``df`` with all rows of a key in one task; with ``in_order`` each task has a range of the keys."""
    columns = [F.col(_q(k)) for k in keys]
    return (df.repartitionByRange if in_order else df.repartition)(*([tasks] if tasks else []), *columns)


def enough_tasks(spark: SparkSession, rows: int) -> int | None:
    """Tasks among which to deal ``rows``, so that each can sort its share in memory.

    None where ``spark.sql.shuffle.partitions`` is enough; adaptive execution then joins small
    shares.  It never asks for more than ``MOST_TASKS``.
    """
    tasks = min(MOST_TASKS, -(-rows // ROWS_PER_TASK))
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def keep_last_per_key(df: DataFrame, keys, lead=()) -> DataFrame:
    """One row per ``keys``: the one that sorts last by ``lead`` then the rest."""
    return last_per_key(df, keys, lead).drop("colliding")


def row_hash(df: DataFrame, columns, types: StructType | None = None) -> Column:
    """128 bits that equal rows share and different rows do not.

    Hashing skips NULLs, so which columns are NULL is hashed too; nested values
    are hashed as JSON text, which shows theirs.  With ``types``, values are cast
    to these first and a column that ``df`` lacks counts as NULL, so that rows of
    two tables compare by their hashes.
    """
    values, nulls = [], [F.lit(0).cast("bigint")]
    for i, c in enumerate(columns):
        kind = (types or df.schema)[c].dataType
        value = F.col(_q(c)) if c in df.columns else F.lit(None)
        value = value.cast(kind) if types else value
        if i and i % 63 == 0:
            nulls.append(F.lit(0).cast("bigint"))
        nulls[-1] = nulls[-1].bitwiseOR(F.when(F.isnull(value), F.lit(1 << i % 63).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        nested = isinstance(kind, (ArrayType, MapType, StructType))
        values.append(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}) if nested else value)
    return F.struct(F.xxhash64(*nulls, *values).alias("a"),
                    F.xxhash64(F.lit(1), *nulls, *values).alias("b"))


def key_collisions(df: DataFrame, keys) -> DataFrame:
    """Keys held by two or more rows that are not all identical.

    Returns the keys with ``rows`` (rows holding the key, repeats included)
    and ``distinct_rows`` (distinct rows among them).  Two aggregations: the
    first collapses exact repeats per map task, the second counts per key.
    Only keys and row hashes are shuffled.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    hashed = df.select(*[F.col(_q(k)) for k in keys], row_hash(df, rest).alias("row_hash"))
    per_row = hashed.groupBy(*[F.col(_q(k)) for k in keys], "row_hash").agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*[F.col(_q(k)) for k in keys]).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col("distinct_rows") > 1)
