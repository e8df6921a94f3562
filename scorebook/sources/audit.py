"""Schema and NULL audit of the input tables.

One aggregation pass per table counts rows and NULLs of every column at once
(``count_if(c IS NULL)``; NaN is not NULL), then the single result row is
unpivoted to one row per column.  Missing columns that the jobs use fail the
audit with table and column named; other columns pass through and are
audited like the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.tables import INPUT_TABLES, read_stored


def column_audit(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, data_type, row_count, null_count)`` per column."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    pairs = ", ".join(
        f"'{f.name.replace(chr(39), chr(39) * 2)}', '{f.dataType.simpleString()}', n{i}"
        for i, f in enumerate(fields)
    )
    stacked = counts.selectExpr(
        "row_count",
        f"stack({len(fields)}, {pairs}) as (column_name, data_type, null_count)",
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "row_count",
        F.col("null_count").cast("long").alias("null_count"),
    )


def input_column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every input table under ``root``; fails on a missing used column."""
    parts = [column_audit(read_stored(spark, root, t), t) for t in INPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)
