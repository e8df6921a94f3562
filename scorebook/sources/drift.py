"""Which files of a table lack a column, hold it in another type, or bring an extra one.

A table's files are written over years, by different senders.  Merging their
schemas hides a column that some of them lack, and fails on one that changed its
type; this audit looks at every file on its own and names those concerned, before
a job reads them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEPARTURES = "path string, column_name string, problem string, expected_type string, found_type string"


def schema_departures(found: T.StructType, expected: T.StructType) -> list[tuple]:
    """``(column, problem, expected type, found type)`` wherever two schemas differ, order aside."""
    have = {f.name: f.dataType.simpleString() for f in found}
    want = {f.name: f.dataType.simpleString() for f in expected}
    missing = [(c, "missing", t, None) for c, t in want.items() if c not in have]
    retyped = [(c, "retyped", t, have[c]) for c, t in want.items() if have.get(c, t) != t]
    extra = [(c, "extra", None, t) for c, t in have.items() if c not in want]
    return missing + retyped + extra


def file_departures(spark: SparkSession, folder: str, expected: T.StructType, parallel: int = 16) -> DataFrame:
    """The departures of every Parquet file under ``folder`` from the ``expected`` schema.

    Only footers are read, each by a small Spark task, ``parallel`` of them at a
    time; the driver sees column names and types, never rows.
    """
    files = spark.read.parquet(folder).inputFiles()  # percent-encoded, as input_file_name() gives them
    with ThreadPoolExecutor(parallel) as pool:
        schemas = pool.map(lambda path: spark.read.parquet(unquote(path)).schema, files)
        found = [(path, *d) for path, schema in zip(files, schemas) for d in schema_departures(schema, expected)]
    return spark.createDataFrame(found, DEPARTURES)


def dated_departures(spark: SparkSession, folder: str, expected: T.StructType, dated: str = "date") -> DataFrame:
    """:func:`file_departures` with the calendar years that a file holds, and its rows of each.

    Of the files concerned only the date column is read; of those where that column
    is itself missing or retyped nothing is, and their year is NULL.
    """
    departures = file_departures(spark, folder, expected)
    undated = {r.path for r in departures.where(F.col("column_name") == dated).select("path").collect()}
    concerned = sorted({r.path for r in departures.select("path").distinct().collect()})
    path = F.input_file_name().alias("path")
    rows = spark.createDataFrame([], "path string, year int, rows bigint")
    for files, year in (([p for p in concerned if p not in undated], F.year(dated)),
                        ([p for p in concerned if p in undated], F.lit(None).cast("int"))):
        if files:
            dates = spark.read.schema(T.StructType([T.StructField(dated, T.DateType())])).parquet(*map(unquote, files))
            rows = rows.unionByName(dates.groupBy(path, year.alias("year")).agg(F.count(F.lit(1)).alias("rows")))
    return departures.join(rows, "path")


def column_drift(spark: SparkSession, folders: dict[str, str], expected: dict[str, T.StructType]) -> DataFrame:
    """Departures of several tables' files, one row per table, year and column."""
    report = None
    for name, folder in folders.items():
        found = (dated_departures(spark, folder, expected[name])
                 .groupBy(F.lit(name).alias("table_name"), "year", "column_name", "problem",
                          "expected_type", "found_type")
                 .agg(F.sum("rows").alias("rows")))
        report = found if report is None else report.unionByName(found)
    return report
