"""Reading a landing folder of Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorebook.sources.tables import GAME_LOG_TYPES
from scorebook.store.workspace import has_files


def landing_schema(spark: SparkSession, folder: str, table: str) -> T.StructType:
    """Columns of all files landed in ``folder``, and the known ones of game log ``table``.

    A file without one of them gives NULLs, and the folder may still be empty.
    """
    landed = (list(spark.read.option("mergeSchema", "true").parquet(folder).schema)
              if has_files(spark, folder) else [])
    known = {"id": T.LongType(), "date": T.DateType(), **GAME_LOG_TYPES[table]}
    names = {f.name for f in landed}
    return T.StructType(landed + [T.StructField(n, t) for n, t in known.items() if n not in names])


def read_landing(spark: SparkSession, folder: str, schema=None, table: str = "batter_games",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, oldest first.

    Without a ``schema``, see :func:`landing_schema`; ``table`` names the game log.
    Each file is read once; which files were read is kept in the query's
    checkpoint, so a restarted query resumes where it stopped.
    """
    if schema is None:
        schema = landing_schema(spark, folder, table)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
