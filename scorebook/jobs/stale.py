"""Stored documents that their source no longer yields.

Publishing adds and replaces documents but never deletes any.  When a correction
changes what an id is made of, such as a label or a date, the document stored under
the old id stays behind.  This finds such documents and leaves the store as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.slices import Inputs
from scorebook.store.published import KEY, read_slice

SCHEMA = "container string, data_type string, year int, id string"


def stale_documents(spark: SparkSession, target: str, slices, inputs: Inputs) -> DataFrame:
    """Keys of the stored documents of ``slices`` that ``inputs`` don't yield: a row for each.

    Only keys are read from the store and compared; a document that would merely look
    different is not stale.  A slice that isn't stored has no stale documents.
    """
    found = []
    for s in slices:
        stored = read_slice(spark, target, s.container, s.data_type)
        if stored is not None:
            gone = stored.select(*KEY).join(s.build(inputs).select(*KEY), list(KEY), "left_anti")
            found.append(gone.select(F.lit(s.container).alias("container"), F.lit(s.data_type).alias("data_type"), F.col("year").cast("int").alias("year"), "id"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], SCHEMA)
