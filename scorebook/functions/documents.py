"""Document ids: every published row carries ``data_type`` and an ``id``.

The id joins key parts with ``_``.  NULL parts are skipped, so a situation
row with no category gets ``player_year_situation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id(*parts) -> Column:
    """Key parts joined with ``_``; NULL parts are left out."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("_", *cols)


def with_id_first(df: DataFrame, *parts) -> DataFrame:
    """Add ``id`` from ``parts`` as the first column; the others keep their order."""
    return df.select(doc_id(*parts).alias("id"), *[F.col(f"`{c}`") for c in df.columns])


def with_id_last(df: DataFrame, *parts) -> DataFrame:
    """Add ``id`` from ``parts`` as the last column."""
    return df.withColumn("id", doc_id(*parts))
