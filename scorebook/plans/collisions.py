"""Document ids shared by different built rows within one slice and year.

Ids omit part of the grain on purpose (doubleheaders share a daily id, a
player's positions share a fielding id, profiles have no year), so a store
that holds one document per ``(year, id)`` keeps only one of such rows.  This
report lists every such key per slice, before anything is published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.slices import MATCHUP_INPUTS, MATCHUP_SLICES, STATS_INPUTS, STATS_SLICES, Inputs
from scorebook.operators import key_collisions


def slice_collisions(df: DataFrame, name: str) -> DataFrame:
    """``(slice, year, id, rows, distinct_rows)`` for the colliding keys of one slice."""
    return key_collisions(df, ["year", "id"]).select(
        F.lit(name).alias("slice"), "year", "id", "rows", "distinct_rows")


def document_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Colliding document ids of every slice of both jobs."""
    stats = Inputs(spark, root, STATS_INPUTS + MATCHUP_INPUTS, persist=False)
    built: dict[str, list[DataFrame]] = {}
    for s in STATS_SLICES + MATCHUP_SLICES:
        built.setdefault(s.query, []).append(s.build(stats))
    parts = [slice_collisions(reduce(DataFrame.unionByName, dfs), name)
             for name, dfs in built.items()]
    return reduce(DataFrame.unionByName, parts)
