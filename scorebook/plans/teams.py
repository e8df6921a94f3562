"""Team season documents, one slice per discipline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import with_id_last
from scorebook.sources import read_table

DISCIPLINES = ("batter", "pitcher", "fielder", "runner")


def team_season_documents(teams: DataFrame) -> DataFrame:
    """Team rows tagged with their discipline as ``data_type``; text untouched."""
    out = teams.withColumn("data_type", F.col("discipline"))
    return with_id_last(out, "team_name", "year", "data_type")


def team_slice(teams: DataFrame, discipline: str) -> DataFrame:
    """The documents of one discipline."""
    return team_season_documents(teams.where(F.col("discipline") == F.lit(discipline)))


def team_documents(spark: SparkSession, root: str) -> DataFrame:
    """Team season tables of all four disciplines as team documents."""
    return team_season_documents(read_table(spark, root, "team_seasons"))
