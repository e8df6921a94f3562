"""The current-season roster and the game lines of rostered batters.

Ids are matched as whole numbers with a semi join, never as text, so id
``62404`` does not pick up ``162404``; repeated roster rows do not multiply
game lines.  The season filter is a half-open date range, which Parquet can
use to skip row groups and files of other seasons.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.tables import read_table, require_columns

CURRENT_SEASON = 2025


def roster_id_list(roster: DataFrame) -> DataFrame:
    """Distinct ids of the roster."""
    return roster.select("id").distinct()


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Roster ids from the first column of a CSV file whose first row is a header."""
    raw = spark.read.option("header", "true").csv(path)
    first = raw.columns[0]
    return raw.select(F.col(f"`{first}`").cast("long").alias("id")).where(F.col("id").isNotNull())


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Roster ids from a CSV file (see :func:`read_roster_csv`) or a Parquet table with a column ``id``."""
    if path.lower().endswith((".csv", ".csv.gz")):
        return read_roster_csv(spark, path)
    return require_columns(spark.read.parquet(path), "roster", ("id",)).select(F.col("id").cast("long"))


def season_range(season: int):
    """``(start, end)`` dates of a calendar season, end exclusive."""
    return date(season, 1, 1), date(season + 1, 1, 1)


def games_in_season(games: DataFrame, season: int) -> DataFrame:
    """Game lines dated within ``season``."""
    start, end = season_range(season)
    return games.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def rostered_games(games: DataFrame, roster: DataFrame, season: int) -> DataFrame:
    """Current-season game lines of rostered batters, columns unchanged."""
    require_columns(roster, "roster", ("id",))
    return games_in_season(games, season).join(roster_id_list(roster), "id", "left_semi")


def roster_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the batters registered for the current season."""
    return roster_id_list(read_table(spark, root, "roster"))


def roster_games(spark: SparkSession, root: str) -> DataFrame:
    """Current-season game lines of rostered batters only."""
    return rostered_games(read_table(spark, root, "batter_games"),
                          read_table(spark, root, "roster"), CURRENT_SEASON)
