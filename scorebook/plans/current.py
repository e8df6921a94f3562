"""Batter tables restricted to one season and the players on its roster.

The whole-history tables are rebuilt from every season; during a season only
the current one changes, so this mode reads just that season's rows and the
rostered players.  Game logs are filtered by a half-open date range, which
Parquet can use to skip other seasons' row groups and files, and season
tables by ``year``.  Profiles show every handedness a player has had, so for these
three columns of the whole log are read.  Players are matched to the roster by id, exactly, with a
semi join, so repeated roster rows never multiply anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import BATTER_SPLIT_RULES, classify
from scorebook.plans.batting import (
    batter_game_documents,
    batter_profile_from,
    batter_season_lines,
)
from scorebook.plans.common import situation_documents
from scorebook.sources import read_table
from scorebook.sources.roster import CURRENT_SEASON, games_in_season, roster_id_list

MODES = ("entire", "current")


def _rostered(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, "id", "left_semi")


def batter_tables(spark: SparkSession, root: str, mode: str = "entire",
                  season: int = CURRENT_SEASON, roster: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four batter tables: ``yearly``, ``daily``, ``situation``, ``profile``.

    ``entire`` covers every season and player; ``current`` covers ``season``
    and the players of ``roster`` (the roster table under ``root`` when not
    given).  Any other mode is an error.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    games = read_table(spark, root, "batter_games")
    splits = read_table(spark, root, "batter_splits")
    basic = read_table(spark, root, "batter_season_basic")
    detail = read_table(spark, root, "batter_season_detail")
    fielding = read_table(spark, root, "fielding_seasons")
    teams = read_table(spark, root, "team_seasons")
    career = games
    if mode == "current":
        ids = roster_id_list(roster if roster is not None else read_table(spark, root, "roster"))
        in_season = F.col("year") == F.lit(season)
        games = _rostered(games_in_season(games, season), ids)
        career = _rostered(career, ids)
        splits = _rostered(splits.where(in_season), ids)
        basic = _rostered(basic.where(in_season), ids)
        detail = _rostered(detail.where(in_season), ids)
        fielding = fielding.where(in_season)
        teams = teams.where(in_season)
    lines = batter_season_lines(basic, detail, games, teams)
    return {
        "yearly": lines,
        "daily": batter_game_documents(games),
        "situation": situation_documents(splits, classify("category", BATTER_SPLIT_RULES)),
        "profile": batter_profile_from(lines, career, fielding),
    }


def batter_current_season(spark: SparkSession, root: str) -> DataFrame:
    """Season lines of the current season's rostered batters."""
    return batter_tables(spark, root, "current")["yearly"]
