"""The published slices of the statistics job and the matchup job.

A slice is one ``(container, data_type)`` table of the store.  Each entry
names the query that builds it and how to build it from the input tables.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebook.functions import BATTER_SPLIT_RULES, PITCHER_SPLIT_RULES, classify
from scorebook.plans import batting, fielding, matchups, pitching, teams
from scorebook.plans.common import situation_documents
from scorebook.sources import read_table


@dataclass(frozen=True)
class Slice:
    container: str
    data_type: str
    query: str
    build: Callable[["Inputs"], DataFrame]
    # Whether the slice's documents are dated, so the store may keep a month
    # level below the year and rewrite single months.
    dated: bool = False


class Inputs:
    """Input tables of one run, read once and checked up front.

    Season lines feed both their own slice and the profiles, so they are
    kept after their first use; they hold one row per player-season.
    """

    def __init__(self, spark: SparkSession, root: str, names, persist: bool = True):
        self.spark = spark
        self.root = root
        self.persist = persist
        self.tables = {n: read_table(spark, root, n) for n in names}
        self._cached: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def kept(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if name not in self._cached:
                df = make()
                self._cached[name] = df.persist() if self.persist else df
            return self._cached[name]

    def release(self) -> None:
        for df in self._cached.values():
            df.unpersist()
        self._cached.clear()


def _batter_lines(i: Inputs) -> DataFrame:
    return i.kept("batter_yearly", lambda: batting.batter_season_lines(
        i["batter_season_basic"], i["batter_season_detail"], i["batter_games"], i["team_seasons"]))


def _pitcher_lines(i: Inputs) -> DataFrame:
    return i.kept("pitcher_yearly", lambda: pitching.pitcher_season_lines(
        i["pitcher_seasons"], i["pitcher_games"], i["team_seasons"]))


STATS_INPUTS = (
    "batter_games", "pitcher_games", "batter_splits", "pitcher_splits", "batter_season_basic",
    "batter_season_detail", "pitcher_seasons", "fielding_seasons", "running_seasons",
    "team_seasons",
)

# Statistics job slices, in publishing order.
STATS_SLICES: tuple[Slice, ...] = (
    Slice("fielder", "yearly", "fielder_yearly",
          lambda i: fielding.fielding_documents(i["fielding_seasons"])),
    Slice("runner", "yearly", "runner_yearly",
          lambda i: fielding.running_documents(i["running_seasons"])),
    *(Slice("team", d, "team_documents",
            (lambda d: lambda i: teams.team_slice(i["team_seasons"], d))(d))
      for d in teams.DISCIPLINES),
    Slice("batter", "yearly", "batter_yearly", _batter_lines),
    Slice("batter", "daily", "batter_daily",
          lambda i: batting.batter_game_documents(i["batter_games"]), dated=True),
    Slice("batter", "situation", "batter_situation",
          lambda i: situation_documents(i["batter_splits"],
                                        classify("category", BATTER_SPLIT_RULES))),
    Slice("pitcher", "yearly", "pitcher_yearly", _pitcher_lines),
    Slice("pitcher", "daily", "pitcher_daily",
          lambda i: pitching.pitcher_appearance_documents(i["pitcher_games"]), dated=True),
    Slice("pitcher", "situation", "pitcher_situation",
          lambda i: situation_documents(i["pitcher_splits"],
                                        classify("category", PITCHER_SPLIT_RULES))),
    Slice("consolidated", "batter", "batter_profile",
          lambda i: batting.batter_profile_from(_batter_lines(i), i["batter_games"],
                                                i["fielding_seasons"])),
    Slice("consolidated", "pitcher", "pitcher_profile",
          lambda i: pitching.pitcher_profile_from(_pitcher_lines(i), i["pitcher_games"],
                                                  i["fielding_seasons"])),
)

MATCHUP_INPUTS = ("matchups",)

# Matchup job slices, in publishing order.
MATCHUP_SLICES: tuple[Slice, ...] = (
    Slice("versus", "versus", "matchup_documents",
          lambda i: matchups.versus_documents(i["matchups"])),
    Slice("versus", "player_pitcher", "matchup_pitchers",
          lambda i: matchups.pitcher_directory(i["matchups"])),
    Slice("versus", "player_batter", "matchup_batters",
          lambda i: matchups.batter_directory(i["matchups"])),
)
