"""League leaders of a season: counting titles open to all, rate titles to qualified players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions import innings_from_outs
from scorebook.plans.batting import qualify_batters, season_rollup
from scorebook.plans.pitching import qualify_pitchers, season_pitching_rollup
from scorebook.sources import read_table

LEADERS = 5

# Categories where the lower value is better.
LOWER_IS_BETTER = ("ERA",)


def _candidates(rollup: DataFrame, records: DataFrame, qualify, teams: DataFrame,
                counts: tuple[str, ...], rate: str) -> DataFrame:
    """``(id, year, category, value)``: the counts of everyone and the rate of the qualified.

    A player qualifies when any of their season records does, so repeated records
    and a change of team don't repeat a player.
    """
    identities = records.select("id", "year", "team").distinct()
    marked = qualify(rollup.join(identities, ["id", "year"], "left"), teams)
    players = marked.groupBy("id", "year", *counts, rate).agg(F.max("is_regulated").alias("is_regulated"))

    def entry(category: str, value: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), value.cast("double").alias("value"))

    entries = [entry(c, F.col(c)) for c in counts]
    entries.append(entry(rate, F.when(F.col("is_regulated") == "Y", F.col(rate))))
    return (players.select("id", "year", F.inline(F.array(*entries)))
                   .where(F.col("value").isNotNull()))


def rank_leaders(candidates: DataFrame, places: int = LEADERS) -> DataFrame:
    """The first ``places`` ranks of every year and category, ties included.

    Spark cuts each partition down to these ranks before the shuffle, so a season
    doesn't send all its players to one task.
    """
    goodness = F.when(F.col("category").isin(*LOWER_IS_BETTER), -F.col("value")).otherwise(F.col("value"))
    best = Window.partitionBy("year", "category").orderBy(F.col("goodness").desc())
    ranked = candidates.withColumn("goodness", goodness).withColumn("rank", F.rank().over(best))
    return ranked.where(F.col("rank") <= places).select(
        "year", "category", F.col("rank").cast("long").alias("rank"), F.col("id").alias("player_id"), "value")


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The five best of every season in home runs, runs batted in, average, wins, strikeouts and ERA."""
    teams = read_table(spark, root, "team_seasons")
    batters = _candidates(
        season_rollup(read_table(spark, root, "batter_games")),
        read_table(spark, root, "batter_season_basic"), qualify_batters, teams, ("HR", "RBI"), "AVG")
    innings = innings_from_outs(F.coalesce("outs", F.lit(0)))
    pitchers = _candidates(
        season_pitching_rollup(read_table(spark, root, "pitcher_games")).withColumn("IP", innings),
        read_table(spark, root, "pitcher_seasons"), qualify_pitchers, teams, ("W", "SO"), "ERA")
    return rank_leaders(batters.unionByName(pitchers))
