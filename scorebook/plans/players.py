"""Players across all sources: reconciliation of games with season records, and one record per player."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import row_hash
from scorebook.plans.common import with_season
from scorebook.sources import read_table


def reconcile_seasons(games: DataFrame, records: DataFrame, role: str) -> DataFrame:
    """Per player-season of either side: game rows, those sent again, and season records.

    A row is sent again when it repeats another in every column.  The first
    aggregation meets rows by player, season and row hash, so that a player with
    very many rows is counted by many tasks.  The sides are stacked and summed
    instead of joined: neither has to have the other's player-seasons.
    """
    digest = row_hash(games, games.columns).alias("digest")
    lines = (with_season(games).select("id", "year", digest)
             .groupBy("id", "year", "digest").agg(F.count(F.lit(1)).alias("copies")))
    zero = F.lit(0).cast("long")
    played = lines.select("id", "year", F.col("copies").alias("game_rows"),
                          (F.col("copies") - 1).alias("resent_rows"), zero.alias("season_rows"))
    recorded = records.select("id", "year", zero.alias("game_rows"), zero.alias("resent_rows"),
                              F.lit(1).cast("long").alias("season_rows"))
    totals = [F.sum(c).alias(c) for c in ("game_rows", "resent_rows", "season_rows")]
    return (played.unionByName(recorded)
                  .groupBy(F.lit(role).alias("role"), F.col("id").alias("player_id"), "year").agg(*totals))


def season_record_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Games missing from the season tables, seasons without games, and lines sent twice."""
    batters = reconcile_seasons(read_table(spark, root, "batter_games"),
                                read_table(spark, root, "batter_season_basic"), "batter")
    return batters.unionByName(reconcile_seasons(
        read_table(spark, root, "pitcher_games"), read_table(spark, root, "pitcher_seasons"), "pitcher"))


def _since(when: str, column: str) -> Column:
    """``column`` without outer spaces, with when it was recorded; NULL if it has no value."""
    return F.when(F.col(column).isNotNull(), F.struct(F.col(when).alias("at"), F.trim(column).alias("value")))


def master_records(seasons: list[DataFrame], games: list[DataFrame], fielding: DataFrame) -> DataFrame:
    """One record per player: first and last season, latest name, team and sides, main position.

    Every source is reduced to the same few columns and all are aggregated by
    player in one shuffle, which combines rows beforehand.  Of several values
    equally late, or positions equally often played, the largest text counts.
    """
    identity = [df.select("id", "year", _since("year", "name").alias("name"), _since("year", "team").alias("team"))
                for df in seasons]
    sides = [with_season(df).select("id", "year", _since("date", "throwing").alias("throwing"),
                                    _since("date", "hitting").alias("hitting")) for df in games]
    position = (fielding.groupBy("id", F.trim("POS").alias("POS"))
                        .agg(F.sum("G").alias("G"), F.min("year").alias("year"), F.max("year").alias("last_year"))
                        .select("id", "year", "last_year", _since("G", "POS").alias("position")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*identity, *sides, position])
    columns = ("name", "team", "throwing", "hitting", "position")
    return rows.groupBy(F.col("id").alias("player_id")).agg(
        *[F.max(c).getField("value").alias(c) for c in columns],
        F.min("year").alias("first_year"), F.max(F.greatest("year", "last_year")).alias("last_year"))


def player_master(spark: SparkSession, root: str) -> DataFrame:
    """One clean record per player across batting, pitching and fielding."""
    return master_records(
        [read_table(spark, root, t) for t in ("batter_season_basic", "pitcher_seasons")],
        [read_table(spark, root, t) for t in ("batter_games", "pitcher_games")],
        read_table(spark, root, "fielding_seasons"))
