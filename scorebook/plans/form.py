"""Rolling form: how a batter has hit over the last days, not the last games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions import rounded_ratio
from scorebook.sources import read_table

FORM_DAYS = 30


def rolling_form(games: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Per player and day played: games, at-bats, hits and average of the last ``days`` days.

    The period ends with the day itself and counts calendar days, so days without
    a game don't stretch it.  Rows are summed per player and day first: that
    combines before the shuffle, and leaves the window at most one row per player
    and calendar day, however many rows a player has.
    """
    daily = games.groupBy(F.col("id").alias("player_id"), "date").agg(
        F.count(F.lit(1)).alias("games"), F.sum("AB").alias("AB"), F.sum("H").alias("H"))
    period = (Window.partitionBy("player_id").orderBy(F.unix_date("date"))
                    .rangeBetween(1 - days, Window.currentRow))
    form = daily.select("player_id", "date", *[F.sum(c).over(period).alias(c) for c in ("games", "AB", "H")])
    return form.withColumn("form_AVG", rounded_ratio("H", "AB", 3))


def batter_recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Batting average over the last 30 days, after each day a batter played."""
    return rolling_form(read_table(spark, root, "batter_games"))
