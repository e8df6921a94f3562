"""Fielding and base-running season documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import round_innings, rounded_ratio, total, with_id_first
from scorebook.plans.common import player_positions as positions_of
from scorebook.sources import read_table


def fielding_metrics(df: DataFrame) -> DataFrame:
    """Add ``FPCT`` (3 places) and ``CS_per`` (1 place); NULL inputs or zero divisors give NULL."""
    return df.withColumns({
        "FPCT": rounded_ratio(total("PO", "A"), total("PO", "A", "E"), 3),
        "CS_per": rounded_ratio("CS", total("SB", "CS"), 1, scale=100),
    })


def running_metrics(df: DataFrame) -> DataFrame:
    """Add ``SBA = SB + CS`` and ``SB_per = SB / SBA * 100`` to 1 place."""
    df = df.withColumn("SBA", total("SB", "CS"))
    return df.withColumn("SB_per", rounded_ratio("SB", "SBA", 1, scale=100))


def fielding_documents(fielding: DataFrame) -> DataFrame:
    """Fielding rows with fielding and caught-stealing percentages.

    ``FPCT = (PO + A) / (PO + A + E)`` to 3 places; ``CS_per = CS / (SB + CS)
    * 100`` to 1 place.  NULL inputs and zero divisors give NULL; nothing is
    zero-filled.  The id has no position, so a player's positions in one
    season share it.
    """
    out = fielding_metrics(round_innings(fielding.withColumnRenamed("id", "player_id"), "IP"))
    out = out.withColumn("data_type", F.lit("yearly"))
    return with_id_first(out, "player_id", "year", "data_type")


def running_documents(running: DataFrame) -> DataFrame:
    """Base-running rows with steal attempts and success rate.

    ``SBA = SB + CS``; ``SB_per = SB / SBA * 100`` to 1 place, NULL without
    attempts.
    """
    out = running_metrics(running.withColumnRenamed("id", "player_id"))
    out = out.withColumn("data_type", F.lit("yearly"))
    return with_id_first(out, "player_id", "year", "data_type")


def fielder_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Fielding documents per player, season and position."""
    return fielding_documents(read_table(spark, root, "fielding_seasons"))


def runner_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Base-running documents per player-season."""
    return running_documents(read_table(spark, root, "running_seasons"))


def player_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions each player fielded per season, as used by the profiles."""
    return positions_of(read_table(spark, root, "fielding_seasons"))
