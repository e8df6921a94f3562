"""Pitcher-versus-batter documents and the two player directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import rounded_ratio, with_id_last
from scorebook.sources import read_table


def versus_documents(matchups: DataFrame) -> DataFrame:
    """Every matchup row as a ``versus`` document; rows may share an id."""
    out = matchups.withColumn("data_type", F.lit("versus"))
    return with_id_last(out, "pitcher_id", "batter_id", "year", "data_type")


def _directory(matchups: DataFrame, role: str) -> DataFrame:
    cols = [f"{role}_id", role, f"{role}_team", "year"]
    data_type = f"player_{role}"
    out = matchups.select(*cols).distinct().withColumn("data_type", F.lit(data_type))
    return with_id_last(out, f"{role}_id", "year", "data_type")


def pitcher_directory(matchups: DataFrame) -> DataFrame:
    """Distinct pitcher identities per season; a team change gives two rows."""
    return _directory(matchups, "pitcher")


def batter_directory(matchups: DataFrame) -> DataFrame:
    """Distinct batter identities per season."""
    return _directory(matchups, "batter")


def career_records(matchups: DataFrame) -> DataFrame:
    """Sums and average of every pitcher-batter pair over all seasons, whatever their names and teams."""
    counts = ("PA", "AB", "H", "HR", "BB", "SO")
    pairs = matchups.groupBy("pitcher_id", "batter_id").agg(
        F.count_distinct("year").alias("seasons"), *[F.sum(c).alias(c) for c in counts])
    return pairs.withColumn("AVG", rounded_ratio("H", "AB", 3))


def matchup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pitcher-versus-batter season records as versus documents."""
    return versus_documents(read_table(spark, root, "matchups"))


def matchup_pitchers(spark: SparkSession, root: str) -> DataFrame:
    """Directory of pitchers seen in matchup records."""
    return pitcher_directory(read_table(spark, root, "matchups"))


def matchup_batters(spark: SparkSession, root: str) -> DataFrame:
    """Directory of batters seen in matchup records."""
    return batter_directory(read_table(spark, root, "matchups"))


def career_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Career record of every pitcher against every batter faced."""
    return career_records(read_table(spark, root, "matchups"))
