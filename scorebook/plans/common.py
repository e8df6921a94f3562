"""Pieces shared by the batter and pitcher tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import doc_id, with_id_first


def q(c: str) -> Column:
    """A column by name, quoted so that names such as ``2B`` or ``K/9`` work."""
    return F.col(f"`{c}`")


def with_season(games: DataFrame) -> DataFrame:
    """Add ``year``, the calendar year of the game ``date``."""
    return games.withColumn("year", F.year("date"))


def sum_or_null(c: str, alias: str | None = None) -> Column:
    """``sum`` skipping NULLs; NULL when every value is NULL."""
    return F.sum(q(c)).alias(alias or c)


def count_equal(c: str, value: str) -> Column:
    """Number of rows whose ``c`` equals ``value`` exactly (NULL counts nowhere)."""
    return F.count_if(F.coalesce(q(c) == F.lit(value), F.lit(False)))


def team_games(teams: DataFrame, discipline: str) -> DataFrame:
    """``(team, year, team_G)`` of one discipline's team table.

    Team tables hold one row per team and season, so this side of a join is
    bounded by teams times seasons and never grows with the game log; Spark's
    size-based join selection broadcasts it.
    """
    return (teams.where(F.col("discipline") == F.lit(discipline))
                 .select(F.col("team_name").alias("team"), "year", "team_G"))


def handedness(games: DataFrame) -> DataFrame:
    """Distinct ``(player_id, throwing, hitting)`` over all game lines.

    NULL is a value of its own and text is compared exactly.  The distinct is
    a grouped aggregate, so repeated rows of a hot player collapse map-side.
    """
    return (games.select(F.col("id").alias("player_id"), "throwing", "hitting")
                 .distinct())


def player_positions(fielding: DataFrame) -> DataFrame:
    """``(year, player_id, position)`` for every fielding row, not deduplicated."""
    return fielding.select("year", F.col("id").alias("player_id"), F.col("POS").alias("position"))


def profile(season: DataFrame, hands: DataFrame, positions: DataFrame, data_type: str) -> DataFrame:
    """Consolidated player profile keyed by player only.

    Keeps five season columns, then adds every recorded handedness of the
    player (across all seasons) and every position fielded that season; both
    left joins can multiply rows.  The id has no year, so one player's ids
    repeat across seasons.
    """
    base = season.select(
        F.col("player_id").cast("int").alias("player_id"),
        "team", "name", "year", "is_regulated",
    )
    joined = (base.join(hands, "player_id", "left")
                  .join(positions, ["player_id", "year"], "left"))
    return joined.select(
        doc_id("player_id", F.lit(data_type)).alias("id"),
        "player_id", "year", "team", "name", "is_regulated",
        "throwing", "hitting", "position",
        F.lit(data_type).alias("data_type"),
    )


def split_classes(splits: DataFrame, classifier: Column) -> DataFrame:
    """Every distinct split label with its super category and row count."""
    return (splits.groupBy("category")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select("category", classifier.alias("super_category"), "rows"))


def situation_documents(splits: DataFrame, classifier: Column) -> DataFrame:
    """Split rows tagged as ``situation`` documents with their super category."""
    out = (splits.withColumnRenamed("id", "player_id")
                 .withColumn("super_category", classifier)
                 .withColumn("data_type", F.lit("situation")))
    return with_id_first(out, "player_id", "year", "category", "data_type")


def assemble_season(first: DataFrame, *fragments: DataFrame) -> DataFrame:
    """One wide season table from fragments that each hold some of its columns.

    ``first`` decides which records exist, repeats included.  A record gains the
    columns of the row with its ``(id, year)`` in each other fragment, NULL where
    there is none; several such rows give one record per combination.  A column
    that two fragments share, other than the key, is an error.
    """
    seen = set(first.columns)
    for fragment in fragments:
        columns = [c for c in fragment.columns if c not in ("id", "year")]
        if shared := [c for c in columns if c in seen]:
            raise ValueError(f"season fragments share the column {shared[0]!r}")
        seen.update(columns)
        first = first.join(fragment, ["id", "year"], "left")
    return first


def season_records(**fragments: list[DataFrame]) -> DataFrame:
    """The assembled season records of several roles in one table, told apart by ``role``.

    ``season_records(batter=[...], pitcher=[...])``; a column that no fragment of a
    role has is NULL there.
    """
    roles = [assemble_season(*parts).select(F.lit(role).alias("role"), "*") for role, parts in fragments.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), roles)
