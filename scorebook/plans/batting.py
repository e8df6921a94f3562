"""Batter tables: season lines, game documents, splits and profiles.

DataFrame builders take DataFrames and return DataFrames; the functions named
after a table take ``(spark, root)``, read the inputs under ``root`` and
return the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import BATTER_SPLIT_RULES, classify, rounded_ratio, total, with_id_first
from scorebook.operators import approx_distinct_by, approx_quantiles, last_by
from scorebook.plans.common import (
    assemble_season,
    handedness,
    player_positions,
    profile,
    q,
    situation_documents,
    split_classes,
    sum_or_null,
    team_games,
    with_season,
)
from scorebook.sources import read_table

# Counting columns of a batter's game line, as stored and as published.
BATTING_COUNTS = (
    ("PA", "PA"), ("AB", "AB"), ("R", "R"), ("H", "H"), ("doubles", "2B"),
    ("triples", "3B"), ("HR", "HR"), ("RBI", "RBI"), ("BB", "BB"),
    ("HBP", "HBP"), ("SO", "SO"), ("GDP", "GDP"),
)

# A batter qualifies with at least floor(3.1 * team games) plate appearances.
PA_PER_TEAM_GAME = 3.1


# ---------------------------------------------------------------- builders

def _totals_exprs():
    return [F.count(F.lit(1)).alias("G")] + [sum_or_null(src, out) for src, out in BATTING_COUNTS]


def _last_average():
    return last_by("seasonAVG", "date", "ingested_at").alias("AVG")


def season_batting_totals(games: DataFrame) -> DataFrame:
    """Per ``(id, year)``: games played and summed counts."""
    return with_season(games).groupBy("id", "year").agg(*_totals_exprs())


def season_last_average(games: DataFrame) -> DataFrame:
    """Per ``(id, year)``: the season average published after the last game."""
    return with_season(games).groupBy("id", "year").agg(_last_average())


def season_rollup(games: DataFrame, *more: Column) -> DataFrame:
    """Totals, last published average and any ``more`` aggregates in one pass over the game log."""
    return with_season(games).groupBy("id", "year").agg(*_totals_exprs(), _last_average(), *more)


def assemble_batter_season(basic: DataFrame, *details: DataFrame) -> DataFrame:
    """Season identity widened with further fragments, such as ground-outs and fly-outs."""
    return assemble_season(basic, *details)


def batting_metrics(df: DataFrame) -> DataFrame:
    """Season rate metrics; later ones use the rounded earlier ones."""
    df = df.withColumns({
        "TB": total("H", "2B", q("3B") * 2, q("HR") * 3),
        "XBH": total("2B", "3B", "HR"),
    })
    df = df.withColumns({
        "SLG": rounded_ratio("TB", "AB", 3),
        "OBP": rounded_ratio(total("H", "BB", "HBP"), total("AB", "BB", "HBP", "SF"), 3),
    })
    df = df.withColumns({
        "OPS": F.round(q("SLG") + q("OBP"), 3),
        "ISOP": F.round(q("SLG") - q("AVG"), 3),
        "GPA": F.round((q("OBP") * F.lit(1.8) + q("SLG")) / F.lit(4.0), 3),
        "GO/AO": rounded_ratio("GO", "AO", 2),
        "BB/K": rounded_ratio("BB", "SO", 2),
    })
    return df


def qualify_batters(season: DataFrame, teams: DataFrame) -> DataFrame:
    """``is_regulated`` is ``Y`` when ``floor(3.1 * team_G) <= PA``, else ``N``.

    A season whose team has no row, or with NULL ``PA``, is ``N``.
    """
    tg = team_games(teams, "batter")
    threshold = F.floor(F.col("team_G") * F.lit(PA_PER_TEAM_GAME))
    return (season.join(tg, ["team", "year"], "left")
                  .withColumn("is_regulated",
                              F.when(threshold <= F.col("PA"), F.lit("Y")).otherwise(F.lit("N")))
                  .drop("team_G"))


def batter_season_lines(basic, detail, games, teams) -> DataFrame:
    """Season line of every batter-season record.

    One row per ``basic`` row; games whose player-season has no record are
    not shown.  Totals and the last published average come from one pass
    over the game log.
    """
    season = assemble_batter_season(basic, detail)
    rollup = season_rollup(games)
    joined = season.join(rollup, ["id", "year"], "left")
    order = joined.columns + ["is_regulated"]
    lines = batting_metrics(qualify_batters(joined, teams).select(*[q(c) for c in order]))
    lines = lines.withColumnRenamed("id", "player_id").withColumn("data_type", F.lit("yearly"))
    return with_id_first(lines, "player_id", "year", "data_type")


def game_average(games: DataFrame) -> DataFrame:
    """Add ``year`` and the single-game ``gameAVG = H / AB`` to 3 places (NULL without at-bats)."""
    return games.withColumns({"year": F.year("date"), "gameAVG": rounded_ratio("H", "AB", 3)})


def batter_game_documents(games: DataFrame) -> DataFrame:
    """Every game line as a ``daily`` document with its year and game average."""
    renamed = games.withColumnsRenamed({"id": "player_id", "doubles": "2B", "triples": "3B"})
    out = game_average(renamed).withColumn("data_type", F.lit("daily"))
    return with_id_first(out, "player_id", "date", "data_type")


def qualified_batter_list(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Qualified season lines with their plate-appearance threshold."""
    tg = team_games(teams, "batter")
    return (lines.where(F.col("is_regulated") == "Y")
                 .join(tg, ["team", "year"], "left")
                 .select("player_id", "year", "name", "team", "PA",
                         F.floor(F.col("team_G") * F.lit(PA_PER_TEAM_GAME)).alias("threshold"),
                         "OPS"))


def late_row_changes(games: DataFrame, cutoff: datetime) -> DataFrame:
    """Player-seasons with rows ingested after ``cutoff``, totals before and after."""
    late = F.col("ingested_at") > F.lit(cutoff)
    g = with_season(games).groupBy("id", "year").agg(
        F.count_if(late).alias("late_rows"),
        F.count_if(~late).alias("G_before"),
        F.count(F.lit(1)).alias("G_after"),
        F.sum(F.when(~late, F.col("H"))).alias("H_before"),
        F.sum("H").alias("H_after"),
    )
    return g.where(F.col("late_rows") > 0)


# ---------------------------------------------------------- named tables

def _games(spark, root):
    return read_table(spark, root, "batter_games")


def batting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals of every batter from the game log."""
    return season_batting_totals(_games(spark, root))


def batter_last_average(spark: SparkSession, root: str) -> DataFrame:
    """Each batter's season average as published after the season's last game."""
    return season_last_average(_games(spark, root))


def batter_season_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Season identity records widened with ground-outs and fly-outs."""
    return assemble_batter_season(read_table(spark, root, "batter_season_basic"),
                                  read_table(spark, root, "batter_season_detail"))


def batter_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Season lines: totals, last average, qualification and rate metrics."""
    return batter_season_lines(
        read_table(spark, root, "batter_season_basic"),
        read_table(spark, root, "batter_season_detail"),
        _games(spark, root),
        read_table(spark, root, "team_seasons"),
    )


def qualified_batters(spark: SparkSession, root: str) -> DataFrame:
    """Batters who reached the plate-appearance threshold, with threshold and OPS."""
    return qualified_batter_list(batter_yearly(spark, root), read_table(spark, root, "team_seasons"))


def batter_daily(spark: SparkSession, root: str) -> DataFrame:
    """Game documents for batters."""
    return batter_game_documents(_games(spark, root))


def batter_situation(spark: SparkSession, root: str) -> DataFrame:
    """Classified batter splits as situation documents."""
    return situation_documents(read_table(spark, root, "batter_splits"),
                               classify("category", BATTER_SPLIT_RULES))


def batter_split_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every batter split label with its super category."""
    return split_classes(read_table(spark, root, "batter_splits"),
                         classify("category", BATTER_SPLIT_RULES))


def batter_handedness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct throwing and hitting sides of each batter."""
    return handedness(_games(spark, root))


def batter_profile_from(lines: DataFrame, games: DataFrame, fielding: DataFrame) -> DataFrame:
    """Batter profile documents from season lines, game log and fielding."""
    return profile(lines, handedness(games), player_positions(fielding), "batter")


def batter_profile(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated batter profile keyed by player."""
    return batter_profile_from(batter_yearly(spark, root), _games(spark, root),
                               read_table(spark, root, "fielding_seasons"))


LATE_ROW_CUTOFF = datetime(2025, 9, 1, tzinfo=timezone.utc)


def late_rows_affected_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons whose totals change once rows after the cutoff arrive."""
    return late_row_changes(_games(spark, root), LATE_ROW_CUTOFF)


def season_players(games: DataFrame, lg_k: int = 12, buckets: int = 64) -> DataFrame:
    """Per season: estimated distinct batters and exact game rows.

    A season holds a large share of all game lines, so the distinct count
    is split into hash buckets of players (see ``approx_distinct_by``).
    """
    return approx_distinct_by(with_season(games), ["year"], "id", "players", lg_k, buckets,
                              extra=[F.count(F.lit(1)).alias("game_rows")])


def approx_season_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct batters per season."""
    return season_players(_games(spark, root))


OPS_QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def ops_distribution(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season: qualified batters and approximate OPS deciles/quartiles."""
    qual = lines.where((F.col("is_regulated") == "Y") & F.col("OPS").isNotNull())
    agg = qual.groupBy("year").agg(
        F.count(F.lit(1)).alias("qualified"),
        approx_quantiles("OPS", OPS_QUANTILES, accuracy).alias("qs"),
    )
    names = ("p10", "p25", "p50", "p75", "p90")
    return agg.select("year", "qualified", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])


def approx_ops_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate OPS distribution of qualified batters per season."""
    return ops_distribution(batter_yearly(spark, root))
