"""Pitcher tables: season lines, appearance documents, splits and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import (
    PITCHER_SPLIT_RULES,
    classify,
    innings_from_outs,
    outs,
    round_innings,
    rounded_ratio,
    total,
    with_id_first,
)
from scorebook.operators import approx_distinct_by, last_by
from scorebook.plans.common import (
    assemble_season,
    count_equal,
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

# Counting columns of an appearance that are summed over a season.
PITCHING_COUNTS = ("H", "HR", "BB", "HBP", "SO", "R", "ER")

# Decisions recorded in ``res``, matched exactly: win, loss, save, hold.
DECISIONS = (("W", "승"), ("L", "패"), ("SV", "세"), ("HLD", "홀"))


# ---------------------------------------------------------------- builders

def _decision_exprs():
    return [count_equal("res", v).alias(n) for n, v in DECISIONS]


def _totals_exprs():
    return ([F.count(F.lit(1)).alias("G")]
            + [sum_or_null(c) for c in PITCHING_COUNTS]
            + [F.sum(outs("IP")).alias("outs")]
            + _decision_exprs())


def _last_era():
    return last_by("seasonERA", "date", "ingested_at").alias("ERA")


def season_pitching_totals(games: DataFrame) -> DataFrame:
    """Per ``(id, year)``: appearances, summed counts, outs and decisions."""
    return with_season(games).groupBy("id", "year").agg(*_totals_exprs())


def season_pitching_rollup(games: DataFrame) -> DataFrame:
    """Totals and last published ERA in one pass over the appearance log."""
    return with_season(games).groupBy("id", "year").agg(_last_era(), *_totals_exprs())


def season_decisions(games: DataFrame) -> DataFrame:
    """Per ``(id, year)``: wins, losses, saves, holds and winning percentage."""
    g = with_season(games).groupBy("id", "year").agg(*_decision_exprs())
    return g.withColumn("WPCT", rounded_ratio("W", total("W", "L"), 3))


def season_last_era(games: DataFrame) -> DataFrame:
    """Per ``(id, year)``: the ERA published after the season's last appearance."""
    return with_season(games).groupBy("id", "year").agg(_last_era())


def season_innings(games: DataFrame) -> DataFrame:
    """Per ``(id, year)``: outs recorded and innings in thirds."""
    g = with_season(games).groupBy("id", "year").agg(F.sum(outs("IP")).alias("outs"))
    return g.withColumn("IP", innings_from_outs("outs"))


def fill_zero(df: DataFrame, keep=("id", "year", "player_id")) -> DataFrame:
    """Set NULL and NaN to 0 in every numeric column except the keys; text is untouched."""
    numeric = [f.name for f in df.schema.fields
               if f.name not in keep and f.dataType.typeName() in
               ("long", "integer", "double", "float", "short", "byte")]
    return df.na.fill(0, subset=numeric)


def pitching_metrics(df: DataFrame) -> DataFrame:
    """Season rate metrics from totals and the season record.

    Innings are the snapped thirds, so rates divide by .333 or .667 rather
    than exact thirds.  ``AB*`` (batters faced less walks, hit batters,
    sacrifice flies and bunts) is the at-bat base of ``AVG`` and ``SLG``.
    """
    at_bats = q("TBF") - q("BB") - q("HBP") - q("SF") - q("SAC")
    bip = q("TBF") - q("BB") - q("HBP") - q("SAC") - q("SO") - q("HR")
    df = df.withColumns({
        "WPCT": rounded_ratio("W", total("W", "L"), 3),
        "IP": innings_from_outs("outs"),
    })
    df = df.withColumns({
        "WHIP": rounded_ratio(total("H", "BB"), "IP", 2),
        "AVG": rounded_ratio("H", at_bats, 3),
        "BABIP": rounded_ratio(q("H") - q("HR"), bip, 3),
        "P/G": rounded_ratio("NP", "G", 1),
        "P/IP": rounded_ratio("NP", "IP", 1),
        "K/9": rounded_ratio("SO", "IP", 2, scale=9),
        "BB/9": rounded_ratio("BB", "IP", 2, scale=9),
        "K/BB": rounded_ratio("SO", "BB", 2),
        "OBP": rounded_ratio(total("H", "BB", "HBP"), q("TBF") - q("SAC"), 3),
        "SLG": rounded_ratio(total("H", "2B", q("3B") * 2, q("HR") * 3), at_bats, 3),
    })
    return df.withColumn("OPS", F.round(q("OBP") + q("SLG"), 3))


def qualify_pitchers(season: DataFrame, teams: DataFrame) -> DataFrame:
    """``is_regulated`` is ``Y`` when innings reach the team's games played, else ``N``.

    A season whose team has no row is ``N``.
    """
    tg = team_games(teams, "pitcher")
    return (season.join(tg, ["team", "year"], "left")
                  .withColumn("is_regulated",
                              F.when(F.col("team_G") <= F.col("IP"), F.lit("Y")).otherwise(F.lit("N")))
                  .drop("team_G"))


def pitcher_season_lines(seasons: DataFrame, games: DataFrame, teams: DataFrame,
                         *fragments: DataFrame) -> DataFrame:
    """Season line of every pitcher-season record.

    One row per season record, which further ``fragments`` of the season tables may widen.  Totals, decisions, outs and the last
    published ERA come from one pass over the appearance log.  Numbers are
    zero-filled before and after the metrics, so a pitcher without games has
    ``G``, ``IP``, ``ERA`` and ``WHIP`` of 0 and one without walks ``K/BB`` 0.
    ``is_regulated`` is ``Y`` when innings reach the team's games played.
    """
    base = assemble_season(seasons, *fragments).withColumnsRenamed({"doubles": "2B", "triples": "3B"})
    lines = fill_zero(base.join(season_pitching_rollup(games), ["id", "year"], "left"))
    lines = fill_zero(pitching_metrics(lines)).drop("outs")
    lines = lines.withColumnRenamed("id", "player_id").withColumn("data_type", F.lit("yearly"))
    order = lines.columns
    lines = qualify_pitchers(lines, teams)
    front = [c for c in order if c != "data_type"]
    return with_id_first(lines.select(*[q(c) for c in front], "is_regulated", "data_type"),
                         "player_id", "year", "data_type")


def pitcher_appearance_documents(games: DataFrame) -> DataFrame:
    """Every appearance as a ``daily`` document, ``IP`` rounded to 3 places."""
    out = (round_innings(games.withColumnRenamed("id", "player_id"), "IP", to_end=True)
           .withColumns({"year": F.year("date"), "data_type": F.lit("daily")}))
    return with_id_first(out, "player_id", "date", "data_type")


def qualified_pitcher_list(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Qualified season lines with innings, ERA and team games."""
    tg = team_games(teams, "pitcher")
    return (lines.where(F.col("is_regulated") == "Y")
                 .join(tg, ["team", "year"], "left")
                 .select("player_id", "year", "name", "team", "IP", "ERA", "team_G"))


def batters_faced(matchups: DataFrame, lg_k: int = 12, buckets: int = 8) -> DataFrame:
    """Per ``(pitcher_id, year)``: estimated distinct batters faced."""
    return approx_distinct_by(matchups, ["pitcher_id", "year"], "batter_id", "batters_faced",
                              lg_k, buckets)


# ---------------------------------------------------------- named tables

def _games(spark, root):
    return read_table(spark, root, "pitcher_games")


def pitching_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals, outs and decisions of every pitcher."""
    return season_pitching_totals(_games(spark, root))


def pitching_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses, saves, holds and winning percentage per pitcher-season."""
    return season_decisions(_games(spark, root))


def pitcher_last_era(spark: SparkSession, root: str) -> DataFrame:
    """Each pitcher's ERA as published after the season's last appearance."""
    return season_last_era(_games(spark, root))


def pitcher_innings(spark: SparkSession, root: str) -> DataFrame:
    """Season innings per pitcher, summed as outs and shown in thirds."""
    return season_innings(_games(spark, root))


def pitcher_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Pitcher season lines with rates and qualification."""
    return pitcher_season_lines(read_table(spark, root, "pitcher_seasons"), _games(spark, root),
                                read_table(spark, root, "team_seasons"))


def qualified_pitchers(spark: SparkSession, root: str) -> DataFrame:
    """Pitchers whose innings reached their team's games played."""
    return qualified_pitcher_list(pitcher_yearly(spark, root), read_table(spark, root, "team_seasons"))


def pitcher_daily(spark: SparkSession, root: str) -> DataFrame:
    """Appearance documents for pitchers."""
    return pitcher_appearance_documents(_games(spark, root))


def pitcher_situation(spark: SparkSession, root: str) -> DataFrame:
    """Classified pitcher splits as situation documents."""
    return situation_documents(read_table(spark, root, "pitcher_splits"),
                               classify("category", PITCHER_SPLIT_RULES))


def pitcher_split_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every pitcher split label with its super category."""
    return split_classes(read_table(spark, root, "pitcher_splits"),
                         classify("category", PITCHER_SPLIT_RULES))


def pitcher_handedness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct throwing and hitting sides of each pitcher."""
    return handedness(_games(spark, root))


def pitcher_profile_from(lines: DataFrame, games: DataFrame, fielding: DataFrame) -> DataFrame:
    """Pitcher profile documents from season lines, appearances and fielding."""
    return profile(lines, handedness(games), player_positions(fielding), "pitcher")


def pitcher_profile(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated pitcher profile keyed by player."""
    return pitcher_profile_from(pitcher_yearly(spark, root), _games(spark, root),
                                read_table(spark, root, "fielding_seasons"))


def approx_batters_faced(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct batters each pitcher faced per season."""
    return batters_faced(read_table(spark, root, "matchups"))
