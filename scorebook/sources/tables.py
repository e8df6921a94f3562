"""Input tables: where they live, which columns the jobs use, how to read them.

Every input is a Parquet dataset (a single file or a folder of files) under a
data root.  Schemas are open: columns the jobs never name pass through
untouched, but a column the jobs *do* use must exist, and reading fails with
the table and column named when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns each job reads from each input table.  A missing one is an error.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "batter_games": (
        "id", "date", "PA", "AB", "R", "H", "doubles", "triples", "HR", "RBI",
        "BB", "HBP", "SO", "GDP", "seasonAVG", "throwing", "hitting", "ingested_at",
    ),
    "pitcher_games": (
        "id", "date", "IP", "H", "HR", "BB", "HBP", "SO", "R", "ER", "res",
        "seasonERA", "throwing", "hitting", "ingested_at",
    ),
    "batter_splits": ("id", "year", "category"),
    "pitcher_splits": ("id", "year", "category"),
    "batter_season_basic": ("id", "year", "name", "team", "SF"),
    "batter_season_detail": ("id", "year", "GO", "AO"),
    "pitcher_seasons": (
        "id", "year", "name", "team", "TBF", "NP", "SF", "SAC", "doubles", "triples",
    ),
    "fielding_seasons": ("id", "year", "POS", "IP", "PO", "A", "E", "SB", "CS"),
    "running_seasons": ("id", "year", "SB", "CS"),
    "team_seasons": ("team_name", "year", "discipline", "team_G"),
    "matchups": (
        "pitcher_id", "pitcher", "pitcher_team", "batter_id", "batter",
        "batter_team", "year",
    ),
    "roster": ("id",),
}

# Game logs may be spread over files written at different times whose column
# sets differ.  Only these columns must exist in at least one file; the
# others are read as NULL on rows from files that lack them.
GAME_LOG_KEYS: tuple[str, ...] = ("id", "date")

# Types of the game-log columns, used to add a column that no file has yet.
GAME_LOG_TYPES: dict[str, dict[str, T.DataType]] = {
    "batter_games": {
        **{c: T.LongType() for c in (
            "PA", "AB", "R", "H", "doubles", "triples", "HR", "RBI", "BB", "HBP",
            "SO", "GDP")},
        "seasonAVG": T.DoubleType(),
        "throwing": T.StringType(),
        "hitting": T.StringType(),
        "opponent": T.StringType(),
        "ingested_at": T.TimestampType(),
    },
    "pitcher_games": {
        "IP": T.DoubleType(),
        **{c: T.LongType() for c in ("H", "HR", "BB", "HBP", "SO", "R", "ER", "NP")},
        "res": T.StringType(),
        "seasonERA": T.DoubleType(),
        "throwing": T.StringType(),
        "hitting": T.StringType(),
        "opponent": T.StringType(),
        "ingested_at": T.TimestampType(),
    },
}

INPUT_TABLES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)


class MissingColumnError(ValueError):
    """A column that a job uses is absent from an input table."""


def table_path(root: str, name: str) -> str:
    """Location of input ``name`` under ``root``: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, table: str, columns) -> DataFrame:
    """Fail, naming table and column, if ``df`` lacks one of ``columns``."""
    present = set(df.columns)
    for c in columns:
        if c not in present:
            raise MissingColumnError(f"table {table!r} has no column {c!r}")
    return df


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table, checking the columns the jobs use.

    Schemas are merged across a table's files, so a column missing from some
    is NULL on their rows.  Game logs go through :func:`read_game_log`, which
    also adds known columns that no file has.
    """
    if name in GAME_LOG_TYPES:
        return read_game_log(spark, root, name)
    df = spark.read.option("mergeSchema", "true").parquet(table_path(root, name))
    if check:
        require_columns(df, name, REQUIRED_COLUMNS.get(name, ()))
    return df


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table as stored, schemas merged across its files.

    Every column the jobs use must exist; nothing is added.
    """
    df = spark.read.option("mergeSchema", "true").parquet(table_path(root, name))
    return require_columns(df, name, REQUIRED_COLUMNS.get(name, ()))


def read_game_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a game log whose files may carry different column sets.

    Schemas are merged across files, so a column missing from some files is
    NULL on their rows.  ``id`` and ``date`` must exist; any other known
    game-log column that no file has yet is added as a typed NULL column so
    that downstream tables keep a stable shape.
    """
    df = spark.read.option("mergeSchema", "true").parquet(table_path(root, name))
    require_columns(df, name, GAME_LOG_KEYS)
    present = set(df.columns)
    missing = {c: t for c, t in GAME_LOG_TYPES[name].items() if c not in present}
    if missing:
        df = df.withColumns({c: F.lit(None).cast(t) for c, t in missing.items()})
    return df
