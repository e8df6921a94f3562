"""Reading game logs whose files carry different column sets."""

import os

import pytest
from pyspark.sql import functions as F

from scorebook.plans.batting import batter_daily, batting_totals
from scorebook.sources import MissingColumnError


def test_game_log_files_with_different_columns_are_merged(spark, scratch):
    games = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "batter_games.parquet"))
    folder = os.path.join(scratch, "batter_games.parquet")
    early = games.where(F.year("date") < 2020)
    early.drop("GDP").write.parquet(folder)
    late = games.where(F.year("date") >= 2020).withColumn("source", F.lit("feed"))
    late.write.mode("append").parquet(folder)
    daily = batter_daily(spark, scratch)
    assert daily.count() == games.count()
    assert daily.where((F.col("year") < 2020) & F.col("GDP").isNotNull()).count() == 0
    assert "source" in daily.columns
    assert daily.where(F.col("year") >= 2020).where(F.col("source") == "feed").count() == late.count()
    totals = {(r.id, r.year): r.GDP for r in batting_totals(spark, scratch).collect()}
    assert all(v is None for (i, y), v in totals.items() if y < 2020)


def test_game_log_without_a_key_column_fails_by_name(spark, scratch):
    games = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "batter_games.parquet"))
    games.drop("date").write.parquet(os.path.join(scratch, "batter_games.parquet"))
    with pytest.raises(MissingColumnError, match="batter_games.*date"):
        batter_daily(spark, scratch)


def test_column_missing_from_every_file_reads_as_null(spark, scratch):
    games = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "batter_games.parquet"))
    games.drop("GDP", "seasonAVG").write.parquet(os.path.join(scratch, "batter_games.parquet"))
    daily = batter_daily(spark, scratch)
    assert dict(daily.dtypes)["GDP"] == "bigint" and dict(daily.dtypes)["seasonAVG"] == "double"
    assert daily.where(F.col("GDP").isNotNull() | F.col("seasonAVG").isNotNull()).count() == 0
