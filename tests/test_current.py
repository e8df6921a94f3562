"""Current-season mode: pruned reads, exact roster matching, same numbers."""

import os

import pytest
from pyspark.sql import functions as F

from scorebook.plans.current import batter_tables
from scorebook.sources.roster import read_roster_csv, roster_games
from tests.compare import rows_of_spark


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_season_equals_full_run_for_rostered_players(spark, scale):
    root = _root(scale)
    cur = batter_tables(spark, root, "current")
    full = batter_tables(spark, root, "entire")
    ids = spark.read.parquet(os.path.join(root, "roster.parquet")).select("id").distinct()
    for name in ("yearly", "daily", "situation"):
        want = (full[name].withColumnRenamed("player_id", "pid")
                .join(ids.withColumnRenamed("id", "pid"), "pid", "left_semi")
                .where(F.col("year") == 2025).withColumnRenamed("pid", "player_id")
                .select(*cur[name].columns))
        assert rows_of_spark(cur[name]) == rows_of_spark(want), name
    assert cur["yearly"].count() > 0


def test_unknown_mode_is_an_error(spark):
    with pytest.raises(ValueError, match="mode"):
        batter_tables(spark, _root("sf0.001"), "legacy")


def test_roster_csv_ids_match_exactly(spark, scratch):
    # Made-up roster file for the test: a header row, then ids.
    path = os.path.join(scratch, "roster.csv")
    with open(path, "w") as fh:
        fh.write("player,name\n62404,a\n62404,a\n7,b\n")
    ids = read_roster_csv(spark, path)
    games = spark.createDataFrame(
        [(62404, "2025-05-01"), (162404, "2025-05-01"), (7, "2024-05-01"), (7, "2025-06-01")],
        "id bigint, d string").withColumn("date", F.to_date("d")).drop("d")
    from scorebook.sources.roster import rostered_games
    got = sorted((r.id, str(r.date)) for r in rostered_games(games, ids, 2025).collect())
    assert got == [(7, "2025-06-01"), (62404, "2025-05-01")]


def test_roster_games_season_filter_reaches_the_scan(spark):
    plan = roster_games(spark, _root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-01-01), LessThan(date,2026-01-01)" in plan
