"""Streams over landed game lines end equal to the batch tables."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from scorebook.plans.batting import batter_game_documents, season_batting_totals
from scorebook.plans.pitching import pitcher_appearance_documents, season_pitching_totals
from scorebook.sources import read_table
from scorebook.streaming.daily import read_documents, run_batter_daily_stream, run_pitcher_daily_stream
from scorebook.streaming.totals import (
    current_totals,
    run_batting_totals_stream,
    run_pitching_totals_stream,
)
from tests.compare import rows_of_spark


def _land_and_run(spark, scratch, games, run, steps=3):
    lo, hi = games.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    width = (hi - lo) / steps
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    start = None
    for k in range(steps):
        end = hi + timedelta(seconds=1) if k == steps - 1 else lo + width * (k + 1)
        ts = F.col("ingested_at")
        cond = ts < F.lit(end) if start is None else (ts >= F.lit(start)) & (ts < F.lit(end))
        games.where(cond).write.mode("append").parquet(landing)
        run(spark, landing, out, ckpt, max_files_per_trigger=k + 1)
        # A restart with nothing new must not add or repeat anything.
        run(spark, landing, out, ckpt)
        start = end
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batter_daily_stream_equals_batch(spark, scratch, scale):
    games = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "batter_games")
    out = _land_and_run(spark, scratch, games, run_batter_daily_stream)
    got = read_documents(spark, out)
    want = batter_game_documents(games)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_pitcher_daily_stream_equals_batch(spark, scratch):
    games = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "pitcher_games")
    out = _land_and_run(spark, scratch, games, run_pitcher_daily_stream)
    want = pitcher_appearance_documents(games)
    assert rows_of_spark(read_documents(spark, out).select(*want.columns)) == rows_of_spark(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batting_totals_stream_equals_batch(spark, scratch, scale):
    games = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "batter_games")
    out = _land_and_run(spark, scratch, games, run_batting_totals_stream)
    want = season_batting_totals(games)
    assert rows_of_spark(current_totals(spark, out).select(*want.columns)) == rows_of_spark(want)


def test_pitching_totals_stream_equals_batch(spark, scratch):
    games = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "pitcher_games")
    out = _land_and_run(spark, scratch, games, run_pitching_totals_stream)
    want = season_pitching_totals(games)
    assert rows_of_spark(current_totals(spark, out).select(*want.columns)) == rows_of_spark(want)


def test_replayed_batch_does_not_double_totals(spark, scratch):
    from scorebook.streaming.totals import _write_batch
    changelog = os.path.join(scratch, "changelog")
    write = _write_batch(changelog)
    schema = "id bigint, year int, G bigint, H bigint"
    write(spark.createDataFrame([(1, 2025, 3, 2), (2, 2025, 1, 0)], schema), 0)
    later = spark.createDataFrame([(1, 2025, 4, 3)], schema)
    write(later, 1)
    write(later, 1)   # the same batch again, as after a failure before its commit
    got = sorted(tuple(r) for r in current_totals(spark, changelog).collect())
    assert got == [(1, 2025, 4, 3), (2, 2025, 1, 0)]


def test_compacted_totals_stay_the_same(spark, scratch):
    from scorebook.streaming.totals import _changes, _write_batch, compact_totals
    changelog = os.path.join(scratch, "changelog")
    write = _write_batch(changelog)
    schema = "id bigint, year int, G bigint, H bigint"
    batches = [spark.createDataFrame(rows, schema) for rows in (
        [(1, 2025, 3, 2), (2, 2025, 1, 0)], [(1, 2025, 4, 3)], [(3, 2025, 1, 1)], [(2, 2025, 2, 0)])]
    for i, batch in enumerate(batches[:3]):
        write(batch, i)
    before = sorted(tuple(r) for r in current_totals(spark, changelog).collect())
    compact_totals(spark, changelog)
    compact_totals(spark, changelog)
    assert sorted(tuple(r) for r in current_totals(spark, changelog).collect()) == before
    assert _changes(spark, changelog).count() == 3   # one row per key of batches 0 and 1, and batch 2
    write(batches[1], 1)   # replayed after it was folded
    write(batches[3], 3)
    compact_totals(spark, changelog)
    got = sorted(tuple(r) for r in current_totals(spark, changelog).collect())
    assert got == [(1, 2025, 4, 3), (2, 2025, 2, 0), (3, 2025, 1, 1)]
