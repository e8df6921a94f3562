"""Inputs and stores whose files differ, and publishes that are stopped half-way."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from scorebook.functions.innings import outs
from scorebook.jobs.slices import STATS_INPUTS
from scorebook.jobs.stats import run_stats_job
from scorebook.plans.batting import batter_situation
from scorebook.plans.common import assemble_season
from scorebook.sources import MissingColumnError
from scorebook.store import published
from scorebook.store.published import publish, read_slice, slice_path
from scorebook.streaming import daily, totals


def _table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


def _docs(spark, rows):
    return spark.createDataFrame(rows, "id string, year int, date date, H int, part string")


def _rows(*hits):
    return [(f"d{y}", y, datetime.date(y, 5, 1), h, "kept") for y, h in zip((2020, 2021, 2022), hits)]


def _stored(spark, target):
    return {r.id: (r.date, r.H, r.part) for r in read_slice(spark, target, "c", "t").collect()}


def test_narrow_first_file_hides_no_column(spark, scratch):
    splits, folder = _table(spark, "batter_splits"), os.path.join(scratch, "batter_splits.parquet")
    splits.where("year < 2020").drop("HR").coalesce(1).write.parquet(folder)
    splits.where("year >= 2020").coalesce(1).write.mode("append").parquet(folder)
    assert batter_situation(spark, scratch).where("HR is not null").count() == splits.where("year >= 2020 and HR is not null").count()


def test_job_fails_when_no_file_has_a_column_it_uses(spark, scratch):
    for name in STATS_INPUTS:
        df = _table(spark, name)
        (df.drop("PA") if name == "batter_games" else df).write.parquet(os.path.join(scratch, "data", f"{name}.parquet"))
    with pytest.raises(MissingColumnError, match="batter_games.*PA"):
        run_stats_job(spark, os.path.join(scratch, "data"), os.path.join(scratch, "store"))
    assert not os.path.exists(os.path.join(scratch, "store"))


def test_unknown_slice_name_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="batter/dialy"):
        run_stats_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), scratch, only=["batter/dialy"])


@pytest.mark.parametrize("stream", ["batter_daily", "pitcher_daily", "batting_totals", "pitching_totals"])
def test_streams_start_empty_and_read_every_column(spark, scratch, stream):
    table, column = ("batter_games", "GDP") if stream.startswith("batt") else ("pitcher_games", "NP")
    landing, out, state = (os.path.join(scratch, x) for x in ("landing", "out", "state"))
    os.makedirs(landing)
    run = getattr(daily if stream.endswith("daily") else totals, f"run_{stream}_stream")
    run(spark, landing, out, state)
    games = _table(spark, table)
    games.where("year(date) < 2020").drop(column).coalesce(1).write.mode("append").parquet(landing)
    games.where("year(date) >= 2020").coalesce(1).write.mode("append").parquet(landing)
    run(spark, landing, out, state)
    if stream.endswith("daily"):
        got = daily.read_documents(spark, out).where(F.col(column).isNotNull()).count()
        assert got == games.where(f"year(date) >= 2020 and {column} is not null").count()
    elif column == "GDP":
        got = totals.current_totals(spark, out).agg(F.sum(column)).first()[0]
        assert got == games.where("year(date) >= 2020").agg(F.sum(column)).first()[0]


def test_slice_stays_readable_when_types_widen(spark, scratch):
    # The first version of this made-up slice holds its dates as day numbers.
    old = _docs(spark, _rows(1, 2, 3)).withColumn("date", F.unix_date("date"))
    publish(spark, old, scratch, "c", "t")
    changed = _docs(spark, _rows(1, 2, 9)).withColumn("H", F.col("H").cast("long"))
    assert publish(spark, changed, scratch, "c", "t").years_rewritten == 1
    assert _stored(spark, scratch) == {r[0]: r[2:] for r in _rows(1, 2, 9)}
    assert publish(spark, changed, scratch, "c", "t").rows_written == 0
    with pytest.raises(ValueError, match="'H' of c/t is stored as"):
        publish(spark, changed.withColumn("H", F.lit("many")), scratch, "c", "t")
    assert _stored(spark, scratch) == {r[0]: r[2:] for r in _rows(1, 2, 9)}


def test_stopped_publish_loses_no_stored_row(spark, scratch, monkeypatch):
    publish(spark, _docs(spark, _rows(1, 2, 3) + [("only stored", 2022, None, 7, "kept")]), scratch, "c", "t")

    def stopped(df, path, levels):
        year = os.path.join(slice_path(scratch, "c", "t"), "year=2022")
        os.rename(year, os.path.join(scratch, "gone"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(published, "_put_in_place", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            publish(spark, _docs(spark, _rows(1, 2, 9)), scratch, "c", "t")
    publish(spark, _docs(spark, _rows(1, 2, 9)), scratch, "c", "t")
    assert _stored(spark, scratch) == {r[0]: r[2:] for r in _rows(1, 2, 9)} | {"only stored": (None, 7, "kept")}


def test_first_load_writes_few_files(spark, scratch):
    rows = spark.range(20_000).selectExpr("cast(id as string) id", "cast(2015 + id % 10 as int) year", "id n").repartition(16)
    publish(spark, rows, scratch, "c", "t")
    files = [f for _, _, names in os.walk(slice_path(scratch, "c", "t")) for f in names if f.endswith(".parquet")]
    assert len(files) == 10


def test_innings_that_are_no_number_are_skipped(spark):
    row = spark.sql("select double('NaN') IP union all select 1.333").agg(F.sum(outs()).alias("outs")).first()
    assert row.outs == 4


def test_any_number_of_season_fragments(spark):
    part = lambda c: spark.createDataFrame([(1, 2020, 5)], f"id long, year int, {c} int")
    assert assemble_season(part("a"), part("b"), part("c")).first().asDict() == {"id": 1, "year": 2020, "a": 5, "b": 5, "c": 5}
    with pytest.raises(ValueError, match="'a'"):
        assemble_season(part("a"), part("b"), part("a"))
