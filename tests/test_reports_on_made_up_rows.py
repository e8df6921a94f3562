"""Form, leaders, season fragments and incremental season lines on small tables made up for the tests."""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from scorebook.jobs.refresh import refresh_season_lines, stored_season_lines
from scorebook.plans.batting import season_rollup
from scorebook.plans.common import assemble_season, season_records
from scorebook.plans.form import rolling_form
from scorebook.plans.leaders import rank_leaders
from scorebook.sources.tables import GAME_LOG_TYPES
from scorebook.store.published import slice_path


def test_form_counts_calendar_days_with_doubleheaders_and_nulls(spark):
    rng = Random(1)
    rows = [(p, date(2024, 4, 1) + timedelta(rng.randrange(90)), *rng.choice([(4, 1), (3, 0), (0, 0), (None, None), (5, 3)]))
            for p in (1, 2) for _ in range(60)]
    got = {(r.player_id, r.date): (r.games, r.AB, r.H, r.form_AVG) for r in rolling_form(
        spark.createDataFrame(rows, "id bigint, date date, AB bigint, H bigint"), days=7).collect()}
    assert set(got) == {(p, d) for p, d, *_ in rows}
    for (player, day), (games, ab, h, avg) in got.items():
        near = [r for r in rows if r[0] == player and timedelta(0) <= day - r[1] < timedelta(7)]
        known = [r for r in near if r[2] is not None]
        assert games == len(near)
        assert (ab, h) == ((sum(r[2] for r in known), sum(r[3] for r in known)) if known else (None, None))
        assert avg == (None if not ab else pytest.approx(h / ab, abs=0.00051))


def test_leaders_keep_ties_and_are_cut_before_the_shuffle(spark):
    rows = [(i, 2024, "HR", float(v)) for i, v in enumerate([9, 9, 8, 7, 7, 7, 6])]
    rows += [(i, 2024, "ERA", float(v)) for i, v in enumerate([3, 1, 2, 2])]
    ranked = rank_leaders(spark.createDataFrame(rows, "id bigint, year int, category string, value double"), places=4)
    got = defaultdict(list)
    for r in ranked.collect():
        got[r.category].append((r["rank"], r.player_id))
    assert sorted(got["HR"]) == [(1, 0), (1, 1), (3, 2), (4, 3), (4, 4), (4, 5)]
    assert sorted(got["ERA"]) == [(1, 1), (2, 2), (2, 3), (4, 0)]
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange")


def test_fragments_widen_the_first_and_multiply_per_combination(spark):
    first = spark.createDataFrame([(1, 2024, " a"), (1, 2024, " a"), (2, 2024, None)], "id bigint, year int, name string")
    twice = spark.createDataFrame([(1, 2024, 5), (1, 2024, None), (3, 2024, 7)], "id bigint, year int, SF bigint")
    once = spark.createDataFrame([(2, 2024, 9), (2, 2023, 8)], "id bigint, year int, GO bigint")
    want = sorted([(1, 2024, " a", 5, None), (1, 2024, " a", None, None)] * 2 + [(2, 2024, None, None, 9)], key=str)
    for order in ((twice, once), (once, twice)):
        got = assemble_season(first, *order).select("id", "year", "name", "SF", "GO")
        assert sorted(map(tuple, got.collect()), key=str) == want
    with pytest.raises(ValueError, match="'SF'"):
        assemble_season(first, twice, once.withColumnRenamed("GO", "SF"))
    both = season_records(batter=[first, once], pitcher=[first, twice, once.withColumnRenamed("GO", "TBF")])
    assert {(r.role, r.GO, r.TBF) for r in both.where("id = 2").collect()} == {("batter", 9, None), ("pitcher", None, 9)}


def _games(spark, rows):
    """Batter game lines of ``(player, day, hits, season average, day of arrival)``."""
    df = spark.createDataFrame(rows, "id bigint, date date, H bigint, seasonAVG double, ingested_at timestamp")
    known = GAME_LOG_TYPES["batter_games"]
    return df.withColumns({c: F.lit(1 if t.typeName() == "long" else None).cast(t) for c, t in known.items() if c not in df.columns})


def test_refreshed_season_lines_equal_a_rebuild(spark, scratch):
    def arrived(month):
        return datetime(2024, month, 1, tzinfo=timezone.utc)

    rows = [(1, date(2023, 5, 1), 1, 0.1, arrived(1)), (2, date(2023, 5, 1), 2, 0.2, arrived(1)),
            (1, date(2024, 5, 1), 3, 0.3, arrived(5)), (3, date(2022, 5, 1), 3, 0.3, arrived(1))]
    # Late: a game of 2023 that was not the last, one that was, and an exact copy of a known line.
    late = [(1, date(2023, 4, 1), 5, 0.9, arrived(7)), (1, date(2024, 6, 1), 5, None, arrived(7)),
            (4, date(2023, 4, 1), 5, 0.9, arrived(7))]
    refresh_season_lines(spark, _games(spark, rows), scratch)

    def files():
        return set(spark.read.parquet(slice_path(scratch, "batter", "season_totals")).inputFiles())

    before, everything = files(), _games(spark, rows + late)
    report = refresh_season_lines(spark, everything, scratch, since=arrived(6))
    assert report.by_year == {2023: (1, 1), 2024: (0, 1)}
    assert {f for f in before if "year=2022" in f} == {f for f in files() if "year=2022" in f}
    got = stored_season_lines(spark, scratch, arrived(6))
    want = season_rollup(everything)
    assert {(r.player_id, r.year, r.G, r.H, r.AVG) for r in got.collect()} == {
        (r.id, r.year, r.G, r.H, r.AVG) for r in want.collect()}
    assert {(r.player_id, r.year) for r in got.where("refreshed").collect()} == {(1, 2023), (1, 2024), (4, 2023)}
    stored = files()
    assert refresh_season_lines(spark, everything, scratch, since=arrived(6)).rows_written == 0
    assert refresh_season_lines(spark, everything, scratch, since=arrived(8)).rows_written == 0
    assert files() == stored
