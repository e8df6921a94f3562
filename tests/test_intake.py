"""Taking in game logs, and documents left behind by a correction, on small tables made up for the tests."""

import os
from collections import Counter
from datetime import date

import pytest

from scorebook.jobs.duckdb_sql import GAME_LOG_INTAKE
from scorebook.jobs.intake import SEASON, counted_lines, game_log_intake, log_path, take_in, take_in_all
from scorebook.jobs.slices import Slice
from scorebook.jobs.stale import stale_documents
from scorebook.store.published import publish
from tests.compare import assert_same, duck

COLUMNS = "id bigint, date date, AB bigint, H bigint, SO bigint, seasonAVG double"
DAY, EARLIER = date(2024, 5, 1), date(2023, 5, 1)


def _stored(spark, target, set_aside=False):
    return Counter(map(tuple, spark.read.parquet(log_path(target, "batter", set_aside)).drop(SEASON).collect()))


def test_lines_are_kept_once_over_several_deliveries(spark, tmp_path):
    target = str(tmp_path)
    good = [(1, DAY, 4, 1, 0, None), (1, DAY, 4, 2, 0, 0.5), (2, EARLIER, 0, 0, 0, 0.25)]
    bad = [(3, DAY, None, 1, 0, 0.1), (4, DAY, 2, 3, -1, 0.1)]
    first = spark.createDataFrame(good + good[:1] * 2 + bad + bad[:1], COLUMNS)
    want = {("batter", 2024, 7, 3, 2, 2), ("batter", 2023, 1, 0, 0, 1)}
    for _ in range(2):
        assert set(map(tuple, take_in(first, "batter", target).collect())) == want
        assert _stored(spark, target) == Counter(good)
        assert _stored(spark, target, True) == Counter([(*bad[0], "AB missing"), (*bad[1], "SO negative, H above AB")])
    more = good[:1] + [(5, DAY, 3, 3, 0, None)]
    take_in(spark.createDataFrame(more, COLUMNS), "batter", target)
    assert _stored(spark, target) == Counter(good + more[1:])
    assert take_in(first.limit(0), "batter", target).count() == 0


def test_a_stopped_intake_is_completed(spark, tmp_path):
    """Some of a delivery's lines are stored, as after a stop; the next run adds the others."""
    rows = [(i, DAY, 4, 1, 0, None) for i in range(50)]
    take_in(spark.createDataFrame(rows[:20], COLUMNS), "batter", str(tmp_path))
    take_in(spark.createDataFrame(rows, COLUMNS), "batter", str(tmp_path))
    assert _stored(spark, str(tmp_path)) == Counter(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_report_matches_sql(spark, scale, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    report = game_log_intake(spark, root)
    assert_same(report, duck(root), GAME_LOG_INTAKE)
    take_in_all(spark, root, str(tmp_path))
    stored = sum(r.stored for r in report.collect() if r.role == "pitcher")
    assert spark.read.parquet(log_path(str(tmp_path), "pitcher")).count() == stored


def test_documents_under_old_ids_are_stale(spark, tmp_path):
    documents = lambda rows: spark.createDataFrame(rows, "year int, id string, H bigint")
    target = str(tmp_path)
    publish(spark, documents([(2024, "a ", 1), (2024, "b", 1), (2023, "b", 1)]), target, "batter", "daily")
    now = documents([(2024, "a", 1), (2024, "b", 9), (2024, "b", 9)])
    slices = [Slice("batter", "daily", "", lambda i: now), Slice("batter", "unstored", "", lambda i: now)]
    got = stale_documents(spark, target, slices, None)
    assert sorted(map(tuple, got.collect())) == [("batter", "daily", 2023, "b"), ("batter", "daily", 2024, "a ")]
    assert stale_documents(spark, target, slices[1:], None).count() == 0


def test_copies_meet_before_they_are_counted(spark):
    """A task that counted what it reads would hold nearly all of it."""
    found = counted_lines(spark.createDataFrame([(1, None), (1, None), (2, "x")], "id int, s string"))
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert sorted(r.copies_sent for r in found.collect()) == [1, 2]
