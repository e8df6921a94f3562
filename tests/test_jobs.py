"""The statistics and matchup jobs end to end on the smallest tables."""

import os
from collections import Counter

import pytest

from scorebook.jobs.matchup import matchup_job_rerun, run_matchup_job
from scorebook.jobs.runner import stored_summary
from scorebook.jobs.slices import MATCHUP_INPUTS, MATCHUP_SLICES, STATS_INPUTS, STATS_SLICES, Inputs
from scorebook.jobs.stats import run_stats_job
from scorebook.sources import MissingColumnError
from scorebook.store.published import read_slice


def _root(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _expected(spark, slices, names, root):
    inputs = Inputs(spark, root, names, persist=False)
    want = Counter()
    for s in slices:
        for year, _ in {(r.year, r.id) for r in s.build(inputs).select("year", "id").collect()}:
            want[(s.container, s.data_type, year)] += 1
    return dict(want)


def _summary(spark, target, slices):
    return {(r.container, r.data_type, r.year): r.documents
            for r in stored_summary(spark, target, slices).collect()}


def test_stats_job_stores_one_document_per_key_and_reruns_as_noop(spark, scratch):
    first = run_stats_job(spark, _root(), scratch)
    assert len(first) == 14
    assert _summary(spark, scratch, STATS_SLICES) == _expected(spark, STATS_SLICES, STATS_INPUTS, _root())
    second = run_stats_job(spark, _root(), scratch)
    assert [r.rows_written for r in second] == [0] * 14
    assert [r.years_rewritten for r in second] == [0] * 14


def test_stats_job_checks_columns_before_writing(spark, scratch):
    data = os.path.join(scratch, "data")
    for t in STATS_INPUTS:
        df = spark.read.parquet(os.path.join(_root(), f"{t}.parquet"))
        if t == "pitcher_seasons":
            df = df.drop("SAC")
        df.write.parquet(os.path.join(data, f"{t}.parquet"))
    target = os.path.join(scratch, "store")
    with pytest.raises(MissingColumnError, match="pitcher_seasons.*SAC"):
        run_stats_job(spark, data, target)
    assert not os.path.exists(target)


def test_stats_job_can_resume_after_a_partial_run(spark, scratch):
    run_stats_job(spark, _root("odd"), scratch, only={"fielder/yearly", "batter/daily"})
    reports = run_stats_job(spark, _root("odd"), scratch)
    by_slice = {(r.container, r.data_type): r for r in reports}
    assert by_slice[("fielder", "yearly")].rows_written == 0
    assert by_slice[("batter", "daily")].rows_written == 0
    assert _summary(spark, scratch, STATS_SLICES) == _expected(
        spark, STATS_SLICES, STATS_INPUTS, _root("odd"))


def test_matchup_job_and_rerun(spark, scratch):
    reports = run_matchup_job(spark, _root(), scratch)
    assert [r.data_type for r in reports] == ["versus", "player_pitcher", "player_batter"]
    assert _summary(spark, scratch, MATCHUP_SLICES) == _expected(
        spark, MATCHUP_SLICES, MATCHUP_INPUTS, _root())
    stored = read_slice(spark, scratch, "versus", "player_pitcher")
    assert stored.groupBy("year", "id").count().where("count > 1").count() == 0
    rerun = {r.data_type: (r.rows_written, r.years_rewritten)
             for r in matchup_job_rerun(spark, _root()).collect()}
    assert rerun == {"versus": (0, 0), "player_pitcher": (0, 0), "player_batter": (0, 0)}


def test_stats_job_with_month_level_stores_the_same_documents(spark, scratch):
    reports = run_stats_job(spark, _root(), scratch, by_month=True)
    daily = {(r.container, r.data_type): r for r in reports}[("batter", "daily")]
    assert daily.partitions_rewritten > daily.years_rewritten
    assert _summary(spark, scratch, STATS_SLICES) == _expected(spark, STATS_SLICES, STATS_INPUTS, _root())
    assert [r.rows_written for r in run_stats_job(spark, _root(), scratch, by_month=True)] == [0] * 14
