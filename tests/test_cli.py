"""The jobs' command line: arguments and a run limited to some slices."""

import os

from scorebook.jobs.runner import parse_args
from scorebook.jobs.stats import run_stats_job
from scorebook.store.published import read_slice


def test_arguments():
    args = parse_args("scorebook.jobs.stats", ["/data", "/store", "--only", "team/batter", "runner/yearly"])
    assert (args.data_root, args.target, args.only) == ("/data", "/store", ["team/batter", "runner/yearly"])
    defaults = parse_args("x", ["/d", "/s"])
    assert (defaults.only, defaults.by_month, defaults.parallel) == (None, False, 4)
    assert parse_args("x", ["/d", "/s", "--parallel", "1", "--by-month"]).parallel == 1


def test_only_the_named_slices_are_published(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    reports = run_stats_job(spark, root, scratch, only=["team/batter", "runner/yearly"], parallel=1)
    assert [(r.container, r.data_type) for r in reports] == [("runner", "yearly"), ("team", "batter")]
    assert read_slice(spark, scratch, "team", "pitcher") is None
    assert read_slice(spark, scratch, "team", "batter").count() == reports[1].rows_new
