"""The statistics job: build fourteen slices and publish each into the store.

Slices: fielder/yearly, runner/yearly, team/{batter,pitcher,fielder,runner},
batter/{yearly,daily,situation}, pitcher/{yearly,daily,situation} and
consolidated/{batter,pitcher}.  Each is published incrementally, so a second
run on unchanged input writes nothing and a run restarted after a stop
completes the store without doubling anything.

Run from the command line::

    python -m scorebook.jobs.stats DATA_ROOT TARGET
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs.runner import job_session, parse_args, run_slices, stored_summary
from scorebook.jobs.slices import STATS_INPUTS, STATS_SLICES
from scorebook.store.published import PublishReport
from scorebook.store.workspace import fresh_dir


def run_stats_job(spark: SparkSession, root: str, target: str, only=None,
                  by_month: bool = False, parallel: int = 4) -> list[PublishReport]:
    """Publish the statistics slices of the data under ``root`` into ``target``.

    ``by_month`` stores the game documents with a month level below the year
    (see ``run_slices``), the layout to use when seasons are large.
    """
    return run_slices(spark, root, target, STATS_SLICES, STATS_INPUTS, only,
                      parallel=parallel, by_month=by_month)


def stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the job into a new store; documents stored per slice and year."""
    target = fresh_dir(spark, "store")
    run_stats_job(spark, root, target)
    return stored_summary(spark, target, STATS_SLICES)


def stats_job_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Run the job twice into a new store; what the second run wrote per slice."""
    target = fresh_dir(spark, "store")
    run_stats_job(spark, root, target)
    second = run_stats_job(spark, root, target)
    return spark.createDataFrame(
        [(r.container, r.data_type, r.rows_written, r.years_rewritten) for r in second],
        "container string, data_type string, rows_written bigint, years_rewritten bigint")


def main(argv=None) -> int:
    args = parse_args("scorebook.jobs.stats", argv)
    spark = job_session("scorebook-jobs-stats")
    try:
        for report in run_stats_job(spark, args.data_root, args.target, only=args.only,
                                    by_month=args.by_month, parallel=args.parallel):
            print(report)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
