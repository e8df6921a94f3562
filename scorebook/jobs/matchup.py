"""The matchup job: matchup documents and the two player directories.

Publishes versus/versus, versus/player_pitcher and versus/player_batter.

Run from the command line::

    python -m scorebook.jobs.matchup DATA_ROOT TARGET
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs.runner import job_session, parse_args, run_slices, stored_summary
from scorebook.jobs.slices import MATCHUP_INPUTS, MATCHUP_SLICES
from scorebook.store.published import PublishReport
from scorebook.store.workspace import fresh_dir


def run_matchup_job(spark: SparkSession, root: str, target: str, only=None,
                    parallel: int = 4) -> list[PublishReport]:
    """Publish the matchup slices of the data under ``root`` into ``target``."""
    return run_slices(spark, root, target, MATCHUP_SLICES, MATCHUP_INPUTS, only, parallel=parallel)


def matchup_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the job into a new store; documents stored per slice and year."""
    target = fresh_dir(spark, "store")
    run_matchup_job(spark, root, target)
    return stored_summary(spark, target, MATCHUP_SLICES)


def matchup_job_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Run the job twice into a new store; what the second run wrote per slice."""
    target = fresh_dir(spark, "store")
    run_matchup_job(spark, root, target)
    second = run_matchup_job(spark, root, target)
    return spark.createDataFrame(
        [(r.data_type, r.rows_written, r.years_rewritten) for r in second],
        "data_type string, rows_written bigint, years_rewritten bigint")


def main(argv=None) -> int:
    args = parse_args("scorebook.jobs.matchup", argv)
    spark = job_session("scorebook-jobs-matchup")
    try:
        for report in run_matchup_job(spark, args.data_root, args.target, only=args.only,
                                      parallel=args.parallel):
            print(report)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
