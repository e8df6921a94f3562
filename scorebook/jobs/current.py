"""The daily run: rebuild and publish one season's documents of the registered batters.

Publishes batter/yearly, batter/daily, batter/situation and consolidated/batter.
Only that season is built, compared and rewritten; documents of other seasons and
of other players stay as they are.  What is stored for a registered batter equals
what a run over all seasons would store.

Run from the command line::

    python -m scorebook.jobs.current DATA_ROOT TARGET --season 2025 --roster ROSTER

ROSTER is a Parquet table with a column ``id``, or a CSV file with a header and the
ids in its first column.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.runner import job_session, publish_all, stored_summary
from scorebook.jobs.slices import STATS_SLICES
from scorebook.plans.current import batter_tables
from scorebook.sources.roster import read_roster
from scorebook.store.published import PublishReport

# The batter table behind each published slice.
SLICES = {("batter", "yearly"): "yearly", ("batter", "daily"): "daily",
          ("batter", "situation"): "situation", ("consolidated", "batter"): "profile"}


def run_current_season(spark: SparkSession, root: str, target: str, season: int, roster: DataFrame,
                       parallel: int = 4) -> list[PublishReport]:
    """Publish ``season``'s documents of the players whose ids ``roster`` lists."""
    built = batter_tables(spark, root, "current", season, roster)
    jobs = [(container, data_type, built[table], {"years": [season]})
            for (container, data_type), table in SLICES.items()]
    return publish_all(spark, target, jobs, parallel)


def stored_changes(spark: SparkSession, target: str, reports: list[PublishReport]) -> DataFrame:
    """Documents stored per slice and year, and how many of them these publishes added or replaced."""
    changed = spark.createDataFrame(
        [(r.container, r.data_type, year, *counts) for r in reports for year, counts in r.by_year.items()],
        "container string, data_type string, year int, rows_new bigint, rows_changed bigint")
    stored = stored_summary(spark, target, [s for s in STATS_SLICES if (s.container, s.data_type) in SLICES])
    return (stored.join(F.broadcast(changed), ["container", "data_type", "year"], "left")
                  .na.fill(0, ["rows_new", "rows_changed"]))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook.jobs.current", description=__doc__.split("\n")[0])
    parser.add_argument("data_root", help="folder holding the input tables")
    parser.add_argument("target", help="root of the keyed, year-partitioned store")
    parser.add_argument("--season", type=int, required=True)
    parser.add_argument("--roster", required=True, help="Parquet table or CSV file of player ids")
    parser.add_argument("--parallel", type=int, default=4, help="slices published at once (default 4)")
    args = parser.parse_args(argv)
    spark = job_session("scorebook-jobs-current")
    try:
        for report in run_current_season(spark, args.data_root, args.target, args.season,
                                         read_roster(spark, args.roster), args.parallel):
            print(report)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
