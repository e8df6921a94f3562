"""Batter season lines kept up to date from the game rows that arrived since the last run.

A late row changes the line of a season long past, so the rows to recompute are found
by when they arrived, not by when the game was played: new rows name the player-seasons
they touch, and those are rolled up again from all their games.  The stored lines then
equal a full rebuild, and running twice changes nothing.

Run from the command line::

    python -m scorebook.jobs.refresh DATA_ROOT TARGET --since 2025-09-01T00:00:00
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.runner import job_session
from scorebook.plans.batting import season_rollup
from scorebook.plans.common import with_season
from scorebook.sources import read_table
from scorebook.sources.roster import season_range
from scorebook.store.published import PublishReport, publish, read_slice

CONTAINER, DATA_TYPE = "batter", "season_totals"


def refresh_season_lines(spark: SparkSession, games: DataFrame, target: str,
                         since: datetime | None = None) -> PublishReport:
    """Bring the stored season lines up to date with the ``games`` ingested after ``since``.

    Without ``since`` every season is built.  Otherwise the game log is read twice: its
    arrival times, to find the player-seasons touched, and the games of those seasons
    only, by a range of dates that lets the scan skip other files.  Lines hold when their
    last row arrived, so a reader can tell which of them a given run refreshed.
    """
    seasons = None
    if since is not None:
        touched = (with_season(games.where(F.col("ingested_at") > F.lit(since)))
                   .select("id", "year").distinct())
        seasons = sorted(r.year for r in touched.select("year").distinct().collect())
        if not seasons:
            return PublishReport(CONTAINER, DATA_TYPE)
        ranges = [season_range(y) for y in seasons]
        played = reduce(lambda a, b: a | b, [
            (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)) for start, end in ranges])
        games = with_season(games.where(played)).join(touched, ["id", "year"], "left_semi")
    lines = season_rollup(games, F.max("ingested_at").alias("last_arrival"))
    return publish(spark, lines, target, CONTAINER, DATA_TYPE, lead=("last_arrival",), years=seasons)


def stored_season_lines(spark: SparkSession, target: str, since: datetime) -> DataFrame:
    """The stored season lines; ``refreshed`` tells whether a row of them arrived after ``since``."""
    lines = read_slice(spark, target, CONTAINER, DATA_TYPE)
    counts = [c for c in lines.columns if c not in ("id", "year", "last_arrival")]
    return lines.select(F.col("id").alias("player_id"), "year", *[F.col(f"`{c}`") for c in counts],
                        (F.col("last_arrival") > F.lit(since)).alias("refreshed"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook.jobs.refresh", description=__doc__.split("\n")[0])
    parser.add_argument("data_root", help="folder holding the input tables")
    parser.add_argument("target", help="root of the keyed, year-partitioned store")
    parser.add_argument("--since", type=datetime.fromisoformat,
                        help="time of the last run, UTC unless it has an offset; every season without it")
    args = parser.parse_args(argv)
    since = args.since and (args.since if args.since.tzinfo else args.since.replace(tzinfo=timezone.utc))
    spark = job_session("scorebook-jobs-refresh")
    try:
        print(refresh_season_lines(spark, read_table(spark, args.data_root, "batter_games"), args.target, since))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
