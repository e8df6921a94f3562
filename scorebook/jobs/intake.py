"""Taking in delivered game logs.

A delivery holds lines that were sent before, lines sent twice and lines that no
statistic can use.  Each usable line is kept once, as delivered, in a log stored by
season; the others are set aside with a reason.  A delivery can be taken in again, in
whole or after a stop, without changing what is stored.

Run from the command line::

    python -m scorebook.jobs.intake DATA_ROOT TARGET
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.runner import job_session
from scorebook.sources.tables import read_stored
from scorebook.store.workspace import fresh_dir, has_files, remove_own

# Counts that every line needs, and pairs of which the first can't exceed the second.
NEEDED = {"batter": ("AB", "H", "SO"), "pitcher": ("H", "HR", "BB", "HBP", "SO", "R", "ER")}
WITHIN = {"batter": ("H", "AB"), "pitcher": ("ER", "R")}
SEASON = "season_in_store"
REPORT = "role string, year int, delivered bigint, resent bigint, set_aside bigint, stored bigint"


def fault(role: str) -> Column:
    """What makes a line of this role unusable, or NULL if nothing does."""
    part, whole = WITHIN[role]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} missing")).when(F.col(c) < 0, F.lit(f"{c} negative")) for c in NEEDED[role]]
    reasons.append(F.when(F.col(part) > F.col(whole), F.lit(f"{part} above {whole}")))
    return F.nullif(F.concat_ws(", ", *reasons), F.lit(""))


def log_path(target: str, role: str, set_aside: bool = False) -> str:
    """Folder of the clean lines of a role, or of those set aside."""
    return f"{target.rstrip('/')}/{role}_{'set_aside' if set_aside else 'games'}"


def _add(lines: DataFrame, path: str, seasons: list[int | None]) -> None:
    """Append the ``lines`` of these ``seasons`` that ``path`` doesn't hold yet."""
    spark = lines.sparkSession
    if has_files(spark, path):
        held = spark.read.option("mergeSchema", "true").parquet(path)
        here = F.col(SEASON).isin([s for s in seasons if s is not None])
        held = held.where(here | F.col(SEASON).isNull() if None in seasons else here)
        names = {c: f"held_{c}" if c in held.columns else None for c in lines.columns}
        held = held.select(*(F.col(f"`{c}`").alias(h) for c, h in names.items() if h))
        same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`{h}`") if h else F.lit(None)) for c, h in names.items()]
        lines = lines.join(held, same, "left_anti")
    lines.write.mode("append").partitionBy(SEASON).parquet(path)


def counted_lines(games: DataFrame) -> DataFrame:
    """Every different row of ``games`` once, with ``copies_sent``.

    Copies are dealt to one task first.  Few rows are copies, so a task that counted what it
    reads before sending it would hold nearly all of that in memory.
    """
    columns = [F.col(f"`{c}`") for c in games.columns]
    return games.repartition(*columns).groupBy(*columns).agg(F.count("*").alias("copies_sent"))


def take_in(games: DataFrame, role: str, target: str) -> DataFrame:
    """Store the lines of a delivered game log under ``target``; counts per calendar year come back.

    Rows equal in every column are one line; NULL equals NULL.  ``delivered`` counts rows,
    ``resent`` surplus copies within the delivery, ``set_aside`` and ``stored`` its lines, whether
    or not an earlier delivery had brought them.  The store assumes one intake at a time.
    """
    spark = games.sparkSession
    columns = [F.col(f"`{c}`") for c in games.columns]
    staged = fresh_dir(spark, "delivery")
    (counted_lines(games)
     .select(*columns, "copies_sent", F.year("date").alias(SEASON), fault(role).alias("reason_set_aside")).write.parquet(staged))
    lines = spark.read.parquet(staged)
    reason = F.col("reason_set_aside")
    counts = [(role, *r) for r in lines.groupBy(SEASON).agg(
        F.sum("copies_sent"), F.sum(F.col("copies_sent") - 1), F.count(reason), F.count_if(reason.isNull())).collect()]
    if counts:
        seasons = [c[1] for c in counts]
        _add(lines.where(reason.isNull()).select(*columns, SEASON), log_path(target, role), seasons)
        _add(lines.where(reason.isNotNull()).select(*columns, reason, SEASON), log_path(target, role, set_aside=True), seasons)
    remove_own(spark, staged)
    return spark.createDataFrame(counts, REPORT)


def game_log_intake(spark: SparkSession, root: str) -> DataFrame:
    """Take both game logs into a new store; what became of their rows, per role and year."""
    return take_in_all(spark, root, fresh_dir(spark, "logs"))


def take_in_all(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Take in the game logs of both roles under ``root``."""
    batter, pitcher = (take_in(read_stored(spark, root, f"{role}_games"), role, target) for role in NEEDED)
    return batter.unionByName(pitcher)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook.jobs.intake", description=__doc__.split("\n")[0])
    parser.add_argument("data_root", help="folder holding the delivered game logs")
    parser.add_argument("target", help="folder of the clean logs and of the lines set aside")
    args = parser.parse_args(argv)
    spark = job_session("scorebook-jobs-intake")
    try:
        take_in_all(spark, args.data_root, args.target).orderBy("role", "year").show(1000, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
