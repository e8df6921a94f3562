"""Season totals kept up to date as game lines land.

A streaming aggregation per ``(id, year)`` holds the running totals in the
state store, with no watermark: a game line that arrives a season late still
updates its season.  State grows with the number of player-seasons, not with
game lines.

Each micro-batch emits the totals it changed (update mode).  They are
appended to a change log under a folder per batch id; nothing is ever
deleted or overwritten.  A batch replayed after a failure appends the same
rows again, and since the current totals are, for each key, the row of the
latest batch that touched it, identical copies collapse and replays never
double anything.  ``compact_totals`` folds the log into one table now and then.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.operators import keep_last_per_key
from scorebook.plans.batting import season_batting_totals
from scorebook.plans.pitching import season_pitching_totals
from scorebook.store.workspace import folders, read_text, write_text
from scorebook.streaming.source import read_landing

KEYS = ("id", "year")
COMPACTED = "_compacted-"


def _write_batch(changelog: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{changelog.rstrip('/')}/batch_id={batch_id}")
    return write


def start_totals_stream(spark: SparkSession, landing: str, changelog: str, checkpoint: str,
                        aggregate, every: str | None = None,
                        max_files_per_trigger: int | None = None,
                        table: str = "batter_games") -> StreamingQuery:
    """Start folding landed game lines into the totals.

    With ``every`` the query keeps running at that interval; without it, it
    folds in what has landed so far and stops.
    """
    totals = aggregate(read_landing(
        spark, landing, table=table, max_files_per_trigger=max_files_per_trigger))
    writer = (totals.writeStream.outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(_write_batch(changelog)))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_totals_stream(spark: SparkSession, landing: str, changelog: str, checkpoint: str,
                      aggregate, max_files_per_trigger: int | None = None,
                      table: str = "batter_games") -> None:
    """Fold everything landed so far into the totals, then stop."""
    start_totals_stream(spark, landing, changelog, checkpoint, aggregate,
                        max_files_per_trigger=max_files_per_trigger, table=table).awaitTermination()


def run_batting_totals_stream(spark, landing, changelog, checkpoint, max_files_per_trigger=None):
    """Running season totals of batters."""
    run_totals_stream(spark, landing, changelog, checkpoint, season_batting_totals,
                      max_files_per_trigger)


def run_pitching_totals_stream(spark, landing, changelog, checkpoint, max_files_per_trigger=None):
    """Running season totals, outs and decisions of pitchers."""
    run_totals_stream(spark, landing, changelog, checkpoint, season_pitching_totals,
                      max_files_per_trigger, table="pitcher_games")


def _compacted(spark: SparkSession, changelog: str) -> tuple[int, str] | None:
    """The last batch that the newest complete compacted table covers, and the table's folder."""
    ready = [f for f in folders(spark, changelog, COMPACTED) if read_text(spark, f"{f}/_ready") is not None]
    return max(((int(f.rsplit(COMPACTED, 1)[1].split("-")[0]), f) for f in ready), default=None)


def _changes(spark: SparkSession, changelog: str) -> DataFrame:
    """Changed totals with their ``batch_id``: the compacted table, and later batches."""
    log, found = spark.read.parquet(changelog), _compacted(spark, changelog)
    if found is None:
        return log
    until, folder = found
    return log.where(F.col("batch_id") > until).unionByName(
        spark.read.parquet(f"{folder}/totals"), allowMissingColumns=True)


def compact_totals(spark: SparkSession, changelog: str) -> None:
    """Fold the change log into one table, so that reading the totals stays cheap.

    The latest batch is left out, since the stream may still be writing it.  Batches that are
    covered are no longer read, so a replay of one changes nothing; their files are not deleted.
    """
    batches = sorted(int(f.rsplit("=", 1)[1]) for f in folders(spark, changelog, "batch_id="))
    found = _compacted(spark, changelog)
    if len(batches) < 2 or (found is not None and found[0] >= batches[-2]):
        return
    until = batches[-2]
    folder = f"{changelog.rstrip('/')}/{COMPACTED}{until}-{uuid.uuid4().hex}"
    covered = _changes(spark, changelog).where(F.col("batch_id") <= until)
    keep_last_per_key(covered, KEYS, lead=("batch_id",)).write.parquet(f"{folder}/totals")
    write_text(spark, f"{folder}/_ready", "")


def current_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """For each key, the totals of the latest batch that changed it."""
    log = _changes(spark, changelog)
    cols = [c for c in log.columns if c != "batch_id"]
    latest = keep_last_per_key(log, KEYS, lead=("batch_id",))
    return latest.select(*[F.col(f"`{c}`") for c in cols])
