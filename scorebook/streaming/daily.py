"""Game documents built continuously as game lines land.

Daily documents depend on one game line each, so the stream is stateless:
every micro-batch is turned into documents and appended to a Parquet sink.
The file sink records committed batches in its own log next to the data and
the source records read files in the checkpoint, so after a stop the query
resumes from the checkpoint and each input row reaches the sink once.  No
row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorebook.plans.batting import batter_game_documents
from scorebook.plans.pitching import pitcher_appearance_documents
from scorebook.streaming.source import read_landing


def start_documents_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           build, every: str | None = None,
                           max_files_per_trigger: int | None = None,
                           table: str = "batter_games") -> StreamingQuery:
    """Start turning landed game lines into documents appended to ``sink``.

    With ``every`` (such as ``"1 minute"``) the query keeps running and
    picks up new files at that interval; without it, it processes what has
    landed so far and stops.
    """
    stream = build(read_landing(
        spark, landing, table=table, max_files_per_trigger=max_files_per_trigger))
    writer = (stream.writeStream.format("parquet")
                    .option("checkpointLocation", checkpoint)
                    .outputMode("append"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(sink)


def run_documents_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         build, max_files_per_trigger: int | None = None,
                         table: str = "batter_games") -> None:
    """Process everything landed so far, then stop (``availableNow``)."""
    start_documents_stream(spark, landing, sink, checkpoint, build,
                           max_files_per_trigger=max_files_per_trigger, table=table).awaitTermination()


def run_batter_daily_stream(spark, landing, sink, checkpoint, max_files_per_trigger=None):
    """Batter game lines to daily documents."""
    run_documents_stream(spark, landing, sink, checkpoint, batter_game_documents,
                         max_files_per_trigger)


def run_pitcher_daily_stream(spark, landing, sink, checkpoint, max_files_per_trigger=None):
    """Pitcher appearances to daily documents."""
    run_documents_stream(spark, landing, sink, checkpoint, pitcher_appearance_documents,
                         max_files_per_trigger, table="pitcher_games")


def read_documents(spark: SparkSession, sink: str) -> DataFrame:
    """The documents committed to the sink so far."""
    return spark.read.parquet(sink)
