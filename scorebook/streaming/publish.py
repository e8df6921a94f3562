"""Game documents published continuously into the keyed store.

Every micro-batch is published like a small delivery: new documents are added, changed
ones replaced, and only the years concerned are rewritten.  A document is replaced only
by one that sorts after it, in the order that also chooses among rows of one batch.  So
the store doesn't depend on how rows were dealt to batches, and a batch that comes again
after a stop leaves it as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorebook.store.published import publish
from scorebook.streaming.source import read_landing

# The slice that holds each game log's documents.
SLICES = {"batter_games": ("batter", "daily"), "pitcher_games": ("pitcher", "daily")}


def publish_batch(documents: DataFrame, target: str, container: str, data_type: str) -> None:
    """Publish one micro-batch; publishing it again changes nothing."""
    documents = documents.persist()
    try:
        years = sorted(r.year for r in documents.select("year").distinct().collect())
        if years:
            publish(documents.sparkSession, documents, target, container, data_type, years=years, keep_latest=True)
    finally:
        documents.unpersist()


def start_publishing_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, build,
                            every: str | None = None, max_files_per_trigger: int | None = None,
                            table: str = "batter_games") -> StreamingQuery:
    """Start publishing the documents that ``build`` makes of landed game lines.

    With ``every`` (such as ``"1 minute"``) the query keeps running; without it, it
    processes what has landed so far and stops.
    """
    container, data_type = SLICES[table]
    documents = build(read_landing(spark, landing, table=table, max_files_per_trigger=max_files_per_trigger))
    writer = (documents.writeStream.option("checkpointLocation", checkpoint)
                       .foreachBatch(lambda batch, _: publish_batch(batch, target, container, data_type)))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
