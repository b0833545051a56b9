"""Match files as a stream: every micro-batch is appended to the match store.

The stream's own checkpoint tells which files were read. If it stops between appending and
noting that, the batch is appended again, which changes nothing (see ``plans.store``). Late files
count for the games and days they belong to; nothing is dropped for lateness, so there is no
watermark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pickwise.operators.counters import counter_stats
from pickwise.plans.store import add_matches, stored_games
from pickwise.sources.sinks import write_counter_stats
from pickwise.sources.tables import SCHEMAS
from pickwise.streaming.attempts import complete_batches


def match_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["match_docs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_match_ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    store: str,
    *,
    publish_stats_to: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start adding match files that arrive in ``landing`` to the ``store`` folder.

    With ``publish_stats_to``, every micro-batch also writes the recommender's statistics file
    from all games stored so far, as a new ``batch=K/attempt=A`` folder there;
    ``latest_published`` finds the newest.
    """

    def add(batch: DataFrame, epoch: int) -> None:
        # Spark's name for this stream, which it keeps with the checkpoint.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_matches(batch, store, stream)
        if publish_stats_to:
            folder = f"{publish_stats_to}/batch={epoch}/attempt={uuid.uuid4().hex}"
            write_counter_stats(counter_stats(stored_games(spark, store)), folder)

    writer = match_file_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(add)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_published(spark: SparkSession, publish_stats_to: str) -> str | None:
    """Folder of the newest finished statistics file published by ``start_match_ingest``."""
    return next(complete_batches(spark, publish_stats_to), None)
