"""Pick requests as a stream, answered against the current pair statistics.

Each micro-batch of saved requests is validated and joined to the top-counter table (at
most 999 x k rows, broadcast). Answers and answer documents of epoch K are written to a new
``answers/batch=K/attempt=A`` and ``documents/batch=K/attempt=A``. A replayed epoch reads
the same requests, and readers take one finished attempt per epoch, so every request is
answered once; nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickwise.functions import utc_day
from pickwise.operators.counters import top_counters
from pickwise.operators.recommend import (
    ANSWER_COLUMNS,
    answer_documents,
    answer_requests,
    answer_requests_by_day,
    validate_requests,
)
from pickwise.operators.daily_stats import daily_top_counters
from pickwise.plans.store import stored_copies
from pickwise.sources.requests import requests
from pickwise.sources.sinks import write_answer_documents
from pickwise.sources.stats import read_counter_stats_text, valid_counter_stats
from pickwise.sources.tables import SCHEMAS
from pickwise.streaming.attempts import complete_batches
from pickwise.streaming.matches import latest_published


def start_request_answers(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    top: DataFrame,
    *,
    stats_from: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering requests that arrive in ``landing`` (files of the request table).

    With ``stats_from``, the folder to which ``start_match_ingest`` publishes statistics, each
    micro-batch is answered from the newest file there; ``top`` serves until there is one.
    """
    top = top.cache()

    def current_top() -> DataFrame:
        newest = latest_published(spark, stats_from) if stats_from else None
        return top_counters(valid_counter_stats(read_counter_stats_text(spark, newest), strict=True)) if newest else top

    def answer(batch: DataFrame, epoch: int) -> None:
        folder = f"batch={epoch}/attempt={uuid.uuid4().hex}"
        answers = answer_requests(validate_requests(requests(batch)), current_top())
        answers.write.parquet(f"{out}/answers/{folder}")
        stored = spark.read.parquet(f"{out}/answers/{folder}")
        write_answer_documents(answer_documents(stored), f"{out}/documents/{folder}")

    return _start(spark, answer, landing, checkpoint, max_files_per_trigger, available_now)


def _start(spark, answer, landing: str, checkpoint: str, max_files: int | None, available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["pick_requests"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = reader.parquet(landing).writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def publish_days(spark: SparkSession, store: str, published: str, days: DataFrame) -> DataFrame:
    """The best counters at the start of each ``stats_day`` of ``days``; those not in ``published`` yet are added there.

    What was published stays, so a file that arrives later never changes the answers of a day. A row without an enemy marks each
    published day, as a day may have no counters.
    """
    schema = "stats_day date, adversary_id bigint, rank int, champion_id bigint, win_pct double, wins bigint, games bigint"
    days = days.select("stats_day").distinct()
    spark.createDataFrame([], schema).write.mode("append").parquet(published)  # so that there is a table to read
    known = spark.read.schema(schema).parquet(published)
    new = days.join(known.where("adversary_id is null"), "stats_day", "left_anti")
    marks = new.select("stats_day", *(F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in schema.split(", ")[1:])))
    best = daily_top_counters(stored_copies(spark, store), new)
    best.union(marks).write.mode("append").parquet(published)
    return spark.read.schema(schema).parquet(published).where("adversary_id is not null")


def start_daily_answers(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    store: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering requests, each from the statistics published at the start of its day (UTC).

    ``store`` is the match store that ``start_match_ingest`` fills; statistics of a day are made from the files
    fetched before it, when its first request comes, and kept in ``out/published``.
    """

    def answer(batch: DataFrame, epoch: int) -> None:
        folder = f"batch={epoch}/attempt={uuid.uuid4().hex}"
        asked = batch.select("request_file", utc_day(F.col("submitted_at")).alias("stats_day"))
        top = publish_days(spark, store, f"{out}/published", asked)
        validated = validate_requests(requests(batch)).persist()  # read twice, and slow to parse
        try:
            answer_requests_by_day(validated, asked, top).write.parquet(f"{out}/answers/{folder}")
        finally:
            validated.unpersist()
        stored = spark.read.parquet(f"{out}/answers/{folder}")
        write_answer_documents(answer_documents(stored.select(*ANSWER_COLUMNS)), f"{out}/documents/{folder}")

    return _start(spark, answer, landing, checkpoint, max_files_per_trigger, available_now)


def answered(spark: SparkSession, out: str) -> DataFrame:
    """All answer rows written so far by completed epochs."""
    paths = list(complete_batches(spark, f"{out}/answers"))
    if not paths:
        return spark.createDataFrame(
            [],
            "request_file string, reject_reason string, slot int, adversary_id bigint, rank int, "
            "champion_id bigint, win_pct double, wins bigint, games bigint",
        )
    return spark.read.parquet(*paths)
