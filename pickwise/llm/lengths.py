"""Exact length histogram: what every context limit would cost, from one pass over the corpus.

Documents are counted by encoded length. Suffix sums over the lengths then answer, for each
length taken as a context limit, how many documents and tokens exceed it, how many tokens
remain when longer documents are cut there, and which quantile it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.encoding import encoder
from pickwise.plans.workspace import shared_folder

# Lengths per block of the two-level suffix sums.
BLOCK = 1024


def token_counts(docs: DataFrame, tokenizer_file: str, end_tokens: int = 1) -> DataFrame:
    """One row per document: ``length``, its tokens plus ``end_tokens``. Null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, bounds in encoder(tokenizer_file).encode(batch.column(0)):
                yield pa.record_batch({"length": np.diff(bounds) + end_tokens})

    return docs.select("text").mapInArrow(count, "length bigint")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per distinct ``length`` of ``counts``, as if it were the context limit.

    ``documents`` and ``tokens`` have exactly this length; ``documents_over`` and
    ``tokens_over`` are longer; ``tokens_kept`` is what remains of the corpus when every
    longer document is cut to this length; ``quantile`` is the share of documents that fit.
    Null lengths are left out; no rows give no rows.
    """
    shared_folder(counts.sparkSession)
    # Kept, as it is short and used twice: the texts are encoded once.
    rows = (
        counts.where("length is not null")
        .groupBy("length")
        .agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("block", F.floor(F.col("length") / BLOCK))
        .checkpoint()
    )
    # Sums beyond a block come from the short table of blocks, sums beyond a length from its
    # own block, so no task holds the whole histogram.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        rows.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
            F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(everything).alias("all_documents"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)

    def over(name: str) -> Column:
        return F.coalesce(F.sum(name).over(longer), F.lit(0)) + F.col(f"later_{name}")

    return (
        rows.join(blocks, "block")
        .select(
            "length",
            "documents",
            "tokens",
            over("documents").alias("documents_over"),
            over("tokens").alias("tokens_over"),
            "all_documents",
            "all_tokens",
        )
        .select(
            "length",
            "documents",
            "tokens",
            "documents_over",
            "tokens_over",
            (F.col("all_tokens") - F.col("tokens_over") + F.col("documents_over") * F.col("length")).alias(
                "tokens_kept"
            ),
            (1 - F.col("documents_over") / F.col("all_documents")).alias("quantile"),
        )
    )


def answer_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What each of ``limits`` would cost as the context limit, whether a document has that length or not.

    ``histogram`` comes from ``length_histogram``. One row per limit: ``context_limit``,
    ``documents_over`` and ``tokens_over``, ``tokens_kept`` and ``quantile`` mean what they do there. Without documents, ``quantile`` is null.
    """
    # What lies over a limit is what lies over the longest length up to it; below the shortest, that is everything.
    found = histogram.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        *(
            F.max_by(F.struct("documents_over", "tokens_over"), F.when(F.col("length") <= limit, F.col("length"))).alias(f"at{i}")
            for i, limit in enumerate(limits)
        ),
    )
    rows = [F.struct(F.lit(limit).cast("bigint").alias("context_limit"), F.col(f"at{i}").alias("at")) for i, limit in enumerate(limits)]
    over = [F.coalesce(f"row.at.{c}_over", c).alias(f"{c}_over") for c in ("documents", "tokens")]
    found = found.select("documents", "tokens", F.explode(F.array(*rows)).alias("row")).select("row.context_limit", "documents", "tokens", *over)
    return found.select(
        "context_limit",
        "documents_over",
        "tokens_over",
        (F.col("tokens") - F.col("tokens_over") + F.col("documents_over") * F.col("context_limit")).alias("tokens_kept"),
        (1 - F.try_divide("documents_over", "documents")).alias("quantile"),
    )
