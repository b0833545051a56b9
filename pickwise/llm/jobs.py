"""Jobs over a folder of corpus tables: ``documents``, ``embeddings``, ``pages`` and ``conversations``.

Each takes the session and the folder and returns one row per document, vector, length or
piece. Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import (
    curriculum,
    decontamination,
    language,
    lengths,
    near_duplicates,
    packing,
    quality,
    records,
    search,
    vectors,
)
from pickwise.llm.encoding import tokenizer_path
from pickwise.plans.workspace import run_folder

# Ids that end a document in packed sequences and in record files.
PACKED_END, RECORD_END = 1, 2


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(
        corpus_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), PACKED_END
    )
    digest = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return pieces.select(*digest, "context_size", "step_id")


def document_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit would keep and cut, from the encoded lengths of all documents."""
    docs = corpus_table(spark, folder, "documents")
    return lengths.length_histogram(lengths.token_counts(docs, tokenizer_path("byte_bpe_50k.json")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 80% of their word pairs in common."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"), words=2, share=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's text, and whether it passes the quality rules."""
    rows = quality.apply_rules(corpus_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return rows.select("doc_id", *quality.COUNTS, "base_failed", "kept", "failed")


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to indexed record files and read them back; a checksum of each one's ids."""
    target = run_folder(spark, "token-records")
    docs = corpus_table(spark, folder, "documents")
    records.write_records(docs, target, tokenizer_path("word_bpe_49k.json"), RECORD_END)
    return records.read_records(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return vectors.near_vectors(corpus_table(spark, folder, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw a fifth of them."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.train(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.*")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document and when, in the order of first use."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    mix = curriculum.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "times")
    # Documents that are never taken have no time; their ids spread them over the files.
    return mix.orderBy(F.asc_nulls_last(F.get("times", F.lit(0))), "doc_id")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    return search.search_documents(spark, docs, items)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is also in benchmark items, with a checksum of the items' ids."""
    docs, items = (corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    found = decontamination.benchmark_passages(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
