"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, tables folder) and works on all that its predecessor
kept. What a stage returns is written as Parquet before the next reads it, so a lost
executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import curriculum, language, near_duplicates, packing, quality
from pickwise.llm.encoding import tokenizer_path
from pickwise.llm.jobs import PACKED_END, corpus_table
from pickwise.plans.workspace import run_folder


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in one, so that no name can clash with those it adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("others"))


def brought_back(rows: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` from rows that ``set_aside`` made."""
    return [F.col(c if c in rows.columns and c in USED else f"others.`{c}`").alias(c) for c in docs.columns]


# Columns that some stage works on.
USED = ("doc_id", "text", "lang", "source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach; those without a label get the language found."""
    model = language.train(docs.select("doc_id", "text", "lang"))
    judged = set_aside(docs, "text", "lang").withColumn("judged", language.language_of(F.col("text"), model))
    known = judged.where("judged.accepted").withColumn("lang", F.coalesce("lang", "judged.lang_pred"))
    return known.select(brought_back(known, docs))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    judged = quality.apply_rules(set_aside(docs, "text", "lang")).where("kept")
    return judged.select(brought_back(judged, docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, with the moment in training as the last column.

    That column is called ``time``, or ``time_`` and so on if documents have such a column.
    """
    mix = curriculum.each_use(curriculum.plan_mix(set_aside(docs, "doc_id", "text", "source")))
    moment = "time"
    while moment in docs.columns:
        moment += "_"
    return mix.select(*brought_back(mix, docs), F.col("time").alias(moment))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences, which follow the last column."""
    docs = docs.select("doc_id", "text", F.col(f"`{docs.columns[-1]}`").alias("moment"))
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), PACKED_END, order="moment")


STAGES = [
    ("known languages", keep_known_languages),
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    target = run_folder(spark, "corpus")
    docs = corpus_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
