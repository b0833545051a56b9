"""Saved pick requests: JSON arrays of quoted champion ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# A JSON string literal, written so that the regex engine loops per escape, not per
# character; and what an array of strings leaves once each literal is a single quote mark.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
ARRAY_SKELETON = r'^\s*\[\s*("\s*(,\s*"\s*)*+)?\]\s*\z'


def requests(pick_requests: DataFrame) -> DataFrame:
    """One row per request with ``raw_ids``, the body parsed as a JSON array of strings.

    Escapes are decoded and nothing is trimmed; a null body, the JSON null or a body that
    is not an array of strings gives null (the JSON reader alone would turn numbers into
    text), and "[]" gives an empty array.
    """
    only_strings = F.regexp_replace("body", STRING_LITERAL, '"').rlike(ARRAY_SKELETON)
    parsed = F.when(only_strings, F.from_json("body", "array<string>"))
    return pick_requests.select("request_file", parsed.alias("raw_ids"))


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Request files (one JSON array per file) as ``request_file, body`` rows."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"([^/]*)$", 1).alias("request_file"),
        F.col("value").alias("body"),
    )
