"""Match documents: the flattened table and the API's own one-game-per-file JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.sources.tables import SCHEMAS

# One match document as the game API serves it (camelCase, times in epoch milliseconds).
MATCH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("gameId", T.LongType()),
        T.StructField("gameCreation", T.LongType()),
        T.StructField("queueId", T.IntegerType()),
        T.StructField("gameVersion", T.StringType()),
        T.StructField("teams", SCHEMAS["match_docs"]["teams"].dataType),
        T.StructField("participants", SCHEMAS["match_docs"]["participants"].dataType),
    ]
)

MATCH_COLUMNS = [
    "game_id",
    "source_file",
    "fetched_at",
    "game_creation",
    "queue_id",
    "game_version",
    "teams",
    "participants",
]


def read_match_docs(spark: SparkSession, path: str) -> DataFrame:
    """The flattened match table (one row per match file read) with its declared schema."""
    return spark.read.schema(SCHEMAS["match_docs"]).parquet(path)


def read_match_files(spark: SparkSession, paths: str | list[str], json_lines: bool = False) -> DataFrame:
    """Match JSON files in the flattened table's shape.

    By default each file is one JSON value, as the API serves it (pretty-printed or not):
    a match document, or an array of them. With ``json_lines`` each line is a document,
    for batches of many matches per file. ``source_file`` is the file's path and
    ``fetched_at`` its modification time.
    """
    raw = spark.read.schema(MATCH_FILE_SCHEMA).option("multiLine", not json_lines).json(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("gameId").alias("game_id"),
        F.timestamp_millis("gameCreation").alias("game_creation"),
        F.col("queueId").alias("queue_id"),
        F.col("gameVersion").alias("game_version"),
        "teams",
        "participants",
    )


def match_rows(docs: DataFrame) -> DataFrame:
    """Match documents that have a game id, every copy kept, with the columns jobs use.

    The declared schema already limits teams to (teamId, win) and picks to (teamId,
    championId), so no per-row reshaping is needed here.
    """
    return docs.where(F.col("game_id").isNotNull()).select(*MATCH_COLUMNS)
