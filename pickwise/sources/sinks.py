"""Files the jobs write for the recommender and the web page, and readers for them.

Writers run on the executors (part files, no collect). They write a new folder and fail if
it exists; a caller replacing its own earlier output passes ``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_team_matchups(matchups: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless ``loser,winner,wins`` lines, unordered."""
    matchups.select("loser_key", "winner_key", "wins").write.mode(mode).csv(path)


def read_team_matchups_text(spark: SparkSession, path: str) -> DataFrame:
    schema = "loser_key bigint, winner_key bigint, wins bigint"
    return spark.read.schema(schema).csv(path, mode="FAILFAST")


def write_counter_stats(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless ``adversary,champion,pct,wins,games`` lines, the file the recommender reads."""
    stats.select("adversary_id", "champion_id", "win_pct", "wins", "games").write.mode(mode).csv(path)


ANSWER_DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("request_file", T.StringType()), T.StructField("document", T.StringType())]
)


def write_answer_documents(documents: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines of ``{request_file, document}``, one per answered request."""
    documents.select("request_file", "document").write.mode(mode).json(path)


def read_answer_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ANSWER_DOCUMENT_SCHEMA).json(path)
