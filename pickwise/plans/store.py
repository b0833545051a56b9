"""Match files as they arrive, kept as an ordinary Parquet table of checked copies.

Every batch appends its copies, checked and slim, and nothing is ever changed: which copy of a
game counts is decided on reading. So a batch that is run again after a stop, a file that is
delivered twice or comes weeks late, or any other order of arrival gives the same games, and all
statistics follow from them. Each source of files appends to a partition of its own, so that
several can write at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import utc_day
from pickwise.operators.games import GAME_COLUMNS, check_games, keep_latest_copy
from pickwise.sources import match_rows

STORED_COLUMNS = [*GAME_COLUMNS, "fetched_at", "source_file", "game_version"]
_SCHEMA = (
    "game_id bigint, game_creation timestamp, queue_id int, reject_reason string, "
    "winner_key bigint, loser_key bigint, winner_ids array<bigint>, loser_ids array<bigint>, "
    "fetched_at timestamp, source_file string, game_version string"
)


def add_matches(docs: DataFrame, folder: str, source: str = "batch") -> None:
    """Append match documents (columns of the match table) to the store; those without a game id are skipped."""
    check_games(match_rows(docs)).select(*STORED_COLUMNS).write.mode("append").parquet(f"{folder}/source={source}")


def stored_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of every game that was added."""
    return spark.read.schema(f"{_SCHEMA}, source string").parquet(folder).select(*STORED_COLUMNS)


def stored_games(spark: SparkSession, folder: str) -> DataFrame:
    """One checked row per game, from its copy fetched last; rejected games have a ``reject_reason``."""
    return keep_latest_copy(stored_copies(spark, folder))


def daily_champion_games(games: DataFrame) -> DataFrame:
    """Per UTC day of play and champion, the accepted games it was in and those it won."""
    won = F.array_distinct("winner_ids")
    rows = games.where(F.col("reject_reason").isNull()).select(
        utc_day(F.col("game_creation")).alias("day"),
        won.alias("won"),
        F.explode(F.array_union(won, F.array_distinct("loser_ids"))).alias("champion_id"),
    )
    return rows.groupBy("day", "champion_id").agg(
        F.count("*").alias("games"), F.count_if(F.array_contains("won", F.col("champion_id"))).alias("wins")
    )
