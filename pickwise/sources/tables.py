"""Declared schemas of the raw document tables, and a reader that applies them.

Only the fields the jobs use are declared, so the Parquet scan reads just those columns
(nested fields included) and the schema never depends on what a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEAM = T.StructType([T.StructField("teamId", T.LongType()), T.StructField("win", T.StringType())])
_PARTICIPANT = T.StructType(
    [
        T.StructField("teamId", T.LongType()),
        T.StructField("championId", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "match_docs": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("game_id", T.LongType()),
            T.StructField("game_creation", T.TimestampType()),
            T.StructField("queue_id", T.IntegerType()),
            T.StructField("game_version", T.StringType()),
            T.StructField("teams", T.ArrayType(_TEAM)),
            T.StructField("participants", T.ArrayType(_PARTICIPANT)),
        ]
    ),
    "match_list_entries": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("page_start", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("game_id", T.LongType()),
            T.StructField("game_time", T.TimestampType()),
        ]
    ),
    "league_docs": T.StructType(
        [
            T.StructField("league_id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("queue", T.StringType()),
            T.StructField("tier", T.StringType()),
            T.StructField(
                "entries",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("playerOrTeamId", T.StringType()),
                            T.StructField("playerOrTeamName", T.StringType()),
                        ]
                    )
                ),
            ),
        ]
    ),
    "player_docs": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("summoner_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "featured_game_docs": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField(
                "game_list", T.ArrayType(T.StructType([T.StructField("gameId", T.LongType())]))
            ),
        ]
    ),
    "fetch_log": T.StructType(
        [
            T.StructField("attempted_at", T.TimestampType()),
            T.StructField("kind", T.StringType()),
            T.StructField("resource_key", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("bytes", T.LongType()),
        ]
    ),
    "pick_requests": T.StructType(
        [
            T.StructField("request_file", T.StringType()),
            T.StructField("submitted_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "champion_catalog": T.StructType(
        [
            T.StructField("version", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField(
                "data",
                T.MapType(
                    T.StringType(),
                    T.StructType(
                        [
                            T.StructField("id", T.LongType()),
                            T.StructField("key", T.StringType()),
                            T.StructField("name", T.StringType()),
                            T.StructField(
                                "image", T.StructType([T.StructField("full", T.StringType())])
                            ),
                        ]
                    ),
                ),
            ),
        ]
    ),
    "stat_lines": T.StructType([T.StructField("line", T.StringType())]),
    "match_tier_docs": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("participants", T.ArrayType(T.StructType([T.StructField("highestAchievedSeasonTier", T.StringType())]))),
        ]
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_match_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The match table with each participant's account."""
    account = T.ArrayType(T.StructType([T.StructField("accountId", T.LongType())]))
    columns = ("game_id", "source_file", "fetched_at", "game_creation")
    schema = T.StructType([*(SCHEMAS["match_docs"][c] for c in columns), T.StructField("participants", account)])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/match_docs.parquet")


_PLAYER = T.StructType([*_PARTICIPANT.fields, T.StructField("accountId", T.LongType())])
# The match table with each participant's account and how long the game took.
MATCH_PLAYERS = T.StructType(
    [
        *(f for f in SCHEMAS["match_docs"].fields if f.name != "participants"),
        T.StructField("game_duration", T.IntegerType()),
        T.StructField("participants", T.ArrayType(_PLAYER)),
    ]
)


def read_match_players(spark: SparkSession, folder: str) -> DataFrame:
    """The match table with the columns of ``MATCH_PLAYERS``."""
    return spark.read.schema(MATCH_PLAYERS).parquet(f"{folder.rstrip('/')}/match_docs.parquet")


def read_played_champions(spark: SparkSession, folder: str) -> DataFrame:
    """The match-list entries' files, games and champions."""
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("game_id", T.LongType()), T.StructField("champion", T.LongType())])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/match_list_entries.parquet")
