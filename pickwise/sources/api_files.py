"""The game API's own JSON documents, one document per file, read with declared schemas.

These readers give the same rows as the flattened tables: the key a crawler stored a file
under (player name, account id) is its file name, taken from the file's path as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.sources.tables import SCHEMAS

def _file() -> F.Column:
    return F.col("_metadata.file_path")


def _fetched() -> F.Column:
    """A document's fetch time: its file's modification time."""
    return F.col("_metadata.file_modification_time")


def file_name() -> F.Column:
    """The file's name exactly as stored.

    ``_metadata.file_path`` is a URI: ``Ana%20B.json`` reads as ``Ana%2520B.json``. One
    URL decode restores it; '+' is protected first, since URL decoding turns it into a space.
    """
    encoded = F.regexp_extract(_file(), r"([^/]*)$", 1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _relative(folder: str) -> F.Column:
    """``folder/<name>`` of a file, the form the crawler's keys use ('players/KEY.json')."""
    return F.concat(F.lit(folder + "/"), file_name())


def read_league_files(spark: SparkSession, path: str) -> DataFrame:
    """League documents (``entries[]``) in the shape of the league table."""
    schema = T.StructType(
        [
            T.StructField("leagueId", T.StringType()),
            T.StructField("queue", T.StringType()),
            T.StructField("tier", T.StringType()),
            T.StructField("entries", SCHEMAS["league_docs"]["entries"].dataType),
        ]
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(
        F.col("leagueId").alias("league_id"), _fetched().alias("fetched_at"), "queue", "tier", "entries"
    )


def read_player_files(spark: SparkSession, path: str) -> DataFrame:
    """Player documents keyed by file name, in the shape of the player table."""
    schema = "id bigint, accountId bigint, name string"
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(
        _relative("players").alias("source_file"),
        _fetched().alias("fetched_at"),
        F.col("id").alias("summoner_id"),
        F.col("accountId").alias("account_id"),
        "name",
    )


def read_match_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Match-list pages (``matches[]``), one row per entry, keyed by file name."""
    schema = "startIndex int, matches array<struct<gameId:bigint, timestamp:bigint>>"
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(
        _relative("accountIds").alias("source_file"),
        F.coalesce("startIndex", F.lit(0)).alias("page_start"),
        _fetched().alias("fetched_at"),
        F.explode("matches").alias("m"),
    ).select(
        "source_file",
        "page_start",
        "fetched_at",
        F.col("m.gameId").alias("game_id"),
        F.timestamp_millis("m.timestamp").alias("game_time"),
    )


def read_featured_files(spark: SparkSession, path: str) -> DataFrame:
    """Featured-games snapshots (``gameList[]``) in the shape of the featured table."""
    schema = "gameList array<struct<gameId:bigint>>"
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(_file().alias("source_file"), _fetched().alias("fetched_at"), F.col("gameList").alias("game_list"))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Champion catalog releases (``version``, ``data`` object) in the shape of the catalog table."""
    schema = T.StructType(
        [
            T.StructField("version", T.StringType()),
            T.StructField("data", SCHEMAS["champion_catalog"]["data"].dataType),
        ]
    )
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select("version", _fetched().alias("fetched_at"), "data")
