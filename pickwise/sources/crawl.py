"""League snapshots, player files, match-list pages and featured-games snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions import account_id_from_file, file_key


def league_entries(league_docs: DataFrame) -> DataFrame:
    """One row per listed player of every snapshot; names exactly as stored."""
    return league_docs.select(
        "league_id", "fetched_at", "tier", F.explode("entries").alias("e")
    ).select(
        "league_id",
        "fetched_at",
        "tier",
        F.col("e.playerOrTeamId").alias("player_id"),
        F.col("e.playerOrTeamName").alias("player_name"),
    )


def league_names(league_docs: DataFrame) -> DataFrame:
    """Distinct non-null player names over all snapshots."""
    return (
        league_docs.select(F.explode("entries.playerOrTeamName").alias("player_name"))
        .where(F.col("player_name").isNotNull())
        .distinct()
    )


def accounts(player_docs: DataFrame) -> DataFrame:
    """Player key (the file name, not decoded) to account id."""
    return player_docs.select(
        file_key(F.col("source_file"), "players").alias("player_key"),
        "account_id",
        "summoner_id",
    )


def match_list_rows(entries: DataFrame) -> DataFrame:
    """Match-list entries with the account id taken from the file name; unkeyed files dropped."""
    return entries.withColumn("account_id", account_id_from_file(F.col("source_file"))).where(
        F.col("account_id").isNotNull()
    )


def match_lists(entries: DataFrame) -> DataFrame:
    """Distinct (account_id, game_id) pairs over all pages and repeated rows."""
    return match_list_rows(entries).select("account_id", "game_id").distinct()


def featured_game_ids(featured_docs: DataFrame) -> DataFrame:
    """One row per listed game of every featured snapshot, repeats and null ids kept."""
    return featured_docs.select(
        "source_file", "fetched_at", F.explode("game_list.gameId").alias("game_id")
    )
