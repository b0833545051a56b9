"""Readers for the raw documents and writers for the files the jobs produce."""

from pickwise.sources.tables import read_match_accounts, read_match_players, read_played_champions, read_table
from pickwise.sources.api_files import (
    read_catalog_files,
    read_featured_files,
    read_league_files,
    read_match_list_files,
    read_player_files,
)
from pickwise.sources.matches import match_rows, read_match_docs, read_match_files
from pickwise.sources.crawl import (
    accounts,
    featured_game_ids,
    league_entries,
    league_names,
    match_lists,
    match_list_rows,
)
from pickwise.sources.catalog import champions, champion_changes, latest_champions
from pickwise.sources.stats import (
    counter_stat_lines,
    read_counter_stats_text,
    rejected_counter_stats,
    valid_counter_stats,
)
from pickwise.sources.requests import read_request_files, requests
from pickwise.sources.sinks import (
    read_answer_documents,
    read_team_matchups_text,
    write_answer_documents,
    write_counter_stats,
    write_team_matchups,
)

__all__ = [
    "read_catalog_files",
    "read_featured_files",
    "read_league_files",
    "read_match_list_files",
    "read_player_files",
    "accounts",
    "champions",
    "counter_stat_lines",
    "featured_game_ids",
    "champion_changes",
    "latest_champions",
    "league_entries",
    "league_names",
    "match_list_rows",
    "match_lists",
    "match_rows",
    "read_answer_documents",
    "read_counter_stats_text",
    "read_match_accounts",
    "read_match_docs",
    "read_match_files",
    "read_match_players",
    "read_played_champions",
    "read_request_files",
    "read_table",
    "read_team_matchups_text",
    "rejected_counter_stats",
    "requests",
    "valid_counter_stats",
    "write_answer_documents",
    "write_counter_stats",
    "write_team_matchups",
]
