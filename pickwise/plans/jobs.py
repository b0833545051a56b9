"""The jobs, one function per question, each over a folder of raw document tables.

Every function takes the session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs that produce files (stored games, statistics text, answer
documents, pending downloads) write them into a new folder of their own under the
session's shared folder and return what they wrote, read back. Only a target that the caller names is overwritten.
Some take options by name, with the service's values as defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise import sources as src
from pickwise.operators import cores, counters, discovery, estimates, games, names, playable, players, premade, priority, recommend, shifts, skill, steadied, teams
from pickwise.plans.workspace import run_folder, shared_folder
from pickwise.sources.stats import rejected_counter_stats


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return src.read_table(spark, folder, name)


def _match_rows(spark: SparkSession, folder: str) -> DataFrame:
    return src.match_rows(_t(spark, folder, "match_docs"))


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return games.ingest_games(_match_rows(spark, folder))


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return src.latest_champions(_t(spark, folder, "champion_catalog"))


def _outside_stats(spark: SparkSession, folder: str) -> DataFrame:
    return src.valid_counter_stats(_t(spark, folder, "stat_lines"))


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.validate_requests(src.requests(_t(spark, folder, "pick_requests")))


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return src.league_names(_t(spark, folder, "league_docs"))


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return src.accounts(_t(spark, folder, "player_docs"))


def _league_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.league_accounts(_names(spark, folder), _accounts(spark, folder))


def _league_games(spark: SparkSession, folder: str) -> DataFrame:
    lists = src.match_lists(_t(spark, folder, "match_list_entries"))
    return discovery.games_of_accounts(lists, _league_accounts(spark, folder))


def _wanted(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.wanted_resources(
        spark,
        _names(spark, folder),
        _accounts(spark, folder),
        src.match_list_rows(_t(spark, folder, "match_list_entries")),
    )


# Sources -----------------------------------------------------------------------------


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per game id from its latest copy, teams and picks reduced."""
    return games.read_matches(_match_rows(spark, folder))


def read_league_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed player of every league snapshot, names exactly as stored."""
    return src.league_entries(_t(spark, folder, "league_docs"))


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Player key (the player file's name, not decoded) to account and summoner id."""
    return _accounts(spark, folder)


def read_match_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (account, game) pairs over all match-list pages; the account is the file name."""
    return src.match_lists(_t(spark, folder, "match_list_entries"))


def read_featured_games(spark: SparkSession, folder: str) -> DataFrame:
    """Game ids of every featured-games snapshot, repeats kept: a second source of games to fetch."""
    return src.featured_game_ids(_t(spark, folder, "featured_game_docs"))


def read_champions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per champion of every catalog release, the id taken from each entry."""
    return src.champions(_t(spark, folder, "champion_catalog"))


def champion_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Champions renamed or redrawn from one catalog release to the next, so stored reports can be refreshed."""
    return src.champion_changes(_t(spark, folder, "champion_catalog"))


def read_counter_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Valid statistic lines as typed rows; the others go to a quarantine folder."""
    lines = _t(spark, folder, "stat_lines")
    out = run_folder(spark, "read_counter_stats")
    rejected_counter_stats(lines).write.parquet(f"{out}/quarantine")
    return src.valid_counter_stats(lines)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Saved pick requests with their raw id strings, as the picker stored them."""
    return src.requests(_t(spark, folder, "pick_requests"))


def read_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Answer documents written for every accepted request, read back into rows."""
    out = run_folder(spark, "read_recommendations")
    answers = recommend.answer_requests(
        _validated(spark, folder), counters.top_counters(_outside_stats(spark, folder))
    )
    src.write_answer_documents(recommend.answer_documents(answers), out)
    return recommend.read_recommendations(src.read_answer_documents(spark, out))


# Games -------------------------------------------------------------------------------


def union_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of every stored copy, copies kept."""
    return games.participant_outcomes(_match_rows(spark, folder))


def match_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept game's teams with their stored outcome."""
    return games.match_teams(read_matches(spark, folder))


def match_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept game's participants with their champion pick."""
    return games.match_participants(read_matches(spark, folder))


def participant_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each participant with its team's outcome, teams matched within the same game only."""
    return games.participant_outcomes(read_matches(spark, folder))


def champion_results(spark: SparkSession, folder: str) -> DataFrame:
    """Champion names next to outcomes, newest catalog release; ids it lacks are dropped."""
    return games.champion_results(participant_outcomes(spark, folder), _roster(spark, folder))


def team_compositions(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's sorted picks per game and outcome, under an order-free line-up key."""
    return games.team_compositions(participant_outcomes(spark, folder))


def ingest_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check every game; store accepted games and quarantine rejected ones with the reason.

    One pass writes both tables, as the ``table=accepted`` and ``table=quarantine``
    partitions of the run's folder.
    """
    out = run_folder(spark, "ingest_match_files")
    checked = _games(spark, folder).select(*games.GAME_COLUMNS)
    table = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("quarantine")
    checked.withColumn("table", table).write.partitionBy("table").parquet(out)
    return spark.read.parquet(out).select(*games.GAME_COLUMNS)


def game_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games accepted and rejected per reason, plus match rows without a game id."""
    docs = _t(spark, folder, "match_docs")
    return games.game_reject_summary(
        _games(spark, folder), docs.where(F.col("game_id").isNull())
    )


def duplicate_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Games stored in more than one match file: the copies that must count once."""
    return games.duplicate_match_files(_t(spark, folder, "match_docs"))


def unknown_champion_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Picked champion ids the newest catalog lacks, whose names can't be shown."""
    return games.unknown_champion_ids(read_matches(spark, folder), _roster(spark, folder))


# Line-ups ----------------------------------------------------------------------------


def team_members(spark: SparkSession, folder: str) -> DataFrame:
    """The five member champions of every line-up key of an accepted game."""
    return teams.team_members(teams.game_team_keys(_games(spark, folder)))


def team_matchup_counts(spark: SparkSession, folder: str, *, target: str | None = None) -> DataFrame:
    """Matchup counts written as headerless ``loser,winner,wins`` text, read back.

    They replace what the folder ``target`` holds; without one, they go to a new folder.
    """
    out = target or run_folder(spark, "team_matchup_counts")
    src.write_team_matchups(teams.team_matchups(_games(spark, folder)), out, mode="overwrite")
    return src.read_team_matchups_text(spark, out)


def team_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins and win percentage of every line-up over accepted games."""
    return teams.team_win_rates(_games(spark, folder))


def counter_team_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every line-up that lost, the line-up that beat it most often, with names."""
    matchups = teams.team_matchups(_games(spark, folder))
    return teams.counter_team_suggestions(matchups, _roster(spark, folder))


# Champion statistics -----------------------------------------------------------------


def counter_stats_file(spark: SparkSession, folder: str) -> DataFrame:
    """Pair statistics over accepted games, written as the recommender's text file, read back."""
    out = run_folder(spark, "counter_stats_file")
    src.write_counter_stats(counters.counter_stats(_games(spark, folder)), out)
    lines = src.read_counter_stats_text(spark, out)
    return src.valid_counter_stats(lines, strict=True)  # our own file: a bad line is a fault


def counter_stats_by_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Pair statistics split by game patch, to read counters for the current patch."""
    return counters.counter_stats_by_patch(_games(spark, folder))


def champion_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Overall games, wins, win percentage and pick share of every champion."""
    return counters.champion_win_rates(_games(spark, folder), _roster(spark, folder))


def supported_counters(
    spark: SparkSession, folder: str, *, min_games: int = 30, adversary_ids: list[int] | None = None
) -> DataFrame:
    """Outside pair statistics backed by at least ``min_games`` games, for all enemies or the given ones."""
    return counters.supported_counters(_outside_stats(spark, folder), min_games, adversary_ids)


def top_counters(spark: SparkSession, folder: str, *, k: int = 5, min_games: int = 30) -> DataFrame:
    """Every enemy's ``k`` best counters by stored win percentage over at least ``min_games`` games."""
    return counters.top_counters(_outside_stats(spark, folder), k, min_games)


def counter_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, whether the best counters by earlier games go on winning."""
    return counters.counter_backtest(_games(spark, folder))


def winning_cores(spark: SparkSession, folder: str, *, min_games: int = 30) -> DataFrame:
    """How often groups of two to five champions win on one team, as whole line-ups rarely repeat."""
    return cores.winning_cores(_games(spark, folder), min_games)


def ban_suggestions(spark: SparkSession, folder: str, *, min_games: int = 30) -> DataFrame:
    """For each champion, the enemies whose ban would raise its win percentage most."""
    return counters.ban_suggestions(_games(spark, folder), min_games)


def champion_shifts(spark: SparkSession, folder: str, *, penalty: float = 20.0) -> DataFrame:
    """Days on which a champion's win rate changed, so that counters from before can be distrusted."""
    return shifts.champion_shifts(_games(spark, folder), penalty)


def play_sessions(spark: SparkSession, folder: str, *, max_gap: int = 60) -> DataFrame:
    """How players' win rate changes from game to game within one sitting."""
    return players.play_sessions(players.played_games(src.read_match_players(spark, folder)), max_gap)


def overlapping_games(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that seem to play two games at once, a sign of match files with wrong times or players."""
    return players.overlapping_games(src.read_match_players(spark, folder))


def account_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's rating from game results, allowing for the strength of team mates and opponents."""
    shared_folder(spark)
    return skill.account_skill(src.read_match_players(spark, folder))


def premade_groups(spark: SparkSession, folder: str, *, min_games: int = 5) -> DataFrame:
    """Players who keep teaming up, since practiced groups win for other reasons than their champions."""
    shared_folder(spark)
    return premade.premade_groups(premade.team_mates(src.read_match_players(spark, folder), min_games))


def steadied_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Every enemy's counters, those of rarely met pairs drawn towards the average."""
    shared_folder(spark)
    return steadied.steadied_counters(_outside_stats(spark, folder))


def counter_stats_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Pair statistics split by skill tier, since counters that work for experts may fail for beginners."""
    tiers = counters.file_tiers(_t(spark, folder, "match_tier_docs"))
    return counters.counter_stats_by_tier(_games(spark, folder), tiers)


def personal_counters(spark: SparkSession, folder: str, *, min_own_games: int = 5) -> DataFrame:
    """For every league player, the best counters among the champions that player really plays."""
    played = src.match_list_rows(src.read_played_champions(spark, folder))
    return counters.personal_counters(played, _league_accounts(spark, folder), _outside_stats(spark, folder), min_own_games)


def stats_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Outside and computed pair statistics side by side, pair by pair."""
    computed = counters.counter_stats(_games(spark, folder))
    return counters.stats_source_comparison(_outside_stats(spark, folder), computed)


# Requests ----------------------------------------------------------------------------


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests checked against the picker's rules, with their ids as numbers when accepted."""
    return _validated(spark, folder)


def request_adversaries(spark: SparkSession, folder: str, *, pad_to: int | None = None) -> DataFrame:
    """The enemies of every accepted request, numbered in ascending id order."""
    return recommend.request_adversaries(_validated(spark, folder), pad_to)


def playable_counter_team(spark: SparkSession, folder: str) -> DataFrame:
    """One team per request that can be played: a different counter for each enemy, none of them an enemy."""
    return playable.playable_counter_teams(_validated(spark, folder), _outside_stats(spark, folder))


def request_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests accepted and rejected per reason."""
    return recommend.request_reject_summary(_validated(spark, folder))


def _answer_and_store(spark: SparkSession, job: str, validated: DataFrame, stats: DataFrame) -> DataFrame:
    out = run_folder(spark, job)
    answers = recommend.answer_requests(validated, counters.top_counters(stats))
    answers.write.parquet(f"{out}/answers")
    stored = spark.read.parquet(f"{out}/answers")
    src.write_answer_documents(recommend.answer_documents(stored), f"{out}/documents")
    return stored


def answer_pick_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every saved request from the outside statistics; store rows and documents."""
    return _answer_and_store(
        spark, "answer_pick_requests", _validated(spark, folder), _outside_stats(spark, folder)
    )


def answer_requests_from_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every saved request from statistics computed once on the downloaded matches."""
    stats = counters.counter_stats(_games(spark, folder))
    return _answer_and_store(spark, "answer_requests_from_matches", _validated(spark, folder), stats)


def answer_report(spark: SparkSession, folder: str, *, image_base: str = "") -> DataFrame:
    """Answers as the results page shows them: names, image links, two-decimal percentages."""
    answers = recommend.answer_requests(
        _validated(spark, folder), counters.top_counters(_outside_stats(spark, folder))
    )
    return recommend.answer_report(answers, _roster(spark, folder), image_base)


def reports_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reports that show a champion under an old name or image."""
    answers = recommend.answer_requests(
        _validated(spark, folder), counters.top_counters(_outside_stats(spark, folder))
    )
    return recommend.reports_to_refresh(answers, _t(spark, folder, "pick_requests"), _t(spark, folder, "champion_catalog"))


# Crawl -------------------------------------------------------------------------------


def league_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """League players resolved to accounts through player files keyed by name (spaces as %20)."""
    return _league_accounts(spark, folder)


def league_game_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct games played by any league account: the matches the crawl wants."""
    return _league_games(spark, folder)


def candidate_game_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every known game id, marked by source: league match lists, featured snapshots."""
    featured = src.featured_game_ids(_t(spark, folder, "featured_game_docs"))
    return discovery.candidate_game_ids(_league_games(spark, folder), featured)


def discover_pending_downloads(spark: SparkSession, folder: str, *, api_root: str = "") -> DataFrame:
    """Everything the crawl still has to attempt, written as a list for the outside fetcher."""
    out = run_folder(spark, "discover_pending_downloads")
    pending = discovery.pending_downloads(_wanted(spark, folder), _t(spark, folder, "fetch_log"), api_root)
    pending.write.parquet(out)
    return spark.read.parquet(out)


def download_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per resource kind, wanted downloads that succeeded, failed for good or are pending."""
    return discovery.download_progress(spark, _wanted(spark, folder), _t(spark, folder, "fetch_log"))


def failed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Resources whose every attempt failed (never retried), with their last error."""
    return discovery.failed_downloads(_t(spark, folder, "fetch_log"))


def account_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct games and the span of game times per account, to size the crawl and its skew."""
    return discovery.account_game_counts(src.match_list_rows(_t(spark, folder, "match_list_entries")))


def outdated_match_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded match lists that match files prove out of date, to be fetched again."""
    lists = src.match_list_rows(_t(spark, folder, "match_list_entries"))
    return discovery.outdated_match_lists(lists, src.read_match_accounts(spark, folder))


def download_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads that got lost but won't be repeated, and documents that would be fetched again."""
    tables = [_t(spark, folder, t) for t in ("league_docs", "player_docs", "match_list_entries", "match_docs")]
    return discovery.download_audit(_t(spark, folder, "fetch_log"), discovery.stored_resources(*tables))


def crawl_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Pending match and match-list downloads, by how closely they are tied to the league's players."""
    shared_folder(spark)
    lists = src.match_lists(_t(spark, folder, "match_list_entries"))
    edges = priority.account_game_edges(lists, src.read_match_accounts(spark, folder))
    shares = priority.visit_shares(edges, _league_accounts(spark, folder))
    return priority.crawl_priority(shares, _t(spark, folder, "fetch_log"))


def player_name_matches(spark: SparkSession, folder: str, *, max_distance: int = 2) -> DataFrame:
    """League names without a player file, with the files whose names differ by case, accents, spaces or typing errors."""
    entries = src.league_entries(_t(spark, folder, "league_docs"))
    return names.player_name_matches(entries, _accounts(spark, folder), _league_accounts(spark, folder), max_distance)


def reachable_games(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl expansion from league accounts; reached games without a match file are listed."""
    shared_folder(spark)
    docs = _t(spark, folder, "match_docs")
    lists = src.match_lists(_t(spark, folder, "match_list_entries"))
    reached = discovery.reachable_games(
        _league_accounts(spark, folder), lists, discovery.game_accounts(src.read_match_accounts(spark, folder))
    )
    out = run_folder(spark, "reachable_games")
    reached.write.parquet(f"{out}/reached")
    reached = spark.read.parquet(f"{out}/reached")
    discovery.unfetched_games(reached, docs.where(F.col("game_id").isNotNull())).write.parquet(
        f"{out}/pending"
    )
    return reached


# Estimates ---------------------------------------------------------------------------


def approx_league_game_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct games of league accounts (HyperLogLog), and the exact account count.

    The sketch reads the league accounts' match-list rows as they are: repeats do not
    change a distinct-count sketch, so no exact de-duplication pass is needed.
    """
    accounts = _league_accounts(spark, folder).select("account_id").distinct()
    rows = src.match_list_rows(_t(spark, folder, "match_list_entries")).join(accounts, "account_id", "left_semi")
    estimate = estimates.approx_distinct_games(rows.select("game_id"))
    exact_accounts = accounts.agg(F.count(F.lit(1)).alias("accounts"))
    # Two one-row aggregates folded into one row without a join.
    both = estimate.unionByName(exact_accounts, allowMissingColumns=True)
    return both.agg(
        F.max("estimated_games").alias("estimated_games"),
        F.coalesce(F.max("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
    )


def approx_games_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct games per account (HyperLogLog), for skew checks on huge crawls."""
    return estimates.approx_games_per_account(src.match_list_rows(_t(spark, folder, "match_list_entries")))


def approx_champion_pair_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games and wins per champion pair from a count-min sketch: never under, at most 0.1% of all games over."""
    return estimates.approx_champion_pair_games(_games(spark, folder))


def sampled_counter_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Pair win rates over a hash sample of 10% of the games, with Wilson intervals."""
    return estimates.sampled_counter_stats(_games(spark, folder))


# Learned ------------------------------------------------------------------------------


def draft_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out games scored by a draft model trained on the other accepted games."""
    from pickwise.operators import draft_model

    return draft_model.draft_win_model(_games(spark, folder))


def learned_counter_picks(spark: SparkSession, folder: str) -> DataFrame:
    """The model's best pick against every accepted request's enemy line-up."""
    from pickwise.operators import draft_model

    return draft_model.learned_counter_picks(
        spark, _games(spark, folder), _validated(spark, folder), _roster(spark, folder)
    )


def answer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where the outside statistics leave requested enemies without counters."""
    stats = _outside_stats(spark, folder)
    answers = recommend.answer_requests(_validated(spark, folder), counters.top_counters(stats))
    supported = counters.supported_counters(stats)
    return recommend.answer_coverage(answers, supported, _roster(spark, folder))


def fetch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late match files arrive per week of play: delay percentiles and late share."""
    return games.fetch_lag(_t(spark, folder, "match_docs"))
