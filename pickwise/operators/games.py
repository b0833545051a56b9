"""Games: one kept copy per game, participant outcomes, line-ups and the acceptance checks.

A game can be stored in several match files. The kept copy is the one fetched last (then
the greatest file name). The checks run on every copy before the copies are reduced, so
the one shuffle on ``game_id`` carries only the slim checked rows.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import TEAM_SIZE, is_champion_id, team_key, utc_day

GAME_COLUMNS = [
    "game_id",
    "game_creation",
    "queue_id",
    "reject_reason",
    "winner_key",
    "loser_key",
    "winner_ids",
    "loser_ids",
]


def keep_latest_copy(rows: DataFrame, key: str = "game_id") -> DataFrame:
    """One row per ``key``: the latest ``fetched_at``, then the greatest ``source_file``.

    ``row_number() == 1`` over this window plans as a group limit that also runs before
    the shuffle: each task keeps one copy per game, so even a game stored in a third of
    all files reaches the shuffle as at most one row per task, never as one huge group.
    Ties in (fetched_at, source_file) are the same file read twice, identical rows.
    """
    order = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("source_file").desc())
    return rows.withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")


def read_matches(rows: DataFrame) -> DataFrame:
    """Match rows (see ``sources.match_rows``) reduced to one copy per game.

    Teams keep (teamId, win) and picks (teamId, championId), element order and nulls kept.
    """
    picks = F.transform(
        "participants",
        lambda p: F.struct(p["teamId"].alias("teamId"), p["championId"].alias("championId")),
    )
    return keep_latest_copy(rows).select(
        "game_id",
        "source_file",
        "fetched_at",
        "game_creation",
        "queue_id",
        "teams",
        picks.alias("participants"),
    )


def match_teams(games: DataFrame) -> DataFrame:
    """One row per teams element: game_id, team_id and win exactly as stored."""
    return games.select("game_id", F.inline("teams")).select(
        "game_id", F.col("teamId").alias("team_id"), "win"
    )


def match_participants(games: DataFrame) -> DataFrame:
    """One row per participant: game_id, team_id and champion_id (nulls kept)."""
    return games.select("game_id", F.inline("participants")).select(
        "game_id", F.col("teamId").alias("team_id"), F.col("championId").alias("champion_id")
    )


def participant_outcomes(games: DataFrame) -> DataFrame:
    """Each participant with the outcome of each team of the same game with its teamId.

    The match happens inside the row, so teams are never paired across games and no
    shuffle is needed.
    """
    picks = games.select("game_id", "teams", F.explode("participants").alias("p"))
    return picks.select(
        "game_id",
        F.col("p.teamId").alias("team_id"),
        F.col("p.championId").alias("champion_id"),
        F.explode(F.filter("teams", lambda t: t["teamId"] == F.col("p.teamId"))).alias("t"),
    ).select("game_id", "team_id", "champion_id", F.col("t.win").alias("win"))


def champion_results(outcomes: DataFrame, roster: DataFrame) -> DataFrame:
    """Each pick's champion name next to its outcome; repeats kept, unknown ids dropped.

    The roster is one catalog release (a bounded table) and is broadcast.
    """
    names = F.broadcast(roster.select("champion_id", "name"))
    return outcomes.join(names, "champion_id", "inner").select("name", "win")


def team_compositions(outcomes: DataFrame) -> DataFrame:
    """Each (game, team, outcome) group's sorted picks and its line-up key.

    The key is null unless the group has exactly five participants, all valid ids.
    Input partitioned on ``game_id`` (as ``read_matches`` leaves it) needs no new shuffle.
    """
    grouped = outcomes.groupBy("game_id", "team_id", "win").agg(
        F.sort_array(F.collect_list("champion_id")).alias("champion_ids"),
        F.count(F.lit(1)).alias("_members"),
    )
    return grouped.select(
        "game_id",
        "team_id",
        "win",
        "champion_ids",
        F.when(F.col("_members") == TEAM_SIZE, team_key(F.col("champion_ids"))).alias("team_key"),
    )


def game_results(compositions: DataFrame) -> DataFrame:
    """Pair each game's line-ups as (loser, winner) from a compositions table.

    ``compositions`` has one row per (game_id, team_id, win) with ``champion_ids`` and
    ``team_key`` (see ``team_compositions``). reject_reason is the first of
    ``team_count`` (not two rows of different teams), ``winner_count`` (not exactly one
    "Win") and ``bad_team`` (a side without a key). A table partitioned on ``game_id``
    needs no new shuffle. Teams without picks have no composition row, so such a game
    counts as ``team_count`` here.
    """
    sides = compositions.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("team_id").alias("_teams"),
        F.sum(_is_win(F.struct(F.col("win").alias("win"))).cast("int")).alias("_winners"),
        F.max(F.when(F.col("win") == "Win", F.struct("team_key", "champion_ids"))).alias("_w"),
        F.max(F.when(~_is_win(F.struct(F.col("win").alias("win"))), F.struct("team_key", "champion_ids"))).alias("_l"),
    )
    reason = (
        F.when((F.col("_rows") != 2) | (F.col("_teams") != 2), F.lit("team_count"))
        .when(F.col("_winners") != 1, F.lit("winner_count"))
        .when(F.col("_w.team_key").isNull() | F.col("_l.team_key").isNull(), F.lit("bad_team"))
    )
    checked = sides.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return checked.select(
        "game_id",
        F.when(ok, F.col("_l.team_key")).alias("loser_key"),
        F.when(ok, F.col("_w.team_key")).alias("winner_key"),
        F.when(ok, F.col("_l.champion_ids")).alias("loser_ids"),
        F.when(ok, F.col("_w.champion_ids")).alias("winner_ids"),
        "reject_reason",
    )


def _is_win(team: Column) -> Column:
    return F.coalesce(team["win"] == F.lit("Win"), F.lit(False))


def _side_ok(ids: Column) -> Column:
    return F.coalesce((F.size(ids) == TEAM_SIZE) & F.forall(ids, is_champion_id), F.lit(False))


def check_games(rows: DataFrame) -> DataFrame:
    """Per copy: ``reject_reason`` and, for accepted copies, sorted ids and line-up keys.

    reject_reason is the first failing check: ``team_count`` unless exactly two teams with
    different teamId; ``winner_count`` unless exactly one has win "Win" (case-sensitive,
    anything else loses); ``bad_team`` unless both teamIds have five picks, all in 1-999.
    Each side's picks are filtered once; ids come out by field access and are sorted
    natively, which keeps the per-row work to two filters and two range checks.
    """
    first = F.try_element_at("teams", F.lit(1))
    second = F.try_element_at("teams", F.lit(2))
    sides = rows.select(
        "*",
        first.alias("_t1"),
        second.alias("_t2"),
    ).select(
        "*",
        F.filter("participants", lambda p: p["teamId"] == F.col("_t1.teamId"))["championId"].alias("_ids1"),
        F.filter("participants", lambda p: p["teamId"] == F.col("_t2.teamId"))["championId"].alias("_ids2"),
    )
    t1, t2 = F.col("_t1"), F.col("_t2")
    two_teams = F.coalesce((F.size("teams") == 2) & (t1["teamId"] != t2["teamId"]), F.lit(False))
    one_winner = _is_win(t1).cast("int") + _is_win(t2).cast("int") == 1
    reason = (
        F.when(~two_teams, F.lit("team_count"))
        .when(~one_winner, F.lit("winner_count"))
        .when(~(_side_ok(F.col("_ids1")) & _side_ok(F.col("_ids2"))), F.lit("bad_team"))
    )
    checked = sides.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    first_won = _is_win(t1)
    winner_ids = F.when(accepted, F.sort_array(F.when(first_won, F.col("_ids1")).otherwise(F.col("_ids2"))))
    loser_ids = F.when(accepted, F.sort_array(F.when(first_won, F.col("_ids2")).otherwise(F.col("_ids1"))))
    return (
        checked.withColumn("winner_ids", winner_ids)
        .withColumn("loser_ids", loser_ids)
        .withColumn("winner_key", team_key(F.col("winner_ids")))
        .withColumn("loser_key", team_key(F.col("loser_ids")))
        .drop("_t1", "_t2", "_ids1", "_ids2")
    )


def ingest_games(rows: DataFrame) -> DataFrame:
    """One checked row per game from its kept copy (the columns of ``GAME_COLUMNS``).

    ``fetched_at`` and ``source_file`` of the kept copy stay on the row so that stores
    can later decide whether a newer copy replaces it.
    """
    slim = check_games(rows).select(
        *GAME_COLUMNS, "fetched_at", "source_file", "game_version"
    )
    return keep_latest_copy(slim)


def game_reject_summary(games: DataFrame, rows_without_id: DataFrame) -> DataFrame:
    """Games per outcome ('accepted' or the reason), plus match rows lacking a game id."""
    per_reason = games.groupBy(
        F.coalesce("reject_reason", F.lit("accepted")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("games"))
    missing = rows_without_id.groupBy(F.lit("no_game_id").alias("reason")).agg(
        F.count(F.lit(1)).alias("games")
    )
    return per_reason.unionByName(missing)


def duplicate_match_files(docs: DataFrame) -> DataFrame:
    """Games stored in two or more distinct files, with the span of their fetch times."""
    return (
        docs.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .where(F.col("files") >= 2)
    )


def unknown_champion_ids(games: DataFrame, known: DataFrame) -> DataFrame:
    """Picked champion ids absent from ``known`` (a catalog roster), with games and picks."""
    picks = match_participants(games).where(F.col("champion_id").isNotNull())
    unknown = picks.join(
        F.broadcast(known.select("champion_id").distinct()), "champion_id", "left_anti"
    )
    return unknown.groupBy("champion_id").agg(
        F.count_distinct("game_id").alias("games"), F.count(F.lit(1)).alias("picks")
    )


LATE_AFTER_HOURS = 7 * 24


def fetch_lag(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How late match files arrive, per week of play (weeks start on Monday, UTC).

    For each match file, re-fetched copies included: hours from game creation to fetch. Per week: files,
    approximate 50th, 90th and 99th percentiles (rank error at most 1/``accuracy`` of the
    week's files), the maximum, and the share fetched more than a week after play.
    Percentile sketches merge partially on each task, so a busy week never gathers its
    values in one place.
    """
    lag = (F.unix_micros("fetched_at") - F.unix_micros("game_creation")) / F.lit(3_600_000_000.0)
    week = F.trunc(utc_day(F.col("game_creation")), "week")
    files = docs.select("source_file", "fetched_at", "game_creation").distinct()
    rows = files.select(week.alias("week"), lag.alias("lag_hours"))
    quantiles = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("files"),
        quantiles.alias("_q"),
        F.max("lag_hours").alias("max_hours"),
        F.avg((F.col("lag_hours") > LATE_AFTER_HOURS).cast("double")).alias("late_share"),
    )
    return agg.select(
        "week",
        "files",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
        "max_hours",
        "late_share",
    )
