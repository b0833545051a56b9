"""What single accounts did: sittings of several games, and games that can't both have been played.

The inputs are match rows with accounts and durations (``sources.read_match_players``). A game
lasts from its creation for its duration; a negative duration counts as none. Times are compared
in microseconds, so days and time zones don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.games import check_games, keep_latest_copy


def _span(start: str = "game_creation") -> tuple[Column, Column]:
    begin = F.unix_micros(start)
    return begin, begin + F.greatest(F.coalesce("game_duration", F.lit(0)), F.lit(0)).cast("bigint") * 1_000_000


def played_games(docs: DataFrame) -> DataFrame:
    """One row per accepted game and account that played it: ``start`` and ``end`` in microseconds, and ``won``.

    Accounts listed on both teams didn't play; those listed twice on one played once.
    """
    winner = F.filter("teams", lambda t: t["win"] == F.lit("Win"))[0]["teamId"]
    checked = check_games(docs.where(F.col("game_id").isNotNull())).withColumn("winner", F.when(F.col("reject_reason").isNull(), winner))
    # Copies are sorted to find the latest, so they carry account ids alone and not whole participants.
    won = F.array_compact(F.filter("participants", lambda p: p["teamId"] == F.col("winner"))["accountId"])
    lost = F.array_compact(F.filter("participants", lambda p: p["teamId"] != F.col("winner"))["accountId"])
    copies = checked.select(
        "game_id", "fetched_at", "source_file", "game_creation", "game_duration", "reject_reason", won.alias("winners"), lost.alias("losers")
    )
    games = keep_latest_copy(copies).where(F.col("reject_reason").isNull())
    start, end = _span()
    sides = F.array(
        F.struct(F.array_except("winners", "losers").alias("accounts"), F.lit(True).alias("won")),
        F.struct(F.array_except("losers", "winners").alias("accounts"), F.lit(False).alias("won")),
    )
    played = games.select("game_id", start.alias("start"), end.alias("end"), F.inline(sides))
    return played.select("game_id", F.explode("accounts").alias("account_id"), "start", "end", "won")


def play_sessions(played: DataFrame, max_gap: int = 60) -> DataFrame:
    """How often the first, second, third ... game of a sitting is won, over all accounts.

    A sitting ends when a game begins more than ``max_gap`` minutes after all earlier ones of the account ended.
    """
    in_order = Window.partitionBy("account_id").orderBy("start", "game_id")
    ended = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > ended + max_gap * 60_000_000, F.lit(True))
    numbered = played.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    number = F.row_number().over(Window.partitionBy("account_id", "session").orderBy("start", "game_id"))
    counted = numbered.select(number.cast("bigint").alias("game_no"), "won").groupBy("game_no")
    counted = counted.agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    return counted.select("game_no", "games", "wins", (F.lit(100.0) * F.col("wins") / F.col("games")).alias("win_pct"))


def overlapping_games(docs: DataFrame) -> DataFrame:
    """Games of an account that overlap others of its games, and how many.

    All stored games count, accepted or not. Games that only touch don't overlap. The games that
    overlap one are those that began before its end, less those that had ended by its start. Both are
    running counts over the account's starts and ends in order of time, so no pairs are made.
    """
    copies = docs.where(F.col("game_id").isNotNull()).select(
        "game_id", "fetched_at", "source_file", "game_creation", "game_duration", F.array_distinct("participants.accountId").alias("accounts")
    )
    start, end = _span()
    games = keep_latest_copy(copies).select("game_id", start.alias("start"), end.alias("end"), F.explode("accounts").alias("account_id"))
    at = F.array(F.struct(F.col("start").alias("time"), F.lit(True).alias("opens")), F.struct(F.col("end").alias("time"), F.lit(False).alias("opens")))
    events = games.where("account_id is not null").select("*", F.explode(at).alias("at")).select("account_id", "game_id", "start", "end", "at.*")
    by_time = Window.partitionBy("account_id").orderBy("time")
    begun = F.count_if("opens").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    ended = F.count_if(~F.col("opens")).over(by_time.rangeBetween(Window.unboundedPreceding, 0))
    # Games without length at one moment have ended, but not begun before it.
    empty = F.count_if(F.col("opens") & (F.col("start") == F.col("end"))).over(by_time.rangeBetween(0, 0))
    counted = events.select(
        "account_id", "game_id", "start", "end",
        F.when(F.col("opens"), F.when(F.col("start") == F.col("end"), empty).otherwise(0) - ended).otherwise(begun).alias("n"),
    )
    total = counted.groupBy("account_id", "game_id", "start", "end").agg(F.sum("n").alias("n"))
    itself = (F.col("start") < F.col("end")).cast("int")
    return total.withColumn("overlaps", F.col("n") - itself).where("overlaps > 0").select(
        "account_id", "game_id", F.timestamp_micros("start").alias("game_start"), F.timestamp_micros("end").alias("game_end"), "overlaps"
    )
