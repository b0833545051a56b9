"""The best counters as they stood at each midnight, from all copies of games and when they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import utc_day
from pickwise.operators.counters import fold_both_ways, winner_pairs, with_win_pct


def counted_copies(copies: DataFrame, days: DataFrame) -> DataFrame:
    """The copies that count at some midnight (UTC): ``day`` is the first one, ``until`` the first at which another does.

    At each midnight, a game's copy fetched last before it counts, then the greatest file name. Only midnights from the
    first to the last ``stats_day`` of ``days`` are told apart: all that was fetched earlier counts from the first.
    """
    first, last = days.agg(F.min("stats_day")).scalar(), days.agg(F.max("stats_day")).scalar()
    day = F.date_add(utc_day(F.col("fetched_at")), 1)
    copies = copies.where(day <= last)
    day = F.greatest(day, first)
    order = Window.partitionBy("game_id", "day").orderBy(F.desc("fetched_at"), F.desc("source_file"))
    last = copies.withColumn("day", day).withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")
    return last.withColumn("until", F.lead("day").over(Window.partitionBy("game_id").orderBy("day")))


def daily_top_counters(copies: DataFrame, days: DataFrame, k: int = 5, min_games: int = 30) -> DataFrame:
    """For each ``stats_day`` of ``days``, every enemy's ``k`` best counters by the files fetched before that day began.

    ``copies`` are checked copies of games (see ``plans.store``). A copy adds its pairs on the
    first midnight at which it counts and takes them back when a later copy replaces it, so all
    days together cost one pass over the games. What is expanded by day are pairs, not games.
    """
    counted = counted_copies(copies, days)
    steps = F.array(F.struct(F.col("day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    signed = counted.select("reject_reason", "winner_ids", "loser_ids", F.explode(steps).alias("step"))
    signed = signed.select("reject_reason", "winner_ids", "loser_ids", "step.*").where(F.col("day").isNotNull())
    pair = ["adversary_id", "champion_id"]
    beaten = winner_pairs(signed, "day", "sign").groupBy("day", *pair).agg(F.sum("sign").alias("beaten"))
    changes = fold_both_ways(beaten.where("beaten != 0"), "day")

    in_order = Window.partitionBy(*pair).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    last = days.agg(F.max("stats_day")).scalar()
    totals = changes.select(
        *pair,
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last).alias("last"),
        F.sum("wins").over(so_far).alias("wins"),
        F.sum("games").over(so_far).alias("games"),
    ).where(F.col("games") >= min_games)
    held = F.when(F.col("day") <= F.col("last"), F.sequence("day", "last"))
    daily = totals.select(F.explode(held).alias("stats_day"), *pair, "wins", "games")
    daily = with_win_pct(daily.join(days.select("stats_day").distinct(), "stats_day", "left_semi"))
    order = Window.partitionBy("stats_day", "adversary_id").orderBy(F.desc("win_pct"), F.desc("games"), "champion_id")
    best = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("stats_day", "adversary_id", "rank", "champion_id", "win_pct", "wins", "games")
