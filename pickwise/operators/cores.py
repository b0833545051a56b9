"""How often groups of champions on one team win."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions import KEY_BASE, TEAM_SIZE


def _core_key(places: tuple[int, ...]) -> Column:
    """The ids at these places of ``ids`` as digits; null when the team has fewer ids."""
    key = F.get("ids", F.lit(places[0]))
    for place in places[1:]:
        key = key * KEY_BASE + F.get("ids", F.lit(place))
    return key


def winning_cores(games: DataFrame, min_games: int = 30) -> DataFrame:
    """Games and wins of every group of two to five different champions that played on one team.

    A team counts for all groups within it, 26 for five champions. They are counted in the
    task that reads the game before anything is sent. Groups with fewer than ``min_games`` are left out.
    """
    sides = (("winner_ids", 1), ("loser_ids", 0))
    teams = games.where(F.col("reject_reason").isNull()).select(
        F.inline(F.array(*(F.struct(F.array_distinct(ids).alias("ids"), F.lit(won).alias("won")) for ids, won in sides)))
    )
    groups = [places for size in range(2, TEAM_SIZE + 1) for places in combinations(range(TEAM_SIZE), size)]
    counted = (
        teams.select(F.explode(F.array_compact(F.array(*map(_core_key, groups)))).alias("core_key"), "won")
        .groupBy("core_key")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("won").cast("bigint").alias("wins"))
        .where(F.col("games") >= min_games)
    )
    digits = F.array(*(F.floor(F.col("core_key") / KEY_BASE**i) % KEY_BASE for i in reversed(range(TEAM_SIZE))))
    return counted.select(
        "core_key",
        F.filter(digits, lambda x: x > 0).alias("champion_ids"),
        "games",
        "wins",
        (F.lit(100.0) * F.col("wins") / F.col("games")).alias("win_pct"),
    )
