"""Days on which a champion's win rate changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import utc_day


def periods(games: np.ndarray, wins: np.ndarray, penalty: float) -> list[int]:
    """Where the periods begin that divide successive days at the least cost.

    A period costs what its days' results deviate from one common win rate (twice the negative
    log-likelihood), plus ``penalty``. The best division up to each day is found from those up to earlier days.
    """
    g, w = (np.concatenate([[0.0], np.cumsum(x)]) for x in (games, wins))
    best, begins = np.zeros(len(g)), np.zeros(len(g), int)
    for end in range(1, len(g)):
        n, won = g[end] - g[:end], w[end] - w[:end]
        lost = n - won
        fit = won * np.log(np.where(won > 0, won / n, 1)) + lost * np.log(np.where(lost > 0, lost / n, 1))
        cost = best[:end] - 2 * fit + penalty
        begins[end] = cost.argmin()
        best[end] = cost[begins[end]]
    found, at = [], len(games)
    while at:
        at = int(begins[at])
        found.append(at)
    return found[::-1]


def champion_shifts(games: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Periods of steady win rate of each champion in accepted ``games``, with the change to the one before.

    A greater ``penalty`` gives fewer periods. Games are counted by champion and day first, so what a
    task gets of a champion is a row for each day.
    """
    sides = F.array(
        F.struct(F.array_distinct("winner_ids").alias("ids"), F.lit(1).alias("won")),
        F.struct(F.array_distinct("loser_ids").alias("ids"), F.lit(0).alias("won")),
    )
    teams = games.where(F.col("reject_reason").isNull()).select(utc_day(F.col("game_creation")).alias("day"), F.explode(sides).alias("side"))
    daily = teams.select("day", F.explode("side.ids").alias("champion_id"), "side.won").groupBy("champion_id", "day")
    daily = daily.agg(F.count("*").alias("games"), F.sum("won").alias("wins"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        begins = periods(days["games"].to_numpy(float), days["wins"].to_numpy(float), penalty)
        days["period"] = np.searchsorted(begins, np.arange(len(days)), "right")
        return days

    divided = daily.groupBy("champion_id").applyInPandas(divide, "champion_id bigint, day date, games bigint, wins bigint, period int")
    found = divided.groupBy("champion_id", "period").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )
    found = found.withColumn("win_pct", F.lit(100.0) * F.col("wins") / F.col("games"))
    change = F.col("win_pct") - F.lag("win_pct").over(Window.partitionBy("champion_id").orderBy("start_day"))
    return found.withColumn("change", change).drop("period")
