"""Counters ranked fairly even when a pair rarely met.

Each pair's chance to win is taken as drawn from one beta distribution, fitted to all pairs. A pair's
percentage is then drawn towards the average, the more the fewer games it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.counters import outside_pair_stats

_SHIFT = 8  # Beyond this, the series below are exact to ten digits.


def _digamma(x: Column) -> Column:
    y = x + _SHIFT
    series = F.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return series - sum((1 / (x + i) for i in range(_SHIFT)), F.lit(0.0))


def _trigamma(x: Column) -> Column:
    y = x + _SHIFT
    series = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    return series + sum((1 / (x + i) ** 2 for i in range(_SHIFT)), F.lit(0.0))


def fit_prior(pairs: DataFrame, tolerance: float = 1e-3, max_steps: int = 1000) -> tuple[float, float] | None:
    """The parameters a and b that make all pairs' wins most likely; None if no finite ones are best.

    Pairs with equal counts are summed up first. Each step is one pass that brings six sums to the driver:
    a Newton step on the logarithms where the likelihood curves down, else a fixed-point step, which never lowers it.
    """
    counts = pairs.groupBy("wins", "games").agg(F.count("*").alias("n")).checkpoint()
    wins, games, n = F.col("wins").cast("double"), F.col("games").cast("double"), F.col("n")
    total = counts.agg(F.sum(n * wins).alias("wins"), F.sum(n * games).alias("games")).first()
    if not total.games or not 0 < total.wins < total.games:
        return None
    mean = total.wins / total.games
    # Without more spread than equal chances give, the best prior is a single point.
    spread = wins * (wins - 1) / mean + (games - wins) * (games - wins - 1) / (1 - mean) - games * (games - 1)
    if counts.agg(F.sum(n * spread)).first()[0] <= 1e-9 * total.games:
        return None
    a, b = 10 * mean, 10 * (1 - mean)
    for _ in range(max_steps):
        terms = []
        for count, start in ((wins, a), (games - wins, b), (games, a + b)):
            for function in (_digamma, _trigamma):
                terms.append(F.sum(n * (function(count + start) - function(F.lit(start)))))
        won, won_bend, lost, lost_bend, played, played_bend = counts.agg(*terms).first()
        # Slopes and curvature by log a and log b.
        slope_a, slope_b = a * (won - played), b * (lost - played)
        aa, bb, ab = a * a * (won_bend - played_bend) + slope_a, b * b * (lost_bend - played_bend) + slope_b, -a * b * played_bend
        det = aa * bb - ab * ab
        newton = aa < 0 and det > 0
        if newton:
            step_a, step_b = (ab * slope_b - bb * slope_a) / det, (ab * slope_a - aa * slope_b) / det
            longest = max(abs(step_a), abs(step_b), 1.0)
            step_a, step_b = step_a / longest, step_b / longest
        else:
            step_a, step_b = math.log(won / played), math.log(lost / played)
        a, b = a * math.exp(step_a), b * math.exp(step_b)
        # The error left after a Newton step is about its square.
        if (newton and max(abs(step_a), abs(step_b)) < tolerance) or a + b < 1e-6:
            return a, b
        if a + b > 1e9:
            return None
    raise RuntimeError(f"the prior did not settle in {max_steps} steps")


def steadied_counters(stats: DataFrame) -> DataFrame:
    """Every enemy's counters by their steadied win percentage, however few their games.

    Lines without games, or with more wins than games, are left out; of several lines of a pair, the one with most games counts.
    """
    pairs = outside_pair_stats(stats.where("games > 0 and wins between 0 and games"))
    prior = fit_prior(pairs)
    if prior:
        a, b = prior
        steadied = F.lit(100.0) * (F.col("wins") + a) / (F.col("games") + (a + b))
    else:
        steadied = F.lit(100.0) * pairs.agg(F.sum("wins") / F.sum("games")).scalar()
    order = Window.partitionBy("adversary_id").orderBy(F.desc("steadied_pct"), F.desc("games"), "champion_id")
    return pairs.withColumn("steadied_pct", steadied).select(
        "adversary_id", "champion_id", F.row_number().over(order).alias("rank"), "steadied_pct",
        (F.lit(100.0) * F.col("wins") / F.col("games")).alias("win_pct"), "wins", "games",
    )
