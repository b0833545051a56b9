"""Approximate and sampled statistics for quick looks at very large match and crawl sets.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): partial sketches merge on
the map side, so a hot key never gathers its values in one task. Pair games use a
count-min sketch built from two small aggregations: its size is fixed by its width and
depth, never by the data, and sketches of separate batches add up cell by cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.counters import counter_stats

# Relative standard error of a single total, and the size of an account's sketch: 2^13 cells give about 1%.
TOTAL_RSD = 0.005
SKETCH_LOG_K = 13

# Count-min sketch shape: the overestimate of a cell exceeds 0.1% of the total with
# probability at most 1000 / WIDTH (about 1.5%) per row, and DEPTH independent rows must
# all exceed it, so a pair misses the bound with probability about 1e-9.
SKETCH_WIDTH = 1 << 16
SKETCH_DEPTH = 5


def approx_distinct_games(game_ids: DataFrame, rsd: float = TOTAL_RSD) -> DataFrame:
    return game_ids.agg(F.approx_count_distinct("game_id", rsd).cast("double").alias("estimated_games"))


def approx_games_per_account(match_list_rows: DataFrame) -> DataFrame:
    """Estimated distinct games of each account.

    These sketches hold the few games of most accounts as a short list and grow only with the
    number of games, so millions of accounts take little room.
    """
    sketch = F.hll_sketch_agg("game_id", F.lit(SKETCH_LOG_K))
    return match_list_rows.groupBy("account_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_games"))


def _cells(width: int, depth: int):
    return F.array(
        *[
            F.struct(
                F.lit(row).alias("row"),
                F.pmod(F.xxhash64(F.lit(row), "adversary_id", "champion_id"), F.lit(width)).alias("cell"),
            )
            for row in range(depth)
        ]
    )


def pair_games_sketch(pairs: DataFrame, width: int = SKETCH_WIDTH, depth: int = SKETCH_DEPTH) -> DataFrame:
    """Count-min sketch of counted pairs, (row, cell, games, wins); sketches of several batches add up."""
    hits = pairs.select(F.explode(_cells(width, depth)).alias("c"), "games", "wins")
    return hits.groupBy("c.row", "c.cell").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))


def approx_champion_pair_games(
    games: DataFrame, width: int = SKETCH_WIDTH, depth: int = SKETCH_DEPTH
) -> DataFrame:
    """Estimated games and wins of every pair present, never below the exact values.

    Games are expanded and counted by pair once; the sketch and the list of pairs both come
    from those counts. The sketch has at most ``width`` x ``depth`` rows, so it is broadcast.
    """
    pairs = counter_stats(games).select("adversary_id", "champion_id", "games", "wins")
    sketch = pair_games_sketch(pairs, width, depth)
    lookups = pairs.select("adversary_id", "champion_id", F.explode(_cells(width, depth)).alias("c")).select(
        "adversary_id", "champion_id", "c.row", "c.cell"
    )
    hits = lookups.join(F.broadcast(sketch), ["row", "cell"], "inner")
    return hits.groupBy("adversary_id", "champion_id").agg(
        F.min("games").cast("double").alias("estimated_games"),
        F.min("wins").cast("double").alias("estimated_wins"),
    )


def sampled_games(games: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of games decided by a hash of the game id.

    The same game is always in or out for a given seed, so a retried task or a rerun
    samples exactly the same games.
    """
    threshold = int(round(fraction * 1_000_000))
    draw = F.pmod(F.xxhash64(F.lit(seed), "game_id"), F.lit(1_000_000))
    return games.where(draw < threshold)


def sampled_counter_stats(games: DataFrame, fraction: float = 0.1, seed: int = 17, z: float = 1.96) -> DataFrame:
    """Pair win rates over a sample of games, with a Wilson interval and scaled-up counts."""
    agg = counter_stats(sampled_games(games, fraction, seed)).select(
        "adversary_id",
        "champion_id",
        F.col("games").alias("sampled_games"),
        F.col("wins").alias("sampled_wins"),
    )
    n = F.col("sampled_games").cast("double")
    p = F.col("sampled_wins") / n
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    spread = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    return agg.select(
        "adversary_id",
        "champion_id",
        "sampled_games",
        "sampled_wins",
        (F.lit(100.0) * p).alias("win_pct"),
        # The interval always holds p; least/greatest only absorb rounding at p = 0 or 1.
        (F.lit(100.0) * F.least(centre - spread, p)).alias("win_pct_low"),
        (F.lit(100.0) * F.greatest(centre + spread, p)).alias("win_pct_high"),
        (n / F.lit(fraction)).alias("estimated_games"),
    )
