"""Champion-against-champion statistics and the counters drawn from them.

For an accepted game with winner ids W and loser ids L (each side's repeats removed), every
c in W and a in L give the pair (adversary a, champion c) a game and a win, and the pair
(adversary c, champion a) a game. So ``wins`` always belongs to ``champion_id``, and
games(a, b) = games(b, a) = wins(a, b) + wins(b, a).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import MAX_CHAMPION_ID, MIN_CHAMPION_ID, patch_of, utc_day

STAT_COLUMNS = ["adversary_id", "champion_id", "win_pct", "wins", "games"]


def winner_pairs(games: DataFrame, *keep: str) -> DataFrame:
    """One row per accepted game, winner pick c and loser pick a: (adversary a, champion c).

    Each side's repeats are removed first. Only this direction is expanded (25 rows per
    game, by two generators in the scan's stage); the other direction follows from the
    aggregated counts, see ``fold_both_ways``.
    """
    accepted = games.where(F.col("reject_reason").isNull()).select(
        *keep, F.array_distinct("winner_ids").alias("_won"), F.array_distinct("loser_ids").alias("_lost")
    )
    return accepted.select(*keep, F.explode("_won").alias("champion_id"), "_lost").select(
        *keep, F.explode("_lost").alias("adversary_id"), "champion_id"
    )


def fold_both_ways(beaten: DataFrame, *keys: str, count: str = "beaten") -> DataFrame:
    """Pair statistics from counts of champion c beating adversary a (column ``count``).

    Each count n adds n wins and n games to (a, c) and n games to (c, a). The input has
    at most one row per pair (999 x 999), so this second aggregation is small.
    """
    n = F.col(count)
    both = beaten.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("adversary_id"), F.col("champion_id"), n.alias("wins"), n.alias("games")),
                F.struct(
                    F.col("champion_id").alias("adversary_id"),
                    F.col("adversary_id").alias("champion_id"),
                    (n * 0).alias("wins"),
                    n.alias("games"),
                ),
            )
        ),
    )
    return both.groupBy(*keys, "adversary_id", "champion_id").agg(
        F.sum("wins").cast("bigint").alias("wins"), F.sum("games").cast("bigint").alias("games")
    )


def pair_rows(games: DataFrame, *keep: str) -> DataFrame:
    """Both directions at row level: per game and ordered pair, ``win`` 1 or 0 (50 rows a game)."""
    both = F.array(
        F.struct(F.col("adversary_id"), F.col("champion_id"), F.lit(1).alias("win")),
        F.struct(
            F.col("champion_id").alias("adversary_id"), F.col("adversary_id").alias("champion_id"), F.lit(0).alias("win")
        ),
    )
    return winner_pairs(games, *keep).select(*keep, F.inline(both))


def with_win_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("win_pct", F.lit(100.0) * F.col("wins") / F.col("games"))


def counter_stats(games: DataFrame) -> DataFrame:
    """Games met and wins for every ordered champion pair over the accepted games."""
    beaten = winner_pairs(games).groupBy("adversary_id", "champion_id").agg(F.count(F.lit(1)).alias("beaten"))
    return with_win_pct(fold_both_ways(beaten)).select(*STAT_COLUMNS)


def counter_stats_by_patch(games: DataFrame) -> DataFrame:
    """``counter_stats`` split by game patch (the first two fields of the game version)."""
    patched = games.withColumn("patch", patch_of(F.col("game_version")))
    beaten = winner_pairs(patched, "patch").groupBy("patch", "adversary_id", "champion_id").agg(
        F.count(F.lit(1)).alias("beaten")
    )
    return with_win_pct(fold_both_ways(beaten, "patch")).select(
        "patch", "adversary_id", "champion_id", "wins", "games", "win_pct"
    )


def supported_counters(
    stats: DataFrame, min_games: int = 30, adversary_ids: list[int] | None = None
) -> DataFrame:
    """Pairs with at least ``min_games`` games, optionally for the given enemies only."""
    kept = stats.where(F.col("games") >= min_games)
    if adversary_ids is not None:
        kept = kept.where(F.col("adversary_id").isin(list(adversary_ids)))
    return kept


def top_counters(stats: DataFrame, k: int = 5, min_games: int = 30) -> DataFrame:
    """Per enemy, its ``k`` best counters among pairs with at least ``min_games`` games.

    Identical statistic rows count once. Ranking: win_pct desc, games desc, champion_id;
    differing lines of one pair that tie on all three are ordered by wins, so the ranks
    are the same in every recomputation. The row-number filter plans as a window group
    limit, so each task keeps only its local top ``k`` per enemy before the shuffle.
    """
    candidates = supported_counters(stats.distinct(), min_games)
    order = Window.partitionBy("adversary_id").orderBy(
        F.col("win_pct").desc(), F.col("games").desc(), F.col("champion_id").asc(), F.col("wins").desc()
    )
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("adversary_id", "rank", "champion_id", "win_pct", "wins", "games")


def counter_backtest(games: DataFrame, k: int = 5, min_games: int = 30) -> DataFrame:
    """For each month, the best counters by the games of all earlier months, and how they did in it.

    A month is that of the game's creation in UTC. Games are counted by month and pair once; all else works on those counts.
    """
    month = F.trunc(utc_day(F.col("game_creation")), "month")
    pair = ["adversary_id", "champion_id"]
    beaten = winner_pairs(games.withColumn("month", month), "month").groupBy("month", *pair).agg(F.count(F.lit(1)).alias("beaten"))
    monthly = fold_both_ways(beaten, "month")
    by_month = Window.partitionBy(*pair).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    # A pair's totals hold from the next month to that of its next game, or to the last of all.
    totals = monthly.select(
        *pair,
        F.add_months("month", 1).alias("first"),
        F.lead("month").over(by_month).alias("next"),
        F.sum("games").over(so_far).alias("past_games"),
        (F.lit(100.0) * F.sum("wins").over(so_far) / F.sum("games").over(so_far)).alias("past_win_pct"),
    ).where(F.col("past_games") >= min_games)
    totals = totals.withColumn("last", F.coalesce("next", monthly.agg(F.max("month")).scalar()))
    months = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.make_ym_interval(F.lit(0), F.lit(1))))
    past = totals.select(F.explode(months).alias("month"), *pair, "past_games", "past_win_pct")
    past = past.join(monthly.select("month").distinct(), "month", "left_semi")
    order = Window.partitionBy("month", "adversary_id").orderBy(F.desc("past_win_pct"), F.desc("past_games"), "champion_id")
    best = past.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    later = monthly.select("month", *pair, F.col("games").alias("later_games"), F.col("wins").alias("later_wins"))
    return best.join(later, ["month", *pair], "left").select(
        "month",
        "adversary_id",
        "rank",
        "champion_id",
        "past_games",
        "past_win_pct",
        F.coalesce("later_games", F.lit(0)).cast("bigint").alias("later_games"),
        F.coalesce("later_wins", F.lit(0)).cast("bigint").alias("later_wins"),
        (F.lit(100.0) * F.col("later_wins") / F.col("later_games")).alias("later_win_pct"),
    )


def bounded_top_counters(top: DataFrame) -> DataFrame:
    """Top counters of enemies a request can name (ids 1-999): at most 999 x k rows."""
    return top.where(F.col("adversary_id").between(MIN_CHAMPION_ID, MAX_CHAMPION_ID))


def champion_win_rates(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Games, wins, win percentage and pick share of every champion over accepted games.

    One extra null-champion row per game carries the number of accepted games through
    the same aggregation; its total then reaches the (at most 999) champion rows through
    a window over that small result.
    """
    won = F.array_distinct("winner_ids")
    sides = F.array_union(won, F.array_distinct("loser_ids"))
    played = games.where(F.col("reject_reason").isNull()).select(
        won.alias("_won"), F.explode(F.concat(sides, F.array(F.lit(None).cast("bigint")))).alias("champion_id")
    )
    rows = played.select(
        "champion_id", F.coalesce(F.array_contains("_won", F.col("champion_id")), F.lit(False)).alias("won")
    )
    per_champion = rows.groupBy("champion_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("won").cast("bigint")).alias("wins")
    )
    total = F.max(F.when(F.col("champion_id").isNull(), F.col("games"))).over(Window.partitionBy())
    rates = (
        per_champion.withColumn("_total", total)
        .where(F.col("champion_id").isNotNull())
        .withColumn("win_pct", F.lit(100.0) * F.col("wins") / F.col("games"))
        .withColumn("pick_share", F.col("games") / F.col("_total"))
    )
    named = rates.join(F.broadcast(roster.select("champion_id", "name")), "champion_id", "left")
    return named.select("champion_id", "name", "games", "wins", "win_pct", "pick_share")


def outside_pair_stats(stats: DataFrame) -> DataFrame:
    """One row per pair of the outside file: of differing lines, most games then most wins."""
    best = stats.groupBy("adversary_id", "champion_id").agg(
        F.max(F.struct("games", "wins")).alias("best")
    )
    return best.select("adversary_id", "champion_id", "best.games", "best.wins")


def stats_source_comparison(outside: DataFrame, computed: DataFrame) -> DataFrame:
    """Outside and computed statistics side by side for every pair in either."""
    o = outside_pair_stats(outside).select(
        "adversary_id",
        "champion_id",
        F.col("games").alias("outside_games"),
        F.col("wins").alias("outside_wins"),
        F.lit(True).alias("_o"),
    )
    c = computed.select(
        "adversary_id",
        "champion_id",
        F.col("games").alias("computed_games"),
        F.col("wins").alias("computed_wins"),
        F.lit(True).alias("_c"),
    )
    both = o.join(c, ["adversary_id", "champion_id"], "full_outer")
    source = (
        F.when(F.col("_o") & F.col("_c"), F.lit("both"))
        .when(F.col("_o"), F.lit("outside_only"))
        .otherwise(F.lit("computed_only"))
    )
    return both.select(
        "adversary_id",
        "champion_id",
        "outside_games",
        "outside_wins",
        "computed_games",
        "computed_wins",
        source.alias("source"),
    )


def ban_suggestions(games: DataFrame, min_games: int = 30, k: int = 5) -> DataFrame:
    """For each champion, the ``k`` enemies whose ban would raise its win percentage most.

    ``gain`` is how far its percentage over the games without that enemy lies above that over all its games, so an enemy counts by how
    strong it is and how often it is met. Only enemies met in ``min_games`` games count.
    """
    sides = F.array(
        F.struct(F.array_distinct("winner_ids").alias("ids"), F.lit(1).alias("won")),
        F.struct(F.array_distinct("loser_ids").alias("ids"), F.lit(0).alias("won")),
    )
    teams = games.where(F.col("reject_reason").isNull()).select(F.explode(sides).alias("side"))
    totals = teams.select(F.explode("side.ids").alias("champion_id"), "side.won").groupBy("champion_id")
    totals = totals.agg(F.count("*").alias("all_games"), F.sum("won").alias("all_wins"))
    met = counter_stats(games).where((F.col("games") >= min_games) & (F.col("adversary_id") != F.col("champion_id")))
    rows = met.join(totals, "champion_id").where("games < all_games")
    without = (F.col("all_wins") - F.col("wins")) / (F.col("all_games") - F.col("games"))
    gain = F.lit(100.0) * (without - F.col("all_wins") / F.col("all_games"))
    # In whole numbers, as equal percentages may differ in their last digit.
    better = F.col("all_wins") * F.col("games") > F.col("wins") * F.col("all_games")
    order = Window.partitionBy("champion_id").orderBy(F.desc("gain"), F.desc("games"), "adversary_id")
    ranked = rows.where(better).withColumn("gain", gain).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "champion_id", "rank", F.col("adversary_id").alias("ban_id"), F.col("games").alias("met_games"), F.col("wins").alias("met_wins"), "gain"
    )


# Skill tiers, the highest first.
TIERS = ["CHALLENGER", "MASTER", "DIAMOND", "PLATINUM", "GOLD", "SILVER", "BRONZE"]


def file_tiers(tier_docs: DataFrame) -> DataFrame:
    """The tier that most participants of each match file hold (the higher of equally frequent ones), if any."""
    held = F.col("participants.highestAchievedSeasonTier")

    def count(tier: str) -> Column:
        return F.size(F.filter(held, lambda x: x == tier))

    counted = [F.struct(count(tier).alias("n"), F.lit(-i).alias("order"), F.lit(tier).alias("tier")) for i, tier in enumerate(TIERS)]
    best = F.array_max(F.array(*counted))
    return tier_docs.select("source_file", F.when(best["n"] > 0, best["tier"]).alias("tier")).groupBy("source_file").agg(F.max("tier").alias("tier"))


def counter_stats_by_tier(games: DataFrame, tiers: DataFrame) -> DataFrame:
    """``counter_stats`` split by the tier of each game's kept file; games without one are ``UNRANKED``."""
    accepted = games.where(F.col("reject_reason").isNull()).join(tiers, "source_file", "left")
    accepted = accepted.withColumn("tier", F.coalesce("tier", F.lit("UNRANKED")))
    beaten = winner_pairs(accepted, "tier").groupBy("tier", "adversary_id", "champion_id").agg(F.count(F.lit(1)).alias("beaten"))
    return with_win_pct(fold_both_ways(beaten, "tier")).select("tier", *STAT_COLUMNS)


def personal_counters(played: DataFrame, account_ids: DataFrame, stats: DataFrame, min_own_games: int = 5, k: int = 5, min_games: int = 30) -> DataFrame:
    """Each account's ``k`` best counters to every enemy among the champions it played in ``min_own_games`` different games.

    ``played`` has a row per account, champion and game, repeats allowed. Counters are ranked as by ``top_counters``.
    """
    pool = played.join(account_ids.select("account_id").distinct(), "account_id", "left_semi").where(F.col("champion").isNotNull())
    pool = pool.groupBy("account_id", F.col("champion").alias("champion_id")).agg(F.count_distinct("game_id").alias("own_games"))
    candidates = pool.where(F.col("own_games") >= min_own_games).join(supported_counters(stats.distinct(), min_games), "champion_id")
    order = Window.partitionBy("account_id", "adversary_id").orderBy(F.desc("win_pct"), F.desc("games"), "champion_id", F.desc("wins"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("account_id", "adversary_id", "rank", "champion_id", "own_games", "win_pct", "wins", "games")
