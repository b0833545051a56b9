"""Line-ups: matchup counts, members of a key, win rates and best counter line-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import team_key_digits


def team_matchups(games: DataFrame) -> DataFrame:
    """How often each line-up lost to each other line-up; (A, B) and (B, A) are separate."""
    return (
        games.where(F.col("reject_reason").isNull())
        .groupBy("loser_key", "winner_key")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def game_team_keys(games: DataFrame) -> DataFrame:
    """Distinct line-up keys of accepted games (winners and losers)."""
    accepted = games.where(F.col("reject_reason").isNull())
    return accepted.select(
        F.explode(F.array("winner_key", "loser_key")).alias("team_key")
    ).distinct()


def team_members(keys: DataFrame, key_col: str = "team_key") -> DataFrame:
    """Five rows per key: slot 1-5 and the ids, most significant first (ascending ids)."""
    digits = keys.select(F.col(key_col).alias("_key")).select(
        "_key", F.posexplode(team_key_digits(F.col("_key")))
    )
    return digits.select(
        F.col("_key").alias("team_key"),
        (F.col("pos") + 1).cast("int").alias("slot"),
        F.col("col").alias("champion_id"),
    )


def team_win_rates(games: DataFrame) -> DataFrame:
    """Games, wins and win percentage of every line-up of an accepted game.

    A game where both sides share a key counts once in games and once in wins.
    """
    sides = F.array_distinct(F.array("winner_key", "loser_key"))
    rows = games.where(F.col("reject_reason").isNull()).select(
        F.explode(sides).alias("team_key"), "winner_key"
    )
    agg = rows.groupBy("team_key").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("team_key") == F.col("winner_key")).cast("bigint")).alias("wins"),
    )
    return agg.withColumn("win_pct", F.lit(100.0) * F.col("wins") / F.col("games"))


def top_counter_teams(matchups: DataFrame, k: int = 1, loser_keys: list[int] | None = None) -> DataFrame:
    """Per losing line-up, the ``k`` line-ups that beat it most often (ties: smaller key).

    Ranks by count with no minimum; ``loser_keys`` limits the result to those line-ups.
    """
    if loser_keys is not None:
        matchups = matchups.where(F.col("loser_key").isin(list(loser_keys)))
    order = Window.partitionBy("loser_key").orderBy(F.col("wins").desc(), F.col("winner_key").asc())
    ranked = matchups.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked


def name_line_ups(df: DataFrame, roster: DataFrame, row_key: str, key_cols: list[str]) -> DataFrame:
    """Add ``<key>_names`` arrays (champion names in ascending id order) for each key column.

    ``df`` must be unique on ``row_key``. The roster is one catalog release, a bounded
    table, so it is broadcast. Each row's other columns ride along through the regrouping
    on ``row_key`` (``df`` is often already partitioned on it), so no join back is needed.
    Ids missing from the roster give null names.
    """
    names = F.broadcast(roster.select("champion_id", "name"))
    others = [c for c in df.columns if c != row_key]
    members = df.select(
        *df.columns,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("which"), F.col(c).alias("key")) for i, c in enumerate(key_cols)])
        ).alias("k"),
    ).select(*df.columns, "k.which", F.posexplode(team_key_digits(F.col("k.key"))))
    named = members.join(names, members["col"] == names["champion_id"], "left")
    grouped = named.groupBy(row_key).agg(
        *[F.first(c).alias(c) for c in others],
        F.sort_array(F.collect_list(F.struct("which", "pos", "name"))).alias("_names"),
    )
    cols = [_names_of(i).alias(c.replace("_key", "") + "_names") for i, c in enumerate(key_cols)]
    return grouped.select(row_key, *others, *cols)


def _names_of(which: int):
    side = F.filter("_names", lambda x: x["which"] == F.lit(which))
    return F.transform(side, lambda x: x["name"])


def counter_team_suggestions(matchups: DataFrame, roster: DataFrame) -> DataFrame:
    """For every line-up that lost, the line-up that beat it most often, with names."""
    best = top_counter_teams(matchups, 1).select("loser_key", "winner_key", "wins")
    named = name_line_ups(best, roster, "loser_key", ["loser_key", "winner_key"])
    return named.select("loser_key", "winner_key", "wins", "loser_names", "winner_names")
