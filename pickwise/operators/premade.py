"""Players who keep teaming up, and how closely knit the groups are that they do it in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.games import keep_latest_copy
from pickwise.operators.graph import connected_components


def team_mates(docs: DataFrame, min_games: int = 5) -> DataFrame:
    """(account_id, mate), both ways, for accounts on one team in at least ``min_games`` games.

    ``docs`` are match rows with accounts (``sources.read_match_players``). All stored games count,
    accepted or not. Pairs are made within a game's row and summed in part before they are shuffled.
    """
    # Copies are sorted to find the latest, so they carry account ids alone and not whole participants. Accounts
    # that a game lists twice still met once in it.
    def accounts(team):
        return F.array_distinct(F.array_compact(F.filter("participants", lambda p: p["teamId"] == team)["accountId"]))

    sides = F.transform(F.array_compact(F.array_distinct("participants.teamId")), accounts)
    copies = docs.where(F.col("game_id").isNotNull()).select("game_id", "fetched_at", "source_file", sides.alias("sides"))

    def pairs(side):
        return F.flatten(F.transform(side, lambda a: F.transform(F.filter(side, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    met = keep_latest_copy(copies).select(F.inline(F.array_distinct(F.flatten(F.transform("sides", pairs)))))
    often = met.groupBy("a", "b").count().where(F.col("count") >= min_games)
    return often.select(F.inline(F.array(*(F.struct(F.col(x).alias("account_id"), F.col(y).alias("mate")) for x, y in ("ab", "ba")))))


def cores(mates: DataFrame) -> DataFrame:
    """(account_id, mates, core): the largest k for which an account is in a set where everyone has k mates within it.

    Everyone starts with the number of their mates, and goes down to the largest k for which k mates
    still have k or more, until nobody moves. A step is one join and one aggregation: mates with the same
    value are counted as one row, so an account with millions of mates leaves few. Steps are as many as it
    takes to peel the graph from outside in; a checkpoint ends each.
    """
    mates = mates.checkpoint()
    accounts = mates.groupBy("account_id").agg(F.count("*").alias("mates")).withColumn("core", F.col("mates")).checkpoint()
    downwards = Window.partitionBy("account_id").orderBy(F.col("core").desc())
    total = None
    while total != (total := accounts.agg(F.sum("core")).first()[0]):
        around = mates.join(accounts.select(F.col("account_id").alias("mate"), "core"), "mate").groupBy("account_id", "core").count()
        reached = around.withColumn("reached", F.least("core", F.sum("count").over(downwards)))
        lower = reached.groupBy("account_id").agg(F.max("reached").alias("core"))
        accounts = accounts.drop("core").join(lower, "account_id").checkpoint()
    return accounts.withColumn("core", F.col("core").cast("int"))


def premade_groups(mates: DataFrame) -> DataFrame:
    """``cores`` with ``group_id``, the smallest account that a chain of mates with at least the account's own core leads to.

    Groups of a higher core lie within those of lower ones. So each link counts once for every core up to
    that of its weaker end, and the connected parts are found for all cores at once.
    """
    mates = mates.checkpoint()
    found = cores(mates)
    own = found.select("account_id", "core")
    links = mates.where("account_id < mate").join(own, "account_id").join(own.toDF("mate", "other"), "mate")
    links = links.withColumn("level", F.explode(F.sequence(F.lit(1), F.least("core", "other"))))
    parts = connected_components(links.select(F.struct("level", "account_id").alias("a"), F.struct("level", F.col("mate").alias("account_id")).alias("b")))
    parts = parts.select(F.col("node.level").alias("core"), F.col("node.account_id").alias("account_id"), F.col("component.account_id").alias("group_id"))
    return found.join(parts, ["account_id", "core"]).select("account_id", "mates", "core", "group_id")
