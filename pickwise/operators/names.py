"""League names without a player file, matched to files whose names are spelled a little differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_name(name: str) -> str:
    """The name without accents, white space and capitals."""
    letters = (c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return "".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def _shortened(name: Column, deletions: int) -> Column:
    """The name with up to ``deletions`` characters left out, in every way."""
    found = F.array(name)
    for _ in range(deletions):
        shorter = F.transform(
            F.filter(found, lambda w: w != ""),
            lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, F.length(w)))),
        )
        found = F.array_union(found, F.flatten(shorter))
    return found


def player_name_matches(entries: DataFrame, accounts: DataFrame, resolved: DataFrame, max_distance: int = 2) -> DataFrame:
    """Names of ``entries`` that ``resolved`` lacks, with all player files at most ``max_distance`` typing errors away.

    Two names that close become equal when at most that many characters are left out of each, so a join on
    shortened names finds every pair, and only those are compared. Names that fold alike are compared once.
    The number of shortened names grows with a power of the length, which is small for player names.
    """
    names = entries.where(F.col("player_name").isNotNull()).select("player_name").distinct()
    lost = names.join(resolved, "player_name", "left_anti").withColumn("lost", _folded("player_name"))
    plain = F.replace("player_key", F.lit("%20"), F.lit(" "))
    files = accounts.where(F.col("player_key").isNotNull()).withColumn("known", _folded(plain))
    left = lost.where("lost != ''").select("lost").distinct().withColumn("short", F.explode(_shortened(F.col("lost"), max_distance)))
    right = files.where("known != ''").select("known").distinct().withColumn("short", F.explode(_shortened(F.col("known"), max_distance)))
    near = left.join(right, "short").select("lost", "known").distinct()
    near = near.withColumn("distance", F.levenshtein("lost", "known")).where(F.col("distance") <= max_distance)
    found = near.join(lost, "lost").join(files, "known").withColumn("player_id", F.col("summoner_id").cast("string"))
    listed = entries.select("player_name", "player_id").distinct().withColumn("same", F.lit(True))
    return found.join(listed, ["player_name", "player_id"], "left").select(
        "player_name", "player_key", "account_id", "distance", F.coalesce("same", F.lit(False)).alias("same_player")
    )
