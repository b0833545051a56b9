"""Champion catalog releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import version_order


def champions(catalog: DataFrame) -> DataFrame:
    """One row per champion of every release; the id comes from the value, never the map key."""
    return catalog.select("version", F.explode(F.map_values("data")).alias("c")).select(
        "version",
        F.col("c.id").alias("champion_id"),
        F.col("c.key").alias("champion_key"),
        F.col("c.name").alias("name"),
        F.col("c.image.full").alias("image_file"),
    )


def latest_champions(catalog: DataFrame) -> DataFrame:
    """Champions of the newest release (versions compared field by field as integers).

    The result is one release's roster: its size is fixed by the game, not by the data
    volume, so callers broadcast it.
    """
    newest = catalog.select(
        F.max_by("data", version_order(F.col("version"))).alias("data")
    )
    return newest.select(F.explode(F.map_values("data")).alias("c")).select(
        F.col("c.id").alias("champion_id"),
        F.col("c.name").alias("name"),
        F.col("c.image.full").alias("image_file"),
    )


def release_entries(catalog: DataFrame) -> DataFrame:
    """(version, champion_id, entry): name and image of every champion in every release.

    Null ids are ignored; of two entries with one id in a release, the one with the smaller map key counts.
    """
    entries = catalog.select("version", F.explode("data").alias("key", "c")).where("c.id is not null")
    return entries.groupBy("version", F.col("c.id").alias("champion_id")).agg(
        F.min_by(F.struct(F.col("c.name").alias("name"), F.col("c.image.full").alias("image")), "key").alias("entry")
    )


def champion_changes(catalog: DataFrame) -> DataFrame:
    """A row for each champion and release whose name or image differs from the release before.

    Releases are ordered by version, and one that doesn't list a champion is passed over.
    """
    listed = release_entries(catalog).withColumnRenamed("entry", "new")
    before = Window.partitionBy("champion_id").orderBy(version_order(F.col("version")))
    rows = listed.select("*", F.lag("version").over(before).alias("old_version"), F.lag("new").over(before).alias("old"))
    changed = ~(F.col("old.name").eqNullSafe(F.col("new.name")) & F.col("old.image").eqNullSafe(F.col("new.image")))
    return rows.where(F.col("old_version").isNotNull() & changed).select(
        "champion_id",
        "version",
        "old_version",
        F.col("old.name").alias("old_name"),
        F.col("new.name").alias("new_name"),
        F.col("old.image").alias("old_image"),
        F.col("new.image").alias("new_image"),
    )
