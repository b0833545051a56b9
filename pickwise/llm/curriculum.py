"""A training order in which each source has its share of the words, and the shares shift over time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.plans.workspace import shared_folder

WORD = r"[^\x20\x09-\x0D]+"
# Parts of a source within which documents are lined up.
PARTS = 4096


@dataclass(frozen=True)
class Share:
    """A source's weight in the whole mix, and its rate at the end of training as against the mean rate.

    The rate changes evenly: 0.5 starts at 1.5 times the mean and ends at half of it; 1 is steady.
    """

    weight: float
    last_rate: float = 1.0


def default_shares(sources: list[str | None]) -> dict[str | None, Share]:
    """Weights 5, 2, 1 repeating over the sources by code point, null last; heavy ones early, light ones late."""
    kinds = (Share(5, 0.5), Share(2, 1.0), Share(1, 1.5))
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: kinds[i % 3] for i, s in enumerate(ordered)}


def target_sizes(
    sizes: dict[str | None, int], shares: dict[str | None, Share], epochs: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words to take of each source: by weight, ``epochs`` times all words together, none over ``most`` times its size.

    What a source can't give goes to the others by weight, until all fit.
    """
    left = epochs * sum(sizes.values())
    targets, free = {}, set(sizes)
    while free:
        unit = left / sum(shares[s].weight for s in free)
        full = {s for s in free if unit * shares[s].weight > most * sizes[s]}
        if not full:
            return targets | {s: unit * shares[s].weight for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def time_of(share: Column, last_rate: Column) -> Column:
    """When in training, from 0 to 1, a source has given ``share`` of its words.

    The rate goes evenly from 2 - r to r, so (2 - r) t + (r - 1) t^2 is given by time t; this
    solves it for t, in a form that holds for a steady rate, too.
    """
    first = 2 - last_rate
    return 2 * share / (first + F.sqrt(F.greatest(first * first + 4 * (last_rate - 1) * share, F.lit(0.0))))


def plan_mix(docs: DataFrame, shares=default_shares, epochs: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``times`` added or replaced.

    The documents of a source stand in a line, in an order drawn from their content, which is
    gone through again and again until the target is met; a document counts if its middle is
    reached. So whole documents are taken, and a source misses its target by half a document at
    most. ``times`` has the moment in training, from 0 to 1, of each time a document is taken;
    ``taken`` are its words, repeats counted. Null text has no words. Null is a source like others.

    The sources are collected, a row each; documents aren't.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    added = ("size", "source_size", "target", "taken", "times")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    draw = F.xxhash64("doc_id", "text")
    sized = docs.select(
        *kept,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        draw.alias("_draw"),
        F.pmod(draw, F.lit(PARTS)).alias("_part"),
    )
    # Rows of one part are summed before they are sent, so a large source is as easy as many small ones.
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("n")).checkpoint()
    sizes = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    share_of = shares(list(sizes))
    targets = target_sizes(sizes, share_of, epochs, most)
    plan = spark.createDataFrame(
        [(s, n, float(targets[s]), float(share_of[s].last_rate)) for s, n in sizes.items()],
        "source string, source_size bigint, target double, _last_rate double",
    )
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = parts.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    places = places.join(plan, places["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    in_part = Window.partitionBy("source", "_part").orderBy("_draw", "size")
    rows = sized.withColumn("_upto", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    places = places.withColumnsRenamed({"source": "_source", "_part": "_of_part"})
    rows = rows.join(places, rows["source"].eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of_part")))
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    passes = F.greatest(F.ceil((F.col("target") - F.col("_middle")) / F.col("source_size")), F.lit(0))
    times = F.transform(
        F.sequence(F.lit(1), F.col("_passes")),
        lambda k: time_of(
            F.least((F.col("_middle") + (k - 1) * F.col("source_size")) / F.col("target"), F.lit(1.0)), F.col("_last_rate")
        ),
    )
    return (
        rows.withColumn("_middle", middle)
        .withColumn("_passes", F.when(F.col("source_size") > 0, passes).otherwise(0).cast("bigint"))
        .select(
            *kept,
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("_passes")).alias("taken"),
            F.when(F.col("_passes") > 0, times).otherwise(F.array().cast("array<double>")).alias("times"),
        )
    )


def each_use(mix: DataFrame) -> DataFrame:
    """A row for each time that ``mix`` takes a document, with its moment ``time``, in no order."""
    return mix.withColumn("time", F.explode("times")).drop("times")


def in_training_order(mix: DataFrame) -> DataFrame:
    """``each_use`` sorted by ``time`` over all files."""
    return each_use(mix).orderBy("time")
