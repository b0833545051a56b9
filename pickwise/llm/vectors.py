"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c are sqrt(2 - 2c) apart, and no further on any axis. Vectors are
projected on the leading principal axes of the whole table and sorted by the grid cell, as wide as that distance,
they fall into, axis after axis. The sorted sequence is cut into blocks, the
blocks into runs, and runs are joined with runs from the top down: two whose bounding boxes
are further apart than the distance are skipped with all below them. Blocks that are
left are compared as matrices, in double precision, on the full vectors.

A pair of blocks yields what each vector adds to its number of links, and a tree for each
group it connects, never the pairs themselves, so dense groups cost no more rows than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.graph import connected_components
from pickwise.plans.workspace import run_folder

# Principal axes of the grid, vectors in a block, and blocks or runs in the next longer run.
AXES = 8
BLOCK = 512
RUN = 16

_BLOCKS = (
    "block bigint, label bigint, width int, ids array<bigint>, copies array<bigint>, vectors binary, "
    "low array<double>, high array<double>"
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted sequence into blocks of one label and length."""
    number = TaskContext.get().partitionId() << 33
    held: list[tuple] = []

    def block() -> pa.RecordBatch:
        label, width = held[0][:2]
        axes = np.array([r[4] for r in held], np.float64)
        row = {
            "block": number,
            "label": label,
            "width": width,
            "ids": [r[2] for r in held],
            "copies": [r[3] for r in held],
            "vectors": np.array([r[5] for r in held], "<f8").tobytes(),
            "low": axes.min(0).tolist(),
            "high": axes.max(0).tolist(),
        }
        return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and (row[:2] != held[0][:2] or len(held) == BLOCK):
                yield block()
                held, number = [], number + 1
            held.append(row)
    if held:
        yield block()


_BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("label", pa.int64()),
        ("width", pa.int32()),
        ("ids", pa.list_(pa.int64())),
        ("copies", pa.list_(pa.int64())),
        ("vectors", pa.binary()),
        ("low", pa.list_(pa.float64())),
        ("high", pa.list_(pa.float64())),
    ]
)


def _unit(data: bytes, width: int) -> np.ndarray:
    x = np.frombuffer(data, "<f8").reshape(-1, width)
    return x / np.sqrt((x * x).sum(1))[:, None]


def _trees(near: np.ndarray, same: bool) -> Iterator[tuple[int, int]]:
    """(row, column) pairs that connect what all pairs of ``near`` connect, at most one for each row and column."""
    n, m = near.shape
    if same:
        group = np.arange(n)
        while True:
            lower = np.where(near, group[None, :], n).min(1)
            lower = np.minimum(group, lower)
            if (lower == group).all():
                break
            group = lower
        return ((i, int(g)) for i, g in enumerate(group) if g != i)
    # Rows take the smallest group among their columns and columns that among their rows, until
    # nothing changes; a group is named by its first column.
    columns = np.arange(m)
    while True:
        rows = np.where(near, columns[None, :], m).min(1)
        lower = np.minimum(columns, np.where(near, rows[:, None], m).min(0))
        if (lower == columns).all():
            break
        columns = lower
    one = near.argmax(0)  # a row of each column's group
    links = [(i, int(g)) for i, g in enumerate(rows) if g < m]
    return iter(links + [(int(one[j]), j) for j in range(m) if columns[j] != j])


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                same, width, a_ids, a_copies, a, b_ids, b_copies, b = (c[at].as_py() for c in batch.columns)
                near = _unit(a, width) @ _unit(b, width).T >= cosine
                if same:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                a_ids, b_ids = np.array(a_ids), np.array(b_ids)
                sides = [(a_ids, near @ np.array(b_copies))]
                if not same:
                    sides.append((b_ids, near.T @ np.array(a_copies)))
                for ids, links in sides:
                    found = links > 0
                    yield pa.record_batch(
                        {"vector": ids[found], "links": links[found], "other": pa.nulls(int(found.sum()), pa.int64())}
                    )
                edges = np.array(list(_trees(near, same)), np.int64).reshape(-1, 2)
                yield pa.record_batch(
                    {"vector": a_ids[edges[:, 0]], "links": np.zeros(len(edges), np.int64), "other": b_ids[edges[:, 1]]}
                )

    return compare


def _near_blocks(blocks: DataFrame, distance: float, folder: str) -> DataFrame:
    """(a, b): pairs of blocks, a not after b, that may hold vectors within ``distance``."""
    spark = blocks.sparkSession
    place = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Blocks are numbered by task; counting them makes the numbers gapless.
    tasks = blocks.groupBy(F.shiftright("block", 33).alias("task")).agg(F.count("*").alias("n"))
    before = tasks.select("task", F.coalesce(F.sum("n").over(place), F.lit(0)).alias("before"))
    local = F.col("block") - F.shiftleft("task", 33)
    # Label and length are axes like others: blocks of different ones are always apart.
    apart = F.array(*(F.col(c).cast("double") * (2 * distance + 1) for c in ("label", "width")))
    nodes = (
        blocks.select("block", "label", "width", "low", "high", F.shiftright("block", 33).alias("task"))
        .join(before, "task")
        .select(
            (F.col("before") + local).alias("node"),
            "block",
            F.concat(apart, "low").alias("low"),
            F.concat(apart, "high").alias("high"),
        )
    )
    nodes.write.parquet(f"{folder}/level-0")
    levels = [spark.read.parquet(f"{folder}/level-0")]
    n = levels[0].count()
    while n > RUN:
        below = levels[-1]
        bounds = [f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(AXES + 2)]
        runs = below.groupBy(F.floor(F.col("node") / RUN).alias("node")).agg(*bounds)
        runs = runs.select("node", *(F.array(*(f"{side}{i}" for i in range(AXES + 2))).alias(side) for side in ("low", "high")))
        runs.write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/level-{len(levels)}"))
        n = -(-n // RUN)

    def gap(x: str, y: str):
        def one(i: int):
            return F.greatest(F.col(f"{y}_low")[i] - F.col(f"{x}_high")[i], F.col(f"{x}_low")[i] - F.col(f"{y}_high")[i], F.lit(0.0))

        total = F.lit(0.0)
        for i in range(AXES + 2):
            total = total + one(i) * one(i)
        return total

    # The topmost runs are at most RUN, so one run holds them all.
    pairs = spark.createDataFrame([(0, 0)], "a_node bigint, b_node bigint")
    for level in reversed(levels):
        a, b = (level.select(*(F.col(c).alias(f"{side}_{c}") for c in level.columns)) for side in "ab")
        parents = pairs.select(F.col("a_node").alias("a_run"), F.col("b_node").alias("b_run"))
        joined = a.withColumn("a_run", F.floor(F.col("a_node") / RUN)).join(parents, "a_run")
        joined = joined.join(b.withColumn("b_run", F.floor(F.col("b_node") / RUN)), "b_run")
        pairs = joined.where((F.col("a_node") <= F.col("b_node")) & (gap("a", "b") <= distance * distance * (1 + 1e-6)))
    return pairs.select(F.col("a_block").alias("a"), F.col("b_block").alias("b"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors are linked when they have the same ``label``, not null, the same length, and at least
    this ``cosine``. ``n_links`` counts other rows linked directly; ``component_id`` is the
    smallest ``vec_id`` that links lead to, itself included; ``kept`` marks the row with that id.
    Vectors that are null, empty or zero, or hold a null or non-finite component, are linked with
    nothing. Rows that repeat an id count each for itself. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near-vectors")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    values = F.col("embedding").cast("array<double>")
    fit = (
        F.col("label").isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    key = ["label", "embedding"]
    copies = vectors.where(fit).groupBy(*key).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored("classes", copies.withColumn("vector", F.monotonically_increasing_id()))
    width = classes.agg(F.max(F.size("embedding"))).first()[0]
    alone = vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if width is None:
        return alone.withColumn("kept", F.lit(True))

    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(max(width, AXES)) - F.size("unit")))
    units = (
        classes.withColumn("x", F.col("embedding").cast("array<double>"))
        .withColumn("norm", norm)
        .withColumn("unit", F.transform("x", lambda v: v / F.col("norm")))
        .withColumn("features", array_to_vector(padded))
    )
    distance = math.sqrt(2 - 2 * cosine)
    axes = PCA(k=AXES, inputCol="features", outputCol="axes").fit(units).transform(units)
    axes = axes.withColumn("axes", vector_to_array("axes")).withColumn("width", F.size("embedding"))
    cells = [F.floor(F.col("axes")[i] / distance) for i in range(AXES)]
    columns = ["label", "width", "vector", "copies", "axes", "x"]
    ordered = axes.select(F.col("label").cast("bigint").alias("label"), *columns[1:], *(c.alias(f"cell{i}") for i, c in enumerate(cells)))
    ordered = ordered.orderBy("label", "width", *(f"cell{i}" for i in range(AXES)), "vector").select(*columns)
    blocks = stored("blocks", ordered.mapInArrow(_blocks, _BLOCKS))

    pairs = stored("pairs", _near_blocks(blocks, distance, folder))
    a, b = (blocks.select(*(F.col(c).alias(f"{s}_{c}") for c in ("block", "label", "width", "ids", "copies", "vectors"))) for s in "ab")
    joined = pairs.join(a, F.col("a") == F.col("a_block")).join(b, F.col("b") == F.col("b_block"))
    joined = joined.where("a_label = b_label and a_width = b_width")
    columns = ["a_width", "a_ids", "a_copies", "a_vectors", "b_ids", "b_copies", "b_vectors"]
    # Each pair is much work: they are dealt out anew, evenly.
    joined = joined.select((F.col("a") == F.col("b")).alias("same"), *columns).repartition(spark.sparkContext.defaultParallelism * 4)
    found = stored("links", joined.mapInArrow(_compare(cosine), "vector bigint, links bigint, other bigint"))

    component = connected_components(found.where("other is not null").select("vector", "other")).toDF("vector", "component")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    rows = classes.join(links, "vector", "left").join(component, "vector", "left")
    rows = rows.withColumn("component", F.coalesce("component", "vector"))
    lowest = rows.groupBy("component").agg(F.min("first_id").alias("component_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    known = rows.join(lowest, "component").select(*key, n_links.alias("n_links"), "component_id")
    linked = vectors.where(fit).select("vec_id", *key).join(known, key).select("vec_id", "n_links", "component_id")
    return linked.union(alone.where(~F.coalesce(fit, F.lit(False)))).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
