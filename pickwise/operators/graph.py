"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.plans.workspace import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of an edge with the smallest node reachable from it, itself included.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and nulls don't
    matter.

    Every node points to its smallest neighbour below it; other neighbours are hooked to that
    one, and pointers skip to where their target points, so chains halve in each round. A hub
    costs no more than its edges: only minima are gathered by node, and both sides of each
    join are stored tables, which Spark can split where one key has many rows.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    table = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below")).distinct()
    done = 0
    while True:
        table.write.parquet(f"{folder}/edges-{done}")
        table = spark.read.parquet(f"{folder}/edges-{done}")
        if done and not table.where("moved").limit(1).count():
            roots = table.select("below", F.col("below").alias("component")).distinct()
            return table.select("node", F.col("below").alias("component")).union(roots)
        table.groupBy("node").agg(F.min("below").alias("lowest")).write.parquet(f"{folder}/lowest-{done}")
        lowest = spark.read.parquet(f"{folder}/lowest-{done}")
        hooked = table.join(lowest, "node").where("below != lowest").select(F.col("below").alias("node"), "lowest")
        pointers = lowest.withColumn("moved", F.lit(False)).union(hooked.withColumn("moved", F.lit(True)))
        further = lowest.select(F.col("node").alias("lowest"), F.col("lowest").alias("further"))
        table = (
            pointers.join(further, "lowest", "left")
            .groupBy("node", F.coalesce("further", "lowest").alias("below"))
            .agg(F.max(F.col("moved") | F.col("further").isNotNull()).alias("moved"))
        )
        done += 1
