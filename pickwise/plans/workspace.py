"""Where jobs keep the tables and files they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach; writing there also cuts lineage. Only in local mode, where the
driver's disk is every executor's disk, does a job fall back to a fresh folder of its own
when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pickwise-"))
        folder = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or overwrite each other's files."""
    return f"{shared_folder(spark)}/pickwise/{job}/{uuid.uuid4().hex}"


def store(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path``, a place in a ``run_folder`` that it may overwrite, and read back.

    The shuffle files made for it are deleted at once. Spark would keep them until its driver happens to
    collect garbage, which lets a loop over a large table fill the disks.
    """
    spark = table.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.mode("overwrite").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)


class Steps:
    """Tables that a loop renews at every step: each is stored in two places in turn, so only its last two versions take up disk."""

    def __init__(self, spark: SparkSession, job: str):
        self.folder = run_folder(spark, job)
        self.versions: dict[str, int] = {}

    def store(self, table: DataFrame, name: str) -> DataFrame:
        """``table`` as the newest version of ``name``; the last but one is no longer readable."""
        version = self.versions[name] = self.versions.get(name, 0) + 1
        return store(table, f"{self.folder}/{name}-{version % 2}")
