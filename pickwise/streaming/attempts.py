"""Output folders of micro-batches: ``batch=K/attempt=A``, a new attempt each time a batch is run."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_attempt(spark: SparkSession, folder: str, batch: int) -> str | None:
    """The first finished attempt at a batch: a folder ``batch=K/attempt=A`` that holds ``_SUCCESS``.

    Replays of a batch carry the same rows, so any finished attempt stands for it.
    """
    for attempt in sorted(subfolders(spark, f"{folder}/batch={batch}", "attempt=")):
        done = f"{folder}/batch={batch}/attempt={attempt}"
        fs, mark = _jfs(spark, f"{done}/_SUCCESS")
        if fs.exists(mark):
            return done
    return None


def complete_batches(spark: SparkSession, folder: str) -> Iterator[str]:
    """A finished attempt of each finished batch under ``folder``, newest first.

    Batches are looked into one by one as they are asked for, so the newest costs the same however many there are.
    """
    for batch in sorted(map(int, subfolders(spark, folder, "batch=")), reverse=True):
        if attempt := finished_attempt(spark, folder, batch):
            yield attempt


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the sub-folders of ``folder`` (empty if it does not exist)."""
    fs, p = _jfs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]
