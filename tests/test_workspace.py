"""What jobs that work in steps leave on disk."""

from pathlib import Path
from urllib.parse import urlparse
from pickwise.plans.workspace import SHUFFLE_CLEANUP, run_folder, store


def shuffle_files(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()


def stored_files(spark):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    return sum(1 for f in folder.rglob("part-*") if f.is_file())


def test_stored_tables_leave_no_shuffle_files(spark):
    table = spark.range(1000).selectExpr("id % 7 as key").groupBy("key").count()
    folder, setting, before = run_folder(spark, "test"), spark.conf.get(SHUFFLE_CLEANUP, None), shuffle_files(spark)
    assert sorted(store(table, folder).collect()) == [(k, 143 if k < 6 else 142) for k in range(7)]
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
