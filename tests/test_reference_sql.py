"""Every job with reference SQL returns the same rows as that SQL, on clean and odd tables."""

import os

import pytest
from compare import duckdb_rows, same_rows, spark_rows
from paths import table_folder

from pickwise.plans import jobs
from pickwise.plans.reference_sql import reference_sql, reference_sql_jobs

FOLDERS = [f for f in ["sf0.001", "odd"] if os.path.isdir(table_folder(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", reference_sql_jobs())
def test_job_matches_reference_sql(spark, job, folder):
    path = table_folder(folder)
    got = spark_rows(getattr(jobs, job)(spark, path))
    want = duckdb_rows(path, reference_sql(job))
    ok, detail = same_rows(got, want)
    assert ok, detail


def test_every_reference_sql_has_a_job():
    for job in reference_sql_jobs():
        assert callable(getattr(jobs, job))
