"""Fetch delays per week against exact values computed from the same rows."""

import math

from paths import table_folder
from pyspark.sql import functions as F

from pickwise.plans import jobs
from pickwise.sources import read_table


def test_fetch_lag_matches_exact_percentiles(spark):
    path = table_folder("sf0.01")
    got = {r.week: r for r in jobs.fetch_lag(spark, path).collect()}
    docs = read_table(spark, path, "match_docs").select("source_file", "fetched_at", "game_creation").distinct()
    kept = docs.select(
        F.date_trunc("week", "game_creation").cast("date").alias("week"),
        ((F.unix_micros("fetched_at") - F.unix_micros("game_creation")) / 3.6e9).alias("lag"),
    )
    exact = {}
    for r in kept.collect():
        exact.setdefault(r.week, []).append(r.lag)
    assert set(got) == set(exact)
    for week, lags in exact.items():
        lags.sort()
        row = got[week]
        assert row.files == len(lags)
        assert math.isclose(row.max_hours, lags[-1])
        assert math.isclose(row.late_share, sum(x > 168 for x in lags) / len(lags))
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            # The estimate is a value of the week whose rank is within 1/10000 of q.
            lo = lags[max(0, math.floor(q * len(lags) - len(lags) / 10_000) - 1)]
            hi = lags[min(len(lags) - 1, math.ceil(q * len(lags) + len(lags) / 10_000))]
            assert lo <= value <= hi
