"""Day and week results are the same whatever the session time zone."""

from paths import table_folder
from pyspark.sql import functions as F

from pickwise.functions import utc_day
from pickwise.plans import jobs


def test_days_and_weeks_ignore_the_session_time_zone(spark):
    path = table_folder("sf0.001")
    original = spark.conf.get("spark.sql.session.timeZone")

    def snapshot():
        weeks = sorted(map(tuple, jobs.fetch_lag(spark, path).collect()))
        days = sorted(
            map(tuple, jobs.read_matches(spark, path).select("game_id", utc_day(F.col("game_creation"))).collect())
        )
        return weeks, days

    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far_east = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        west = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == far_east == west
