"""Requests that arrive after new statistics are published are answered from those."""

from pickwise.sources import write_counter_stats
from pickwise.streaming.requests import answered, start_request_answers

STATS = "adversary_id bigint, champion_id bigint, win_pct double, wins bigint, games bigint"


def test_each_batch_uses_the_newest_statistics(spark, tmp_path):
    root = f"file://{tmp_path}"

    def publish(version, champion):
        # 1 win in 200,000 games has a percentage that is written with an exponent.
        rows = [(adversary, champion, 60.0, 60, 100) for adversary in range(1, 6)] + [(9, 8, 1 / 2000, 1, 200_000)]
        write_counter_stats(spark.createDataFrame(rows, STATS), f"{root}/stats/batch={version}/attempt=a")

    def ask(name):
        row = [(name, None, '["1","2","3","4","5"]')]
        spark.createDataFrame(row, "request_file string, submitted_at timestamp, body string").write.mode("append").parquet(f"{root}/landing")
        top = spark.createDataFrame([], "adversary_id bigint, rank int, champion_id bigint, win_pct double, wins bigint, games bigint")
        start_request_answers(
            spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/out", top, stats_from=f"{root}/stats"
        ).awaitTermination()

    ask("before")
    publish(0, 11)
    ask("first")
    publish(1, 12)
    ask("second")
    found = {(r.request_file, r.champion_id) for r in answered(spark, f"{root}/out").collect()}
    assert found == {("before", 0), ("first", 11), ("second", 12)}
