"""No game is lost or counted twice, whoever delivers it, in whatever order and however often."""

import datetime as dt

from builders import T0, game, match_docs

from pickwise.operators.counters import counter_stats, top_counters
from pickwise.operators.daily_stats import counted_copies, daily_top_counters
from pickwise.operators.games import ingest_games
from pickwise.plans.store import add_matches, stored_copies, stored_games
from pickwise.sources import match_rows, read_table
from pickwise.streaming.matches import start_match_ingest
from compare import same_rows, spark_rows
from paths import table_folder

A, B = [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]


def test_batches_that_are_repeated_or_late_change_nothing(spark, tmp_path):
    day = dt.timedelta(days=1)
    newest = game(1, B, A, source="games/b.json", fetched=T0 + 2 * day)
    batches = [[newest, game(2, A, B)], [game(1, A, B, source="games/a.json"), game(3, A, A[:4])], [newest]]
    for number, rows in enumerate([*batches, *batches]):
        add_matches(match_docs(spark, [*rows, game(None, A, B)]), str(tmp_path), f"source{number % 2}")
    found = {r.game_id: (r.winner_ids, r.reject_reason) for r in stored_games(spark, str(tmp_path)).collect()}
    assert found == {1: (B, None), 2: (A, None), 3: (None, "bad_team")}


def test_streams_that_share_a_store(spark, tmp_path):
    store = str(tmp_path / "store")
    for number in (1, 2, 3):  # two landings, and the second read again with a new checkpoint
        landing = str(tmp_path / f"landing{min(number, 2)}")
        if number < 3:
            match_docs(spark, [game(number, A, B)]).write.parquet(landing)
        start_match_ingest(spark, landing, str(tmp_path / f"checkpoint{number}"), store).awaitTermination()
    assert sorted(r.game_id for r in stored_games(spark, store).collect()) == [1, 2]


def test_daily_counters_equal_those_of_the_files_fetched_before(spark, tmp_path):
    docs = read_table(spark, table_folder("sf0.001"), "match_docs")
    add_matches(docs, str(tmp_path))
    days = [dt.date(2017, 5, 1), dt.date(2017, 8, 9), dt.date(2017, 10, 1), dt.date(2018, 6, 1)]
    asked = spark.createDataFrame([(d,) for d in [*days, days[1]]], "stats_day date")
    found = spark_rows(daily_top_counters(stored_copies(spark, str(tmp_path)), asked, min_games=3))
    for day in days:
        before = docs.where(docs.fetched_at < dt.datetime(day.year, day.month, day.day))
        expected = spark_rows(top_counters(counter_stats(ingest_games(match_rows(before))), min_games=3))
        ok, detail = same_rows([r[1:] for r in found if r[0] == day], expected)
        assert ok, (day, detail)
    assert len(found) > 100


def test_files_fetched_before_the_first_asked_day_are_one_step(spark, tmp_path):
    day = dt.timedelta(days=1)
    rows = [game(n, A, B, source=f"games/{n}-{d}.json", fetched=T0 + d * day) for n in (1, 2) for d in range(5)]
    late = game(3, A, B, source="games/late.json", fetched=T0 + 20 * day)
    add_matches(match_docs(spark, [*rows, late]), str(tmp_path))
    first = (T0 + 10 * day).date()
    asked = spark.createDataFrame([(first,), (first + day,)], "stats_day date")
    found = counted_copies(stored_copies(spark, str(tmp_path)), asked).select("game_id", "source_file", "day", "until").collect()
    assert sorted(map(tuple, found)) == [(n, f"games/{n}-4.json", first, None) for n in (1, 2)]
