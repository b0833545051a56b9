"""Approximate and sampled statistics against their exact counterparts."""

import os

import pytest
from paths import table_folder
from pyspark.sql import functions as F

from pickwise.operators import counters, estimates
from pickwise.plans import jobs

FOLDERS = [f for f in ["sf0.001", "odd"] if os.path.isdir(table_folder(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_league_game_count_within_two_percent(spark, folder):
    path = table_folder(folder)
    row = jobs.approx_league_game_count(spark, path).first()
    exact = jobs.league_game_ids(spark, path).count()
    assert abs(row.estimated_games - exact) <= 0.02 * exact
    assert row.accounts == jobs.league_accounts(spark, path).select("account_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_games_per_account_within_five_percent(spark, folder):
    path = table_folder(folder)
    est = jobs.approx_games_per_account(spark, path)
    exact = jobs.account_game_counts(spark, path)
    joined = exact.join(est, "account_id", "full_outer")
    assert joined.where(F.col("games").isNull() | F.col("estimated_games").isNull()).count() == 0
    assert joined.where(F.abs(F.col("estimated_games") - F.col("games")) > 0.05 * F.col("games")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_sketch_never_under_and_within_bound(spark, folder):
    path = table_folder(folder)
    exact = jobs.counter_stats_file(spark, path)
    total = exact.agg(F.sum("games")).first()[0]
    est = jobs.approx_champion_pair_games(spark, path)
    joined = exact.join(est, ["adversary_id", "champion_id"], "full_outer")
    assert joined.where(F.col("games").isNull() | F.col("estimated_games").isNull()).count() == 0
    bad = joined.where(
        (F.col("estimated_games") < F.col("games"))
        | (F.col("estimated_games") > F.col("games") + 0.001 * total)
        | (F.col("estimated_wins") < F.col("wins"))
        | (F.col("estimated_wins") > F.col("wins") + 0.001 * total)
    )
    assert bad.count() == 0


def test_narrow_sketch_still_never_underestimates(spark):
    from pickwise import sources as src
    from pickwise.operators import games

    g = games.ingest_games(src.match_rows(src.read_table(spark, table_folder("sf0.001"), "match_docs")))
    est = estimates.approx_champion_pair_games(g, width=64, depth=2)
    exact = counters.counter_stats(g)
    joined = exact.join(est, ["adversary_id", "champion_id"])
    assert joined.count() == exact.count()
    assert joined.where(F.col("estimated_games") < F.col("games")).count() == 0
    assert joined.where(F.col("estimated_games") > F.col("games")).count() > 0


def test_full_sample_equals_exact_and_sampling_is_repeatable(spark):
    from pickwise import sources as src
    from pickwise.operators import games

    g = games.ingest_games(src.match_rows(src.read_table(spark, table_folder("sf0.001"), "match_docs")))
    full = estimates.sampled_counter_stats(g, fraction=1.0).select(
        "adversary_id", "champion_id", "sampled_wins", "sampled_games"
    )
    exact = counters.counter_stats(g).select("adversary_id", "champion_id", "wins", "games")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, exact.collect()))
    half = estimates.sampled_games(g, 0.5)
    assert sorted(r.game_id for r in half.collect()) == sorted(r.game_id for r in estimates.sampled_games(g, 0.5).collect())
    n, total = half.count(), g.count()
    assert 0.35 * total < n < 0.65 * total
    rows = estimates.sampled_counter_stats(g, fraction=0.5).collect()
    assert all(r.win_pct_low <= r.win_pct <= r.win_pct_high for r in rows)
