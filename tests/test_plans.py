"""Plan shape: built-in expressions only, no Cartesian products, pruned and limited scans."""

import pytest
from paths import table_folder

from pickwise.plans import jobs
from pickwise.plans.reference_sql import reference_sql_jobs

WRITING_JOBS = {
    "read_counter_stats", "read_recommendations", "ingest_match_files", "team_matchup_counts",
    "counter_stats_file", "answer_pick_requests", "answer_requests_from_matches",
    "discover_pending_downloads",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [j for j in reference_sql_jobs() if j not in WRITING_JOBS])
def test_no_python_or_cartesian(spark, job):
    plan = _plan(getattr(jobs, job)(spark, table_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job}: {bad}"


def test_top_counters_uses_group_limit(spark):
    plan = _plan(jobs.top_counters(spark, table_folder("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_match_scan_reads_only_used_fields(spark):
    from pickwise import sources as src
    from pickwise.operators import games, teams

    docs = src.read_table(spark, table_folder("sf0.001"), "match_docs")
    # The plan's text shortens a long schema, so the scan itself is asked.
    plan = teams.team_matchups(games.ingest_games(src.match_rows(docs)))._jdf.queryExecution()
    leaves = plan.sparkPlan().collectLeaves()
    read = " ".join(leaves.apply(i).requiredSchema().json() for i in range(leaves.size()))
    assert "championId" in read
    for unused in ("bans", "spell1Id", "accountId"):
        assert unused not in read
    assert "IsNotNull(game_id)" in plan.executedPlan().toString()


@pytest.mark.parametrize(
    "job", ["fetch_lag", "approx_games_per_account", "approx_champion_pair_games", "sampled_counter_stats"]
)
def test_estimates_stay_in_the_jvm(spark, job):
    plan = _plan(getattr(jobs, job)(spark, table_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job}: {bad}"


def _shuffles(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange RoundRobin" in line)


def test_checking_games_costs_one_shuffle(spark):
    from pickwise import sources as src
    from pickwise.operators import games

    docs = src.read_table(spark, table_folder("sf0.001"), "match_docs")
    assert _shuffles(_plan(games.ingest_games(src.match_rows(docs)))) == 1


def test_pair_statistics_cost_at_most_three_shuffles(spark):
    from pickwise import sources as src
    from pickwise.operators import counters, games

    docs = src.read_table(spark, table_folder("sf0.001"), "match_docs")
    plan = _plan(counters.counter_stats(games.ingest_games(src.match_rows(docs))))
    assert _shuffles(plan) <= 3
    assert "Generate explode" in plan


@pytest.mark.parametrize("files", [1, 16])
def test_copies_are_trimmed_before_the_only_shuffle(spark, tmp_path, files):
    from pickwise import sources as src
    from pickwise.operators import games

    docs = src.read_table(spark, table_folder("sf0.001"), "match_docs")
    docs.repartition(files).write.parquet(str(tmp_path / "match_docs.parquet"))
    split = src.read_table(spark, str(tmp_path), "match_docs")
    plan = _plan(games.ingest_games(src.match_rows(split)))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(game_id" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])
    assert _shuffles(plan) == 1
