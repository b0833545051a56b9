"""A named target holds the counts of the last run alone."""

from builders import game, match_docs

from pickwise.plans import jobs
from pickwise.sources import read_team_matchups_text

A, B = [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]


def test_second_run_replaces_the_target(spark, tmp_path):
    target = str(tmp_path / "results")
    for run, rows in enumerate(([game(1, A, B), game(2, B, A)], [game(3, A, B)])):
        match_docs(spark, rows).write.parquet(f"{tmp_path}/{run}/match_docs.parquet")
        jobs.team_matchup_counts(spark, f"{tmp_path}/{run}", target=target)
        assert read_team_matchups_text(spark, target).count() == len(rows)
