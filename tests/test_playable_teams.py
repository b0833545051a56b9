"""Playable teams against all possible ones, and reports that show old names."""

import datetime as dt
import tracemalloc
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pickwise.operators.playable import best_plan, best_plans, playable_counter_teams
from pickwise.operators.recommend import reports_to_refresh
from pickwise.sources.tables import SCHEMAS

OPTIONS = st.lists(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 100)), max_size=4, unique_by=lambda x: x[0]), max_size=5)


@settings(max_examples=200, deadline=None)
@given(OPTIONS)
def test_plan_is_the_best_of_all(options):
    def value(plan):
        picked = [own[i] for own, i in zip(options, plan, strict=True) if i is not None]
        unique = len({c for c, _ in picked}) == len(picked)
        return (len(picked), sum(p for _, p in picked)) if unique else (-1, 0)

    best = max(value(plan) for plan in product(*([None, *range(len(own))] for own in options)))
    assert value(best_plan(options)) == best


def test_planning_many_teams_takes_little_memory():
    team = [[{"champion_id": 10 * e + i, "win_pct": 50.0 + i} for i in range(5)] for e in range(5)]
    teams = pa.array([team, [None, team[0]]] * 200, pa.list_(pa.list_(pa.struct({"champion_id": pa.int64(), "win_pct": pa.float64()}))))
    tracemalloc.start()
    plans = best_plans(teams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert plans.to_pylist() == [[4] * 5, [None, 4]] * 200
    assert peak < 500_000  # all options as Python objects take over 1.5 MB


def test_enemies_are_no_counters_and_none_is_picked_twice(spark):
    requests = spark.createDataFrame(
        [("a", [2, 1], None), ("b", [1, 2], None), ("c", [3], None), ("d", None, "empty")],
        "request_file string, champion_ids array<bigint>, reject_reason string",
    )
    stats = spark.createDataFrame(
        # 2 beats 1 best but is an enemy; 7 is best against both; 9 has too few games.
        [(1, 2, 90.0, 90, 100), (1, 7, 80.0, 80, 100), (1, 8, 70.0, 70, 100), (2, 7, 60.0, 60, 100), (2, 7, 50.0, 50, 100),
         (2, 9, 99.0, 20, 20)],
        "adversary_id bigint, champion_id bigint, win_pct double, wins bigint, games bigint",
    )
    rows = sorted(tuple(r) for r in playable_counter_teams(requests, stats).collect())
    pair = [(1, 1, 8, 70.0, 70, 100, 2, 65.0), (2, 2, 7, 60.0, 60, 100, 2, 65.0)]
    assert rows == [("a", *pair[0]), ("a", *pair[1]), ("b", *pair[0]), ("b", *pair[1]), ("c", 1, 3, None, None, None, None, 0, None)]


def test_reports_that_show_old_names(spark):
    def release(version, day, names):
        data = {str(i): {"id": i, "key": n, "name": n, "image": {"full": n}} for i, n in names.items()}
        return version, dt.datetime(2017, 7, day), data

    catalog = spark.createDataFrame(
        [release("7.9.1", 5, {1: "Old", 2: "Same"}), release("7.11.1", 10, {1: "New", 2: "Same", 3: "Late"})],
        SCHEMAS["champion_catalog"],
    )
    requests = spark.createDataFrame([(str(d), dt.datetime(2017, 7, d)) for d in (1, 6, 11)], "request_file string, submitted_at timestamp")
    answers = spark.createDataFrame(
        [(f, None, a, c) for f in ("1", "6", "11") for a, c in ((1, 2), (1, 0), (3, 4))] + [("6", "empty", None, None)],
        "request_file string, reject_reason string, adversary_id bigint, champion_id bigint",
    )
    rows = sorted(tuple(r)[:4] for r in reports_to_refresh(answers, requests, catalog).collect())
    assert rows == [("1", 1, None, "New"), ("1", 2, None, "Same"), ("1", 3, None, "Late"), ("6", 1, "Old", "New"), ("6", 3, None, "Late")]
    assert not reports_to_refresh(answers, requests, catalog.limit(0)).count()
