"""Mates, cores and groups against peeling by hand, on games and graphs made up for the tests."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from builders import T0, nested_columns_in_first_window, team

from pickwise.operators.premade import premade_groups, team_mates
from pickwise.sources.tables import MATCH_PLAYERS


def peeled(pairs):
    """account -> (mates, core, group_id), by removing whoever has too few mates left."""
    mates = defaultdict(set)
    for a, b in pairs:
        mates[a].add(b)
        mates[b].add(a)
    core, k, left = {}, 0, dict(mates)
    while left:
        weak = [a for a in left if len(mates[a] & left.keys()) <= k]
        for a in weak:
            core[a] = k
            del left[a]
        k += not weak
    out = {}
    for a in mates:
        seen, ahead = {a}, [a]
        while ahead:
            new = {b for b in mates[ahead.pop()] if core[b] >= core[a]} - seen
            seen |= new
            ahead += new
        out[a] = (len(mates[a]), core[a], min(seen))
    return out


def found(table):
    rows = table.collect()
    assert len({r.account_id for r in rows}) == len(rows)
    return {r.account_id: (r.mates, r.core, r.group_id) for r in rows}


def both_ways(spark, pairs):
    return spark.createDataFrame([*pairs, *((b, a) for a, b in pairs)], "account_id bigint, mate bigint")


@pytest.fixture(scope="module")
def games():
    rng = random.Random(4)
    circles = [rng.sample(range(60), 7) for _ in range(9)]
    out = []
    for game_id in range(500):
        accounts = rng.sample(rng.choice(circles), 5) + rng.choices([None, *range(60)], k=6)
        out.append((game_id, [(rng.choice([100, 100, 100, 200, None]), a) for a in accounts]))
    return out


@pytest.mark.parametrize("min_games", [3, 8])
def test_games(spark, games, min_games):
    rows, met = [], Counter()
    for game_id, players in games:
        teams = [team(100, "Win"), team(200, "Fail")]
        listed = [(t, 1, a) for t, a in players]
        new = (f"games/b/{game_id}.json", T0, game_id, T0, 420, "7.1", teams, 60, listed)
        # An earlier copy with other players, which must not count.
        old = (f"games/a/{game_id}.json", T0, game_id, T0, 420, "7.1", teams, 60, [(100, 1, a) for a in range(5)])
        rows += [new, new, old] if game_id % 3 else [new]
        sides = {side: {a for t, a in players if t == side and a is not None} for side in (100, 200)}
        met.update({pair for side in sides.values() for pair in combinations(sorted(side), 2)})
    rows += [("games/c.json", T0, None, T0, 420, "7.1", teams, 60, listed), ("games/d.json", T0, 999, T0, 420, "7.1", None, 60, None)]
    expected = peeled([pair for pair, n in met.items() if n >= min_games])
    docs = spark.createDataFrame(rows, MATCH_PLAYERS)
    assert len({core for _, core, _ in expected.values()}) > 1
    assert found(premade_groups(team_mates(docs, min_games))) == expected


def test_nested_groups_chains_and_hubs(spark):
    pairs = set(combinations(range(10, 16), 2)) | set(combinations(range(20, 25), 2))
    pairs |= {(15, 20), (5, 10), (5, 20), (1, 5)}  # two tight groups, joined by looser players
    pairs |= {(100 + i, 101 + i) for i in range(12)} | {(3, 1000 + i) for i in range(500)}
    assert found(premade_groups(both_ways(spark, pairs))) == peeled(pairs)


def test_nobody_has_mates(spark):
    assert found(premade_groups(both_ways(spark, [(1, 2)]).where("mate > 5"))) == {}


def test_copies_are_sorted_without_whole_participants(spark):
    assert nested_columns_in_first_window(team_mates(spark.createDataFrame([], MATCH_PLAYERS))) == 0
