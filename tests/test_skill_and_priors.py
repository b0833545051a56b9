"""Ratings and priors against direct fits in numpy, and names against all pairs; all rows are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from builders import T0, team

from pickwise.operators.names import fold_name, player_name_matches
from pickwise.operators.steadied import fit_prior, steadied_counters
from pickwise.sources.tables import MATCH_PLAYERS


def docs_of(spark, games):
    """``games`` holds ten accounts and whether the first five won."""
    rows = []
    for i, (accounts, first) in enumerate(games):
        players = [(100 if n < 5 else 200, n + 1, a) for n, a in enumerate(accounts)]
        teams = [team(100, "Win" if first else "Fail"), team(200, "Fail" if first else "Win")]
        rows.append((f"games/b/{i}.json", T0, i, T0, 420, "7.1", teams, 60, players))
    return spark.createDataFrame(rows + rows[::7], MATCH_PLAYERS)


def best_strengths(games, accounts):
    """Newton's method on the dense problem."""
    x = np.zeros((len(games), len(accounts)))
    for row, (players, first) in zip(x, games, strict=True):
        for n, a in enumerate(players):
            if a is not None:
                row[accounts.index(a)] += 1 if (n < 5) == first else -1
    s = np.zeros(len(accounts))
    for _ in range(50):
        p = 1 / (1 + np.exp(x @ s))
        s -= np.linalg.solve(np.eye(len(s)) + (x.T * (p * (1 - p))) @ x, s - x.T @ p)
    return s


STATS = "adversary_id bigint, champion_id bigint, win_pct double, wins bigint, games bigint"


def likelihood(pairs, a, b):
    def beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return sum(n * (beta(w + a, g - w + b) - beta(a, b)) for (w, g), n in Counter(pairs).items())


def test_prior_is_the_most_likely_and_near_the_made_up_one(spark):
    rng = np.random.default_rng(5)
    games = rng.integers(1, 60, 3000)
    wins = rng.binomial(games, rng.beta(12, 9, 3000))
    pairs = [(int(w), int(g)) for w, g in zip(wins, games, strict=True)]
    a, b = fit_prior(spark.createDataFrame(pairs, "wins bigint, games bigint"))
    best = likelihood(pairs, a, b)
    assert all(likelihood(pairs, a * f, b * h) < best for f in (0.99, 1, 1.01) for h in (0.99, 1, 1.01) if (f, h) != (1, 1))
    assert 9 < a < 16 and abs(a / (a + b) - 12 / 21) < 0.02


def test_steadied_ranks(spark):
    lines = [(1, 2, 0.0, 1, 1), (1, 3, 0.0, 80, 100), (1, 4, 0.0, 10, 100), (1, 5, 0.0, 0, 1), (1, 5, 0.0, 0, 0), (1, 6, 0.0, 5, 3), (2, 1, 0.0, 45, 100)]
    rows = steadied_counters(spark.createDataFrame([*lines, *lines], STATS)).orderBy("adversary_id", "rank").collect()
    # One lucky game doesn't beat 80 wins in 100, nor one lost game 90 lost ones.
    assert [(r.champion_id, r.rank) for r in rows] == [(3, 1), (2, 2), (5, 3), (4, 4), (1, 1)]


@pytest.mark.parametrize("wins", [[5, 5, 5], [0, 0, 0], [10, 10, 10]])
def test_without_spread_all_pairs_get_the_average(spark, wins):
    lines = [(1, i, 0.0, w, 10) for i, w in enumerate(wins)]
    rows = steadied_counters(spark.createDataFrame(lines, STATS)).collect()
    assert {r.steadied_pct for r in rows} == {10.0 * wins[0]}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_names_against_all_pairs(spark, limit):
    rng = random.Random(limit)
    names = ["", " ", "É", "\U0001f600b", *("".join(rng.choices("aábB c", k=rng.randint(1, 7))) for _ in range(150))]
    listed = [(str(i % 40), n) for i, n in enumerate(names)] + [("1", None), (None, "ab")]
    files = [(n.replace(" ", "%20"), i, i % 40) for i, n in enumerate(sorted(set(names[::3])))]
    entries = spark.createDataFrame(listed, "player_id string, player_name string")
    accounts = spark.createDataFrame(files, "player_key string, account_id bigint, summoner_id bigint")
    resolved = spark.createDataFrame([(n,) for n in names[::3]], "player_name string")
    expected = {}
    for name in {n for _, n in listed if n is not None} - set(names[::3]):
        for key, account, summoner in files:
            a, b = fold_name(name), fold_name(key.replace("%20", " "))
            if a and b and edits(a, b) <= limit:
                expected[name, key] = (account, edits(a, b), (str(summoner), name) in listed)
    rows = player_name_matches(entries, accounts, resolved, limit).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.player_name, r.player_key): (r.account_id, r.distance, r.same_player) for r in rows} == expected
