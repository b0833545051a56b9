"""Shifts against all divisions of a few days; ban suggestions against plain counting."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
from builders import T0, game, match_docs

from pickwise.operators.counters import ban_suggestions
from pickwise.operators.games import ingest_games
from pickwise.operators.shifts import champion_shifts, periods
from pickwise.sources import match_rows


def cost(games, wins, cuts, penalty):
    total = 0
    for a, b in itertools.pairwise([0, *cuts, len(games)]):
        g, w = sum(games[a:b]), sum(wins[a:b])
        total += penalty - 2 * sum(x * math.log(x / g) for x in (w, g - w) if x)
    return total


def test_best_of_all_divisions():
    rng = random.Random(3)
    for _ in range(60):
        games = [rng.randint(1, 40) for _ in range(8)]
        wins = [rng.randint(0, g) for g in games]
        penalty = rng.choice([0.5, 3, 20])
        best = min(cost(games, wins, c, penalty) for n in range(8) for c in itertools.combinations(range(1, 8), n))
        first, *cuts = periods(np.array(games, float), np.array(wins, float), penalty)
        assert first == 0 and abs(cost(games, wins, cuts, penalty) - best) < 1e-9


def test_planted_shift_is_found_and_steady_rates_give_one_period(spark):
    # Champion 1 wins 8 of 10 games a day, and 2 of 10 from day 20 on; champion 6 meets it always.
    rows = []
    for day, n in itertools.product(range(40), range(10)):
        ours, theirs = [1, 2, 3, 4, 5], [6, 7, 8, 9, 10]
        if (n < 8) != (day < 20):
            ours, theirs = theirs, ours
        rows.append(game(day * 10 + n, ours, theirs, created=T0 + dt.timedelta(days=day)))
        rows.append(game(10_000 + day * 10 + n, *([[11, 12, 13, 14, 15], [16, 17, 18, 19, 20]][:: 1 if n % 2 else -1]), created=T0 + dt.timedelta(days=day)))
    found = champion_shifts(ingest_games(match_rows(match_docs(spark, rows)))).orderBy("champion_id", "start_day").collect()
    first, second = [r for r in found if r.champion_id == 1]
    assert (first.games, first.wins, second.win_pct, second.change) == (200, 160, 20.0, -60.0) and first.change is None
    assert second.start_day == T0.date() + dt.timedelta(days=20)
    assert sum(r.champion_id == 11 for r in found) == 1


def test_bans(spark):
    rng = random.Random(9)
    rows = [game(i, rng.choices(range(1, 13), k=5), rng.choices(range(1, 13), k=5)) for i in range(300)]
    total, met = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for row in rows:
        picks = [{p["championId"] for p in row[7] if p["teamId"] == t} for t in (100, 200)]
        for own, other, won in ((*picks, 1), (*picks[::-1], 0)):
            for c in own:
                total[c] = [total[c][0] + 1, total[c][1] + won]
                for b in other - {c}:
                    met[c, b] = [met[c, b][0] + 1, met[c, b][1] + won]
    expected = {}
    for c, (games, wins) in total.items():
        gains = []
        for (champion, b), (g, w) in met.items():
            if champion == c and g >= 30 and g < games and wins * g > w * games:
                gains.append((-round(100 * ((wins - w) / (games - g) - wins / games), 9), -g, b, w))
        for rank, (gain, g, b, w) in enumerate(sorted(gains)[:5], 1):
            expected[c, rank] = (b, -g, w, -gain)
    found = ban_suggestions(ingest_games(match_rows(match_docs(spark, rows)))).collect()
    assert {(r.champion_id, r.rank): (r.ban_id, r.met_games, r.met_wins, round(r.gain, 9)) for r in found} == expected
    assert len(expected) > 20
