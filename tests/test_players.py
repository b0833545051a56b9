"""Sittings and overlaps against plain loops over games made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from builders import T0, nested_columns_in_first_window, team

from pickwise.operators.players import overlapping_games, play_sessions, played_games
from pickwise.sources.tables import MATCH_PLAYERS

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for game_id in range(400):
        # Whole minutes, and around midnight, so that games touch, nest and coincide.
        start = T0 + dt.timedelta(hours=rng.choice([0, 11, 12, 13]), minutes=rng.randint(0, 50), days=rng.randint(0, 3))
        accounts = rng.choices([None, *range(1, 40)], k=10)
        minutes = rng.choice([-5, 0, 0, 1, 10, 30, 30, 45])
        out.append((game_id, start, minutes, accounts, rng.random() < 0.5))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = []
    for game_id, start, minutes, accounts, first in rows:
        players = [(100 if i < 5 else 200, i + 1, a) for i, a in enumerate(accounts)]
        teams = [team(100, "Win" if first else "Fail"), team(200, "Fail" if first else "Win")]
        new = (f"games/b/{game_id}.json", T0, game_id, start, 420, "7.1", teams, minutes * 60, players)
        old = (f"games/a/{game_id}.json", T0, game_id, start + MINUTE, 420, "7.1", teams, 9, players[:9])
        table += [new, new, old] if game_id % 5 == 0 else [new]
    return spark.createDataFrame(table, MATCH_PLAYERS)


def test_sessions(docs, rows):
    games = defaultdict(list)
    for game_id, start, minutes, accounts, first in rows:
        for account in set(accounts) - {None}:
            sides = {i < 5 for i, a in enumerate(accounts) if a == account}
            if len(sides) == 1:
                games[account].append((start, game_id, start + max(0, minutes) * MINUTE, sides == {first}))
    count, won = defaultdict(int), defaultdict(int)
    for own in games.values():
        ended, number = None, 0
        for start, _, end, win in sorted(own):
            number = 1 if ended is None or start > ended + 60 * MINUTE else number + 1
            ended = max(ended or end, end)
            count[number] += 1
            won[number] += win
    found = {r.game_no: (r.games, r.wins, r.win_pct) for r in play_sessions(played_games(docs)).collect()}
    assert found == {n: (count[n], won[n], 100 * won[n] / count[n]) for n in count}


def test_overlaps(docs, rows):
    spans = defaultdict(list)
    for game_id, start, minutes, accounts, _ in rows:
        for account in set(accounts) - {None}:
            spans[account].append((game_id, start, start + max(0, minutes) * MINUTE))
    expected = {}
    for account, own in spans.items():
        for a, start, end in own:
            n = sum(a != b and start < other_end and other_start < end for b, other_start, other_end in own)
            if n:
                expected[account, a] = (start, end, n)
    found = {(r.account_id, r.game_id): (r.game_start, r.game_end, r.overlaps) for r in overlapping_games(docs).collect()}
    assert len(found) > 100 and found == expected


def test_copies_are_sorted_without_whole_participants(docs):
    assert nested_columns_in_first_window(played_games(docs)) == 0
