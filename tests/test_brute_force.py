"""Operators against plain-Python versions of the same rules, on generated inputs."""

import json
from collections import Counter

from builders import game, match_docs, pick_requests
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pickwise import sources as src
from pickwise.functions import team_key, team_key_digits
from pickwise.operators import counters, games, recommend

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.integers(min_value=1, max_value=999)


@SETTINGS
@given(st.lists(st.lists(ids, min_size=5, max_size=5), min_size=1, max_size=60))
def test_keys_match_arithmetic_and_invert(spark, teams):
    df = spark.createDataFrame([(t,) for t in teams], "ids array<bigint>")
    keyed = df.select(F.sort_array("ids").alias("ids")).select(
        "ids", team_key(F.col("ids")).alias("k")
    ).select("ids", "k", team_key_digits(F.col("k")).alias("back"))
    for row in keyed.collect():
        expected = 0
        for x in row.ids:
            expected = expected * 1000 + x
        assert row.k == expected and row.back == row.ids


# Request ids drawn from tricky spellings (made up for the test).
tokens = st.sampled_from(
    ["1", "19", "999", "1000", "0", "05", "19.0", "-5", "", " 7", "8 ", "x", "１９", "51", "51", "267"]
)


def _expected_reason(raw):
    if raw is None or len(raw) == 0:
        return "empty", None
    if len(raw) > 5:
        return "too_many", None
    values = []
    for token in raw:
        t = token.strip()
        if not t or not all("0" <= ch <= "9" for ch in t) or not 1 <= int(t) <= 999:
            return "bad_id", None
        values.append(int(t))
    if len(set(values)) < len(values):
        return "duplicate", None
    return None, values


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(tokens, max_size=7)), min_size=1, max_size=80))
def test_validation_matches_the_rules(spark, requests):
    bodies = [None if r is None else json.dumps(r) for r in requests]
    got = recommend.validate_requests(src.requests(pick_requests(spark, bodies))).orderBy("request_file").collect()
    for row, raw in zip(got, requests):
        assert (row.reject_reason, row.champion_ids) == _expected_reason(raw)


small_ids = st.integers(min_value=1, max_value=12)
team = st.lists(small_ids, min_size=5, max_size=5)


@SETTINGS
@given(st.lists(st.tuples(team, team, st.booleans()), min_size=1, max_size=40))
def test_pair_statistics_match_direct_counting(spark, matches):
    rows = [
        game(g, a, b, win_first=first) for g, (a, b, first) in enumerate(matches, start=1)
    ]
    got = {
        (r.adversary_id, r.champion_id): (r.wins, r.games)
        for r in counters.counter_stats(games.ingest_games(src.match_rows(match_docs(spark, rows)))).collect()
    }
    wins, played = Counter(), Counter()
    for a, b, first in matches:
        winners, losers = (set(a), set(b)) if first else (set(b), set(a))
        for c in winners:
            for e in losers:
                wins[(e, c)] += 1
                played[(e, c)] += 1
                played[(c, e)] += 1
    assert got == {pair: (wins[pair], n) for pair, n in played.items()}


# Generated games with odd shapes (made up for the test): missing or extra teams, odd
# outcomes, too few or too many picks, null and out-of-range champion ids.
team_ids = st.sampled_from([100, 200, 300, None])
outcomes = st.sampled_from(["Win", "Fail", "win", None])
champions = st.sampled_from([None, 0, 1, 2, 3, 4, 5, 6, 998, 1000])
odd_team = st.fixed_dictionaries({"teamId": team_ids, "win": outcomes})
odd_pick = st.fixed_dictionaries({"teamId": team_ids, "championId": champions, "accountId": st.none()})


def _expected_game(teams, picks):
    if teams is None or len(teams) != 2 or teams[0]["teamId"] is None or teams[1]["teamId"] is None \
            or teams[0]["teamId"] == teams[1]["teamId"]:
        return "team_count", None, None
    if sum(t["win"] == "Win" for t in teams) != 1:
        return "winner_count", None, None
    sides = []
    for t in teams:
        ids = [p["championId"] for p in picks if p["teamId"] == t["teamId"]]
        if len(ids) != 5 or any(c is None or not 1 <= c <= 999 for c in ids):
            return "bad_team", None, None
        sides.append(sorted(ids))
    won = 0 if teams[0]["win"] == "Win" else 1
    return None, sides[won], sides[1 - won]


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.lists(odd_team, max_size=3)),
            st.one_of(
                st.lists(odd_pick, max_size=12),
                st.tuples(st.lists(champions, min_size=5, max_size=5), st.lists(champions, min_size=5, max_size=5)).map(
                    lambda ab: [{"teamId": 100, "championId": c, "accountId": None} for c in ab[0]]
                    + [{"teamId": 200, "championId": c, "accountId": None} for c in ab[1]]
                ),
            ),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_game_checks_match_the_rules(spark, cases):
    # The builder fills in default teams for None, so the teams field is set explicitly.
    rows = [game(g, [], [], participants=p)[:6] + (t,) + (p,) for g, (t, p) in enumerate(cases, start=1)]
    got = {r.game_id: r for r in games.ingest_games(src.match_rows(match_docs(spark, rows))).collect()}
    for g, (t, p) in enumerate(cases, start=1):
        reason, winners, losers = _expected_game(t, p)
        row = got[g]
        assert (row.reject_reason, row.winner_ids, row.loser_ids) == (reason, winners, losers)
