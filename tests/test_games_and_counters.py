"""Golden cases, edge cases and laws of games, line-ups and pair statistics."""

import datetime as dt

from builders import game, match_docs, pick, team
from pyspark.sql import functions as F

from pickwise import sources as src
from pickwise.functions import team_key, team_key_digits
from pickwise.operators import counters, games, teams

A = [19, 51, 91, 161, 267]
B = [22, 44, 105, 120, 420]
C = [6, 43, 79, 157, 236]


def _games(spark, rows):
    return games.ingest_games(src.match_rows(match_docs(spark, rows)))


def test_team_key_golden_and_inverse(spark):
    df = spark.createDataFrame([([267, 19, 161, 51, 91],)], "ids array<bigint>")
    row = df.select(team_key(F.array_sort("ids")).alias("k")).select(
        "k", team_key_digits(F.col("k")).alias("ids")
    ).first()
    assert row.k == 19051091161267
    assert row.ids == [19, 51, 91, 161, 267]


def test_team_key_needs_five_valid_ids(spark):
    df = spark.createDataFrame(
        [([1, 2, 3, 4],), ([1, 2, 3, 4, 1000],), ([1, 2, 3, 4, 5, 6, 7, 8, 9, 10],), ([0, 1, 2, 3, 4],)],
        "ids array<bigint>",
    )
    assert [r.k for r in df.select(team_key("ids").alias("k")).collect()] == [None] * 4


def test_six_game_golden_set(spark):
    rows = [game(g, B, A) for g in (1, 2, 3)] + [game(g, C, A) for g in (4, 5)] + [game(6, A, B)]
    g = _games(spark, rows)
    ka, kb, kc = 19051091161267, 22044105120420, 6043079157236
    matchups = {(r.loser_key, r.winner_key): r.wins for r in teams.team_matchups(g).collect()}
    assert matchups == {(ka, kb): 3, (ka, kc): 2, (kb, ka): 1}
    stats = counters.counter_stats(g)
    assert stats.count() == 100
    s = {(r.adversary_id, r.champion_id): (r.wins, r.games) for r in stats.collect()}
    assert s[(19, 22)] == (3, 4) and s[(22, 19)] == (1, 4)
    assert s[(19, 6)] == (2, 2) and s[(6, 19)] == (0, 2)
    best = teams.top_counter_teams(teams.team_matchups(g), 1).where(F.col("loser_key") == ka).first()
    assert best.winner_key == kb


def test_top_counters_minimum_then_ranking(spark):
    stats = spark.createDataFrame(
        [(19, 1, 100.0, 29, 29), (19, 2, 40.0, 12, 30)]
        + [(7, c, 50.0, 20, 40 + c % 3) for c in range(10, 16)]
        + [(7, 11, 50.0, 20, 42)],
        "adversary_id bigint, champion_id bigint, win_pct double, wins bigint, games bigint",
    )
    top = {(r.adversary_id, r.rank): r.champion_id for r in counters.top_counters(stats).collect()}
    assert top[(19, 1)] == 2 and (19, 2) not in top
    assert [top[(7, k)] for k in range(1, 6)] == [11, 14, 10, 13, 12]


def test_mirror_pick_counts_once_per_side(spark):
    g = _games(spark, [game(1, [19, 2, 3, 4, 5], [19, 6, 7, 8, 9])])
    s = {(r.adversary_id, r.champion_id): (r.wins, r.games) for r in counters.counter_stats(g).collect()}
    assert s[(19, 19)] == (1, 2)


def test_two_matches_in_one_file_never_mix(spark):
    rows = [
        game(1, A, B, source="games/both.json"),
        game(2, C, B, source="games/both.json"),
    ]
    outcomes = games.participant_outcomes(games.read_matches(src.match_rows(match_docs(spark, rows))))
    assert outcomes.count() == 20
    assert outcomes.where((F.col("game_id") == 2) & F.col("champion_id").isin(A)).count() == 0


def test_reject_reasons(spark):
    rows = [
        game(1, A, B, teams=[team(100, "Win")]),
        game(2, A, B, teams=[team(100, "Win"), team(200, "Win")]),
        game(3, A, B, teams=[team(100, "Fail"), team(200, None)]),
        game(4, A[:4], B),
        game(5, A[:4] + [1000], B),
        game(6, A, B, teams=[team(100, "Win"), team(100, "Fail")]),
        game(7, A, B, teams=[team(100, "win"), team(200, "Fail")]),
        game(8, A, B, teams=None),
        game(9, A, B, participants=[pick(100, c) for c in A] + [pick(200, c) for c in B[:4]] + [pick(200, None)]),
        game(10, A, B),
    ]
    # A null teams list is stored as a null array.
    rows[7] = rows[7][:6] + (None,) + rows[7][7:]
    reasons = {r.game_id: r.reject_reason for r in _games(spark, rows).collect()}
    assert reasons == {
        1: "team_count",
        2: "winner_count",
        3: "winner_count",
        4: "bad_team",
        5: "bad_team",
        6: "team_count",
        7: "winner_count",
        8: "team_count",
        9: "bad_team",
        10: None,
    }


def test_latest_copy_wins_and_counts_once(spark):
    later = dt.datetime(2017, 8, 1)
    rows = [
        game(1, A, B, source="games/2017-07-01/1.json"),
        game(1, B, A, source="games/2017-07-20/1.json", fetched=later),
        game(1, B, A, source="games/2017-07-20/1.json", fetched=later),
    ]
    g = _games(spark, rows).collect()
    assert len(g) == 1 and g[0].winner_ids == sorted(B)


def test_pick_order_does_not_change_keys(spark):
    g1 = _games(spark, [game(1, A, B)]).first()
    g2 = _games(spark, [game(1, list(reversed(A)), [B[2], B[0], B[4], B[1], B[3]])]).first()
    assert (g1.winner_key, g1.loser_key) == (g2.winner_key, g2.loser_key)


def test_laws_on_real_tables(spark):
    from paths import table_folder

    docs = src.read_table(spark, table_folder("sf0.001"), "match_docs")
    g = games.ingest_games(src.match_rows(docs)).cache()
    accepted = g.where(F.col("reject_reason").isNull()).count()
    assert teams.team_matchups(g).agg(F.sum("wins")).first()[0] == accepted
    stats = counters.counter_stats(g)
    mirror = stats.alias("s").join(
        stats.alias("t"),
        (F.col("s.adversary_id") == F.col("t.champion_id")) & (F.col("s.champion_id") == F.col("t.adversary_id")),
        "full_outer",
    )
    broken = mirror.where(
        F.col("s.games").isNull()
        | F.col("t.games").isNull()
        | (F.col("s.games") != F.col("t.games"))
        | (F.col("s.games") != F.col("s.wins") + F.col("t.wins"))
    )
    assert broken.count() == 0
    members = teams.team_members(teams.game_team_keys(g))
    regrouped = members.groupBy("team_key").agg(F.array_sort(F.collect_list("champion_id")).alias("ids"))
    assert regrouped.where(team_key(F.col("ids")) != F.col("team_key")).count() == 0
    g.unpersist()


def test_game_results_from_compositions_agree_on_clean_games(spark):
    from paths import table_folder

    rows = src.match_rows(src.read_table(spark, table_folder("sf0.001"), "match_docs"))
    kept = games.read_matches(rows)
    from_compositions = games.game_results(games.team_compositions(games.participant_outcomes(kept)))
    checked = games.ingest_games(rows)
    both = checked.join(from_compositions, "game_id").where(
        checked["reject_reason"].isNull() | from_compositions["reject_reason"].isNull()
    )
    mismatch = both.where(
        ~F.coalesce(checked["winner_key"] == from_compositions["winner_key"], F.lit(False))
        | ~F.coalesce(checked["loser_key"] == from_compositions["loser_key"], F.lit(False))
    )
    assert both.count() > 0 and mismatch.count() == 0
