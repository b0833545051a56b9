"""Raw API documents read from JSON files give the same rows as the flattened tables."""

import json

from pickwise import sources as src


def _write(folder, name, doc):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(json.dumps(doc), encoding="utf-8")


def test_player_and_match_list_keys_come_from_file_names(spark, tmp_path):
    # Made-up player and match-list documents for the test.
    players = tmp_path / "players"
    _write(players, "Ana%20B.json", {"id": 1, "accountId": 10, "name": "Ana B"})
    _write(players, "Zé+1.json", {"id": 2, "accountId": 20, "name": "Zé+1"})
    lists = tmp_path / "accountIds"
    _write(lists, "10.json", {"startIndex": 0, "matches": [{"gameId": 7, "timestamp": 1500000000000},
                                                          {"gameId": 8, "timestamp": 1500000001000}]})
    _write(lists, "20.json", {"startIndex": 0, "matches": [{"gameId": 8, "timestamp": 1500000001000}]})
    accounts = src.accounts(src.read_player_files(spark, str(players)))
    assert sorted((r.player_key, r.account_id) for r in accounts.collect()) == [("Ana%20B", 10), ("Zé+1", 20)]
    pairs = src.match_lists(src.read_match_list_files(spark, str(lists)))
    assert sorted(map(tuple, pairs.collect())) == [(10, 7), (10, 8), (20, 8)]


def test_match_files_read_like_the_table(spark, tmp_path):
    # A made-up two-team match document for the test.
    doc = {
        "gameId": 42, "gameCreation": 1500000000000, "queueId": 420, "gameVersion": "7.14.1.1",
        "teams": [{"teamId": 100, "win": "Win"}, {"teamId": 200, "win": "Fail"}],
        "participants": [{"teamId": 100, "championId": c} for c in (1, 2, 3, 4, 5)]
        + [{"teamId": 200, "championId": c} for c in (6, 7, 8, 9, 10)],
    }
    _write(tmp_path / "games", "42.json", doc)
    (tmp_path / "games" / "43.json").write_text(json.dumps({**doc, "gameId": 43}, indent=2), encoding="utf-8")
    lines = tmp_path / "batches"
    lines.mkdir()
    (lines / "b.jsonl").write_text("\n".join(json.dumps({**doc, "gameId": g}) for g in (44, 45)), encoding="utf-8")
    from pickwise.operators import games

    checked = games.ingest_games(src.match_rows(src.read_match_files(spark, str(tmp_path / "games")))).collect()
    assert sorted(r.game_id for r in checked) == [42, 43]
    assert all(r.reject_reason is None for r in checked)
    assert checked[0].winner_key == 1002003004005 and checked[0].loser_key == 6007008009010
    batch = src.read_match_files(spark, str(lines), json_lines=True)
    assert sorted(r.game_id for r in batch.collect()) == [44, 45]


def test_empty_player_file_gives_no_account(spark, tmp_path):
    # A failed download leaves an empty file; made up for the test.
    players = tmp_path / "players"
    _write(players, "Ana%20B.json", {"id": 1, "accountId": 10, "name": "Ana B"})
    (players / "Bo.json").write_text("", encoding="utf-8")
    accounts = src.accounts(src.read_player_files(spark, str(players)))
    assert [(r.player_key, r.account_id) for r in accounts.collect()] == [("Ana%20B", 10)]
