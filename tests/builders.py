"""Small match and request tables built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pickwise.sources.tables import SCHEMAS

T0 = dt.datetime(2017, 7, 1, 12, 0, 0)


def team(team_id, win):
    return {"teamId": team_id, "win": win}


def pick(team_id, champion_id, account_id=None):
    return {"teamId": team_id, "championId": champion_id, "accountId": account_id}


def game(game_id, winners, losers, *, source=None, fetched=T0, version="7.14.195.1",
         created=T0, win_first=True, teams=None, participants=None):
    """A match_docs row: team 100 plays ``winners`` and team 200 ``losers`` (100 wins)."""
    if teams is None:
        teams = [team(100, "Win" if win_first else "Fail"), team(200, "Fail" if win_first else "Win")]
    if participants is None:
        participants = [pick(100, c) for c in winners] + [pick(200, c) for c in losers]
    return (
        source or f"games/2017-07-01/{game_id}.json",
        fetched,
        game_id,
        created,
        420,
        version,
        teams,
        participants,
    )


def match_docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["match_docs"])


def pick_requests(spark, bodies):
    rows = [(f"champions_{i:04d}.json", T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["pick_requests"])


def nested_columns_in_first_window(table):
    """How many structs are in the rows that the topmost window of ``table``'s plan has to sort."""
    nodes = [table._jdf.queryExecution().analyzed()]
    while nodes:
        node = nodes.pop(0)
        if node.nodeName() == "Window":
            return node.child().schema().simpleString().count("struct<") - 1
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    raise AssertionError("the plan has no window")
