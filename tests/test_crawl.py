"""Crawl planning: file keys, account resolution, pending downloads."""

import datetime as dt

from pickwise import sources as src
from pickwise.sources.tables import SCHEMAS

T = dt.datetime(2017, 7, 1)


def test_player_keys_are_file_names_as_written(spark):
    players = spark.createDataFrame(
        [("players/Ana%20B.json", T, 1, 10, "Ana B"), ("players/Zé+1.json", T, 2, 20, "Zé+1")],
        SCHEMAS["player_docs"],
    )
    assert sorted(r.player_key for r in src.accounts(players).collect()) == ["Ana%20B", "Zé+1"]
