"""Hot keys: one game in a third of all files, one account with a third of all list rows."""

import datetime as dt

from builders import game, match_docs
from pyspark.sql import functions as F

from pickwise import sources as src
from pickwise.operators import games

A = [19, 51, 91, 161, 267]
B = [22, 44, 105, 120, 420]
T0 = dt.datetime(2017, 7, 1)


def test_game_with_many_copies_keeps_the_latest(spark):
    copies = [
        game(1, A, B, source=f"games/d{i:04d}/1.json", fetched=T0 + dt.timedelta(minutes=i)) for i in range(600)
    ]
    last = game(1, B, A, source="games/d9999/1.json", fetched=T0 + dt.timedelta(days=30))
    others = [game(g, A, B, source=f"games/x/{g}.json") for g in range(2, 1202)]
    docs = match_docs(spark, copies + [last] + others).repartition(12)
    kept = games.ingest_games(src.match_rows(docs))
    hot = kept.where(F.col("game_id") == 1).collect()
    assert len(hot) == 1 and hot[0].winner_ids == sorted(B)
    assert kept.count() == 1201
    dup = games.duplicate_match_files(docs).collect()
    assert [(r.game_id, r.files) for r in dup] == [(1, 601)]
