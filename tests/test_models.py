"""The draft win model against held-out games, and learned picks against every request."""

import math
import random

from paths import table_folder
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from pickwise.operators import draft_model
from pickwise.plans import jobs


def test_held_out_games_beat_a_coin_flip(spark):
    path = table_folder("sf0.01")
    scored = jobs.draft_win_model(spark, path)
    row = scored.agg(
        F.avg(F.col("favoured_winner").cast("double")).alias("accuracy"),
        F.avg(F.log("win_probability")).alias("log_likelihood"),
        F.count(F.lit(1)).alias("games"),
    ).first()
    assert row.games > 500
    assert row.accuracy > 0.53
    assert row.log_likelihood > math.log(0.5)


def test_every_accepted_request_gets_one_pick_off_the_enemy_team(spark):
    path = table_folder("sf0.001")
    picks = jobs.learned_counter_picks(spark, path)
    validated = jobs.validate_requests(spark, path).where(F.col("reject_reason").isNull())
    assert picks.count() == validated.count()
    assert picks.select("request_file").distinct().count() == picks.count()
    clash = picks.join(validated, "request_file").where(F.array_contains("champion_ids", F.col("champion_id")))
    assert clash.count() == 0
    assert picks.where((F.col("win_probability") <= 0) | (F.col("win_probability") >= 1)).count() == 0


def test_pick_is_the_best_of_all_candidates(spark):
    path = table_folder("sf0.001")
    rows = draft_model.draft_rows(jobs.ingest_match_files(spark, path))
    model = draft_model.fit_draft_model(rows)
    validated = jobs.validate_requests(spark, path).where(F.col("reject_reason").isNull()).limit(20).persist()
    roster = spark.createDataFrame([(1, "one")], "champion_id bigint, name string")
    picks = {r.request_file: r for r in draft_model.best_picks(spark, model, validated, roster).collect()}

    candidates = [int(t[1:]) for t in model.stages[0].vocabulary if t.startswith("a")]
    every = validated.select("request_file", "champion_ids", F.explode(F.lit(candidates).cast("array<bigint>")).alias("pick"))
    every = every.where(~F.array_contains("champion_ids", F.col("pick")))
    every = every.withColumn("tokens", draft_model._tokens(F.array("pick"), F.col("champion_ids")))
    scored = draft_model.win_probability(model, every).select("request_file", "pick", "win_probability").collect()
    assert len(picks) == validated.count()
    for name, found in picks.items():
        chances = {r.pick: r.win_probability for r in scored if r.request_file == name}
        assert math.isclose(chances[found.champion_id], max(chances.values()), rel_tol=1e-9)
        assert math.isclose(found.win_probability, chances[found.champion_id], rel_tol=1e-9)


def test_weights_are_those_of_a_regression_over_both_sides_in_fewer_passes(spark):
    pick = random.Random(3)
    drafts = []
    for _ in range(1500):  # games made up for this test: smaller ids win more often, and a champion may repeat
        sides = [sorted(pick.choices(range(1, 25), k=5)) for _ in range(2)]
        drafts.append(sorted(sides, key=lambda ids: sum(ids) + pick.gauss(0, 20)))
    games = [(i, None, 1, 2, won, lost) for i, (won, lost) in enumerate(drafts)]
    schema = "game_id bigint, reject_reason string, winner_key bigint, loser_key bigint, winner_ids array<bigint>, loser_ids array<bigint>"
    rows = draft_model.draft_rows(spark.createDataFrame(games, schema))
    spark.sparkContext.setJobGroup("draft-fit", "fit of the draft model")
    try:
        fitted = draft_model.fit_draft_model(rows).stages[0]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    passes = len(spark.sparkContext.statusTracker().getJobIdsForGroup("draft-fit"))

    def words(own, enemy):
        return [f"a{c}" for c in {*own}] + [f"e{e}" for e in {*enemy}] + [f"p{c}_{e}" for c in {*own} for e in {*enemy}]

    both = [row for won, lost in drafts for row in ((words(won, lost), 1.0), (words(lost, won), 0.0))]
    table = spark.createDataFrame(both, "tokens array<string>, label double").repartition(2).persist()
    vectors = CountVectorizer(inputCol="tokens", outputCol="features", binary=True, minDF=5.0).fit(table)
    plain = LogisticRegression(maxIter=500, tol=1e-10, regParam=0.01, standardization=False).fit(vectors.transform(table))
    expected = dict(zip(vectors.vocabulary, plain.coefficients.toArray().tolist(), strict=True))
    found = dict(zip(fitted.vocabulary, fitted.weights[fitted.known].tolist(), strict=True))
    assert found.keys() == expected.keys()
    assert max(abs(found[word] - expected[word]) for word in expected) < 1e-4
    assert passes < 30


def test_scoring_held_out_games_takes_few_passes(spark):
    spark.sparkContext.setJobGroup("draft-scores", "scores of held-out games")
    try:
        scored = jobs.draft_win_model(spark, table_folder("sf0.001"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("draft-scores")) < 30
    assert scored.where(~F.col("win_probability").between(0, 1)).count() == 0
