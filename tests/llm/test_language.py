import random

from pyspark.sql import functions as F

from pickwise.llm import language

# Made-up languages: each has its own syllables, with some in common.
SYLLABLES = {
    "aa": ["ka", "ro", "mi", "tes", "lun", "an"],
    "bb": ["schu", "ber", "gen", "tig", "an", "lun"],
    "cc": ["éa", "oux", "ment", "tes", "que", "an"],
}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def labelled(seed, each):
    rng = random.Random(seed)
    return [(sentence(rng, lang, rng.randint(4, 120)), lang) for lang in SYLLABLES for _ in range(each)]


def test_unseen_texts_are_judged_right_and_signs_are_not_accepted(spark):
    rows = [*labelled(1, 250), *[("the same text again", "aa")] * 3000, (None, "aa"), ("no label", None), ("", "bb"), ("123", "bb")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string").repartition(5))
    fresh = labelled(2, 100) + [(t, "und") for t in (None, "", " 12 + 3 = 15 \n", "🙂")]
    judged = spark.createDataFrame(fresh, "text string, lang string")
    judged = judged.withColumn("judged", language.language_of(F.col("text"), model)).select("lang", "judged.*").collect()
    known = [r for r in judged if r.lang != "und"]
    assert sum(r.lang_pred == r.lang for r in known) >= 0.98 * len(known)
    assert sum(r.accepted for r in known) >= 0.97 * len(known)
    assert all(0 <= r.score <= 1 for r in judged)
    assert [(r.lang_pred, r.score, r.accepted) for r in judged if r.lang == "und"] == [("und", 0.0, False)] * 4


def test_copies_take_no_room_in_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "fit", lambda langs, *_: seen.append(len(langs)))
    rows = [("one text many times over", "aa")] * 4000 + [(f"text number {i}", "aa") for i in range(50)]
    language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=10_000)
    assert seen == [51]


def test_copies_leave_the_other_texts_of_their_language_in_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "fit", lambda langs, *_: seen.append({x: langs.count(x) for x in set(langs)}))
    rows = [("one text many times over", "aa")] * 20_000 + [(f"text number {i}", "aa") for i in range(400)]
    rows += [(f"other text {i}", "bb") for i in range(6000)]
    language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert seen[0]["aa"] == 401 and 450 < seen[0]["bb"] < 750


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([("text", None)], "text string, lang string")
    model = language.train(none)
    row = none.select(language.language_of(F.col("text"), model).alias("x")).first().x
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
