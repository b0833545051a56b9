"""Request validation, enemies, answers, documents and display rows."""

from builders import pick_requests
from pyspark.sql import functions as F

from pickwise import sources as src
from pickwise.operators import recommend


def _validated(spark, bodies):
    return recommend.validate_requests(src.requests(pick_requests(spark, bodies)))


def test_reject_reasons(spark):
    # Made-up request bodies for the test, malformed ones included on purpose.
    bodies = [
        None,
        "null",
        "[]",
        '["1","2","3","4","5","6"]',
        '["x"]',
        '["5","5"]',
        '["19.0"]',
        '["-5"]',
        '["\\uff11\\uff19"]',
        '["0"]',
        '["1000"]',
        '[""]',
        '[" 19","51 "]',
        '["5","05"]',
        "not json",
    ]
    got = [(r.reject_reason, r.champion_ids) for r in _validated(spark, bodies).orderBy("request_file").collect()]
    assert [g[0] for g in got] == [
        "empty", "empty", "empty", "too_many", "bad_id", "duplicate", "bad_id", "bad_id",
        "bad_id", "bad_id", "bad_id", "bad_id", None, "duplicate", "empty",
    ]
    assert got[12][1] == [19, 51]


def test_only_arrays_of_strings_are_read(spark):
    # Made-up request bodies for the test.
    bodies = ["[1]", '["1",2]', '{"a":1}', '"5"', '["1" "2"]', '[ "a\\"b" , "c" ]',
              "[" + ",".join(f'"{i % 999 + 1}"' for i in range(20000)) + "]"]
    rows = src.requests(pick_requests(spark, bodies)).orderBy("request_file").collect()
    assert [r.raw_ids for r in rows[:5]] == [None] * 5
    assert rows[5].raw_ids == ['a"b', "c"]
    assert len(rows[6].raw_ids) == 20000
    assert _validated(spark, bodies[-1:]).first().reject_reason == "too_many"


def test_full_width_digits_are_decoded_not_trimmed(spark):
    row = src.requests(pick_requests(spark, ['["\\uff11\\uff19", " 7 "]'])).first()
    assert row.raw_ids == ["１９", " 7 "]


def test_adversaries_in_id_order_and_padding(spark):
    v = _validated(spark, ['["51","19"]'])
    plain = [(r.slot, r.adversary_id) for r in recommend.request_adversaries(v).orderBy("slot").collect()]
    assert plain == [(1, 19), (2, 51)]
    padded = [r.adversary_id for r in recommend.request_adversaries(v, pad_to=5).orderBy("slot").collect()]
    assert padded == [0, 0, 0, 19, 51]


def _top(spark):
    return spark.createDataFrame(
        [(19, 1, 22, 75.0, 30, 40), (19, 2, 44, 53.125, 17, 32)],
        "adversary_id bigint, rank int, champion_id bigint, win_pct double, wins bigint, games bigint",
    )


def test_answers_documents_round_trip(spark, tmp_path):
    v = _validated(spark, ['["51","19"]', '["x"]'])
    answers = recommend.answer_requests(v, _top(spark))
    rows = {(r.request_file, r.slot, r.rank): r for r in answers.collect()}
    assert rows[("champions_0000.json", 2, 1)].champion_id == 0  # enemy 51 has no counters
    assert rows[("champions_0001.json", None, None)].reject_reason == "bad_id"
    docs = recommend.answer_documents(answers)
    import json

    doc = json.loads(docs.first().document)
    assert doc == [[19, 51], [[22, 75.0, 30, 40], [44, 53.125, 17, 32]], [[0]]]
    src.write_answer_documents(docs, str(tmp_path / "docs"))
    back = recommend.read_recommendations(src.read_answer_documents(spark, str(tmp_path / "docs")))
    accepted = answers.where(F.col("reject_reason").isNull()).drop("reject_reason")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, accepted.collect()))


def test_report_rounds_half_up_and_labels_placeholders(spark):
    v = _validated(spark, ['["51","19"]'])
    answers = recommend.answer_requests(v, _top(spark))
    roster = spark.createDataFrame(
        [(19, "Nineteen", "N.png"), (22, "Twenty-two", "T.png")],
        "champion_id bigint, name string, image_file string",
    )
    report = {(r.slot, r.rank): r for r in recommend.answer_report(answers, roster, "img/").collect()}
    assert report[(1, 2)].win_pct_text == "53.13"
    assert report[(1, 1)].champion_image == "img/T.png"
    assert report[(1, 2)].champion_name is None  # 44 is not in the roster
    assert report[(2, 1)].champion_name == "sem ocorrência"
    assert report[(2, 1)].champion_image == "#" and report[(2, 1)].win_pct_text == "0.00"
    assert report[(2, 1)].adversary_name is None


def test_request_files_are_read_whole_and_named_by_file(spark, tmp_path):
    # Made-up request files for the test.
    (tmp_path / "champions_a1.json").write_text('["267","19"]', encoding="utf-8")
    (tmp_path / "champions_b2.json").write_text('[\n "5"\n]', encoding="utf-8")
    got = {r.request_file: r.raw_ids for r in src.requests(src.read_request_files(spark, str(tmp_path))).collect()}
    assert got == {"champions_a1.json": ["267", "19"], "champions_b2.json": ["5"]}


def test_padded_documents_list_every_slot(spark):
    import json

    v = _validated(spark, ['["51","19"]'])
    answers = recommend.answer_requests(v, _top(spark), pad_to=5)
    doc = json.loads(recommend.answer_documents(answers).first().document)
    assert doc == [[0, 0, 0, 19, 51], [[0]], [[0]], [[0]], [[22, 75.0, 30, 40], [44, 53.125, 17, 32]], [[0]]]
