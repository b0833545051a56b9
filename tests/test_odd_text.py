"""Single odd values are set aside; the rows beside them are read. All values are made up for the tests."""

from builders import T0, pick_requests

from pickwise import sources as src
from pickwise.operators.recommend import validate_requests
from pickwise.sources.catalog import champion_changes
from pickwise.sources.tables import SCHEMAS


def test_line_separators_after_an_id_reject_only_that_request(spark):
    good = '["19","161","51","91","267"]'
    rows = pick_requests(spark, [good, good.replace("19", "19 ", 1), good.replace("19", "19\u0085", 1)])
    reasons = {r.request_file: r.reject_reason for r in validate_requests(src.requests(rows)).collect()}
    assert [reasons[k] for k in sorted(reasons)] == [None, "bad_id", "bad_id"]


def test_text_outside_the_array_is_no_request(spark):
    bodies = ['["19"]', ' [ "19" , "5" ] ', '["19"] "x"', '"x" ["19"]', '["19" "5"]', "[]", "[5]"]
    found = {r.request_file: r.raw_ids for r in src.requests(pick_requests(spark, bodies)).collect()}
    assert [found[k] for k in sorted(found)] == [["19"], ["19", "5"], None, None, None, [], None]


def test_odd_statistics_lines_are_set_aside(spark):
    lines = ["1,2,50.0,1,2", "1,2,5.0E-4,1,200000", "1,2,50.0,1,2 ", "1,2,50.0,1,2x\u0085", "1,2,1e999,1,2",
             "1234567890123456789,2,50.0,1,2", "12345678901234567890,2,50.0,1,2"]
    rows = src.counter_stat_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    problems = {r.line: r.problem for r in rows}
    assert [problems[x] for x in lines] == [None, None, problems[lines[2]], "bad_integer", "bad_percentage", None, "bad_integer"]


def test_rare_wins_survive_the_statistics_file(spark, tmp_path):
    stats = spark.createDataFrame(
        [(1, 2, 100 * 1 / 200_000, 1, 200_000), (2, 1, 100 * 199_999 / 200_000, 199_999, 200_000)],
        "adversary_id bigint, champion_id bigint, win_pct double, wins bigint, games bigint",
    )
    src.write_counter_stats(stats, str(tmp_path / "stats"))
    back = src.valid_counter_stats(src.read_counter_stats_text(spark, str(tmp_path / "stats")), strict=True)
    assert sorted(back.collect()) == sorted(stats.collect())


def test_match_lists_of_accounts_with_nineteen_digits(spark):
    names = ["accountIds/1234567890123456789.json", "accountIds/99999999999999999999.json", "accountIds/x.json"]
    rows = [(n, 0, T0, 7, T0) for n in names]
    lists = src.match_lists(spark.createDataFrame(rows, SCHEMAS["match_list_entries"]))
    assert [r.account_id for r in lists.collect()] == [1234567890123456789]


def test_champion_changes_between_releases(spark):
    def entry(champion_id, name, image):
        return {"id": champion_id, "key": "k", "name": name, "image": {"full": image}}

    releases = [
        ("7.11.1", T0, {"b": entry(1, "Bo", "b.png"), "a": entry(1, "Ann", "a.png"), "n": entry(None, "No", "n.png")}),
        ("7.9.1", T0, {"1": entry(1, "Anne", "a.png"), "2": entry(2, None, "c.png")}),
        ("7.20.1", T0, {"1": entry(1, "Ann", "a.png"), "2": entry(2, None, "d.png"), "3": entry(3, "New", "e.png")}),
    ]
    found = champion_changes(spark.createDataFrame(releases, SCHEMAS["champion_catalog"])).collect()
    assert sorted(map(tuple, found)) == [
        (1, "7.11.1", "7.9.1", "Anne", "Ann", "a.png", "a.png"),
        (2, "7.20.1", "7.9.1", None, None, "c.png", "d.png"),
    ]
