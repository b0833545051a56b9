"""Parsing the outside statistics text: valid lines typed, the others set aside with a reason."""

from pickwise.sources.stats import counter_stat_lines, valid_counter_stats


def test_lines_are_typed_or_set_aside(spark):
    # Made-up statistic lines for the test, malformed ones included on purpose.
    lines = spark.createDataFrame(
        [
            ("adversary,champion,pct,wins,games",),
            ("",),
            ("3,5,42.840645,371,866\r",),
            ("3,5,42.840645,371,866",),
            ("55,8,41.5,17",),
            ("9,22,NaN,0,0",),
            ("9,22,50,1,2,3",),
            ("9,x,50.0,1,2",),
            ("-4,22,70.0,21,30  ",),
        ],
        "line string",
    )
    got = {r.line: r.problem for r in counter_stat_lines(lines).collect()}
    assert got["adversary,champion,pct,wins,games"] == "bad_integer"
    assert got[""] == "field_count"
    assert got["55,8,41.5,17"] == "field_count"
    assert got["9,22,NaN,0,0"] == "bad_percentage"
    assert got["9,22,50,1,2,3"] == "field_count"
    assert got["9,x,50.0,1,2"] == "bad_integer"
    valid = sorted(map(tuple, valid_counter_stats(lines).collect()))
    assert valid == [(-4, 22, 70.0, 21, 30), (3, 5, 42.840645, 371, 866), (3, 5, 42.840645, 371, 866)]


def test_strict_reading_fails_on_a_bad_line(spark):
    import pytest

    # Made-up statistic lines for the test.
    good = spark.createDataFrame([("3,5,42.5,17,40",)], "line string")
    assert valid_counter_stats(good, strict=True).count() == 1
    bad = spark.createDataFrame([("3,5,42.5,17,40",), ("3,5,NaN,0,0",)], "line string")
    with pytest.raises(Exception, match="invalid statistics line"):
        valid_counter_stats(bad, strict=True).collect()
