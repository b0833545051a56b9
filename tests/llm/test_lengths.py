from pickwise.llm.lengths import answer_limits, length_histogram


def test_any_limit_is_answered(spark):
    lengths = [5, 5, 9, 2048, 3000, 3000, 70_000]
    limits = [0, 1, 4, 5, 6, 9, 100, 2047, 2048, 2049, 3000, 69_999, 70_000, 1_000_000]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "length bigint"))
    found = [tuple(r) for r in answer_limits(histogram, limits).collect()]
    expected = []
    for limit in limits:
        over = [n for n in lengths if n > limit]
        fit = (len(lengths) - len(over)) / len(lengths)
        expected.append((limit, len(over), sum(over), sum(min(n, limit) for n in lengths), fit))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(found, expected, strict=True))


def test_no_documents(spark):
    histogram = length_histogram(spark.createDataFrame([], "length bigint"))
    assert [tuple(r) for r in answer_limits(histogram, [10]).collect()] == [(10, 0, 0, 0, None)]
