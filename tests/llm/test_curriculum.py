import random
import re
from collections import defaultdict

from pickwise.llm.curriculum import Share, in_training_order, plan_mix, target_sizes


def corpus():
    rng = random.Random(6)
    sources = ["web"] * 60 + ["books"] * 25 + ["code"] * 10 + [None] * 4 + ["tiny"]
    rows = [(i, "word " * rng.randint(0, 90), sources[i % 100]) for i in range(3000)]
    return rows + [(5000, None, "web"), (5001, "", "nothing but this"), (None, "no id", "web"), (7, rows[7][1], rows[7][2])]


def test_each_source_comes_near_its_target(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    mix = plan_mix(docs).collect()
    assert len(mix) == len(rows)
    size, taken, longest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.taken == (len(r.times) * r.size) and r.taken <= 2 * r.size and all(0 <= t <= 1 for t in r.times)
        size[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in mix)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= longest[source]
    again = plan_mix(docs.repartition(7)).collect()
    order = lambda r: (r.doc_id is None, r.doc_id or 0, r.text or "", r.times)
    assert [(r.doc_id, r.times) for r in sorted(mix, key=order)] == [(r.doc_id, r.times) for r in sorted(again, key=order)]


def test_excess_is_shared_by_weight():
    shares = {"a": Share(5), "b": Share(2), "c": Share(1)}
    found = target_sizes({"a": 10, "b": 100, "c": 100}, shares)
    assert found["a"] == 20 and abs(found["b"] - 590 / 3) < 1e-9 and abs(found["c"] - 295 / 3) < 1e-9


def test_sources_shift_over_time(spark):
    rows = [(i, "word " * 10, "ab"[i % 2]) for i in range(2000)]
    shares = lambda _: {"a": Share(1, 0.2), "b": Share(1, 1.8)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    ordered = in_training_order(plan_mix(docs, shares, epochs=1.0)).collect()
    assert [r.time for r in ordered] == sorted(r.time for r in ordered)
    quarter = len(ordered) // 4
    early = sum(r.source == "a" for r in ordered[:quarter]) / quarter
    late = sum(r.source == "a" for r in ordered[-quarter:]) / quarter
    # The rate falls evenly from 1.8 to 0.2, so the first quarter has 0.8 of source a, the last 0.2.
    assert abs(early - 0.8) < 0.03 and abs(late - 0.2) < 0.03


def test_no_documents(spark):
    assert plan_mix(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
