import math
import random
import re
from collections import Counter

from pickwise.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, items, k):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    held = Counter(t for _, c in counts for t in c)
    n, total = len(counts), sum(c.total() for _, c in counts)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i + 1, None if null else d, -s) for i, (s, null, d) in enumerate(sorted(scored)[:k])]
    return out


def found(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    items = spark.createDataFrame([(*i, 2) for i in items], "item_id string, text string, rank int")
    return [tuple(r) for r in search.search_documents(spark, docs, items, k).collect()]


def test_same_as_scoring_everything(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"t{i}" for i in range(300)] + ["Äb", "the", "x7"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 80]))) for i in range(400)]
    docs += [(i, docs[3][1].upper()) for i in range(400, 460)]  # a group of copies with equal scores
    docs += [(None, docs[3][1]), (3, docs[3][1]), (500, None), (501, ""), (502, "..."), (503, "the " * 900), (504, text(20_000))]
    items = [(str(i), text(rng.choice([1, 3, 12, 40]))) for i in range(30)]
    items += [("copy", docs[3][1]), ("copy", docs[3][1]), (None, "t1 t2"), ("null", None), ("none", ""), ("new", "unheard of")]
    key = lambda r: tuple((x is None, x or 0 if not isinstance(x, str) else x) for x in r)
    for block in (200_000, 50):  # all queries together, and in several passes
        monkeypatch.setattr(search, "BLOCK_TERMS", block)
        assert sorted(found(spark, docs, items), key=key) == sorted(expected(docs, items, 10), key=key)


def test_empty_tables(spark):
    assert found(spark, [], [("1", "some words")]) == []
    assert found(spark, [(1, "some words")], []) == []
    assert found(spark, [(1, None)], [("1", "some words")]) == []
