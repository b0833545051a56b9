import random
import re

from pickwise.llm.decontamination import SHARED, benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items):
    """Every window of every item looked for at every place of every document."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        if w and item_id is not None:
            for i in range(max(1, len(w) - SHARED + 1)):
                windows.setdefault(tuple(w[i : i + SHARED]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for size in range(1, SHARED + 1):
                ids = windows.get(tuple(w[i : i + size])) if i + size <= len(w) else None
                if ids:
                    hit |= set(range(i, i + size))
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(found), sorted(hit)))
    return out


def found(spark, docs, items):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, mark string").repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, row int")
    rows = benchmark_passages(docs, items).collect()
    return [(r.doc_id, r.n_words, r.n_hit, r["items"], [i for s in r.spans for i in range(s.start, s.end)]) for r in rows]


def order(row):
    return row[0] is None, row[0] or 0, row[1:]


def test_same_as_looking_for_every_window(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "ß", "x9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 4, 5, 6, 9, 10, 11, 14, 40])))) for i in range(3, 40)]
    items += [(100, None), (101, "--"), (None, items[5][1]), (102, items[8][1]), (3, items[0][1]), (103, "a " * 30)]
    docs = []
    for i in range(150):
        parts = [" ".join(rng.choices(vocabulary[:-1], k=rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 3)):
            w = rng.choice(items)[1]
            w = (w or "").split(" ")
            a = rng.randint(0, len(w))
            parts += [", ".join(w[a : a + rng.randint(1, 20)]).upper(), " ".join(rng.choices(vocabulary, k=rng.randint(0, 4)))]
        docs.append((i, "\n".join(parts)))
    docs += [(None, items[0][1]), (7, docs[7][1]), (7, "other"), (500, None), (501, ""), (502, "?!"), (503, "a " * 400)]
    assert sorted(found(spark, docs, items), key=order) == sorted(expected(docs, items), key=order)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "some words")]) == []
    assert found(spark, [(1, "some words")], []) == [(1, 2, 0, [], [])]
