import random

from pickwise.llm.near_duplicates import near_duplicates, without_near_duplicates


def shingles(text, n):
    words = ("".join(c.lower() if c.isascii() else c for c in text or "").encode()).split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, share):
    """Every pair of documents compared, then groups merged until none changes."""
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= share * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [d for g, (d, _) in zip(group, rows, strict=True) if g == group[i] and d is not None]
        component = min(ids, default=None)
        out.append((doc_id, len(sets[i]), component, doc_id == component))
    return out


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return [tuple(r)[:4] for r in near_duplicates(docs, **options).collect()]


def key(row):
    return tuple((x is None, x or 0) for x in row)


def corpus():
    """Invented texts: groups of copies with a few words changed, and one passage in many texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = []
    for group in range(25):
        base = rng.choices(words, k=rng.randint(5, 200))
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 15))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
        texts.append(rng.choices(words, k=60) + passage)
    return [" ".join(t) for t in texts]


def test_same_groups_as_comparing_all_pairs(spark):
    texts = corpus()
    rows = list(enumerate(texts))
    rows += [(1000, texts[0].upper()), (1001, " \t" + texts[1].replace(" ", "\n")), (1002, None), (1003, ""), (1004, " \n ")]
    rows += [(1005, "one"), (1006, "ONE "), (1007, "É x"), (1008, "é x"), (None, texts[2]), (None, "alone here"), (5, texts[5]), (7, "other text of seven")]
    for n in (2, 5):
        assert sorted(found(spark, rows, words=n), key=key) == sorted(expected(rows, n, 80), key=key)


def test_group_that_the_first_of_a_key_does_not_connect(spark):
    # b and c are alike; a shares much with both, but too little to be linked with either.
    words = [f"x{i}" for i in range(300)]
    a = " ".join(words)
    b = " ".join(words[:245] + [f"y{i}" for i in range(55)])
    c = " ".join(words[:244] + ["z"] + [f"y{i}" for i in range(55)])
    rows = [(1, a), (2, b), (3, c)]
    assert sorted(found(spark, rows, words=2)) == sorted(expected(rows, 2, 80))


def test_hundreds_of_near_misses_of_a_group(spark):
    rng = random.Random(12)
    base = [f"w{i}" for i in range(150)]

    def changed(text, words):
        copy = list(text)
        for at in rng.sample(range(len(copy)), words):
            copy[at] = f"new{rng.random()}"
        return copy

    copies = [changed(base, rng.randint(0, 6)) for _ in range(80)]
    misses = [changed(base, rng.randint(11, 22)) for _ in range(300)]
    # Some are like one another, or like a single member of the group, and some are cut short.
    misses += [changed(rng.choice(misses), 3) for _ in range(60)] + [changed(rng.choice(copies), 10) for _ in range(60)]
    misses += [rng.choice(copies)[: rng.randint(100, 140)] for _ in range(60)]
    rows = list(enumerate(" ".join(t) for t in copies + misses))
    rng.shuffle(rows)
    assert sorted(found(spark, rows, words=2)) == sorted(expected(rows, 2, 80))


def test_columns_of_any_name_come_through(spark):
    rows = [(i, text, i, i + 1, i + 2, i + 3) for i, text in enumerate(corpus())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id bigint, hash bigint, `text_hash` bigint, `row` bigint")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    first = {component for *_, component, is_kept in expected([r[:2] for r in rows], 5, 80) if is_kept}
    assert sorted(tuple(r) for r in kept.collect()) == [r for r in rows if r[0] in first]


def test_no_documents(spark):
    assert found(spark, []) == []
