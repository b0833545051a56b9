import numpy as np

from pickwise.llm.vectors import near_vectors


def expected(rows, cosine):
    def usable(label, x):
        return label is not None and x and None not in x and np.isfinite(x).all() and any(x)

    n = len(rows)
    near = np.zeros((n, n), bool)
    for i, (_, a, x) in enumerate(rows):
        for j, (_, b, y) in enumerate(rows[:i]):
            if usable(a, x) and usable(b, y) and a == b and len(x) == len(y):
                u, v = (np.array(z, np.float32).astype(float) for z in (x, y))
                near[i, j] = near[j, i] = u @ v / np.sqrt((u @ u) * (v @ v)) >= cosine
    group = np.arange(n)
    for _ in range(n):
        group = np.array([min([group[i], *group[near[i]]]) for i in range(n)])
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        component = min((r[0] for r, g in zip(rows, group, strict=True) if g == group[i] and r[0] is not None), default=None)
        out.append((vec_id, int(near[i].sum()), component, vec_id == component))
    return sorted(out, key=str)


def found(spark, rows, cosine=0.93):
    table = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>")
    return sorted((tuple(r) for r in near_vectors(table, cosine).collect()), key=str)


def test_same_links_as_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in (0, 1, 2):
        for _ in range(12):
            centre = rng.normal(size=12)
            rows += [(len(rows) + i, label, (centre + rng.normal(0, 0.27, 12)).tolist()) for i in range(8)]
    rows += [(900 + i, 1, rows[0][2]) for i in range(5)] + [(910 + i, 0, [2 * v for v in rows[0][2]]) for i in range(3)]
    rows += [(920, None, rows[0][2]), (921, 0, None), (922, 0, []), (923, 0, [0.0] * 12), (924, 0, [float("nan")] * 12)]
    rows += [(925, 0, [None, 1.0]), (926, 0, [1.0, 2.0]), (927, 0, [1.0, 2.0]), (None, 2, rows[-90][2]), (3, 0, rows[3][2])]
    assert found(spark, rows) == expected(rows, 0.93)


def test_more_vectors_than_a_run_of_blocks(spark, monkeypatch):
    from pickwise.llm import vectors

    monkeypatch.setattr(vectors, "RUN", 2)
    rng = np.random.default_rng(6)
    rows = [(i, int(i % 2), rng.normal(size=3).tolist()) for i in range(1500)]
    assert found(spark, rows, 0.999) == expected_fast(rows, 0.999)


def expected_fast(rows, cosine):
    x = np.array([r[2] for r in rows], np.float32).astype(float)
    x /= np.sqrt((x * x).sum(1))[:, None]
    label = np.array([r[1] for r in rows])
    near = (x @ x.T >= cosine) & (label[:, None] == label)
    links = near.sum(1) - 1
    group = np.arange(len(rows))
    while True:
        lower = np.where(near, group, len(rows)).min(1)
        if (lower == group).all():
            return sorted(((i, int(links[i]), int(g), i == int(g)) for i, g in enumerate(group)), key=str)
        group = lower


def test_nothing_to_compare(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None, [1.0]), (2, 3, None)]) == [(1, 0, 1, True), (2, 0, 2, True)]
