import random

from pickwise.operators.graph import connected_components


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:], strict=False)) + [(5000, i) for i in range(4000, 4400)]
    edges += [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(190)] + edges[:5] + [(None, 3), (3, None), (9999, 9999)]
    below = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in below and b in below and below[a] != below[b]:
                below[a] = below[b] = min(below[a], below[b])
                changed = True
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len(below) and {r.node: r.component for r in found} == below
