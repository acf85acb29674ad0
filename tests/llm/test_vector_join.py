import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from lakeshore.llm.vector_join import choose_pivots, deal, near_vectors


def brute_force(rows, least):
    def usable(v, label):
        return label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def linked(a, b):
        if a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        return sum(x * y for x, y in zip(a[1], b[1])) / math.hypot(*a[1]) / math.hypot(*b[1]) >= least

    out = []
    links = {k: [j for j, b in enumerate(rows) if j != k and usable(*a[1:]) and usable(*b[1:]) and linked(a, b)] for k, a in enumerate(rows)}
    for k, a in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        root = min(rows[j][0] for j in seen)
        out.append((a[0], len(links[k]), root, root == a[0]))
    return sorted(out)


@pytest.mark.parametrize("per_cell, block", [(4096, 2048), (20, 16)])
def test_same_links_as_all_pairs(spark, per_cell, block):
    rng, rows = random.Random(3), []
    for group in range(40):
        centre = [rng.gauss(0, 1) for _ in range(4)]
        for _ in range(rng.choice([1, 3, 12])):
            rows.append([x + rng.gauss(0, 0.15) for x in centre])
    rows = [(900 - k, [float(x) for x in v], k % 2) for k, v in enumerate(rows)]
    rows += [(-k, rows[5][1], rows[5][2]) for k in range(1, 40)]
    rows += [(1000, None, 1), (1001, [0.0] * 4, 1), (1002, [float("nan"), 1.0, 1.0, 1.0], 1), (1003, [None, 1.0, 1.0, 1.0], 1), (1004, rows[0][1], None),
             (1005, [1.0, 2.0], 1), (1006, [2.0, 4.0], 1), (1007, [], 1), (1008, [float("inf"), 0.0, 0.0, 0.0], 0), (1009, [-0.0, 1.0], 1), (1010, [0.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_vectors(table, 0.93, per_cell, block).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == brute_force(rows, 0.93)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


@pytest.mark.parametrize("width, per_cell, block", [(3, 1024, 2048), (3, 10, 16), (40, 10, 16)])
def test_no_pair_is_compared_twice(spark, width, per_cell, block):
    rng = random.Random(5)
    rows = [(str(k), k % 2, width, [rng.gauss(0, 1) for _ in range(width)]) for k in range(300)]
    nodes = spark.createDataFrame(rows, "node string, label int, width int, embedding array<double>")
    assert {kind: len(own) for kind, own in choose_pivots(nodes, per_cell).items()} == {(label, width): max(2, 150 // per_cell) for label in (0, 1)}
    cells = defaultdict(lambda: ([], [], []))
    for r in deal(nodes, 0.93, per_cell, block).collect():
        cells[r.cell][r.side].append(r.node)
    met = Counter(frozenset(pair) for one, two, alone in cells.values() for pair in [*product(one, two), *combinations(alone, 2)])
    pairs = [(a, b) for a, b in combinations(rows, 2) if a[1] == b[1]]
    assert max(met.values()) == 1 and len(met) <= len(pairs)
    if width == 3:
        assert len(met) < len(pairs)
    for a, b in pairs:
        if sum(x * y for x, y in zip(a[3], b[3])) / math.hypot(*a[3]) / math.hypot(*b[3]) >= 0.93:
            assert met[frozenset((a[0], b[0]))] == 1
