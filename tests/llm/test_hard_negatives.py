"""Hard negatives against scores of all pairs, on made-up vectors."""

import numpy as np
import pytest

from depotlens.llm import hard_negatives
from depotlens.llm.hard_negatives import MultiIndex, codebook, labelled

ROWS = "vec_id long, embedding array<double>, label int, id string, vector int"


def slow_negatives(rows, anchors, positives=5, negatives=5, percent=80):
    found = set()
    for a in anchors:
        if a not in rows:
            continue
        scores = sorted((-int(np.dot(rows[a][0], v)), i, label) for i, (v, label) in rows.items()
                        if i != a and len(v) == len(rows[a][0]))
        near = [(i, -s) for s, i, label in scores if label == rows[a][1]][:positives]
        for p, top in near:
            hard = [(i, -s) for s, i, label in scores if label != rows[a][1] and percent * top <= -100 * s <= 100 * top]
            found |= {(a, p, rank, i, top, s) for rank, (i, s) in enumerate(hard[:negatives], 1)}
    return found


@pytest.mark.parametrize("dim, spread", [(16, 40), (6, 2), (1, 3)])
def test_negatives_match_all_pairs(spark, monkeypatch, dim, spread):
    monkeypatch.setattr(hard_negatives, "SAMPLE", 50)  # the rest is indexed all the same
    pick = np.random.default_rng(dim)
    centres = pick.integers(-spread, spread + 1, (9, dim))
    rows = [(i, (centres[i % 9] + pick.integers(-2, 3, dim)).astype(float).tolist(), int(pick.integers(0, 4)), "clash", 1)
            for i in range(600)]
    rows += [(601, [1.0] * dim, None, "", 0), (602, None, 1, "", 0), (603, [float("nan")] * dim, 1, "", 0),
             (604, [None] * dim, 1, "", 0), (605, [], 1, "", 0), (None, [1.0] * dim, 1, "", 0), (606, [2.0] * (dim + 1), 1, "", 0),
             (607, [3.0] * (dim + 1), 2, "", 0), (608, [1.0] * (dim + 1), 2, "", 0), rows[0], rows[30]]
    vectors = labelled(spark.createDataFrame(rows, ROWS), "vec_id", "embedding", "label")
    got = hard_negatives.hard_negatives(vectors, vectors.where("id % 30 = 0 OR id > 605")).collect()
    clean = {i: (v, label) for i, v, label, *_ in rows if i is not None and (i < 600 or i > 605)}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == slow_negatives(clean, [*range(0, 600, 30), 606, 607, 608])
    assert got


def test_no_vectors(spark):
    vectors = labelled(spark.createDataFrame([], ROWS), "vec_id", "embedding", "label")
    assert hard_negatives.hard_negatives(vectors, vectors).collect() == []


def test_bounds_hold_and_fall():
    pick = np.random.default_rng(1)
    rows, query = pick.normal(size=(3000, 10)), pick.normal(size=10)
    index = MultiIndex(rows, (codebook(rows[:500, :5], 8), codebook(rows[:500, 5:], 8)))
    seen, last = [], np.inf
    for bound, here in index.visit(query, at_once=1):
        assert (rows[here] @ query).max() <= bound <= last
        seen, last = seen + here.tolist(), bound
    assert sorted(seen) == list(range(3000))
