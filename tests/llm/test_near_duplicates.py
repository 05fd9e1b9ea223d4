"""Links and components against brute force, on small made-up rows."""

import itertools
import random

import numpy as np
import pytest

from depotlens.llm.components import connected_components
from depotlens.llm.near_duplicates import near_duplicates, trees_for
from depotlens.llm.vector_duplicates import near_duplicate_vectors

DOCUMENTS = "doc_id long, text string, node string, token int"


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    pick = random.Random(3)
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    texts = ["", None, " \t\n", "one two", "ONE  two", "one two three", " ".join(base)]
    for edits in (0, 1, 1, 2, 2, 3, 3, 4, 5, 8):
        words = list(base)
        for _ in range(edits):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{pick.randrange(500)}" for _ in range(n)) for n in (5, 30, 60, 2000)]
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("limits", [{}, {"small": 4, "levels": 2}, {"small": 2, "levels": 1}])
def test_documents_match_brute_force(spark, limits):
    rows = made_up_texts()
    sets = {i: shingles(text) for i, text in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    table = spark.createDataFrame([(i, text, "clash", 1) for i, text in rows], DOCUMENTS)
    got = {r.doc_id: r for r in near_duplicates(table, **limits).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(7)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 230)] + [(5, 5), (None, 3)]
    links += [(300 + pick.randrange(60), 300 + pick.randrange(60)) for _ in range(45)]
    real = [(a, b) for a, b in links if a is not None and a != b]
    expected = smallest_reachable({i for link in real for i in link}, real)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == expected


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(4, 24))
    rows = [(i, (centres[i % 4] + random_.normal(size=24) * (i % 7) * 0.06).tolist()) for i in range(150)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] * 24), (905, [1e300] * 24),
           (906, [1.0] * 24), (907, [1.0, 2.0])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows} | {905: np.ones(24) / 24**0.5, 906: np.ones(24) / 24**0.5}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if unit[a] @ unit[b] >= 0.95]
    expected = smallest_reachable([i for i, _ in rows + odd], links)
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, block int")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, "vec_id", "embedding").collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in expected}
    assert near_duplicate_vectors(table.limit(0), "vec_id", "embedding").collect() == []


def test_trees_reach_their_recall():
    """One made-up pair at the threshold, followed down many simulated trees."""
    pick = np.random.default_rng(5)
    similarity, levels = 0.8, 8
    paths = np.ones(20_000, int)
    for _ in range(levels):
        children = paths + pick.binomial(paths, 1 / similarity - 1)
        paths = pick.binomial(children, similarity)
    together = (paths > 0).mean()
    for recall in (0.9, 0.995):
        trees = trees_for(recall, similarity, levels)
        assert 1 - (1 - together) ** trees > recall - 0.01 and 1 - (1 - together) ** (trees - 1) < recall + 0.01


def test_texts_from_one_template(spark):
    """Made-up texts that share four fifths of their words; only true pairs may link, and the stated recall is met."""
    pick = random.Random(2)
    frame = [f"t{i}" for i in range(300)]
    rows = []
    for pair in range(400):
        own = [f"{pair}o{i}" for i in range(50)]
        for copy in range(2):
            rows.append((2 * pair + copy, " ".join(frame + own + [f"{pick.random()}" for _ in range(20)]), "", 0))
    links = {(2 * p, 2 * p + 1) for p in range(400)}
    got = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), percent=86, recall=0.99, small=50).collect()
    found = {(r.component_id, r.doc_id) for r in got if not r.kept}
    assert found <= links and len(found) >= 0.99 * len(links)
