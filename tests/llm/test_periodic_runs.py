"""Periodic runs against a search over all starts, ends and periods, on made-up texts."""

import random

from depotlens.llm.periodic_runs import periodic_runs, run_summaries

ROWS = "doc_id long, text string, runs string, start int"


def slow_runs(words):
    """For each period, the longest stretches in which words equal the one a period before; smallest periods only."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q) and not any(
                        a <= start and i <= b and q % p == 0 for a, b, p in found):
                    found.append((start, i, q))
                start = i - q + 1
    return sorted((a, b - a, p) for a, b, p in found)


def collapsed(words, runs):
    gone = {i for a, n, p in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    pick = random.Random(11)
    texts = [None, "", " \t\n", "one", "x " * 23, "x " * 24, "x\t" * 25 + " ", "a b " * 12, "a b " * 500 + "a",
             "a a a b " * 40 + "c " + "a a a b " * 7, " ".join(map(str, range(3000)))]
    for _ in range(200):  # few words, so runs inside, beside and across runs
        words = []
        while len(words) < pick.choice((30, 120, 400)):
            block = [pick.choice("ab" if pick.random() < 0.5 else "abcdefgh") for _ in range(pick.choice((1, 2, 3, 7, 8, 15, 16, 17, 33)))]
            words += block * pick.choice((1, 1, 2, 3, 4, 9))
            words += words[-pick.randrange(1, 9):]
        texts.append(" ".join(words))
    inner = ["u"] * 30 + ["v"] * 30 + ["w"]
    texts.append(" ".join((inner + inner + list("xyz")) * 3))
    return texts


def test_runs_match_a_search_over_all_periods(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "z " * 30, None, None)], ROWS)
    got = {r.doc_id: r for r in periodic_runs(table.repartition(3)).collect()}
    assert len(got) == len(texts) + 1 and [tuple(r) for r in got[None].runs] == [(0, 30, 1)]
    n_runs = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = slow_runs(words)
        n_runs += len(expected)
        assert [tuple(r) for r in got[i].runs] == expected, text
        assert got[i].text == collapsed(words, expected)
    assert n_runs > 200


def test_the_run_with_the_most_periods_is_reported(spark):
    # 12 periods of 2 words against 12.5 of 2, and a later run with as many
    text = "a b " * 12 + "- " + "c d " * 12 + "c - " + "e f " * 12 + "e"
    row, empty = run_summaries(spark.createDataFrame([(1, text, "", 0), (2, None, "", 0)], ROWS)).orderBy("doc_id").collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 25, 2, 12500)
    assert (empty.n_runs, empty.start, empty.length, empty.period, empty.exponent_milli) == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_documents_and_one_very_long_text(spark):
    assert periodic_runs(spark.createDataFrame([], ROWS)).collect() == []
    long = "w " * 300_000 + "end"
    row = periodic_runs(spark.createDataFrame([(1, long, "", 0)], ROWS)).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.text == "w end"
