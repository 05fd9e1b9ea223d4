"""Removed passages against a dictionary of all strings, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import shared_passages
from depotlens.llm.shared_passages import LENGTH, SuffixFamily, without_shared_passages

ROWS = "doc_id long, text string, version string, share int"


def slow_cut(rows):
    """For each (id, text), the removed runs of bytes and what is left."""
    holders = {}
    for i, text in rows:
        data = (text or "").encode()
        for a in range(len(data) - LENGTH + 1):
            part = data[a:a + LENGTH]
            holders[part] = min(i, holders.get(part, i))
    result = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - LENGTH + 1):
            if holders[data[a:a + LENGTH]] < i:
                gone[a:a + LENGTH] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        result.append((i, len(data), list(zip(edges[::2].tolist(), edges[1::2].tolist())),
                       bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(result)


def made_up_rows():
    pick = random.Random(7)

    def prose(n):
        return "".join(pick.choice("abcdefgh ßé漢") for _ in range(n))

    shared = [prose(n) for n in (49, 50, 51, 60, 75, 120, 400)] + ["x" * 300, "ab" * 90]
    rows = [(1, None), (2, ""), (3, "short"), (4, "z" * 50), (5, "z" * 50), (6, "y\0" * 40), (7, "y\0" * 25 + "\0\0")]
    for i in range(10, 150):
        parts = [pick.choice(shared) if pick.random() < 0.4 else prose(pick.randrange(120)) for _ in range(pick.randrange(1, 7))]
        rows.append((i, "".join(part[pick.randrange(5):] for part in parts)))
    rows += [(i, rows[20][1]) for i in range(150, 175)] + [(-3, rows[30][1]), (30, prose(80) + rows[40][1]), rows[50]]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("frequent", [40, 100, 10**6])  # over 8 shares
def test_removed_bytes_match_a_dictionary_of_all_strings(spark, monkeypatch, frequent):
    monkeypatch.setattr(shared_passages, "FREQUENT", frequent)
    rows = made_up_rows()
    table = spark.createDataFrame([(i, text, "clash", 1) for i, text in rows], ROWS)
    got = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept))
                 for r in without_shared_passages(table.repartition(3)).collect())
    assert got == slow_cut(rows)


def test_shares_stay_small_when_tasks_are_few(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "SHARE", 1000)
    rows = made_up_rows()
    table = spark.createDataFrame([(i, text, "", 0) for i, text in rows], ROWS)
    size = sum(len((text or "").encode()) for _, text in rows)
    shares = shared_passages._number_of_shares(table, 8)
    assert shares % 8 == 0 and size / shares <= 1000
    got = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in without_shared_passages(table).collect())
    assert got == slow_cut(rows)


def test_texts_are_hashed_in_blocks(monkeypatch):
    texts = [text.encode() for _, text in made_up_rows() if text] + [bytes(range(256)) * 40]
    whole = shared_passages.anchors(texts)
    monkeypatch.setattr(shared_passages, "LONGEST", 64)
    monkeypatch.setattr(shared_passages, "BLOCK", 128)
    text, start, count, keys = shared_passages.anchors(texts)

    def each(text, start, count, keys):
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return [x.tolist() for x in (np.repeat(text, count), np.repeat(start, count) + place, np.repeat(keys, count))]

    assert count.max() <= 64 and each(text, start, count, keys) == each(*whole)


def test_rows_without_an_id_stay_as_they_are(spark):
    text = "the same long passage " * 5
    table = spark.createDataFrame([(None, text, "", 0), (1, text, "", 0), (None, text, "", 0), (2, text, "", 0)], ROWS)
    got = sorted((r.doc_id or 0, len(r.kept)) for r in without_shared_passages(table).collect())
    assert got == [(0, 110), (0, 110), (1, 110), (2, 0)]


def test_batches_hold_whole_documents(monkeypatch):
    monkeypatch.setattr(shared_passages, "BATCH", 60)
    rows = sorted((i, text.encode()) for i, text in made_up_rows() if text and len(text.encode()) >= LENGTH)
    ids, texts = zip(*rows)
    columns = {"ids": np.array(ids), "versions": np.arange(len(ids), dtype=np.int32),
               "starts": np.zeros(len(ids), np.int32), "sizes": np.array([len(text) for text in texts], np.int32)}
    share = pa.table({"share": pa.array([0] * len(ids), pa.int32()), "text": pa.array(texts, pa.binary()),
                      **{name: pa.array([x.tobytes() for x in values], pa.binary()) for name, values in columns.items()}})
    covered = [np.zeros(len(text), bool) for text in texts]
    for found in shared_passages._scan(iter(share.to_batches(max_chunksize=7))):
        for version, start, stop in zip(*(found.column(c).to_pylist() for c in ("version", "start", "stop"))):
            covered[version][start:stop] = True
    kept = sorted((i, bytes(np.frombuffer(text, np.uint8)[~gone])) for i, text, gone in zip(ids, texts, covered))
    assert kept == sorted((i, left) for i, _, _, left in slow_cut([(i, text.decode()) for i, text in rows]))


def test_no_documents(spark):
    assert without_shared_passages(spark.createDataFrame([], ROWS)).collect() == []


def test_the_family_knows_all_earlier_batches():
    pick = np.random.default_rng(3)
    family, first = SuffixFamily(), {}
    for batch in range(60):
        ids = np.sort(pick.integers(10 * batch, 10 * batch + 10, pick.integers(1, 40)))
        strings = pick.integers(0, 300, len(ids)).astype(f"S{LENGTH}")
        for string, i in zip(strings.tolist(), ids.tolist()):
            first.setdefault(string, i)
        assert family.repeats(strings, ids).tolist() == [first[s] < i for s, i in zip(strings.tolist(), ids.tolist())]
    sizes = [len(level) for level, _ in family.levels]
    assert sum(sizes) >= len(first) and all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
