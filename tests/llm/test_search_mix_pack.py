"""Top-k search, source mix and packing against plain versions of the same rules."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from depotlens.llm.mixing import apportion, capped_targets, mix, mixed_documents, shard_quotas
from depotlens.llm.packing import TextEncoder, best_fit_decreasing, encode_texts, pack_documents
from depotlens.llm.top_k import fixed_point, top_k
from depotlens.llm.vectors import usable

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("slices", [1, 3])
def test_top_k_matches_brute_force(spark, slices):
    random = np.random.default_rng(1)
    vectors = {i: random.integers(-3, 4, 9) for i in range(120)}  # few values, so many ties
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "id long, vector array<double>")
    expected = []
    for q in range(0, 120, 10):
        ranked = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)]
    got = top_k(table, table.where("id % 10 = 0"), slices=slices)
    assert sorted(map(tuple, got.collect())) == expected
    few = top_k(table.where("id < 3"), table.where("id = 0")).collect()
    assert [r.vec_id for r in sorted(few, key=lambda r: r.rank)] == [
        i for _, i in sorted((-int(vectors[0] @ vectors[i]), i) for i in (1, 2))]
    assert top_k(table.limit(0), table.limit(0)).collect() == []


def test_fixed_point_leaves_out_unusable_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [float("inf"), 1.0]), (4, [None, 1.0])]
    table = usable(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    assert [tuple(r) for r in fixed_point(table, 256).collect()] == [(1, [128.0, -1.0])]


def test_targets_stop_at_the_limit():
    assert capped_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert capped_targets([10, 1000], [5, 1], 3) == pytest.approx([30, 980])
    assert capped_targets([0, 0], [5, 2], 3) == [0, 0]


def test_apportionment_deals_by_highest_quotient():
    random = np.random.default_rng(4)
    for blocks in (0, 1, 7, 100):
        targets = random.integers(0, 50, 9).astype(float).tolist()
        dealt = [0] * 9
        for _ in range(blocks):
            dealt[max(range(9), key=lambda i: (targets[i] / (2 * dealt[i] + 1), -i))] += 1
        assert apportion(targets, blocks) == dealt


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["word"] * (i % 40)), ["a", "b", "c", None][i % 4], 7) for i in range(300)]
    rows += [(900, None, "a", 7), (901, "", "b", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix(table).collect()
    assert len(got) == len(rows) and got == mix(table).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert {r.source: r.source_size for r in got} == dict(size)
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    texts = mixed_documents(table)
    assert texts.columns == table.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())
    assert mix(table.limit(0)).collect() == []


def test_small_sources_reach_their_targets_in_a_large_mix():
    sizes = [10**9, 150, 4 * 10**8, 1, 70_000]
    targets = capped_targets(sizes, [5, 2, 1, 5, 2], 3)
    quotas = shard_quotas(targets, sizes, 3, 8)
    assert targets[1] == 450 and [q[-1] for q in quotas] == [round(t) for t in targets]
    assert all(0 <= a <= b for q in quotas for a, b in zip(q, q[1:]))
    for q, target in zip(quotas, targets):  # whole blocks spread a large source over all shards
        if target > 10**8:
            assert all(abs(b - a - target / 8) < 3 * 1336 for a, b in zip([0, *q], q))


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.random.default_rng(6).integers(1, 101, 400)
    sequence, offset = best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            assert 100 - offset[i] == min(fits)
            room.remove(min(fits))
        else:
            assert offset[i] == 0
        room.append(100 - offset[i] - lengths[i])
    assert len(set(sequence)) == len(room)


#: Made up to hold every kind of white space beside and inside words.
TEXTS = ["plain words, twice plain words", "", None, " a", "a ", "a  b\n\n \n x", "tab\tand\nline ends\n", "<|endoftext|> it's", "one <|endoftext|>two",
         "x\0 y", "a b c", "ein Übermaß é", "\n", "12 345 6!!! ???"]


def test_ids_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]
    encoder = TextEncoder(VOCABULARY)
    assert list(encode_texts(encoder, pa.array(TEXTS, pa.string()))) == expected
    assert list(encode_texts(encoder, pa.array([], pa.string()))) == []


def test_packed_pieces_restore_the_documents(spark):
    texts = TEXTS + ["many words " * n for n in (10, 40, 200)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 AS part")
    encode = TextEncoder(VOCABULARY)
    pieces = pack_documents(table, VOCABULARY, 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids, end = encode(text or "") + [0], 0
        for n, p in enumerate(sorted(by_doc[i], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (n, end)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
            assert n == 0 or p.length == 64
            end += p.length
        assert end == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(table.limit(0), VOCABULARY).collect() == []
