"""Passages that repeat themselves: maximal periodic runs of words.

A run is a stretch of words in which every word equals the one a period before
it, at least three times over.  Two copies of a stretch lie one period apart
in it, so the search looks for equal pieces of text at such a distance (seeds)
and extends them along that distance (a diagonal).

1. Periods are taken in groups that double: 1, 2-3, 4-7, ...  A run with a
   period q matches itself at distance q over at least 2q words, so it holds a
   whole piece of fixed length at a multiple of that length.  Only those
   pieces are seeds, and each is compared with the pieces one possible period
   further on: at most one comparison a word for each group.
2. A table of how far each distance is covered lets a seed inside an earlier
   extension pass, and seeds inside a run with a shorter period that divides
   theirs can only find that run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run, and its least number of periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the shortest seed: a run of 24 words and a period below 8 matches itself over 17, which hold a whole one.
SEED = 8
#: Bytes of text that are searched together, except that a text is never split.
CHUNK = 4_000_000
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _matching(words: np.ndarray, start: int, lag: int, step: int) -> int:
    """How many words from ``start`` on, forwards or backwards, equal the one ``lag`` further on."""
    done, size = 0, 64
    while True:
        if step > 0:
            a = words[start + done:start + done + size]
            b = words[start + lag + done:start + lag + done + size]
            differ = a[:len(b)] != b
        else:
            low, high = max(0, start - done - size + 1), start - done + 1
            differ = (words[low:high] != words[low + lag:high + lag])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, size = done + len(differ), 2 * size


def _seeds(grams: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the pieces that recur at a distance from ``low`` to below ``high`` (at most 2 x size)."""
    rows, base = -(-len(grams) // size), size if low >= size else 0
    grams = np.concatenate([grams, np.zeros(2 * size, np.uint64)])  # so that the last pieces have followers too
    same = grams[base:base + rows * size].reshape(rows, size)[:, low - base:high - base] == grams[:rows * size:size, None]
    row, column = np.nonzero(same)
    return row * size, column + low


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, end, period) in ``words``, which holds texts from the longest to the shortest.

    Numbers stand for words.  Before the first text and after each one stands a
    number found nowhere else; ``ends`` has the positions of those after texts.
    """
    lengths = np.diff(ends, prepend=0) - 1
    runs: list[tuple[int, int, int]] = []
    grams = (words.astype(np.uint64) + np.uint64(0xBF58476D1CE4E5B9)) * np.uint64(0x9E3779B97F4A7C15)
    size, width, low = SEED, 1, 1
    while True:
        long_enough = int(np.count_nonzero(lengths >= max(LEAST_WORDS, LEAST_PERIODS * low)))
        if not long_enough:
            return runs
        grams = grams[:ends[long_enough - 1] + 1]
        while width < size:  # numbers of pieces twice as long, from two neighbours; wrong matches don't survive the extension
            mixed = grams[:-width] * np.uint64(0xD6E8FEB86659FD93) + grams[width:]
            grams, width = mixed ^ (mixed >> np.uint64(32)), 2 * width
        at, lag = _seeds(grams, size, low, 2 * low)
        known = np.zeros(len(at), bool)
        for start, end, period in runs if len(at) else ():
            a, b = np.searchsorted(at, (start, end))
            known[a:b] |= (lag[a:b] % period == 0) & (at[a:b] + lag[a:b] + size <= end)
        at, lag = at[~known], lag[~known]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        n, covered = 0, {}
        while n < len(at):
            i, q = int(at[n]), int(lag[n])
            if i < covered.get(q, 0):
                n += int(np.searchsorted(at[n:np.searchsorted(lag, q, "right")], covered[q]))
                continue
            ahead = _matching(words, i, q, 1)
            covered[q] = i + max(1, ahead)
            if ahead >= size:
                start = i - _matching(words, i - 1, q, -1)
                if i + ahead + q - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    runs.append((start, i + ahead + q, q))
            n += 1
        low *= 2
        size = max(SEED, low)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run holds after its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def _search(texts: list[str | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs as (start, length, period), and the text without what they repeat."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    found: list[list[tuple[int, int, int]]] = [[] for _ in split]
    lengths = np.array([len(split[i]) for i in order])
    ends = np.cumsum(lengths + 1)
    numbers = pa.array(list(chain.from_iterable(split[i] for i in order)), pa.binary()).dictionary_encode().indices
    words = np.empty(ends[-1] + 1, np.int64)
    is_word = np.ones(len(words), bool)
    is_word[0] = is_word[ends] = False
    words[is_word] = numbers.to_numpy()
    words[~is_word] = -1 - np.arange(len(split) + 1)
    for start, end, period in find_runs(words, ends):
        n = int(np.searchsorted(ends, start))
        found[order[n]].append((start - int(ends[n] - lengths[n]), end - start, period))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found, [_collapsed(words, runs) for words, runs in zip(split, found)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        size = np.cumsum([len(text or "") for text in texts])
        edges = np.unique(np.r_[0, np.flatnonzero(np.diff(size // CHUNK)) + 1, len(texts)])
        for a, b in zip(edges, edges[1:]):
            runs, kept = _search(texts[a:b])
            rows = [[dict(zip(("start", "length", "period"), run)) for run in each] for each in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(a, b - a), pa.array(rows, pa.list_(_RUN)),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """All periodic runs of each text, and the text without the repeats.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Words are runs of characters without ASCII white space.  A run
    has at least 24 words and three periods, its period is the smallest one,
    and no neighbouring word extends it.  Returns, for each row, ``doc_id``,
    ``runs`` (structs with ``start``, the number of its first word from 0,
    ``length`` and ``period``, ordered by start and period) and ``text``: all
    words but those that a run holds after its first period, joined by one
    space.  A null or empty text has no runs and an empty text.

    Every text is searched whole, in one task and in time n log n.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def _steepest(best: Column, run: Column) -> Column:
    """Of two runs, the one with more periods; the first one on ties."""
    more = run["length"] * best["period"] > best["length"] * run["period"]
    return F.when(best.isNull() | more, run).otherwise(best)


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the one with the most periods, and digests of all runs and of the kept words.

    ``exponent_milli`` is a thousand times that run's length over its period,
    rounded down.  Digests are SHA-256 in hexadecimal, over a line
    ``start,length,period`` for each run and over the collapsed text.
    """
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(documents).withColumn("best", F.aggregate("runs", none, _steepest))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
