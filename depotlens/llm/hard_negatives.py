"""Hard negatives for contrastive training, found with an inverted multi-index.

For an anchor and each of its positives (the nearest vectors with its label),
the hard negatives are the vectors of other labels that score almost as high
as the positive, but not higher.

Vectors are cut in two halves, and each half has a codebook.  The pair of
nearest centroids is a vector's cell.  A cell's half can't score more with an
anchor than its centroid does plus the anchor's length times the cell's radius,
so the two halves' bounds add up to a bound for the cell.  A heap hands out
cells from the highest bound down, without ever listing all pairs.  A window of
scores is certified, and its search ends, once no cell left can add to it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import partitions, staged
from .vectors import n_blocks, packed, unpack, usable

#: Vectors that the codebooks are learned from, at most; every vector is indexed.
SAMPLE = 20_000
#: Centroids of each half.
CENTROIDS = 32
SHARD_ROWS, ANCHOR_ROWS = 65_536, 4096
_FOUND = "anchor_id long, place int, vec_id long, score long"


def codebook(rows: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """At most ``size`` centroids of the rows, by k-means from evenly spread rows."""
    centres = rows[np.unique(np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int))]
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, rows)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


class MultiIndex:
    """Vectors by cell, with the radius of every centroid's vectors in each half."""

    def __init__(self, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.cut, self.books = books[0].shape[1], books
        halves = vectors[:, :self.cut], vectors[:, self.cut:]
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        self.radii = [np.full(len(book), -np.inf) for book in books]
        for radius, half, book, code in zip(self.radii, halves, books, codes):
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, query: np.ndarray, at_once: int = 512) -> Iterator[tuple[float, np.ndarray]]:
        """All vectors as (bound, positions), cells with the highest bound of their scores first.

        A few cells come together, with the bound of the first one.
        """
        ranked = []
        for half, book, radius in zip((query[:self.cut], query[self.cut:]), self.books, self.radii):
            used = np.flatnonzero(np.isfinite(radius))
            bound = book[used] @ half + np.linalg.norm(half) * radius[used]
            order = np.argsort(-bound)
            ranked.append((used[order], bound[order]))
        (first, high), (second, low) = ranked
        if not len(first):
            return
        slack = 1e-9 * (np.abs(high).max() + np.abs(low).max()) + 1e-6  # more than rounding can amount to
        heap = [(-(high[0] + low[0]), 0, 0)]
        together: list[np.ndarray] = []
        size, top = 0, 0.0
        while heap:
            bound, i, j = heapq.heappop(heap)
            # every pair is reached once: along the second half, and along the first only from its start
            if j + 1 < len(second):
                heapq.heappush(heap, (-(high[i] + low[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(high[i + 1] + low[0]), i + 1, 0))
            cell = first[i] * len(self.books[1]) + second[j]
            here = self.order[self.starts[cell]:self.starts[cell + 1]]
            if len(here):
                top = top if together else slack - bound
                together.append(here)
                size += len(here)
            if size >= at_once or (together and not heap):
                yield top, np.concatenate(together)
                together, size = [], 0


class _Best:
    """The k best vectors found so far whose score lies in a window."""

    def __init__(self, k: int, low: float, high: float):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[best], scores[best]
            if len(best) == self.k:
                self.low = max(self.low, self.scores[-1])  # an equal score may still have a smaller id

    def certified(self, bound: float) -> bool:
        return bound < self.low


def _search(k: int, percent: int, books: dict[int, tuple[np.ndarray, np.ndarray]], negative: bool):
    """For pairs of blocks: each anchor's best vectors with its label, or the ``negative`` ones in each of its windows.

    After its components, a vector has its label, and an anchor also has the
    scores of its positives (below 0: none).
    """
    def windows(tops: np.ndarray) -> dict[int, _Best]:
        if not negative:
            return {0: _Best(k, -np.inf, np.inf)}
        return {p: _Best(k, -(-percent * int(top) // 100), top) for p, top in enumerate(tops) if top >= 0}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                anchors, asked = unpack(batch.column("anchor_ids")[n], batch.column("anchor_data")[n])
                ids, rows = unpack(batch.column("ids")[n], batch.column("data")[n])
                vectors, labels, dim = rows[:, :-1], rows[:, -1], rows.shape[1] - 1
                nothing = np.zeros((1, dim))
                index = MultiIndex(vectors, books.get(dim, (nothing[:, :dim // 2], nothing[:, dim // 2:])))
                found = []
                for anchor, row in zip(anchors, asked):
                    query, best = row[:dim], windows(row[dim + 1:])
                    open_ = list(best.values())
                    for bound, here in index.visit(query):
                        open_ = [window for window in open_ if not window.certified(bound)]
                        if not open_:
                            break
                        alike = labels[here] == row[dim]
                        here = here[~alike if negative else alike & (ids[here] != anchor)]
                        scores = vectors[here] @ query
                        for window in open_:
                            window.add(ids[here], scores)
                    found += [(np.full(len(b.ids), anchor), np.full(len(b.ids), place), b.ids, b.scores)
                              for place, b in best.items()]
                columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int32, np.int64, np.int64))],
                    ["anchor_id", "place", "vec_id", "score"])
    return run


def labelled(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``label`` (long) of the rows that can take part.

    Rows without id, vector or label are left out, as are empty vectors and
    those with null or non-finite components.  Of rows that repeat an id, the
    one with the smallest vector and label counts.
    """
    vector = F.col(vector_column).cast("array<double>")
    both = vectors.select(F.col(id_column).alias("id"), F.concat(vector, F.array(F.col(label_column).cast("double"))).alias("v"))
    size = F.size("vector")
    return usable(both, "id", "v").where(size > 1).select(
        "id", F.slice("vector", F.lit(1), size - 1).alias("vector"), F.element_at("vector", -1).cast("long").alias("label"))


def _codebooks(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A codebook for each half of the vectors, by their length, from at most :data:`SAMPLE` of them."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector").to_pylist()
    by_length: dict[int, list[list[float]]] = {}
    for vector in sample:
        by_length.setdefault(len(vector), []).append(vector)
    rows = {dim: np.array(each) for dim, each in by_length.items()}
    return {dim: tuple(codebook(half, CENTROIDS) for half in (x[:, :dim // 2], x[:, dim // 2:])) for dim, x in rows.items()}


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Both tables have distinct ``id`` (long), ``vector`` (whole numbers as
    doubles) and ``label`` (long), as :func:`labelled` gives them; scores are
    inner products and must be exact in doubles.  An anchor's positives are the
    ``positives`` vectors of its label and length that score highest, without
    itself.  For each, the ``negatives`` vectors of other labels are returned
    that score highest without exceeding the positive, and at least
    ``percent`` of it.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  An anchor without positives, or
    a positive without such negatives, has no row.

    Anchors and vectors meet in pairs of blocks.  Each task returns a bounded
    number of vectors for an anchor, and the best of all tasks count.
    """
    spark, books = vectors.sparkSession, _codebooks(vectors)
    shards = n_blocks(vectors.count(), SHARD_ROWS, least=6)
    groups = n_blocks(anchors.count(), ANCHOR_ROWS)
    with_label = F.concat("vector", F.array(F.col("label").cast("double")))
    tiles = staged(packed(vectors.select("id", with_label.alias("vector")), shards), "vectors")

    def search(asked: DataFrame, extra: int, k: int) -> DataFrame:
        asked = packed(asked, groups).select(
            (F.col("dim") - extra).alias("dim"), F.col("block").alias("i"), F.col("ids").alias("anchor_ids"),
            F.col("data").alias("anchor_data"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("j"))
        there = tiles.select("dim", F.col("block").alias("j"), "ids", "data",
                             F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("i"))
        pairs = asked.join(there, ["dim", "i", "j"]).repartition(
            min(shards * groups, 4 * partitions(spark)), "dim", "i", "j")
        found = pairs.mapInArrow(_search(k, percent, books, extra > 0), _FOUND)
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = anchors.select("id", with_label.alias("vector"))
    best = staged(search(asked, 0, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(
        F.collect_list(F.struct("place", F.col("positive_score").cast("double")))).alias("scores"))
    tops = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda p: F.coalesce(F.col("scores")[p], F.lit(-1.0)))
    asked = asked.join(scores, "id").select("id", F.concat("vector", tops).alias("vector"))
    return search(asked, positives, negatives).join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
