"""Exact top-k search by inner product, with three-phase uniform thresholds.

The components of all vectors are split into slices; a slice's list holds the
inner products of that part alone.

1. Each query meets one group of vectors.  Each list gives its best entries,
   their full scores are computed, and the k-th best is the query's cutoff: no
   result can score less.
2. The cutoff, spread evenly over the slices, is sent out to all groups.  A
   vector whose slices all score less than their share can't reach the cutoff,
   so the entries above it are sufficient.
3. Only those entries get full scores.  The best so far raise the cutoff for the
   blocks that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import partitions, read, staged
from .vectors import dealt, n_blocks, n_groups, packed, unpack, usable

QUERY_ROWS = 1024
NO_CUTOFF = -2**63
#: Sums below this are exact in double precision.
EXACT = 2.0**53
_FOUND = "query_id long, vec_id long, score long"


def _slices(dim: int, slices: int) -> list[slice]:
    edges = np.linspace(0, dim, min(slices, dim) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


class _Queries:
    """A block of queries with the best entries found so far."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, with_cutoffs: bool):
        self.ids = ids
        self.cutoffs = matrix[:, -1] if with_cutoffs else None
        self.matrix = matrix[:, :-1] if with_cutoffs else matrix
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)

    def meet(self, ids: np.ndarray, x: np.ndarray, k: int, slices: int) -> None:
        q = self.matrix
        if np.abs(q).sum(axis=1).max() * np.abs(x).max() >= EXACT:
            q, x = q.astype(np.int64), x.astype(np.int64)
        parts = _slices(q.shape[1], slices)
        lists = [q[:, s] @ x[:, s].T for s in parts]
        for i, query in enumerate(self.ids):
            known, scores = self.best[i]
            if self.cutoffs is None:
                entries = np.unique(np.concatenate([_best(own[i], ids, k + 1) for own in lists]))
            else:
                cutoff = max(self.cutoffs[i], scores[-1]) if len(scores) == k else self.cutoffs[i]
                enough = np.zeros(len(ids), bool)
                for own in lists:
                    enough |= own[i] >= cutoff / len(parts)
                entries = np.flatnonzero(enough)
            entries = entries[ids[entries] != query]
            if len(entries):
                totals = sum(own[i][entries] for own in lists).astype(np.int64)
                known, scores = np.concatenate([known, ids[entries]]), np.concatenate([scores, totals])
                top = _best(scores, known, k)
                self.best[i] = known[top], scores[top]

    def found(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate(c) for c in zip(*self.best))
        queries = np.repeat(self.ids, [len(known) for known, _ in self.best])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (queries, ids, scores)], ["query_id", "vec_id", "score"])


def _search(k: int, slices: int, with_cutoffs: bool):
    """The best entries of each query block that a task keeps, among the vectors that pass by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Queries] = []
        dim = None
        for batch in batches:
            for n in range(batch.num_rows):
                if (length := batch.column("dim")[n].as_py()) != dim:
                    yield from (queries.found() for queries in held)
                    held, dim = [], length
                ids, matrix = unpack(batch.column("ids")[n], batch.column("data")[n])
                if batch.column("held")[n].as_py():
                    held.append(_Queries(ids, matrix, with_cutoffs))
                else:
                    for queries in held:
                        queries.meet(ids, matrix, k, slices)
        yield from (queries.found() for queries in held)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = 2) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``id`` (long) and ``vector`` (whole numbers as doubles);
    ids are distinct.  Vectors are scored against queries of equal length, and
    scores must fit in a long.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller vec_id; a query with fewer
    than k other vectors gets them all, one without any gets no row.

    A task keeps a group of queries, lets a group of vectors pass by, and
    returns at most k entries a query.
    """
    spark = vectors.sparkSession
    vector_blocks, query_blocks = n_blocks(vectors.count(), least=6), n_blocks(queries.count(), QUERY_ROWS)
    tiles = staged(packed(vectors, vector_blocks), "vectors")
    groups = n_groups(tiles, vector_blocks, 4 * partitions(spark))
    tiles = tiles.withColumn("group", F.col("block") % groups)

    def best(held: DataFrame, passing: DataFrame, tasks: int, with_cutoffs: bool) -> DataFrame:
        found = dealt(held, passing, tasks).mapInArrow(_search(k, slices, with_cutoffs), _FOUND)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = best(packed(queries, query_blocks).withColumn("task", F.col("block") % groups),
                 tiles.where(F.col("group") < query_blocks).withColumnRenamed("group", "task"), groups, False)
    cutoffs = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    cut = F.coalesce(F.col("cutoff"), F.lit(NO_CUTOFF)).cast("double")
    asked = staged(packed(queries.join(staged(cutoffs, "cutoffs"), "id", "left").select(
        "id", F.concat("vector", F.array(cut)).alias("vector")), query_blocks), "queries")
    query_groups = n_groups(asked, query_blocks, 1)

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = asked.withColumn("dim", F.col("dim") - 1).select("*", each(groups).alias("group")).withColumn(
        "task", F.col("block") % query_groups * groups + F.col("group")).drop("group")
    passing = tiles.select("*", each(query_groups).alias("i")).withColumn(
        "task", F.col("i") * groups + F.col("group")).drop("i", "group")
    return best(held, passing, groups * query_groups, True).select("query_id", "rank", "vec_id", "score")


def fixed_point(vectors: DataFrame, one: int) -> DataFrame:
    """Replace each component x of ``vector`` by floor(``one`` * x)."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(one))).cast("double")))


def run_embedding_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, in fixed point with 1 = 256, of every fiftieth one."""
    vectors = fixed_point(usable(read(spark, folder, "embeddings"), "vec_id", "embedding"), 256)
    return top_k(vectors, vectors.where("id % 50 = 0"))
