"""Near-duplicate vectors by int8 tile products with error bounds.

Unit vectors are quantised to 8-bit integers.  The products of quantised tiles
are exact in single precision, and the length of what quantisation cut off
from a vector bounds how far a product can be from the true cosine.  Pairs
whose bounds lie on one side of the threshold are settled; only the others are
recomputed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import forest, partitions, read, staged
from .components import connected_components
from .vectors import dealt, n_blocks, n_groups, packed, unpack, usable

TILE = 2048
#: 127 * 127 * EXACT_DIMS is below 2**24, so such sums are exact in single precision.
EXACT_DIMS = 1024
#: More than rounding in double precision can amount to.
ROUNDING = 1e-12


class _Quantised:
    """Unit vectors, their 8-bit form, and bounds of the difference."""

    def __init__(self, matrix: np.ndarray):
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # no overflow in the norm
        self.unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.levels = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        kept = self.levels * self.scale[:, None]
        self.length = np.linalg.norm(kept, axis=1)
        self.cut = np.linalg.norm(self.unit - kept, axis=1)


def _tile_links(x: _Quantised, y: _Quantised, rows: slice, columns: slice, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``x`` and ``y`` of the tile's pairs with a cosine of at least ``least``."""
    a, b = x.levels[rows].astype(np.float32), y.levels[columns].astype(np.float32)
    product = a[:, :EXACT_DIMS] @ b[:, :EXACT_DIMS].T
    if a.shape[1] > EXACT_DIMS:
        product = product.astype(np.float64)
        for start in range(EXACT_DIMS, a.shape[1], EXACT_DIMS):
            product += a[:, start:start + EXACT_DIMS] @ b[:, start:start + EXACT_DIMS].T
    cut_x, cut_y = x.cut[rows].max(), y.cut[columns].max()
    most = cut_x * y.length[columns].max() + cut_y * x.length[rows].max() + cut_x * cut_y + 1e-5
    product *= x.scale[rows, None].astype(product.dtype)
    i, j = np.nonzero(product >= ((least - most) / y.scale[columns]).astype(product.dtype))
    i, j = i + rows.start, j + columns.start
    near = np.empty(len(i), bool)
    for start in range(0, len(i), 50_000):
        p, q = i[start:start + 50_000], j[start:start + 50_000]
        about = np.einsum("ij,ij->i", x.levels[p], y.levels[q], dtype=np.float64) * x.scale[p] * y.scale[q]
        off = x.cut[p] * y.length[q] + y.cut[q] * x.length[p] + x.cut[p] * y.cut[q] + ROUNDING
        sure = about - off >= least
        open_ = np.flatnonzero(~sure & (about + off >= least))
        sure[open_] = np.einsum("ij,ij->i", x.unit[p[open_]], y.unit[q[open_]]) >= least
        near[start:start + 50_000] = sure
    return i[near], j[near]


def _links(ids: np.ndarray, x: _Quantised, other_ids: np.ndarray, y: _Quantised, least: float) -> pa.RecordBatch:
    """Number of links and a linked vector for each vector of two blocks, or of one block with itself."""
    same, n = x is y, len(ids)
    if not same:
        ids = np.concatenate([ids, other_ids])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for r in range(0, n, TILE):
        for c in range(r if same else 0, len(y.unit), TILE):
            a, b = _tile_links(x, y, slice(r, min(r + TILE, n)), slice(c, min(c + TILE, len(y.unit))), least)
            if same:
                a, b = a[a < b], b[a < b]
            else:
                b = b + n
            if len(a):
                links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                root = forest(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, root]))
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[root[found]])],
                                      ["id", "links", "root"])


def _compare(least: float):
    """Compare passing blocks with the held ones; a task without passing blocks compares the held ones with each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, _Quantised]] = []
        dim = None
        for batch in batches:
            for k in range(batch.num_rows):
                if (length := batch.column("dim")[k].as_py()) != dim:
                    held, dim = [], length
                ids, matrix = unpack(batch.column("ids")[k], batch.column("data")[k])
                block = ids, _Quantised(matrix)
                keep, alone = batch.column("held")[k].as_py(), batch.column("alone")[k].as_py()
                if keep:
                    held.append(block)
                if alone or not keep:
                    for other in held:
                        yield _links(*other, *block, least)
    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str, vector_column: str,
                           least_cosine: float = 0.95) -> DataFrame:
    """Link vectors of equal length whose cosine is at least ``least_cosine``.

    Returns one row per distinct id: ``vec_id``, ``n_links`` (vectors linked
    directly), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the vector itself).  Vectors that are null, empty
    or zero, or hold null or non-finite components, link with nothing.

    Every vector is compared with every other one.  Blocks are dealt into
    groups, and each pair of groups meets in one task, which keeps one group and
    lets the other pass by: a vector is sent out once for each group, and there
    are no more groups than memory and the number of tasks ask for.  A task
    returns a count and one link for each vector, never the pairs.
    """
    spark = vectors.sparkSession
    good = usable(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    blocks = n_blocks(good.count(), least=6)
    tiles = staged(packed(good, blocks), "tiles")
    groups = n_groups(tiles, blocks, math.ceil(math.sqrt(2 * partitions(spark))))
    i, j = F.col("i"), F.col("j")
    task = F.expr(f"i * (2 * {groups} - i + 1) div 2 + j - i")  # pairs with i <= j, numbered row by row
    own, all_groups = F.col("block") % groups, F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    held = tiles.select("*", own.alias("i"), all_groups.alias("j")).where(i <= j)
    passing = tiles.select("*", all_groups.alias("i"), own.alias("j")).where(i < j)
    met = dealt(*[side.withColumn("task", task).withColumn("alone", i == j).drop("i", "j") for side in (held, passing)],
                groups * (groups + 1) // 2)
    found = staged(met.mapInArrow(_compare(least_cosine), "id long, links long, root long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id", "left")
    ids = vectors.select(F.col(id_column).cast("long").alias("vec_id")).distinct()
    component = F.coalesce("component", "vec_id")
    return ids.join(counts, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def run_near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding")
