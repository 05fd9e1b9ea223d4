"""Blocks of vectors: rows packed so that pairs of blocks are compared in one task each."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in one block, on average.
BLOCK_ROWS = 8192
#: Bytes of the blocks that one task keeps while others pass by.
HELD_BYTES = 2**26
_PACKED = "dim int, block int, ids binary, data binary"


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors whose components are all finite.

    Null and empty vectors are left out.  Of rows that repeat an id, the
    smallest vector counts.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where((F.size("vector") > 0) & finite & F.col("id").isNotNull()).groupBy("id").agg(
        F.min("vector").alias("vector"))


def n_blocks(rows: int, block_rows: int = BLOCK_ROWS, least: int = 1) -> int:
    """Blocks for that many rows; ``least`` keeps small tables parallel."""
    return max(least, -(-rows // block_rows))


def n_groups(tiles: DataFrame, blocks: int, least: int) -> int:
    """Groups to deal ``blocks`` blocks into, so that each fits in :data:`HELD_BYTES` and there are ``least`` if possible."""
    size = tiles.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    return min(blocks, max(least, -(-size // HELD_BYTES)))


def dealt(held: DataFrame, passing: DataFrame, tasks: int) -> DataFrame:
    """Blocks of both tables by their ``task``; there, those of one length come together, the ones to keep first."""
    rows = held.withColumn("held", F.lit(True)).unionByName(passing.withColumn("held", F.lit(False)))
    return rows.repartitionById(tasks, F.col("task").cast("int")).sortWithinPartitions("dim", F.desc("held"), "block")


def _bytes(matrix: np.ndarray) -> bytes:
    """The matrix in single precision if that loses nothing, else in double."""
    with np.errstate(over="ignore"):
        single = matrix.astype(np.float32)
    out = io.BytesIO()
    np.save(out, single if np.array_equal(single, matrix) else matrix)
    return out.getvalue()


def packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block of vectors with equal length: the ids and the components as bytes."""
    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        data = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids = rows.column("id").to_numpy()
        return pa.table({"dim": [key[0].as_py()], "block": [key[1].as_py()], "ids": [ids.tobytes()],
                         "data": [_bytes(data.reshape(len(ids), -1))]}, pa.schema(
                             [("dim", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())]))

    keyed = vectors.select(F.size("vector").alias("dim"),
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")
    return keyed.groupBy("dim", "block").applyInArrow(pack, _PACKED)


def unpack(ids: pa.Scalar, data: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix, in double precision, of a packed block."""
    return np.frombuffer(ids.as_buffer(), np.int64), np.load(io.BytesIO(data.as_buffer())).astype(np.float64, copy=False)
