"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.sinks import remove_own_folder

#: ASCII white space, which separates words in every operator of this package.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet extract of a source folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def work_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared work area; nothing is created there yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


#: Removes the shuffle files of a query once it has ended.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What :func:`staged` has written and nobody has discarded.
_scratch: list[str] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    This cuts the lineage, so a lost executor never makes earlier steps run
    again, and gives the next step a table with known size.  The shuffle files
    behind the table go once it is written.
    """
    return _write(df, work_path(df.sparkSession, label))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """As :func:`stored`, for a table that an operator needs until its result is written (see :func:`discard_scratch`)."""
    path = work_path(df.sparkSession, label)
    _scratch.append(path)
    return _write(df, path)


def discard_scratch(documents: DataFrame) -> None:
    """Delete the intermediate tables of all operators called so far in this program.

    Nothing happens while ``documents`` itself still reads one of them; any
    other result that does must have been written by now.
    """
    names = [path.rsplit("/", 1)[-1] for path in _scratch]
    if names and not any(name in file for file in documents.inputFiles() for name in names):
        while _scratch:
            remove_own_folder(documents.sparkSession, _scratch.pop())


def with_row_keys(documents: DataFrame) -> DataFrame:
    """Each row as ``document``, with a unique ``row`` number that stays the same in later reads.

    The number is made of the row's file and its place there.  Rows that come
    straight from files are not copied; others are written first.  One row per
    file passes through the Spark driver, which lists the files anyway.
    """
    try:
        files = documents.select("_metadata.file_path")
    except AnalysisException:
        documents = staged(documents, "rows")
        files = documents.select("_metadata.file_path")
    names = sorted(r.file_path for r in files.distinct().collect())
    numbers = documents.sparkSession.createDataFrame(list(enumerate(names)), "file long, path string")
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col("_metadata.file_path").alias("path"),
                            F.col("_metadata.row_index").alias("index"))
    return rows.join(F.broadcast(numbers), "path").select((F.col("file") * 2**40 + F.col("index")).alias("row"), "document")


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def word_count(column: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with an equal integer ``key``, from batches sorted by it.

    A group may span batches; only one group is held at a time besides the
    batch in hand.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if kept and kept[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        for end in edges.tolist():
            kept.append(batch.slice(start, end - start))
            yield pa.Table.from_batches(kept)
            kept, start = [], end
        kept.append(batch.slice(start))
    if kept:
        yield pa.Table.from_batches(kept)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links ``a``-``b``: each node's smallest reachable node."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, step := new[new]):
            new = step
        new = new[root]
        if np.array_equal(new, root):
            return root
        root = new
