"""Writing report partitions.

Report tables are Parquet folders partitioned by ``data_date`` (the run
date).  ``delete_insert`` is the repeatable daily load: it replaces, inside
the partitions the batch touches, the target rows whose key equals a batch
key (null-safe), and appends the batch.  Only those partitions are
rewritten, through dynamic partition overwrite, so re-running a date leaves
the table as it was and other dates are never read or written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..functions import moment

LOAD_TIME = "loaded_at"
RUN_DATE = "data_date"


def stamp_load(df: DataFrame, run_date: dt.date | None, loaded_at: dt.datetime,
               run_date_col: Column | None = None) -> DataFrame:
    """Add the run date (``data_date``) and the load time."""
    rd = run_date_col if run_date_col is not None else F.lit(run_date).cast("date")
    return df.withColumn(RUN_DATE, rd).withColumn(LOAD_TIME, moment(loaded_at))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the library itself created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of each output partition gathered into few tasks before writing.

    The ``rebalance`` hint lets adaptive execution split a partition that
    holds a large share of the rows and merge small ones, so a write yields a
    few right-sized files per partition instead of one small file per task
    and partition.
    """
    return df.hint("rebalance", partition_col)


def write_partitions(df: DataFrame, path: str, partition_col: str = RUN_DATE) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    (_clustered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def replace_partition(df: DataFrame, path: str, value: dt.date, partition_col: str = RUN_DATE) -> None:
    """Make ``df`` the whole content of one partition, also when it has no rows.

    The rows are written straight into that partition's folder, so others are
    neither read nor written.
    """
    df.drop(partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        f"{path.rstrip('/')}/{partition_col}={value.isoformat()}")


def write_month(df: DataFrame, path: str, month_col: str, month: dt.date, loaded_at: dt.datetime) -> None:
    """Replace one month's partition of a monthly report with the rows of that month.

    The partition is keyed by the month's first day in ``data_date``; other
    months are neither read nor written.
    """
    first = month.replace(day=1)
    rows = df.where(F.col(month_col) == F.lit(first))
    replace_partition(stamp_load(rows, first, loaded_at), path, first)


def write_full_table(df: DataFrame, path: str, partition_col: str = RUN_DATE) -> None:
    """Replace the whole table with ``df``."""
    (_clustered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(path))


def read_target(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The target table, or None when it has never been written or holds no files."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def delete_insert(spark: SparkSession, target_path: str, batch: DataFrame, keys: Sequence[str],
                  partition_col: str = RUN_DATE) -> None:
    """Delete target rows keyed like batch rows, then append the batch.

    The batch is not de-duplicated: keys need not be unique.  Keys compare
    null-safely, so a null key replaces a null key.  The merged partitions are
    written to a staging folder first, because the merge reads the files it
    replaces; the staging folder is then copied over the touched partitions
    and removed.  An empty batch changes nothing.
    """
    target = read_target(spark, target_path, batch.schema)
    if target is None:
        write_partitions(batch, target_path, partition_col)
        return
    touched = batch.select(partition_col).distinct()
    in_touched = target.join(touched, partition_col, "left_semi")
    batch_keys = batch.select(*[F.col(k).alias(f"_bk_{k}") for k in (partition_col, *keys)]).distinct()
    cond = [in_touched[k].eqNullSafe(batch_keys[f"_bk_{k}"]) for k in (partition_col, *keys)]
    kept = in_touched.join(batch_keys, cond, "left_anti")
    merged = kept.unionByName(batch.select(*target.columns))
    staging = f"{target_path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    write_partitions(merged, staging, partition_col)
    staged = spark.read.schema(batch.schema).parquet(staging)
    write_partitions(staged.select(*target.columns), target_path, partition_col)
    remove_own_folder(spark, staging)

