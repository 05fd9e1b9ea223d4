"""Streaming stock position, daily ledger totals and workflow status.

Sources are folders of Parquet files that arrive over time.  Each micro-batch

* keeps the rows whose id was never seen before, however late they or their
  repeats arrive.  The ids seen are a Parquet table partitioned by the rows'
  week of creation, so a batch reads only the ids of the weeks it touches;
* adds up these rows to a bounded grain (item × warehouse, business date ×
  company, process) and writes the sums beside those of earlier batches.

Both writes belong to the micro-batch's number: a batch that runs again after a
failure ignores and replaces what it wrote before.  The checkpoint folder holds
the offsets, so a restarted stream neither loses nor double-counts rows.
Readers add up the sums of all batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import code
from ..operators.aggregates import workflow_counts, workflow_status
from ..sources.schemas import SCHEMAS
from ..sources.sinks import read_target

STOCK_SUBTYPES = ["A", "B", "H"]
#: Files per micro-batch, at most.
FILES = 100
#: Stands in for an unknown creation date.
UNDATED = dt.date(1900, 1, 1)


def _unseen(rows: DataFrame, seen_path: str, row_id: str, batch_id: int) -> DataFrame:
    """One row per id that no other micro-batch has delivered; ``rows`` has its week of creation in ``week``."""
    spark = rows.sparkSession
    distinct = rows.dropDuplicates([row_id])
    seen = read_target(spark, seen_path)
    if seen is None:
        return distinct
    weeks = [r.week for r in rows.select("week").distinct().collect()]  # bounded by the calendar
    seen = seen.where(F.col("week").isin(weeks) & (F.col("batch") != batch_id)).select(F.col(row_id).alias("_seen"))
    return distinct.join(seen, F.col(row_id).eqNullSafe(F.col("_seen")), "left_anti")


def _run(spark: SparkSession, table: str, row_id: str, created: str, totals: Callable[[DataFrame], DataFrame],
         source_dir: str, checkpoint_dir: str, target_path: str, files_per_batch: int) -> StreamingQuery:
    """Process all files available now; ``totals`` sums up the new rows of a micro-batch."""
    arrivals = (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source_dir))
    seen_path = f"{target_path}/seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("week", F.coalesce(F.trunc(created, "week"), F.lit(UNDATED)))
        new = _unseen(rows, seen_path, row_id, batch_id).persist()
        try:
            (totals(new).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(f"{target_path}/totals/batch={batch_id}"))
            (new.select(row_id, "week", F.lit(batch_id).alias("batch")).hint("rebalance", "week")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("week", "batch").parquet(seen_path))
        finally:
            new.unpersist()

    query = (arrivals.writeStream.queryName(target_path.rstrip("/").rsplit("/", 1)[-1])
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _totals(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(f"{target_path}/totals")


# ---------------------------------------------------------------------------
# Stock position


def _stock_totals(ledger: DataFrame) -> DataFrame:
    lines = ledger.where((F.col("entry_type") == "N") & F.col("subtype").isin(STOCK_SUBTYPES)
                         & F.col("item_code").isNotNull() & F.col("quantity").isNotNull())
    return lines.groupBy(code("item_code").alias("item_code"), code("warehouse").alias("warehouse")).agg(
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"), F.count(F.lit(1)).alias("lines"))


def stock_position_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, target_path: str,
                          files_per_batch: int = FILES) -> StreamingQuery:
    """Add all ledger files available now to the stock position table."""
    return _run(spark, "ledger_entries", "entry_id", "created_at", _stock_totals, source_dir, checkpoint_dir,
                target_path, files_per_batch)


def stock_position(spark: SparkSession, target_path: str) -> DataFrame:
    """Stock per item and warehouse over distinct entry ids."""
    return _totals(spark, target_path).groupBy("item_code", "warehouse").agg(
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"), F.sum("lines").alias("lines"))


# ---------------------------------------------------------------------------
# Daily ledger totals


def _daily_totals(ledger: DataFrame) -> DataFrame:
    late = F.col("created_at") >= F.date_add("entry_date", 1).cast("timestamp_ntz")
    return ledger.groupBy("entry_date", "company").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(38,4)").alias("amount"),
        F.count_if(late).alias("late_rows"))


def daily_ledger_totals_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, target_path: str,
                               files_per_batch: int = FILES) -> StreamingQuery:
    """Add all ledger files available now to the daily totals, also of dates long past."""
    return _run(spark, "ledger_entries", "entry_id", "created_at", _daily_totals, source_dir, checkpoint_dir,
                target_path, files_per_batch)


def daily_ledger_totals(spark: SparkSession, target_path: str) -> DataFrame:
    """Rows, amount and late rows per business date and company over distinct entry ids."""
    return _totals(spark, target_path).groupBy("entry_date", "company").agg(
        F.sum("rows").alias("rows"), F.sum("amount").cast("decimal(38,4)").alias("amount"),
        F.sum("late_rows").alias("late_rows"))


# ---------------------------------------------------------------------------
# Workflow status


def _workflow_totals(actions: DataFrame) -> DataFrame:
    return workflow_counts(actions.withColumn("process_id", code("process_id")), "process_id")


def workflow_status_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, target_path: str,
                           files_per_batch: int = FILES) -> StreamingQuery:
    """Add all action files available now to the action counts per process."""
    return _run(spark, "workflow_actions", "action_id", "acted_at", _workflow_totals, source_dir, checkpoint_dir,
                target_path, files_per_batch)


def workflow_statuses(spark: SparkSession, target_path: str) -> DataFrame:
    """The status of each process, folded from its counts over distinct action ids."""
    batches = _totals(spark, target_path).drop("batch")
    counts = batches.groupBy("process_id").agg(
        F.max("last_action_at").alias("last_action_at"),
        *[F.sum(c).alias(c) for c in batches.columns if c not in ("process_id", "last_action_at")])
    return workflow_status(counts).select("process_id", "wf_status", "done", "total", "last_action_at")
