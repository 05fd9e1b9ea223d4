"""Ingest and repeatable loads.

Validated ingest of ledger files (schema check, normalisation, quarantine),
item-master cleaning, duplicate and late-arrival audits, and the three load
patterns of the report tables: delete-and-insert by run date, append of new
keys only, and appends above a high-water mark with the current state
derived from the run log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import blank_to_null, code, moment, unit_volume
from ..operators.windows import top1_per_key
from ..sources import ErpTables, distinct_rows
from ..sources.incremental import high_water_mark, new_keys
from ..sources.sinks import LOAD_TIME, RUN_DATE, delete_insert, read_target, write_partitions
from .common import STOCK_SUBTYPES

UPPER_CODES = ("item_code", "warehouse", "customer_no", "cost_center", "cost_unit")


# ---------------------------------------------------------------------------
# Validated ledger ingest


def normalise_ledger(ledger_entries: DataFrame) -> DataFrame:
    """Trim every text column, upper-case the code columns, read blanks as null."""
    cols = []
    for field in ledger_entries.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = blank_to_null(c)
            if field.name in UPPER_CODES:
                c = F.upper(c)
        cols.append(c.alias(field.name))
    return ledger_entries.select(*cols)


def validate_ledger(ledger_entries: DataFrame, item_master: DataFrame) -> DataFrame:
    """Normalised, de-duplicated ledger rows with a quarantine ``reason`` (null when accepted).

    Stock lines (receipt, issue, return) need an item known to the item
    master, a quantity and the sign of their kind: receipts and returns are
    not negative, issues not positive.
    """
    rows = distinct_rows(normalise_ledger(ledger_entries), "ledger_entries")
    known = item_master.select(code("item_code").alias("_known")).distinct()
    rows = rows.join(known, rows["item_code"] == known["_known"], "left")
    stock = F.col("subtype").isin(STOCK_SUBTYPES)
    q = F.col("quantity")
    reason = (F.when(~stock, F.lit(None))
              .when(F.col("item_code").isNull(), F.lit("MISSING_ITEM"))
              .when(q.isNull(), F.lit("MISSING_QUANTITY"))
              .when(F.col("_known").isNull(), F.lit("UNKNOWN_ITEM"))
              .when(F.col("subtype").isin("A", "H") & (q < 0), F.lit("WRONG_SIGN"))
              .when((F.col("subtype") == "B") & (q > 0), F.lit("WRONG_SIGN")))
    return rows.withColumn("reason", reason).drop("_known")


def ledger_ingest_validated(ledger_entries: DataFrame, item_master: DataFrame) -> DataFrame:
    """The accepted rows of the validated ingest, in the declared column order."""
    checked = validate_ledger(ledger_entries, item_master)
    return checked.where(F.col("reason").isNull()).select(*ledger_entries.columns)


def write_ledger_ingest(spark: SparkSession, ledger_entries: DataFrame, item_master: DataFrame,
                        accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows partitioned by entry date and quarantined rows with their reason.

    The checked rows are persisted once so that both outputs come from the
    same evaluation.
    """
    checked = validate_ledger(ledger_entries, item_master).persist()
    try:
        write_partitions(checked.where(F.col("reason").isNull()).drop("reason"), accepted_path, "entry_date")
        (checked.where(F.col("reason").isNotNull())
         .write.mode("overwrite").partitionBy("reason").parquet(quarantine_path))
    finally:
        checked.unpersist()


def run_ledger_ingest_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return ledger_ingest_validated(t.ledger_entries, t.item_master)


# ---------------------------------------------------------------------------
# Item master cleaning


def item_master_normalized(item_master: DataFrame) -> DataFrame:
    """Trimmed upper-case codes and the unit volume parsed from typed text.

    The parse status stays visible: OK, BLANK (null or empty text) or
    INVALID (for example '0,5' or 'NaN'), so stewards can fix the source.
    """
    text = F.trim("unit_volume_text")
    parsed = unit_volume("unit_volume_text")
    status = (F.when(parsed.isNotNull(), F.lit("OK"))
              .when(F.col("unit_volume_text").isNull() | (text == ""), F.lit("BLANK"))
              .otherwise(F.lit("INVALID")))
    return item_master.select(code("item_code").alias("item_code"), F.trim("item_name").alias("item_name"),
                              parsed.alias("unit_volume"), status.alias("volume_status"))


def run_item_master_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_master_normalized(ErpTables(spark, source_dir).item_master)


# ---------------------------------------------------------------------------
# Audits


def ledger_exact_duplicates(ledger_entries: DataFrame) -> DataFrame:
    """Ledger rows that arrived more than once, with their number of copies.

    Rows sharing an entry id are identical, so counting per id equals
    comparing whole rows while shuffling one column.
    """
    return (ledger_entries.groupBy("entry_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def run_ledger_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger_exact_duplicates(ErpTables(spark, source_dir).ledger_entries)


def late_rows(ledger_entries: DataFrame) -> DataFrame:
    """Distinct ledger rows created after the daily load of their business date had run."""
    rows = distinct_rows(ledger_entries.select("entry_id", "entry_date", "quantity", "amount", "created_at"),
                         "ledger_entries")
    return rows.where(F.col("created_at") >= F.date_add("entry_date", 1).cast("timestamp_ntz"))


def late_row_restatement(ledger_entries: DataFrame) -> DataFrame:
    """Business dates whose daily load missed rows that arrived later."""
    return late_rows(ledger_entries).groupBy("entry_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(38,4)").alias("late_quantity"),
        F.sum("amount").cast("decimal(38,4)").alias("late_amount"),
        F.max("created_at").alias("last_arrival"))


def run_late_row_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_row_restatement(ErpTables(spark, source_dir).ledger_entries)


def restate_late_dates(spark: SparkSession, ledger_entries: DataFrame, target_path: str,
                       loaded_at: dt.datetime) -> DataFrame:
    """Reload, through the delete-and-insert load, every date that had late rows.

    Returns the dates reloaded.  All dates go in one load: each date is its
    own partition, so one multi-date run equals one run per date.
    """
    dates = late_row_restatement(ledger_entries).select("entry_date")
    load_ledger_days(spark, ledger_entries, target_path, loaded_at, dates)
    return dates


# ---------------------------------------------------------------------------
# Delete-and-insert by run date


def load_ledger_days(spark: SparkSession, ledger_entries: DataFrame, target_path: str,
                     loaded_at: dt.datetime, dates: DataFrame | list[dt.date] | None = None) -> None:
    """Load the ledger rows of the given run dates (all dates when None).

    Each run date D becomes partition ``data_date = D``; target rows of D
    whose entry id equals a batch id are replaced and the batch is appended
    without de-duplication, so re-running a date changes nothing and an
    empty batch deletes nothing.
    """
    batch = ledger_entries
    if isinstance(dates, list):
        batch = batch.where(F.col("entry_date").isin(dates))
    elif dates is not None:
        batch = batch.join(dates.select("entry_date").distinct(), "entry_date", "left_semi")
    batch = batch.select(*ledger_entries.columns, F.col("entry_date").alias(RUN_DATE),
                         moment(loaded_at).alias(LOAD_TIME))
    delete_insert(spark, target_path, batch, ["entry_id"], RUN_DATE)


# ---------------------------------------------------------------------------
# Append of new keys


PARTNER_COLUMNS = ["partner_id", "customer_no", "partner_name", "province", "key_account"]


def append_new_partners(spark: SparkSession, batch: DataFrame, target_path: str, run_date: dt.date,
                        loaded_at: dt.datetime) -> None:
    """Append the batch rows whose partner id is absent from the whole target.

    Ids compare trimmed, upper-cased and null-safely against every partition,
    not only the latest, so a partner loaded long ago never returns.
    """
    target = read_target(spark, target_path)
    fresh = new_keys(batch, target, "partner_id")
    rows = fresh.select(code("partner_id").alias("partner_id"), *PARTNER_COLUMNS[1:],
                        F.lit(run_date).cast("date").alias(RUN_DATE),
                        moment(loaded_at).alias(LOAD_TIME))
    rows.write.mode("append").partitionBy(RUN_DATE).parquet(target_path)


def loaded_partners(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).select(*PARTNER_COLUMNS)


# ---------------------------------------------------------------------------
# High-water-mark appends and current state


REQUEST_LOG_COLUMNS = ["request_id", "workflow", "status", "modified_at"]


def append_since_mark(spark: SparkSession, source: DataFrame, log_path: str, run_date: dt.date,
                      loaded_at: dt.datetime, mark: str = "modified_at") -> None:
    """Append to the run log every source row at or after the log's largest mark.

    The mark is read from the log itself, so a run that stopped before
    writing is simply repeated from the same mark, and nothing newer than the
    mark is ever skipped.
    """
    rows = high_water_mark(spark, source, log_path, [mark])
    out = rows.select(code("request_id").alias("request_id"), "workflow", "status", "modified_at",
                      F.lit(run_date).cast("date").alias(RUN_DATE),
                      moment(loaded_at).alias(LOAD_TIME))
    out.write.mode("append").partitionBy(RUN_DATE).parquet(log_path)


def current_state(log: DataFrame, key: str = "request_id") -> DataFrame:
    """Per key, the log row of the latest run, ties to the latest modification."""
    latest = top1_per_key(log, [key], [F.col(RUN_DATE).desc(), F.col("modified_at").desc()])
    return latest.select(*REQUEST_LOG_COLUMNS, RUN_DATE)
