"""Sales, pricing and receivables reports.

Each report is a pure function of DataFrames and run parameters; the
``run_*`` functions bind it to the extracts stored in one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import code, month_start, safe_ratio
from ..operators.unions import union_with_fallback
from ..operators.windows import top1_per_key
from ..sources import ErpTables, distinct_rows
from ..sources.incremental import by_day
from . import common

# ---------------------------------------------------------------------------
# Revenue per cubic metre


def revenue_per_m3(delivery_notes: DataFrame, item_master: DataFrame,
                   excluded_cost_center: str = "CC080", max_item_group: int = 500) -> DataFrame:
    """Monthly units, revenue, m³ and revenue per m³ by cost centre and item.

    Parts (item group ``max_item_group`` and above) and one cost centre are
    left out; revenue per m³ is 0 when the volume is 0.
    """
    lines = common.notes(delivery_notes).where(F.col("cost_center") != excluded_cost_center)
    items = common.items(item_master).where(F.col("item_group") < max_item_group)
    joined = lines.join(items.select("item_code", "unit_volume"), "item_code")
    agg = joined.groupBy(month_start("dispatched_at").alias("month"), "cost_center", "item_code").agg(
        F.sum("delivered").cast("decimal(38,4)").alias("units"),
        F.sum(F.col("delivered") * F.coalesce("price", F.lit(0))).cast("decimal(38,8)").alias("revenue"),
        F.sum(F.col("delivered") * F.col("unit_volume")).cast("double").alias("volume_m3"))
    return agg.select("month", "cost_center", "item_code", "units", "revenue", "volume_m3",
                      safe_ratio("revenue", "volume_m3").alias("revenue_per_m3"))


def run_revenue_per_m3(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return revenue_per_m3(t.delivery_notes, t.item_master)


# ---------------------------------------------------------------------------
# New item sales


def new_item_sales(item_master: DataFrame, delivery_notes: DataFrame, ledger_entries: DataFrame,
                   as_of: dt.date = dt.date(2024, 12, 31), window_days: int = 365) -> DataFrame:
    """Sales of items first stocked in the last ``window_days`` up to ``as_of``.

    Items not yet sold fall back to their stock receipts in the same window,
    valued at standard cost (source RECEIPT); items with neither show zeros.
    """
    d = F.lit(as_of).cast("date")
    new_items = (common.items(item_master)
                 .where(F.col("first_stock_date").between(F.date_sub(d, window_days), d))
                 .select("item_code", "industry_code", "class_1", "first_stock_date", "standard_cost"))
    lines = common.notes(delivery_notes).withColumn("_day", F.to_date("dispatched_at"))
    sold = (lines.join(new_items.select("item_code", "first_stock_date"), "item_code")
            .where((F.col("_day") >= F.col("first_stock_date")) & (F.col("_day") <= d))
            .groupBy("item_code").agg(
                F.sum("delivered").cast("decimal(38,4)").alias("units"),
                F.sum(F.col("delivered") * F.coalesce("price", F.lit(0))).cast("decimal(38,8)").alias("amount")))
    receipts_src = distinct_rows(
        ledger_entries.where((F.col("subtype") == "A") & (F.col("entry_type") == "N") & (F.col("quantity") > 0))
        .select("entry_id", code("item_code").alias("item_code"), "entry_date", "quantity"), "ledger_entries")
    receipts = (receipts_src
                .join(new_items.select("item_code", "first_stock_date"), "item_code")
                .where((F.col("entry_date") >= F.col("first_stock_date")) & (F.col("entry_date") <= d))
                .groupBy("item_code").agg(F.sum("quantity").alias("_received")))
    received = F.coalesce("_received", F.lit(0)).cast("decimal(19,4)")
    fallback = new_items.join(receipts, "item_code", "left").select(
        "item_code", F.lit("RECEIPT").alias("source"), received.cast("decimal(38,4)").alias("units"),
        (received * F.coalesce("standard_cost", F.lit(0)).cast("decimal(18,4)")).cast("decimal(38,8)").alias("amount"))
    primary = sold.select("item_code", F.lit("SALES").alias("source"), "units", "amount")
    rows = union_with_fallback(primary, fallback, ["item_code"])
    return new_items.join(rows, "item_code").select(
        "item_code", "industry_code", "class_1", "first_stock_date", "source", "units", "amount")


def run_new_item_sales(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return new_item_sales(t.item_master, t.delivery_notes, t.ledger_entries, as_of=as_of)


# ---------------------------------------------------------------------------
# Receivables


def debt_lines(ledger_entries: DataFrame, excluded_customer: str = "C000002", excluded_customer_company: int = 1,
               max_reminders: int = 10) -> DataFrame:
    """Receivable lines that count as debts or payments, each once.

    Reminders (subtype R), lines with many reminders, lines without document
    or cost centre and one customer of one company are left out.
    """
    return common.receivable_lines(ledger_entries).where(
        (F.col("subtype") != "R")
        & (F.col("reminder_count").isNull() | (F.col("reminder_count") <= max_reminders))
        & F.col("document").isNotNull() & (F.trim("document") != "")
        & F.col("cost_center").isNotNull() & (F.col("cost_center") != "")
        & ~((F.col("company") == excluded_customer_company) & (F.col("customer_no") == excluded_customer)))


def debt_summary(ledger_entries: DataFrame, partners: DataFrame, run_date: dt.date | None = None,
                 zero_balance_dropped_for: int = 2, **exclusions) -> DataFrame:
    """Receivable balance and last posting date per company, customer and cost centre.

    A full run (``run_date`` None) gives balances over all dates; a daily run
    gives only that day's movement.  Lines and ``exclusions`` are those of
    :func:`debt_lines`; zero balances of one company are dropped.
    """
    lines = debt_lines(ledger_entries, **exclusions)
    if run_date is not None:
        lines = by_day(lines, "entry_date", run_date)
    agg = lines.groupBy("company", "customer_no", "cost_center").agg(
        F.sum("amount").cast("decimal(38,4)").alias("balance"),
        F.max("entry_date").alias("last_posting"))
    names = top1_per_key(
        partners.where(F.col("customer_no").isNotNull())
        .select(code("customer_no").alias("customer_no"), "partner_name", "partner_id"),
        ["customer_no"], [F.col("partner_id")]).select("customer_no", F.col("partner_name").alias("customer_name"))
    out = agg.join(names, "customer_no", "left").where(
        ~((F.col("company") == zero_balance_dropped_for) & (F.col("balance") == 0)))
    return out.select("company", "customer_no", "cost_center", "customer_name", "balance", "last_posting")


def run_debt_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return debt_summary(t.ledger_entries, t.partners, run_date=as_of)


def customer_running_balance(ledger_entries: DataFrame) -> DataFrame:
    """Daily receivable movement and running balance per customer.

    Lines are summed per customer and day first, so the running-total window
    sorts at most one row per posting day even for the largest customer.
    """
    daily = common.receivable_lines(ledger_entries).groupBy("customer_no", "entry_date").agg(
        F.sum("amount").cast("decimal(38,4)").alias("movement"),
        F.count(F.lit(1)).alias("lines"))
    w = (Window.partitionBy("customer_no").orderBy("entry_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("customer_no", "entry_date", "movement",
                        F.sum("movement").over(w).cast("decimal(38,4)").alias("balance"), "lines")


def run_customer_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_running_balance(ErpTables(spark, source_dir).ledger_entries)


# ---------------------------------------------------------------------------
# Distinct counts and quantiles over delivery notes


def distinct_customers_by_item_month(delivery_notes: DataFrame) -> DataFrame:
    """Exact distinct customers and delivery notes per item and month.

    Copies of a line cannot change a distinct count, so no de-duplication
    pass is needed.
    """
    lines = delivery_notes.select(code("item_code").alias("item_code"),
                                  month_start("dispatched_at").alias("month"),
                                  code("customer_no").alias("customer_no"), code("note_no").alias("note_no"))
    return lines.groupBy("item_code", "month").agg(
        F.countDistinct("customer_no").alias("customers"), F.countDistinct("note_no").alias("notes"))


def run_distinct_customers_by_item_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_customers_by_item_month(ErpTables(spark, source_dir).delivery_notes)


def approx_distinct_customers_by_item(delivery_notes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per item and month (HyperLogLog++).

    Each group keeps a fixed-size sketch, so memory does not grow with the
    number of customers; at ``rsd`` 0.01 the error stays well inside 5%.
    """
    lines = delivery_notes.select(code("item_code").alias("item_code"),
                                  month_start("dispatched_at").alias("month"),
                                  code("customer_no").alias("customer_no"))
    return lines.groupBy("item_code", "month").agg(
        F.approx_count_distinct("customer_no", rsd).cast("bigint").alias("customers"))


def run_approx_distinct_customers_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_item(ErpTables(spark, source_dir).delivery_notes)


def dispatch_invoice_lag_quantiles(delivery_notes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of dispatch-to-invoice days per cost centre.

    A note's lag is its latest invoice date minus the date of its earliest
    dispatch; a note belongs to its smallest cost centre.  Quantiles use
    Spark's mergeable quantile sketch, so a large cost centre is summarised
    map-side instead of being sorted in one task.
    """
    per_note = (delivery_notes.groupBy(code("note_no").alias("note_no")).agg(
        F.max("invoice_date").alias("_invoiced"), F.min("dispatched_at").alias("_dispatched"),
        F.min(code("cost_center")).alias("cost_center"))
        .where(F.col("_invoiced").isNotNull())
        .select("cost_center", F.datediff("_invoiced", F.to_date("_dispatched")).alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return per_note.groupBy("cost_center").agg(F.count(F.lit(1)).alias("notes"), q.alias("_q")).select(
        "cost_center", "notes", F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"))


def run_dispatch_invoice_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return dispatch_invoice_lag_quantiles(ErpTables(spark, source_dir).delivery_notes)


def sales_year_over_year(delivery_notes: DataFrame, as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Year-to-date delivered units and value per item against the same period a year earlier."""
    ty_start = dt.date(as_of.year, 1, 1)
    ly_start = dt.date(as_of.year - 1, 1, 1)
    ly_end = common.add_months(as_of.replace(day=1), -12)
    ly_end = ly_end.replace(day=min(as_of.day, _month_len(ly_end)))
    lines = common.notes(delivery_notes).withColumn("_day", F.to_date("dispatched_at"))
    lines = lines.where(F.col("_day").between(F.lit(ly_start), F.lit(as_of)))
    this_year = F.col("_day").between(F.lit(ty_start), F.lit(as_of))
    last_year = F.col("_day").between(F.lit(ly_start), F.lit(ly_end))
    value = F.col("delivered") * F.coalesce("price", F.lit(0))
    zero4, zero8 = F.lit(0).cast("decimal(38,4)"), F.lit(0).cast("decimal(38,8)")
    agg = lines.where(this_year | last_year).groupBy("item_code").agg(
        F.coalesce(F.sum(F.when(this_year, F.col("delivered"))), zero4).cast("decimal(38,4)").alias("qty_ty"),
        F.coalesce(F.sum(F.when(last_year, F.col("delivered"))), zero4).cast("decimal(38,4)").alias("qty_ly"),
        F.coalesce(F.sum(F.when(this_year, value)), zero8).cast("decimal(38,8)").alias("value_ty"),
        F.coalesce(F.sum(F.when(last_year, value)), zero8).cast("decimal(38,8)").alias("value_ly"))
    return agg


def _month_len(first: dt.date) -> int:
    nxt = common.add_months(first, 1)
    return (nxt - first).days


def run_sales_year_over_year(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    return sales_year_over_year(ErpTables(spark, source_dir).delivery_notes, as_of=as_of)


# ---------------------------------------------------------------------------
# Chain price planning


def chain_price_planning(item_master: DataFrame, delivery_notes: DataFrame, partners: DataFrame,
                         as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Per item, industry, retail chain and cost centre: units this year (to
    ``as_of``) and last year, the latest and the highest delivered price, and
    the first delivery date.

    Chains come from the customer's partner record; the latest price is that of the last line that has one, the
    maximum of (dispatch time, line id, price) inside the same aggregation, so
    a large chain is summed map-side in one pass.
    """
    chains = top1_per_key(
        partners.where(F.col("chain").isNotNull() & F.col("customer_no").isNotNull()).select(
            code("customer_no").alias("customer_no"), code("chain").alias("chain"), "partner_id"),
        ["customer_no"], [F.col("partner_id")]).drop("partner_id")
    items = common.items(item_master).select("item_code", "industry_code")
    lines = common.notes(delivery_notes).join(chains, "customer_no").join(items, "item_code", "left")
    day = F.to_date("dispatched_at")
    this_year = (F.year(day) == as_of.year) & (day <= F.lit(as_of))
    last_year = F.year(day) == as_of.year - 1
    zero = F.lit(0).cast("decimal(38,4)")
    agg = lines.where(day <= F.lit(as_of)).groupBy("item_code", "industry_code", "chain", "cost_center").agg(
        F.coalesce(F.sum(F.when(this_year, F.col("delivered"))), zero).cast("decimal(38,4)").alias("units_ty"),
        F.coalesce(F.sum(F.when(last_year, F.col("delivered"))), zero).cast("decimal(38,4)").alias("units_ly"),
        F.max(F.when(F.col("price").isNotNull(), F.struct("dispatched_at", "note_line_id", "price"))).alias("_latest"),
        F.max("price").alias("max_price"), F.min(day).alias("first_delivery"))
    return agg.select("item_code", "industry_code", "chain", "cost_center", "units_ty", "units_ly",
                      F.coalesce(F.col("_latest.price"), F.lit(0)).cast("decimal(18,4)").alias("latest_price"),
                      F.coalesce("max_price", F.lit(0)).cast("decimal(18,4)").alias("max_price"),
                      "first_delivery")


def run_chain_price_planning(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return chain_price_planning(t.item_master, t.delivery_notes, t.partners, as_of=as_of)
