"""Customer reports: open receivables by age, margin after freight, items bought
together, and sales orders checked against their delivery notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import code, dec, month_start
from ..operators.aggregates import sum_if
from ..operators.joins import full_join_coalesce, membership_flag
from ..session import new_work_dir
from ..sources import ErpTables, distinct_rows
from . import common
from .logistics import shipment_costs
from .sales import debt_lines

#: Columns of open debts, each with the highest age in days that it holds.
AGE_BANDS = {"open_30": 30, "open_60": 60, "open_90": 90, "open_180": 180, "open_over": None}


# ---------------------------------------------------------------------------
# Receivables by age


def receivables_aging(ledger_entries: DataFrame, as_of: dt.date = dt.date(2024, 12, 31), **exclusions) -> DataFrame:
    """Open debts per company and customer by age, after payments settle the oldest debts first.

    Lines are those of the debt summary, dated up to ``as_of``.  All payments
    count together, whenever they came in and whatever cost centre they were
    booked to.  A day's debts stay open as far as the debts up to that day
    exceed all payments, but by no more than the day's own amount.  Payments
    beyond all debts show as a negative ``unapplied``.

    Lines are summed per customer and day first, so even the largest customer
    has one row per posting day.
    """
    lines = debt_lines(ledger_entries.where(F.col("entry_date") <= F.lit(as_of)), **exclusions)
    amount = F.col("amount")
    days = lines.groupBy("company", "customer_no", "entry_date").agg(
        sum_if(amount > 0, amount).alias("debt"), sum_if(amount < 0, -amount).alias("payment"))
    customer = Window.partitionBy("company", "customer_no")
    so_far = customer.orderBy("entry_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("*", F.sum("debt").over(so_far).alias("debts"), F.sum("payment").over(customer).alias("paid"))
    open_ = F.greatest(F.least(F.col("debt"), F.col("debts") - F.col("paid")), F.lit(0))
    days = days.select("company", "customer_no", "entry_date", "debt", "payment", open_.alias("open"),
                       F.datediff(F.lit(as_of), "entry_date").alias("age"))
    bands, above = [], -1
    for name, most in AGE_BANDS.items():
        within = F.col("age") > above if most is None else F.col("age").between(above + 1, most)
        bands.append(dec(sum_if(within, F.col("open"))).alias(name))
        above = most
    balance = F.sum(F.col("debt") - F.col("payment"))
    return days.groupBy("company", "customer_no").agg(
        dec(balance).alias("balance"), *bands, dec(F.least(balance, F.lit(0))).alias("unapplied"),
        F.min(F.when(F.col("open") > 0, F.col("entry_date"))).alias("oldest_open"))


def run_receivables_aging(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return receivables_aging(ErpTables(spark, source_dir).ledger_entries, as_of=as_of)


# ---------------------------------------------------------------------------
# Margin after freight


def customer_margin(delivery_notes: DataFrame, item_master: DataFrame, shipments: DataFrame,
                    freight_tariffs: DataFrame) -> DataFrame:
    """Monthly revenue, goods cost and freight per customer.

    A shipment's freight belongs to the lines of its delivery note, by their
    share of the note's revenue, or equally when the note has none.  Shipments
    without a known note count nowhere, so total freight is the cost of all
    others.  Lines are first summed per note, customer and month; one customer
    with most of the lines is thus spread over its notes.
    """
    costs = common.items(item_master).select("item_code", "standard_cost")
    lines = common.notes(delivery_notes).join(costs, "item_code", "left")
    price, cost = F.coalesce("price", F.lit(0)), F.coalesce("standard_cost", F.lit(0))
    slices = lines.groupBy("note_no", "customer_no", month_start("dispatched_at").alias("month")).agg(
        F.sum(F.col("delivered") * price).alias("revenue"), F.sum(F.col("delivered") * cost).alias("goods_cost"),
        F.count("*").alias("lines"))
    freight = shipment_costs(shipments, freight_tariffs).where(F.col("note_no").isNotNull()).groupBy("note_no").agg(
        F.sum("cost").cast("double").alias("note_freight"))
    note = Window.partitionBy("note_no")
    slices = slices.select("*", F.sum("revenue").over(note).alias("note_revenue"),
                           F.sum("lines").over(note).alias("note_lines")).join(freight, "note_no", "left")
    share = F.when(F.col("note_revenue") != 0, F.col("revenue").cast("double") / F.col("note_revenue").cast("double"))
    share = share.otherwise(F.col("lines") / F.col("note_lines"))
    months = slices.groupBy("customer_no", "month").agg(
        F.sum("revenue").cast("decimal(38,8)").alias("revenue"),
        F.sum("goods_cost").cast("decimal(38,8)").alias("goods_cost"),
        F.coalesce(F.sum(F.col("note_freight") * share), F.lit(0.0)).alias("freight"))
    margin = (F.col("revenue") - F.col("goods_cost")).cast("double") - F.col("freight")
    return months.withColumn("margin", margin).withColumn(
        "margin_pct", F.when(F.col("revenue") != 0, F.col("margin") * 100 / F.col("revenue").cast("double")))


def run_customer_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return customer_margin(t.delivery_notes, t.item_master, t.shipments, t.freight_tariffs)


# ---------------------------------------------------------------------------
# Items bought together


def items_bought_together(delivery_notes: DataFrame) -> DataFrame:
    """Pairs of items on the same delivery note, and how much more often than by chance.

    A note's basket is the set of items delivered on it.  ``confidence_ab`` is
    the part of item a's baskets that also hold item b; ``lift`` compares the
    baskets with both against what two independent items would share.

    Baskets with the same items are counted once with their number, so what
    customers order again and again is paired only once.
    """
    baskets = delivery_notes.where(F.col("delivered") > 0).groupBy(code("note_no").alias("note_no")).agg(
        F.array_sort(F.collect_set(code("item_code"))).alias("items"))
    kinds = baskets.groupBy("items").agg(F.count("*").alias("n")).checkpoint()
    total = kinds.agg(F.sum("n")).first()[0] or 0
    each = kinds.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("notes"))
    # one row per item of a basket, then its partners after it: no row ever holds all pairs of a basket
    pairs = (kinds.where(F.size("items") > 1).select("items", "n", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", "n", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.sum("n").alias("together")))
    pairs = pairs.join(each.select(F.col("item").alias("item_a"), F.col("notes").alias("notes_a")), "item_a").join(
        each.select(F.col("item").alias("item_b"), F.col("notes").alias("notes_b")), "item_b")
    together, a, b = (F.col(c).cast("double") for c in ("together", "notes_a", "notes_b"))
    return pairs.select("item_a", "item_b", "together", "notes_a", "notes_b", (together / a).alias("confidence_ab"),
                        (together / b).alias("confidence_ba"), (together * F.lit(float(total)) / (a * b)).alias("lift"))


def run_items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_bought_together(ErpTables(spark, source_dir).delivery_notes)


# ---------------------------------------------------------------------------
# Orders against deliveries


def order_delivery_reconciliation(order_lines: DataFrame, delivery_notes: DataFrame) -> DataFrame:
    """What sales orders say was delivered against delivery notes and invoices, per order and item.

    ``status`` is the first that applies: NO_ORDER (no sales order of that
    number), NO_ITEM (the order lacks the item), NO_NOTE (said to be delivered,
    but no note line), MATCH, DIFFERENT.  Both sides are summed before they meet.
    """
    zero = F.lit(0)
    keys = [code("order_no").alias("order_no"), code("item_code").alias("item_code")]
    orders = order_lines.where(F.col("order_kind") == "V").groupBy(*keys).agg(
        F.sum("ordered").alias("ordered"), F.sum(F.coalesce("delivered", zero)).alias("order_delivered"),
        F.lit(True).alias("_ordered"))
    lines = distinct_rows(delivery_notes.select("note_line_id", *keys, "delivered", "invoice_no"), "delivery_notes")
    notes = lines.groupBy("order_no", "item_code").agg(
        F.sum("delivered").alias("note_delivered"),
        sum_if(F.col("invoice_no").isNull(), F.col("delivered")).alias("unbilled"), F.lit(True).alias("_noted"))
    both = full_join_coalesce(orders, notes, ["order_no", "item_code"])
    both = membership_flag(both, orders, F.col("order_no"), "order_no", "_known")
    amounts = ["ordered", "order_delivered", "note_delivered", "unbilled"]
    both = both.select("order_no", "item_code", "_known", "_ordered", "_noted",
                       *[dec(F.coalesce(c, zero)).alias(c) for c in amounts])
    both = both.withColumn("difference", dec(F.col("order_delivered") - F.col("note_delivered")))
    status = (F.when(~F.col("_known"), "NO_ORDER").when(F.col("_ordered").isNull(), "NO_ITEM")
              .when((F.col("order_delivered") != 0) & F.col("_noted").isNull(), "NO_NOTE")
              .when(F.col("difference") == 0, "MATCH").otherwise("DIFFERENT"))
    return both.select("order_no", "item_code", *amounts, "difference", status.alias("status"))


def write_reconciliation(order_lines: DataFrame, delivery_notes: DataFrame, path: str) -> DataFrame:
    """Write the reconciliation below ``path``: all rows to ``checked``, those that don't match to ``follow_up``.

    The rows to follow up are read from what was written, so both tables
    agree.  Neither folder may exist yet.  Returns the table of all rows.
    """
    spark = order_lines.sparkSession
    rows = order_delivery_reconciliation(order_lines, delivery_notes)
    rows.write.parquet(f"{path}/checked")
    checked = spark.read.schema(rows.schema).parquet(f"{path}/checked")
    checked.where("status <> 'MATCH'").write.partitionBy("status").parquet(f"{path}/follow_up")
    return checked


def run_order_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return write_reconciliation(t.order_lines, t.delivery_notes, new_work_dir(spark, "reconciliation"))
