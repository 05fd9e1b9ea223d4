"""Planning reports: what to buy month by month, what to move between regions,
where stock ran out, and which items deserve the attention.

Facts are summed to one row per item (and month, day or region) first.  What
follows a calendar, such as a plan whose months build on each other, is then
worked out inside that row or over those few rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import code, dec, round_whole
from ..operators.aggregates import month_offset, sum_if
from ..sources import ErpTables, distinct_rows
from . import common
from .inventory import stock_snapshot_by_region
from .replenishment import DEFAULT_AS_OF, monthly_actuals, monthly_forecasts, on_road_lines, reorder_levels

REGIONS = ("MB", "MT", "MN")  # north, centre, south
_QTY = "decimal(38,4)"


# ---------------------------------------------------------------------------
# Purchases month by month


def supply_plan(item_master: DataFrame, demand_forecasts: DataFrame, delivery_notes: DataFrame,
                ledger_entries: DataFrame, order_lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                months: int = 6) -> DataFrame:
    """Projected stock and planned orders per item for the run month and those after it.

    A month opens with the closing stock of the month before; the first opens
    with the stock on hand.  Forecast demand leaves, purchases due in the month
    arrive.  Where that would end below the safety stock, an order is planned:
    the gap, rounded up to a multiple of the item's order size.  ``order_by``
    is the first day of the month less the item's lead time.

    Each month depends on the one before, so an item's months are folded in
    order inside its own row.
    """
    start = as_of.replace(day=1)
    offset = F.col("offset")
    demand = monthly_forecasts(demand_forecasts, as_of, 0, months - 1).groupBy("item_code").agg(
        F.array(*[sum_if(offset == k, round_whole("forecast"), "bigint") for k in range(months)]).alias("demand"))
    due = on_road_lines(order_lines, as_of, months - 1).select(
        code("item_code").alias("item_code"), month_offset(F.col("due_date"), F.lit(start)).alias("offset"), "ordered")
    incoming = due.groupBy("item_code").agg(
        F.array(*[round_whole(sum_if(offset == k, F.col("ordered"))) for k in range(months)]).alias("incoming"))
    levels = reorder_levels(delivery_notes, demand_forecasts, item_master, ledger_entries, order_lines, as_of)
    sizes = common.items(item_master).select(
        "item_code", F.when(F.col("moq") > 0, F.col("moq")).otherwise(F.lit(1)).cast("decimal(18,4)").alias("lot"))
    sheet = (levels.select("item_code", "lead_days", "safety", "on_hand").join(sizes, "item_code")
             .join(demand, "item_code", "left").join(incoming, "item_code", "left"))

    row = f"struct<n:int,opening:{_QTY},demand:bigint,incoming:bigint,planned:{_QTY},closing:{_QTY}>"

    def add_month(done: Column, n: Column) -> Column:
        opening = F.when(n == 0, dec("on_hand")).otherwise(F.get(done, n - 1)["closing"])
        out = F.coalesce(F.get("demand", n), F.lit(0).cast("bigint"))
        into = F.coalesce(F.get("incoming", n), F.lit(0).cast("bigint"))
        left = (opening + into - out).cast(_QTY)
        gap = (F.col("safety") - left).cast("decimal(28,4)")
        over = gap % F.col("lot")
        planned = F.when(gap <= 0, F.lit(0)).otherwise(gap - over + F.when(over > 0, F.col("lot")).otherwise(F.lit(0)))
        planned = planned.cast(_QTY)
        return F.concat(done, F.array(F.struct(
            n.alias("n"), opening.alias("opening"), out.alias("demand"), into.alias("incoming"),
            planned.alias("planned"), (left + planned).cast(_QTY).alias("closing")).cast(row)))

    plan = F.aggregate(F.sequence(F.lit(0), F.lit(months - 1)), F.array().cast(f"array<{row}>"), add_month)
    month = F.add_months(F.lit(start), F.col("m.n"))
    return sheet.select("item_code", "lead_days", F.explode(plan).alias("m")).select(
        "item_code", month.alias("month"), "m.opening", "m.demand", "m.incoming", "m.planned", "m.closing",
        F.date_sub(month, F.col("lead_days")).alias("order_by"))


def run_supply_plan(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return supply_plan(t.item_master, t.demand_forecasts, t.delivery_notes, t.ledger_entries, t.order_lines,
                       as_of=as_of)


# ---------------------------------------------------------------------------
# Moves between regions


def stock_transfer_plan(ledger_entries: DataFrame, warehouse_configs: DataFrame, demand_forecasts: DataFrame,
                        item_master: DataFrame, as_of: dt.date = DEFAULT_AS_OF, cover_months: int = 2) -> DataFrame:
    """Units to move from regions with more main stock than the coming months need to those with less.

    The largest surplus gives first and the largest shortage receives first
    (ties by region code); a region is served in full before the next one.
    Laid end to end in that order, surpluses and shortages are intervals of
    units, and a pair of regions moves what their intervals share.  Discontinued
    items stay where they are.
    """
    stock = stock_snapshot_by_region(ledger_entries, warehouse_configs, as_of).select(
        "item_code", *[F.col(f"main_{r.lower()}").alias(f"stock_{r}") for r in REGIONS])
    start, end = as_of.replace(day=1), common.add_months(as_of.replace(day=1), cover_months)
    rows = demand_forecasts.where((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
    rows = distinct_rows(rows.select("item_code", "month", "region", "quantity"), "demand_forecasts")
    need = rows.groupBy(code("item_code").alias("item_code")).agg(
        *[sum_if(code("region") == r, F.col("quantity")).alias(f"need_{r}") for r in REGIONS])
    items = common.items(item_master).where(~F.col("discontinued")).select("item_code")
    sheet = items.join(stock, "item_code", "left").join(need, "item_code", "left")

    def whole(column: str) -> Column:
        return round_whole(F.coalesce(column, F.lit(0)))

    def side(sign: int) -> Column:
        """Regions with a surplus (1) or a shortage (-1): largest first, each with the units before it."""
        regions = F.array(*[F.struct((sign * (whole(f"need_{r}") - whole(f"stock_{r}"))).alias("minus"),
                                     F.lit(r).alias("region")) for r in REGIONS])
        ranked = F.array_sort(F.filter(regions, lambda x: x["minus"] < 0))

        def before(i: Column) -> Column:
            return F.aggregate(F.slice(ranked, F.lit(1), i), F.lit(0).cast("bigint"), lambda total, x: total - x["minus"])

        return F.transform(ranked, lambda x, i: F.struct(
            x["region"].alias("region"), before(i).alias("start"), before(i + 1).alias("end")))

    pairs = (sheet.select("item_code", side(1).alias("givers"), side(-1).alias("takers"))
             .where((F.size("givers") > 0) & (F.size("takers") > 0))
             .select("item_code", "takers", F.explode("givers").alias("giver"))
             .select("item_code", "giver", F.explode("takers").alias("taker")))
    units = F.least("giver.end", "taker.end") - F.greatest("giver.start", "taker.start")
    return pairs.select("item_code", F.col("giver.region").alias("from_region"),
                        F.col("taker.region").alias("to_region"), units.alias("units")).where("units > 0")


def run_stock_transfer_plan(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return stock_transfer_plan(t.ledger_entries, t.warehouse_configs, t.demand_forecasts, t.item_master, as_of)


# ---------------------------------------------------------------------------
# Days without stock


def stockout_days(ledger_entries: DataFrame, item_master: DataFrame, month: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Days without stock and the longest shortage per item and warehouse in one month.

    A day counts from the first stock line on; it is out of stock when it ends
    with 0 or less.  Stock only changes on days with lines, so the spans
    between such days are counted, not the days: everything before the month
    is one sum, and neighbouring spans without stock form one shortage.
    Discontinued items are left out; lines without a warehouse form a group of
    their own.
    """
    start, end = month.replace(day=1), common.add_months(month.replace(day=1), 1)
    live = common.items(item_master).where(~F.col("discontinued")).select("item_code")
    changes = (common.stock_lines(ledger_entries.where(F.col("entry_date") < F.lit(end)))
               .groupBy("item_code", "warehouse", F.greatest("entry_date", F.lit(start)).alias("since"))
               .agg(F.sum("quantity").alias("change")).join(live, "item_code", "left_semi"))
    by_day = Window.partitionBy("item_code", "warehouse").orderBy("since")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(
        "item_code", "warehouse", "since", F.sum("change").over(so_far).alias("stock"),
        F.datediff(F.lead("since", 1, end).over(by_day), "since").cast("bigint").alias("days"))
    out = F.col("stock") <= 0
    # spans of one shortage have equally many spans with stock before them
    spans = spans.withColumn("shortage", F.count_if(~out).over(so_far))
    runs = spans.groupBy("item_code", "warehouse", "shortage").agg(
        F.sum("days").alias("days"), sum_if(out, F.col("days")).alias("out_days"), F.min("stock").alias("lowest"),
        F.max(F.struct("since", "stock")).alias("last"))
    return runs.groupBy("item_code", "warehouse").agg(
        F.sum("days").alias("days"), F.sum("out_days").alias("out_days"), F.max("out_days").alias("longest_out"),
        dec(F.min("lowest")).alias("lowest"), dec(F.max("last")["stock"]).alias("closing"))


def run_stockout_days(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return stockout_days(t.ledger_entries, t.item_master, month=as_of)


# ---------------------------------------------------------------------------
# Stocking classes


def running_share(rows: DataFrame, value: str, tie_breaker: str) -> DataFrame:
    """Add ``rank`` (from 1, highest ``value`` first) and ``share_before``, the percent of all value ranked above.

    ``value`` is a decimal column without nulls; equal values rank by ``tie_breaker``.

    Rows are dealt into ranges of ``value`` and written; each range is then
    ranked and summed on its own, on top of the totals of the ranges before
    it.  Only those totals, one per shuffle partition, pass through the Spark
    driver, and no task ever holds more than a range.
    """
    order = [F.col(value).desc(), F.col(tie_breaker)]
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = sorted(ranges.groupBy("_range").agg(F.count("*").alias("n"), F.sum(value).alias("total")).collect())
    before, n, total = [], 0, Decimal(0)
    for r in totals:
        before.append((r["_range"], n, total))
        n, total = n + r["n"], total + r["total"]
    offsets = rows.sparkSession.createDataFrame(before, f"_range int, _n long, _before {rows.schema[value].dataType.simpleString()}")
    within = Window.partitionBy("_range").orderBy(*order)
    above = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_before")
    share = above.cast("double") * 100 / F.lit(float(total)) if total else F.lit(0.0)
    return ranges.join(F.broadcast(offsets), "_range").select(
        *rows.columns, (F.row_number().over(within) + F.col("_n")).alias("rank"), share.alias("share_before"))


def item_abc_xyz(delivery_notes: DataFrame, item_master: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                 shares: tuple[float, float] = (80, 95), variations: tuple[float, float] = (0.5, 1)) -> DataFrame:
    """Class items by their part in revenue (ABC) and the steadiness of their monthly demand (XYZ).

    Covers the twelve months before the run month.  A: the items ranked above
    hold less than 80 percent of revenue; B: less than 95.  Variation is the
    standard deviation of the monthly units over their mean, months without
    deliveries being 0; X: up to 0.5; Y: up to 1.
    """
    value = F.col("delivered") * F.coalesce("price", F.lit(0))
    first, last = common.add_months(as_of.replace(day=1), -12), as_of.replace(day=1)
    lines = common.notes(delivery_notes.where(
        (F.col("dispatched_at") >= F.lit(first).cast("timestamp_ntz"))
        & (F.col("dispatched_at") < F.lit(last).cast("timestamp_ntz"))))
    offset = month_offset(F.col("dispatched_at"), F.lit(first))
    months = F.array(*[sum_if(offset == k, F.col("delivered")).cast("double") for k in range(12)])
    known = common.items(item_master).select("item_code")
    items = lines.groupBy("item_code").agg(
        F.sum(value).cast("decimal(38,8)").alias("revenue"), dec(F.sum("delivered")).alias("units"),
        months.alias("months")).join(known, "item_code", "left_semi")
    ranked = running_share(items, "revenue", "item_code")
    mean = F.col("units").cast("double") / 12
    spread = F.sqrt(F.aggregate("months", F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean)) / 12)
    ranked = ranked.withColumn("variation", F.when(F.col("units") != 0, spread / mean))

    def label(column: str, below: Column, next_below: Column, names: str) -> Column:
        return F.when(below, names[0]).when(next_below, names[1]).otherwise(names[2]).alias(column)

    share, variation = F.col("share_before"), F.col("variation")
    return ranked.select(
        "item_code", "revenue", "units", "rank", "share_before",
        label("abc", share < shares[0], share < shares[1], "ABC"), "variation",
        label("xyz", variation <= variations[0], variation <= variations[1], "XYZ"))


def run_item_abc_xyz(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return item_abc_xyz(t.delivery_notes, t.item_master, as_of=as_of)
