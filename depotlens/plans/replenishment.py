"""Replenishment: demand history and forecast error, safety stock and reorder
levels, open orders, latest purchase terms, month pivots and trend flags.

All monthly series are built by one aggregation per fact keyed by item and
month offset from the run month; the per-item sheets then pivot those
offsets with conditional sums.  No report walks the calendar row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code, moment, round_whole
from ..operators.aggregates import month_offset, pivot_relative_months, sum_if
from ..operators.joins import full_join_coalesce, version_at
from ..operators.windows import top1_per_key
from ..sources import ErpTables, distinct_rows
from . import common
from .inventory import stock_snapshot_by_region

DEFAULT_AS_OF = dt.date(2024, 11, 15)


def _months(column: str, anchor: dt.date, first: int, last: int, bound=F.lit) -> F.Column:
    """Whether a date lies in the given months from ``anchor``'s; plain bounds, so that file scans can skip the rest."""
    start, end = (common.add_months(anchor.replace(day=1), n) for n in (first, last + 1))
    return (F.col(column) >= bound(start)) & (F.col(column) < bound(end))


def _midnight(day: dt.date) -> F.Column:
    return moment(dt.datetime.combine(day, dt.time()))


def monthly_actuals(delivery_notes: DataFrame, anchor: dt.date, first: int, last: int) -> DataFrame:
    """Delivered units per item and month offset (from ``anchor``'s month) in [first, last]."""
    m = F.lit(anchor.replace(day=1)).cast("date")
    lines = common.notes(delivery_notes.where(_months("dispatched_at", anchor, first, last, _midnight))).select(
        "item_code", month_offset(F.col("dispatched_at"), m).alias("offset"), "delivered")
    return (lines.groupBy("item_code", "offset").agg(F.sum("delivered").alias("actual")))


def monthly_forecasts(demand_forecasts: DataFrame, anchor: dt.date, first: int, last: int) -> DataFrame:
    """Forecast units per item and month offset, summed over regions (null as 0)."""
    m = F.lit(anchor.replace(day=1)).cast("date")
    rows = demand_forecasts.where(_months("month", anchor, first, last))
    rows = distinct_rows(rows.select("item_code", "month", "region", "quantity"), "demand_forecasts")
    rows = rows.select(code("item_code").alias("item_code"), month_offset(F.col("month"), m).alias("offset"),
                       F.coalesce("quantity", F.lit(0)).alias("quantity"))
    return (rows.groupBy("item_code", "offset").agg(F.sum("quantity").alias("forecast")))


# ---------------------------------------------------------------------------
# Demand history and forecast error


def demand_history_error(delivery_notes: DataFrame, demand_forecasts: DataFrame, item_master: DataFrame,
                         as_of: dt.date = DEFAULT_AS_OF, max_item_group: int = 400,
                         actuals: DataFrame | None = None) -> DataFrame:
    """Six-month actual demand, forward forecast, daily rates and mean absolute
    forecast error over twelve months, per item.

    Each monthly figure is rounded to a whole unit before use; missing months
    count as 0.  Items need a non-zero actual or forecast in M-12..M+2.
    ``actuals`` may pass a precomputed ``monthly_actuals`` series covering
    M-12..M+2.
    """
    if actuals is None:
        actuals = monthly_actuals(delivery_notes, as_of, -12, 2)
    series = full_join_coalesce(actuals.where(F.col("offset").between(-12, 2)),
                                monthly_forecasts(demand_forecasts, as_of, -12, 2), ["item_code", "offset"])
    series = series.select("item_code", "offset",
                           round_whole(F.coalesce("actual", F.lit(0))).alias("a"),
                           round_whole(F.coalesce("forecast", F.lit(0))).alias("f"))
    off = F.col("offset")
    per_item = series.groupBy("item_code").agg(
        sum_if(off.between(-6, -1), F.col("a")).cast("bigint").alias("actual_6m"),
        sum_if(off.between(-12, -7), F.col("a")).cast("bigint").alias("actual_prev6m"),
        sum_if(off.between(0, 2), F.col("f")).cast("bigint").alias("forecast_next3"),
        sum_if(off.between(-12, -1), F.abs(F.col("f") - F.col("a"))).alias("_abs_err"),
        F.max((F.col("a") != 0) | (F.col("f") != 0)).alias("_active"))
    items = common.items(item_master).where(F.col("item_group") < max_item_group).select("item_code")
    out = items.join(per_item.where(F.col("_active")), "item_code")
    return out.select(
        "item_code", "actual_6m", "actual_prev6m", "forecast_next3",
        round_whole(F.col("actual_6m") / 180).alias("hist_daily"),
        round_whole(F.col("forecast_next3") / 90).alias("daily"),
        round_whole(F.col("_abs_err") / 12).alias("mad"))


def run_demand_history_error(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return demand_history_error(t.delivery_notes, t.demand_forecasts, t.item_master, as_of=as_of)


# ---------------------------------------------------------------------------
# Reorder levels


def on_road_lines(order_lines: DataFrame, as_of: dt.date, months_ahead: int = 5) -> DataFrame:
    """Approved, unclosed purchase lines with nothing delivered, due in M..end of M+months_ahead."""
    return order_lines.where(
        (F.col("order_kind") == "B") & F.col("approved") & ~F.col("closed")
        & (F.col("delivered").isNull() | (F.col("delivered") == 0)) & _months("due_date", as_of, 0, months_ahead))


def on_road_purchases(order_lines: DataFrame, as_of: dt.date, months_ahead: int = 5) -> DataFrame:
    """Units per item on the purchase lines of :func:`on_road_lines`."""
    lines = on_road_lines(order_lines, as_of, months_ahead)
    return lines.groupBy(code("item_code").alias("item_code")).agg(F.sum("ordered").alias("_on_road"))


def stock_on_hand(ledger_entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock per item over all warehouses, from movements dated up to ``as_of``."""
    return (common.stock_lines(ledger_entries).where(F.col("entry_date") <= F.lit(as_of))
            .groupBy("item_code").agg(F.sum("quantity").alias("_on_hand")))


def reorder_levels(delivery_notes: DataFrame, demand_forecasts: DataFrame, item_master: DataFrame,
                   ledger_entries: DataFrame, order_lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   max_days: int = 10_000) -> DataFrame:
    """Safety stock, min and max levels, reorder point, stock position, reorder
    flag, purchase need and suggested order date per item."""
    demand = demand_history_error(delivery_notes, demand_forecasts, item_master, as_of).select(
        "item_code", "daily", "mad")
    attrs = common.items(item_master).select(
        "item_code", "discontinued", F.coalesce("make_days", F.lit(0)).alias("make"),
        F.coalesce("transit_days", F.lit(0)).alias("transit"),
        F.coalesce("safety_factor", F.lit(0)).cast("decimal(18,4)").alias("factor"))
    sheet = (demand.join(attrs, "item_code")
             .join(stock_on_hand(ledger_entries, as_of), "item_code", "left")
             .join(on_road_purchases(order_lines, as_of), "item_code", "left"))
    daily = F.col("daily")
    lead = (F.col("make") + F.col("transit")).cast("int")
    safety = round_whole(F.col("mad").cast("decimal(18,0)") * F.col("factor"))
    sheet = sheet.select(
        "item_code", "discontinued", lead.alias("lead_days"), "daily", safety.alias("safety"),
        (daily * F.col("transit")).cast("bigint").alias("min_level"),
        (daily * (F.col("make") + 2 * F.col("transit"))).cast("bigint").alias("max_level"),
        round_whole(F.coalesce("_on_hand", F.lit(0))).alias("on_hand"),
        round_whole(F.coalesce("_on_road", F.lit(0))).alias("on_road"))
    sheet = sheet.withColumn("rop", (daily * F.col("lead_days") + F.col("safety")).cast("bigint"))
    sheet = sheet.withColumn("total", (F.col("on_hand") + F.col("on_road")).cast("bigint"))
    ratio = F.try_divide(F.col("total") - F.col("rop"), daily)
    days = F.when(daily == 0, F.lit(0)).otherwise(round_whole(ratio)).cast("bigint")
    order_date = F.when((daily != 0) & (F.abs(ratio) <= max_days),
                        F.date_add(F.lit(as_of).cast("date"), days.cast("int")))
    return sheet.select(
        "item_code", "lead_days", "daily", "safety", "min_level", "max_level", "rop", "on_hand", "on_road",
        "total", ((F.col("total") < F.col("rop")) & ~F.col("discontinued")).alias("reorder"),
        (F.col("rop") - F.col("total")).cast("bigint").alias("need"), days.alias("days"),
        order_date.alias("order_date"))


def run_reorder_levels(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return reorder_levels(t.delivery_notes, t.demand_forecasts, t.item_master, t.ledger_entries, t.order_lines,
                          as_of=as_of)


# ---------------------------------------------------------------------------
# Open orders and purchase terms


def open_order_backlog(order_lines: DataFrame) -> DataFrame:
    """Open quantity, open lines and earliest due date per item, warehouse and order kind."""
    delivered = F.coalesce("delivered", F.lit(0))
    factor = F.when((F.col("order_kind") == "B") & F.col("pack_factor").isNotNull() & (F.col("pack_factor") != 0),
                    F.col("pack_factor")).otherwise(F.lit(1))
    lines = order_lines.where(F.col("approved") & ~F.col("closed") & (F.col("ordered") > delivered))
    return lines.groupBy(code("item_code").alias("item_code"), code("warehouse").alias("warehouse"),
                         "order_kind").agg(
        F.sum((F.col("ordered") - delivered) * factor).cast("decimal(38,4)").alias("open_qty"),
        F.count(F.lit(1)).alias("open_lines"), F.min("due_date").alias("earliest_due"))


def run_open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_order_backlog(ErpTables(spark, source_dir).order_lines)


def latest_purchase_per_item(order_lines: DataFrame) -> DataFrame:
    """Supplier, buyer, currency and price of each item's most recent purchase line."""
    purchases = order_lines.where(F.col("order_kind") == "B").withColumn("item_code", code("item_code"))
    latest = top1_per_key(purchases, ["item_code"], [F.col("created_at").desc(), F.col("line_id").desc()])
    return latest.select("item_code", "line_id", "order_no", F.col("partner_no").alias("supplier_no"), "buyer",
                         "currency", "price", "created_at")


def run_latest_purchase_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_purchase_per_item(ErpTables(spark, source_dir).order_lines)


def monthly_demand_pivot(delivery_notes: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         actuals: DataFrame | None = None) -> DataFrame:
    """Delivered units per item as twelve columns m01 (last month) to m12."""
    if actuals is None:
        series = monthly_actuals(delivery_notes, as_of, -12, -1)
    else:
        series = actuals.where(F.col("offset").between(-12, -1))
    names = [f"m{k:02d}" for k in range(1, 13)]
    return pivot_relative_months(series, ["item_code"], "offset", F.col("actual"),
                                 [-k for k in range(1, 13)], names, "decimal(38,4)")


def run_monthly_demand_pivot(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return monthly_demand_pivot(ErpTables(spark, source_dir).delivery_notes, as_of=as_of)


# ---------------------------------------------------------------------------
# Trend flags


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def _in_days(units: str):
    """A stock level expressed in days of historical daily demand."""
    return F.when(F.col("hist_daily") != 0, F.round(F.col(units) / F.col("hist_daily"), 1))


def demand_trend_flags(delivery_notes: DataFrame, item_master: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                       up_ratio: float = 1.15, down_ratio: float = 0.85,
                       class_up: float = 1.10, class_down: float = 0.80,
                       actuals: DataFrame | None = None) -> DataFrame:
    """Up or down demand trend per item.

    Uses the last four monthly actuals (a1 = M-4 .. a4 = M-1): UP when all
    three month-on-month ratios reach ``up_ratio``, the three-month mean is at
    least the item's monthly average this year, and the item class's own
    three month-on-month ratios (class sell-out) reach ``class_up``; DOWN
    mirrors this with the lower thresholds.  No trend is given when any of the
    four actuals is 0.  The monthly average is this year's units before M
    divided by the month number of the latest month with deliveries.
    """
    year_start = dt.date(as_of.year, 1, 1)
    first = -((as_of.year - year_start.year) * 12 + as_of.month - 1)
    if actuals is None:
        series = monthly_actuals(delivery_notes, as_of, min(first, -4), -1)
    else:
        series = actuals.where(F.col("offset").between(min(first, -4), -1))
    items = common.items(item_master).select("item_code", "class_1")
    series = series.join(items, "item_code", "left")
    off = F.col("offset")
    names = ["a1", "a2", "a3", "a4"]
    per_item = series.groupBy("item_code", "class_1").agg(
        *[sum_if(off == k - 5, F.col("actual")).alias(n) for k, n in zip(range(1, 5), names)],
        sum_if(off >= first, F.col("actual")).alias("ytd"),
        F.max(F.when((off >= first) & (F.col("actual") != 0), off)).alias("_last_off"))
    per_class = series.where(F.col("class_1").isNotNull()).groupBy("class_1").agg(
        *[sum_if(off == k - 5, F.col("actual")).alias(f"c{k}") for k in range(1, 5)])
    out = per_item.join(per_class, "class_1", "left")
    out = out.select(
        "item_code", "class_1", *names,
        _ratio("a2", "a1").alias("r1"), _ratio("a3", "a2").alias("r2"), _ratio("a4", "a3").alias("r3"),
        ((F.col("a2") + F.col("a3") + F.col("a4")).cast("double") / 3).alias("mean_3m"),
        F.when(F.col("_last_off").isNotNull(),
               F.col("ytd").cast("double") / (F.col("_last_off") - F.lit(first) + 1)).alias("monthly_avg"),
        _ratio("c2", "c1").alias("class_r1"), _ratio("c3", "c2").alias("class_r2"),
        _ratio("c4", "c3").alias("class_r3"))
    any_zero = (F.col("a1") == 0) | (F.col("a2") == 0) | (F.col("a3") == 0) | (F.col("a4") == 0)
    avg = F.coalesce("monthly_avg", F.lit(0.0))
    up = ((F.col("r1") >= up_ratio) & (F.col("r2") >= up_ratio) & (F.col("r3") >= up_ratio)
          & (F.col("mean_3m") >= avg) & (F.col("class_r1") >= class_up) & (F.col("class_r2") >= class_up)
          & (F.col("class_r3") >= class_up))
    down = ((F.col("r1") <= down_ratio) & (F.col("r2") <= down_ratio) & (F.col("r3") <= down_ratio)
            & (F.col("mean_3m") <= avg) & (F.col("class_r1") <= class_down) & (F.col("class_r2") <= class_down)
            & (F.col("class_r3") <= class_down))
    trend = F.when(any_zero, F.lit(None)).when(up, F.lit("UP")).when(down, F.lit("DOWN"))
    return out.withColumn("trend", trend.cast("string"))


def run_demand_trend_flags(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return demand_trend_flags(t.delivery_notes, t.item_master, as_of=as_of)


# ---------------------------------------------------------------------------
# The full replenishment sheet


def forward_plan(demand_forecasts: DataFrame, as_of: dt.date, months: int = 6,
                 regions: tuple[str, ...] = ("MB", "MN")) -> DataFrame:
    """Planned units for M..M+months-1 per item: total and per listed region,
    one column per month (fc_m0, fc_mb_m0, ...), from one aggregation."""
    m = F.lit(as_of.replace(day=1)).cast("date")
    rows = demand_forecasts.where(_months("month", as_of, 0, months - 1))
    rows = distinct_rows(rows.select("item_code", "month", "region", "quantity"), "demand_forecasts")
    rows = rows.select(code("item_code").alias("item_code"), month_offset(F.col("month"), m).alias("offset"),
                       code("region").alias("region"), F.coalesce("quantity", F.lit(0)).alias("q"))
    off, q = F.col("offset"), F.col("q")
    cols = [sum_if(off == k, q, "decimal(38,4)").alias(f"fc_m{k}") for k in range(months)]
    for region in regions:
        cols += [sum_if((off == k) & (F.col("region") == region), q, "decimal(38,4)").alias(f"fc_{region.lower()}_m{k}")
                 for k in range(months)]
    return rows.groupBy("item_code").agg(*cols)


def open_order_supply(order_lines: DataFrame, as_of: dt.date, booked_months: int = 4, road_months: int = 6) -> DataFrame:
    """Per item, from one pass over the open order lines:

    * purchases on the road (see :func:`on_road_lines`) due in M, M+1, ...: ``on_road_m0``, ``on_road_m1``, ...
    * booked blanket-order units in the same way (``booked_m0``, ...) and their sum, ``booked_blanket``
    * the approved, undelivered sales backlog
    """
    delivered = F.coalesce("delivered", F.lit(0))
    open_qty = F.greatest(F.col("ordered") - delivered, F.lit(0))
    due = month_offset(F.col("due_date"), F.lit(as_of.replace(day=1)).cast("date"))
    kind = F.col("order_kind")
    road = (kind == "B") & F.col("approved") & (delivered == 0)
    cols = [sum_if(road & (due == k), F.col("ordered"), "decimal(38,4)").alias(f"on_road_m{k}") for k in range(road_months)]
    cols += [sum_if((kind == "K") & (due == k), open_qty, "decimal(38,4)").alias(f"booked_m{k}") for k in range(booked_months)]
    lines = order_lines.where(~F.col("closed"))
    return lines.groupBy(code("item_code").alias("item_code")).agg(
        *cols, sum_if((kind == "K") & due.between(0, booked_months - 1), open_qty, "decimal(38,4)").alias("booked_blanket"),
        sum_if((kind == "V") & F.col("approved"), open_qty, "decimal(38,4)").alias("sales_backlog"))


def stock_replenishment(item_master: DataFrame, demand_forecasts: DataFrame, delivery_notes: DataFrame,
                        order_lines: DataFrame, ledger_entries: DataFrame, warehouse_configs: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF, cost_history: DataFrame | None = None,
                        service_levels: DataFrame | None = None, max_item_group: int = 400) -> DataFrame:
    """Per item: demand history, forecast error, levels, stock position by
    region, open supply, latest purchase terms, need, order date, alerts and
    trend, in one sheet.

    Position follows the replenishment convention: on hand is main stock of
    the three regions; the total adds e-commerce, rework and purchases on the
    road.  Every input is reduced to one row per item before the joins, so the
    sheet is a chain of item-keyed lookups.  Items without any stock are left
    out when they are discontinued or had no demand in fifteen months.  When a ``cost_history`` or
    ``service_levels`` history is given, the cost and the safety factor in
    force on the run date replace the item master's values.
    """
    # One aggregation of the delivery notes (small: item x 15 months), written
    # once, feeds the demand error, the history columns, this month and the
    # trend, instead of four shuffles of the notes.
    actuals = monthly_actuals(delivery_notes, as_of, -12, 2).checkpoint()
    demand = demand_history_error(delivery_notes, demand_forecasts, item_master, as_of, max_item_group, actuals=actuals)
    attrs = common.items(item_master).where(F.col("item_group") < max_item_group).select(
        "item_code", "item_name", "industry_code", "class_1", "discontinued", "standard_cost", "moq",
        F.coalesce("make_days", F.lit(0)).alias("make"), F.coalesce("transit_days", F.lit(0)).alias("transit_days"),
        F.coalesce("safety_factor", F.lit(0)).cast("decimal(18,4)").alias("factor"))
    run_end = moment(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))
    if cost_history is not None:
        costs = version_at(cost_history.withColumn("item_code", code("item_code")), ["item_code"], "changed_at",
                           run_end, [F.col("cost").desc()]).select("item_code", F.col("cost").alias("_cost"))
        attrs = (attrs.join(costs, "item_code", "left")
                 .withColumn("standard_cost", F.coalesce("_cost", "standard_cost")).drop("_cost"))
    if service_levels is not None:
        levels = version_at(service_levels.withColumn("item_code", code("item_code")), ["item_code"], "from_date",
                            F.lit(as_of), [F.col("safety_factor").desc()]).select(
            "item_code", F.col("safety_factor").cast("decimal(18,4)").alias("_factor"))
        attrs = (attrs.join(levels, "item_code", "left")
                 .withColumn("factor", F.coalesce("_factor", "factor")).drop("_factor"))
    stock = stock_snapshot_by_region(ledger_entries, warehouse_configs, as_of, transit_regions=True)
    purchase = latest_purchase_per_item(order_lines).select(
        "item_code", "supplier_no", "buyer", "currency", F.col("price").alias("last_price"))
    trend = demand_trend_flags(delivery_notes, item_master, as_of, actuals=actuals).select("item_code", "trend")
    history = monthly_demand_pivot(delivery_notes, as_of, actuals=actuals)
    history = history.select("item_code", *[F.col(c).alias(f"actual_{c}") for c in history.columns if c != "item_code"])
    this_month = (actuals.where(F.col("offset") == 0)
                  .select("item_code", F.col("actual").cast("decimal(38,4)").alias("delivered_this_month")))
    plan = forward_plan(demand_forecasts, as_of)
    orders = open_order_supply(order_lines, as_of)
    figures = [c for c in demand.columns if c != "item_code"]
    sheet = (attrs.join(demand.withColumn("_demanded", F.lit(True)), "item_code", "left").fillna(0, figures)
             .join(stock, "item_code", "left").join(purchase, "item_code", "left")
             .join(trend, "item_code", "left").join(history, "item_code", "left")
             .join(this_month, "item_code", "left").join(plan, "item_code", "left")
             .join(orders, "item_code", "left"))
    extra = [c for c in history.columns + this_month.columns + plan.columns + orders.columns if c != "item_code"]
    zero = F.lit(0)
    d = F.col("daily")
    sheet = sheet.select(
        "*",
        (F.col("make") + F.col("transit_days")).alias("lead_days"),
        round_whole(F.col("mad").cast("decimal(18,0)") * F.col("factor")).alias("safety"),
        round_whole(F.coalesce("on_hand", zero)).alias("on_hand_units"),
        round_whole(sum((F.coalesce(c, zero) for c in orders.columns if c.startswith("on_road_m")), zero)).alias("on_road"))
    sheet = sheet.select(
        "*",
        (d * F.col("transit_days")).alias("min_level"),
        (d * (F.col("make") + 2 * F.col("transit_days"))).alias("max_level"),
        (d * F.col("lead_days")).alias("sum_min"), (2 * d * F.col("lead_days")).alias("sum_max"),
        (F.col("on_hand_units") + round_whole(F.coalesce("ecom", zero)) + round_whole(F.coalesce("rework", zero))
         + F.col("on_road")).alias("total"))
    sheet = sheet.where((F.col("total") != 0) | F.col("_demanded") & ~F.coalesce("discontinued", F.lit(False)))
    sheet = sheet.withColumn("rop", F.col("sum_min") + F.col("safety"))
    ratio = F.try_divide(F.col("total") - F.col("rop"), d)
    days = F.when(d == 0, zero).otherwise(round_whole(ratio))

    def value(units: F.Column) -> F.Column:
        return (F.coalesce("standard_cost", zero) * units).cast("decimal(38,4)")

    return sheet.select(
        "item_code", "item_name", "industry_code", "class_1", "actual_6m", "actual_prev6m", "forecast_next3",
        "hist_daily", "daily", "mad", "lead_days", "safety", "min_level", "max_level", "sum_min", "sum_max",
        "rop", F.col("on_hand_units").alias("on_hand"), "main_mb", "main_mt", "main_mn", "ecom", "rework",
        "transit", "on_road", "total",
        ((F.col("total") < F.col("rop")) & ~F.col("discontinued")).alias("reorder"),
        (F.col("rop") - F.col("total")).alias("need"), days.alias("days"),
        F.when((d != 0) & (F.abs(ratio) <= 10_000), F.date_add(F.lit(as_of).cast("date"), days.cast("int")))
        .alias("order_date"),
        value(F.col("on_hand_units")).alias("stock_value"),
        value(F.greatest(F.col("rop") - F.col("total"), zero)).alias("need_value"),
        value(F.col("min_level")).alias("min_value"), value(F.col("max_level")).alias("max_value"),
        F.greatest(F.col("min_level") - F.col("on_hand_units"), zero).alias("short_of_min"),
        F.greatest(F.col("on_hand_units") - F.col("max_level"), zero).alias("over_max"),
        F.greatest(F.col("sum_min") - F.col("total"), zero).alias("short_of_sum_min"),
        F.greatest(F.col("total") - F.col("sum_max"), zero).alias("over_sum_max"),
        _in_days("on_hand_units").alias("on_hand_days"), _in_days("total").alias("total_days"),
        *[_in_days(level).alias(f"{level}_days") for level in ("safety", "min_level", "max_level", "sum_min", "sum_max")],
        F.coalesce("actual_m12", zero).cast("decimal(38,4)").alias("delivered_same_month_last_year"),
        *[F.coalesce(c, zero).cast("decimal(38,4)").alias(c) for c in ("transit_mb", "transit_mt", "transit_mn")], "moq",
        "supplier_no", "buyer", "currency", "last_price", "trend",
        *[F.coalesce(F.col(c), F.lit(0).cast("decimal(38,4)")).alias(c) for c in extra])


def run_stock_replenishment(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return stock_replenishment(t.item_master, t.demand_forecasts, t.delivery_notes, t.order_lines,
                               t.ledger_entries, t.warehouse_configs, as_of=as_of)
