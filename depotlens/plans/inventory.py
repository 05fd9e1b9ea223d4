"""Inventory and warehousing reports: stock positions, balances, capacity,
turnover and the item catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import code, moment, month_start, safe_ratio
from ..operators.joins import alternate_key_match, as_of_join, full_join_coalesce, join_null_safe
from ..operators.windows import running_total, top1_per_key
from ..sources import ErpTables, distinct_rows
from ..sources.sinks import replace_partition
from . import common


def warehouse_codes(warehouse_configs: DataFrame) -> DataFrame:
    """Distinct (current code, legacy code) pairs over all versions."""
    return warehouse_configs.select(code("warehouse").alias("warehouse"),
                                    code("old_code").alias("old_code")).distinct()


def warehouses(warehouse_configs: DataFrame) -> DataFrame:
    """One row per warehouse code with the attributes of its latest version."""
    latest = top1_per_key(warehouse_configs.withColumn("warehouse", code("warehouse")), ["warehouse"],
                          [F.col("from_date").desc(), F.col("config_id").desc()])
    return latest.select("warehouse", code("old_code").alias("old_code"), "company",
                         F.trim("warehouse_name").alias("warehouse_name"), "region", "warehouse_type")


# ---------------------------------------------------------------------------
# Daily stock position per item and warehouse


def item_stock_position(ledger_entries: DataFrame, order_lines: DataFrame, item_master: DataFrame,
                        run_date: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Opening, received, issued and closing stock with open purchase and sales.

    Movements count only on the item's own stock account and only for stock
    items (type S).  Each fact is aggregated to item × warehouse before the
    full outer join, so no fact row is multiplied by another.
    """
    d = F.lit(run_date).cast("date")
    stock_items = common.items(item_master).where(F.col("item_type") == "S").select("item_code", "stock_account")
    moves = (common.stock_lines(ledger_entries).where(F.col("entry_date") <= d)
             .join(stock_items, ["item_code"])
             .where(F.col("account") == F.col("stock_account")))
    q = F.col("quantity")
    on_day = F.col("entry_date") == d
    zero = F.lit(0).cast("decimal(38,4)")
    stock = moves.groupBy("item_code", "warehouse").agg(
        F.coalesce(F.sum(F.when(F.col("entry_date") < d, q)), zero).alias("opening"),
        F.coalesce(F.sum(F.when(on_day & (q > 0), q)), zero).alias("received"),
        F.coalesce(-F.sum(F.when(on_day & (q < 0), q)), zero).alias("issued"))
    lines = order_lines.select(code("item_code").alias("item_code"), code("warehouse").alias("warehouse"),
                               "order_kind", "closed", "ordered",
                               F.coalesce("delivered", F.lit(0)).alias("_delivered"), "pack_factor")
    lines = lines.join(stock_items.select("item_code"), "item_code", "left_semi").where(~F.col("closed"))
    factor = F.when(F.col("pack_factor").isNull() | (F.col("pack_factor") == 0), F.lit(1)).otherwise(F.col("pack_factor"))
    open_qty = F.col("ordered") - F.col("_delivered")
    orders = lines.groupBy("item_code", "warehouse").agg(
        F.coalesce(F.sum(F.when((F.col("order_kind") == "B") & (F.col("ordered") > F.col("_delivered")),
                                open_qty * factor)), zero).alias("open_purchase"),
        F.coalesce(F.sum(F.when((F.col("order_kind") == "V")
                                & (F.round("ordered", 3) > F.round("_delivered", 3)), open_qty)), zero)
        .alias("open_sales"))
    out = full_join_coalesce(stock, orders, ["item_code", "warehouse"])
    cols = {c: F.coalesce(F.col(c), zero).cast("decimal(38,4)") for c in
            ("opening", "received", "issued", "open_purchase", "open_sales")}
    closing = (cols["opening"] + cols["received"] - cols["issued"]).cast("decimal(38,4)")
    out = out.select(d.alias("data_date"), "item_code", "warehouse", cols["opening"].alias("opening"),
                     cols["received"].alias("received"), cols["issued"].alias("issued"),
                     closing.alias("closing"), cols["open_purchase"].alias("open_purchase"),
                     cols["open_sales"].alias("open_sales"))
    total = sum((F.col(c) for c in ("opening", "received", "issued", "open_purchase", "open_sales")), F.lit(0))
    return out.where(total != 0)


def write_item_stock_position(report: DataFrame, target_path: str, run_date: dt.date,
                              loaded_at: dt.datetime) -> None:
    """Replace the run date's partition, stamping the load time; nothing of an earlier run stays."""
    stamped = report.withColumn("loaded_at", moment(loaded_at))
    replace_partition(stamped, target_path, run_date)


def run_item_stock_position(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return item_stock_position(t.ledger_entries, t.order_lines, t.item_master, run_date=as_of)


# ---------------------------------------------------------------------------
# Stock balances of one day, as item detail and class summaries


def stock_balances_by_day(ledger_entries: DataFrame, item_master: DataFrame,
                          run_date: dt.date = dt.date(2024, 6, 30), max_detail_group: int = 350,
                          companies: list[int] | None = None) -> DataFrame:
    """One day's stock per company and warehouse: item detail and class summaries.

    Stock is each item's running total up to the day.  Summaries cover all
    items and round each item's m³ to a whole number before summing.
    """
    d = F.lit(run_date).cast("date")
    moves = common.stock_lines(ledger_entries).where(F.col("entry_date") <= d)
    if companies is not None:
        moves = moves.where(F.col("company").isin(companies))
    per_item = moves.groupBy("company", "warehouse", "item_code").agg(
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"))
    items = common.items(item_master).select("item_code", "item_group", "class_1", "unit_volume")
    per_item = per_item.join(items, "item_code")
    item_m3 = F.col("quantity") * F.col("unit_volume")
    detail = per_item.where(F.col("item_group") <= max_detail_group).select(
        F.lit("DETAIL").alias("view"), "company", "warehouse", F.col("item_code").alias("class_key"),
        "quantity", item_m3.cast("double").alias("volume_m3"))
    by_class = per_item.groupBy("company", "warehouse", F.coalesce(code("class_1"), F.lit("BY_DAY")).alias("class_key")).agg(
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.sum(F.round(item_m3, 0)).cast("double").alias("volume_m3"))
    summary = by_class.select(F.lit("CLASS").alias("view"), "company", "warehouse", "class_key", "quantity", "volume_m3")
    return detail.unionByName(summary).select(d.alias("snapshot_date"), "view", "company", "warehouse",
                                              "class_key", "quantity", "volume_m3")


def run_stock_balances_by_day(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return stock_balances_by_day(t.ledger_entries, t.item_master, run_date=as_of)


def warehouse_utilization(ledger_entries: DataFrame, item_master: DataFrame, warehouse_configs: DataFrame,
                          run_date: dt.date = dt.date(2024, 6, 30), company: int = 2) -> DataFrame:
    """The daily balance measures of one company's stock, with warehouse name,
    region, type and owning company.

    Only the company's own stock lines are read.  Warehouse codes are unique
    across companies, so attributes are matched on the code alone and the
    owning company is shown beside the stock's company.  No ratio is computed.
    """
    balances = stock_balances_by_day(ledger_entries, item_master, run_date, companies=[company])
    wh = warehouses(warehouse_configs).select(
        "warehouse", F.col("company").alias("warehouse_company"), "warehouse_name", "region", "warehouse_type")
    return balances.join(wh, "warehouse", "left").select(
        "snapshot_date", "view", "company", "warehouse", "warehouse_company", "warehouse_name", "region",
        "warehouse_type", "class_key", "quantity", "volume_m3")


def run_warehouse_utilization(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return warehouse_utilization(t.ledger_entries, t.item_master, t.warehouse_configs, run_date=as_of)


# ---------------------------------------------------------------------------
# Average stock against capacity


def inventory_vs_capacity(ledger_entries: DataFrame, item_master: DataFrame, warehouse_configs: DataFrame,
                          month: dt.date = dt.date(2024, 6, 1), quotas: DataFrame | None = None) -> DataFrame:
    """Average day-end stock and m³ per warehouse and industry in a month,
    stacked with each warehouse's current capacity.

    The mean of the day-end balances equals a weighted sum over movements: a
    movement before the month counts fully, one on day k of an n-day month
    counts (n - k + 1) / n.  One aggregation therefore replaces a calendar
    expansion and a running total.  When yearly storage ``quotas`` are
    given, a third set QUOTA adds the month's year's target volume per region
    and industry in a ``quota_m3`` column.
    """
    start = month.replace(day=1)
    end = common.add_months(start, 1)
    n_days = (end - start).days
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    moves = common.stock_lines(ledger_entries).where(F.col("entry_date") < e)
    weight = F.when(F.col("entry_date") < s, F.lit(1.0)).otherwise(
        F.datediff(e, F.col("entry_date")).cast("double") / F.lit(float(n_days)))
    items = common.items(item_master).select("item_code", "industry_code", "unit_volume")
    moves = moves.join(items, "item_code", "left")
    stock = moves.groupBy("warehouse", "industry_code").agg(
        F.sum(F.col("quantity").cast("double") * weight).alias("avg_quantity"),
        F.sum((F.col("quantity") * F.coalesce("unit_volume", F.lit(0))).cast("double") * weight).alias("avg_volume_m3"))
    wh = warehouses(warehouse_configs)
    stock = stock.join(wh.select("warehouse", "region"), "warehouse", "left")
    # One ranking per warehouse: active versions first, then the latest start,
    # then the highest id.  Its top row is the latest active version, or the
    # latest version when none is active.
    configs = warehouse_configs.withColumn("warehouse", code("warehouse"))
    chosen = top1_per_key(configs, ["warehouse"], [F.col("active").desc(), F.col("from_date").desc(),
                                                   F.col("config_id").desc()])
    capacity = chosen.select("warehouse", "max_volume").join(wh.select("warehouse", "region"), "warehouse").select(
        F.lit("CAPACITY").alias("set_name"), "region", "warehouse",
        F.coalesce("max_volume", F.lit(0)).cast("decimal(38,4)").alias("capacity_m3"))
    stock = stock.select(F.lit("STOCK").alias("set_name"), "region", "warehouse", "industry_code",
                         "avg_quantity", "avg_volume_m3")
    stacked = stock.unionByName(capacity, allowMissingColumns=True)
    columns = ["set_name", "region", "warehouse", "industry_code", "avg_quantity", "avg_volume_m3", "capacity_m3"]
    if quotas is not None:
        quota = quotas.where(F.col("year") == start.year).groupBy(
            F.col("region"), code("industry_code").alias("industry_code")).agg(
            F.sum("target_volume").cast("decimal(38,4)").alias("quota_m3"))
        stacked = stacked.unionByName(quota.select(F.lit("QUOTA").alias("set_name"), "*"), allowMissingColumns=True)
        columns.append("quota_m3")
    return stacked.select(*columns)


def run_inventory_vs_capacity(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return inventory_vs_capacity(t.ledger_entries, t.item_master, t.warehouse_configs, month=as_of)


# ---------------------------------------------------------------------------
# Monthly receipts and issues with running stock and turnover


def inbound_outbound_comparison(ledger_entries: DataFrame, item_master: DataFrame) -> DataFrame:
    """Monthly receipts and issues in units and m³ per industry, warehouse and
    movement kind (TRANSFER when the line has no sub-document), with the
    running stock and turnover ratios (×100, 0 on a zero divisor).

    Lines are summed to one row per industry × warehouse × month × movement
    before the running total, so the window sorts months, not movements.
    """
    lines = ledger_entries.where(
        (F.col("entry_type") == "N") & F.trim("account").startswith("156")
        & F.col("item_code").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0))
    lines = distinct_rows(lines.select(
        "entry_id", code("item_code").alias("item_code"), code("warehouse").alias("warehouse"), "entry_date",
        "quantity",
        F.when(F.col("sub_document").isNull(), F.lit("TRANSFER")).otherwise(F.lit("NORMAL")).alias("movement")),
        "ledger_entries")
    items = common.items(item_master).select("item_code", "industry_code", "unit_volume")
    lines = lines.join(items, "item_code", "left")
    q = F.col("quantity")
    m3 = q * F.coalesce("unit_volume", F.lit(0))
    zero = F.lit(0).cast("decimal(38,4)")
    monthly = lines.groupBy("industry_code", "warehouse", month_start("entry_date").alias("month"), "movement").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), zero).cast("decimal(38,4)").alias("qty_in"),
        F.coalesce(-F.sum(F.when(q < 0, q)), zero).cast("decimal(38,4)").alias("qty_out"),
        F.coalesce(F.sum(F.when(q > 0, m3)), F.lit(0)).cast("double").alias("m3_in"),
        F.coalesce(-F.sum(F.when(q < 0, m3)), F.lit(0)).cast("double").alias("m3_out"))
    with_stock = running_total(monthly, ["industry_code", "warehouse", "movement"], ["month"],
                               F.col("qty_in") - F.col("qty_out"), "stock")
    return with_stock.select(
        "industry_code", "warehouse", "month", "movement", "qty_in", "qty_out", "m3_in", "m3_out",
        F.col("stock").cast("decimal(38,4)").alias("stock"),
        (safe_ratio("qty_out", "stock") * 100).alias("out_to_stock"),
        (safe_ratio("qty_in", "qty_out") * 100).alias("in_to_out"),
        (safe_ratio("m3_in", "m3_out") * 100).alias("m3_in_to_out"))


def run_inbound_outbound_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return inbound_outbound_comparison(t.ledger_entries, t.item_master)


# ---------------------------------------------------------------------------
# Warehouse capacity versions


def warehouse_capacity_config(warehouse_configs: DataFrame, company: int = 1) -> DataFrame:
    """Active capacity versions of one company; a missing volume reads as 0."""
    return warehouse_configs.where(F.col("active") & (F.col("company") == company)).select(
        "config_id", code("warehouse").alias("warehouse"), F.trim("warehouse_name").alias("warehouse_name"),
        "from_date", "area", "max_volume", F.coalesce("volume", F.lit(0)).cast("decimal(18,4)").alias("volume"))


def run_warehouse_capacity_config(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_capacity_config(ErpTables(spark, source_dir).warehouse_configs)


def warehouse_capacity_as_of(warehouse_configs: DataFrame, on: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Per warehouse, the active version in force on a date (latest start, then highest id)."""
    active = warehouse_configs.where(F.col("active") & (F.col("from_date") <= F.lit(on)))
    latest = top1_per_key(active.withColumn("warehouse", code("warehouse")), ["warehouse"],
                          [F.col("from_date").desc(), F.col("config_id").desc()])
    return latest.select("warehouse", "config_id", "from_date", "max_volume", "volume")


def run_warehouse_capacity_as_of(spark: SparkSession, source_dir: str,
                                 as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    return warehouse_capacity_as_of(ErpTables(spark, source_dir).warehouse_configs, on=as_of)


def ledger_warehouse_config_as_of(ledger_entries: DataFrame, warehouse_configs: DataFrame) -> DataFrame:
    """Every stock line with the active capacity version in force on its entry date.

    Versions become half-open validity intervals, so each line meets at most
    one version in an equi-join on the warehouse code with a date residual;
    no window runs over the ledger.
    """
    lines = ledger_entries.where((F.col("entry_type") == "N") & F.col("subtype").isin(common.STOCK_SUBTYPES)
                                 & F.col("warehouse").isNotNull())
    lines = distinct_rows(lines.select("entry_id", "entry_date", code("warehouse").alias("warehouse")),
                          "ledger_entries")
    versions = (warehouse_configs.where(F.col("active"))
                .select(code("warehouse").alias("_wh"), "from_date", "config_id", "max_volume"))
    joined = as_of_join(lines, versions, ["warehouse"], ["_wh"], F.col("entry_date"), "from_date",
                        [F.col("config_id").desc()])
    return joined.select("entry_id", "entry_date", "warehouse", "config_id", "max_volume")


def run_ledger_warehouse_config_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return ledger_warehouse_config_as_of(t.ledger_entries, t.warehouse_configs)


def warehouse_code_alternate_match(ledger_entries: DataFrame, warehouse_configs: DataFrame) -> DataFrame:
    """Resolve each warehouse value on ledger lines by current code, else legacy code."""
    values = (distinct_rows(ledger_entries.where(F.col("warehouse").isNotNull())
                            .select("entry_id", code("warehouse").alias("warehouse")), "ledger_entries")
              .groupBy("warehouse").agg(F.count(F.lit(1)).alias("lines")))
    resolved = alternate_key_match(values, "warehouse", warehouse_codes(warehouse_configs), "warehouse", "old_code",
                                   "warehouse_code", "matched_by")
    return resolved.select("warehouse", "warehouse_code", "matched_by", "lines")


def run_warehouse_code_alternate_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return warehouse_code_alternate_match(t.ledger_entries, t.warehouse_configs)


# ---------------------------------------------------------------------------
# Stock by region at a run date


def stock_snapshot_by_region(ledger_entries: DataFrame, warehouse_configs: DataFrame,
                             as_of: dt.date = dt.date(2024, 11, 15), transit_regions: bool = False) -> DataFrame:
    """Stock on hand per item split into north, centre and south main stock,
    rework, e-commerce and transit.  With ``transit_regions`` transit stock is
    also split by the region it is bound for.

    Stock is first summed per item and warehouse value (map-side, so a hot
    item or warehouse costs one partial row per task); only the small result
    is resolved to warehouses through the current or the legacy code.
    """
    per_wh = (common.stock_lines(ledger_entries).where(F.col("entry_date") <= F.lit(as_of))
              .groupBy("item_code", "warehouse").agg(F.sum("quantity").alias("qty")))
    master = warehouses(warehouse_configs)
    resolved = alternate_key_match(per_wh, "warehouse", warehouse_codes(warehouse_configs),
                                   "warehouse", "old_code", "_resolved", "_how")
    attrs = master.select(F.col("warehouse").alias("_resolved"), "region", "warehouse_type")
    lines = resolved.where(F.col("_resolved").isNotNull()).join(attrs, "_resolved")
    zero = F.lit(0).cast("decimal(38,4)")

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("qty"))), zero).cast("decimal(38,4)")

    main, transit = F.col("warehouse_type") == "MAIN", F.col("warehouse_type") == "TRANSIT"
    bound = [part(transit & (F.col("region") == region)).alias(f"transit_{region.lower()}") for region in ("MB", "MT", "MN")]
    out = lines.groupBy("item_code").agg(
        part(main & (F.col("region") == "MB")).alias("main_mb"),
        part(main & (F.col("region") == "MT")).alias("main_mt"),
        part(main & (F.col("region") == "MN")).alias("main_mn"),
        part(F.col("warehouse_type") == "REWORK").alias("rework"),
        part(F.col("warehouse_type") == "ECOM").alias("ecom"),
        part(transit).alias("transit"), *(bound if transit_regions else []))
    return out.withColumn("on_hand", (F.col("main_mb") + F.col("main_mt") + F.col("main_mn")).cast("decimal(38,4)"))


def run_stock_snapshot_by_region(spark: SparkSession, source_dir: str,
                                 as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return stock_snapshot_by_region(t.ledger_entries, t.warehouse_configs, as_of=as_of)


# ---------------------------------------------------------------------------
# Item catalog


def item_catalog(item_master: DataFrame, excluded_types: tuple[str, ...] = ("P", "B", "N"),
                 domestic_origin: str = "VN", domestic_days: int = 5, import_days: int = 20) -> DataFrame:
    """Stocked item types with status, lead time, delivery days and order size."""
    origin = code("origin")
    delivery = (F.when(F.col("origin").isNull(), F.lit(0))
                .when(origin == domestic_origin, F.lit(domestic_days)).otherwise(F.lit(import_days)))
    return item_master.where(~F.col("item_type").isin(list(excluded_types))).select(
        code("item_code").alias("item_code"), "item_name", "item_group", "industry_code", "class_1",
        "class_2", "class_3",
        F.when(F.col("discontinued"), F.lit("OFF")).otherwise(F.lit("ON")).alias("status"),
        (F.col("make_days") + F.col("transit_days")).alias("lead_days"),
        delivery.alias("delivery_days"), "moq")


def run_item_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_catalog(ErpTables(spark, source_dir).item_master)


def item_class_roles(item_master: DataFrame) -> DataFrame:
    """The three class columns as rows: one per item and level, empty levels kept."""
    return item_master.select(code("item_code").alias("item_code"), "class_1", "class_2", "class_3").unpivot(
        ["item_code"], ["class_1", "class_2", "class_3"], "_level", "class_code").select(
        "item_code", F.substring("_level", 7, 1).cast("int").alias("level"), "class_code")


def run_item_class_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_class_roles(ErpTables(spark, source_dir).item_master)


# ---------------------------------------------------------------------------
# Stock ageing


AGE_BANDS = [("age_0_30", 0, 30), ("age_31_60", 31, 60), ("age_61_90", 61, 90),
             ("age_91_180", 91, 180), ("age_181_365", 181, 365), ("age_over_365", 366, None)]


def stock_aging(ledger_entries: DataFrame, item_master: DataFrame, warehouse_configs: DataFrame,
                as_of: dt.date = dt.date(2024, 11, 15), max_item_group: int = 400) -> DataFrame:
    """Stock on hand aged into six bands, valued at standard cost, with the
    item's supplier and class owner, per item × warehouse type × region.

    Ages come from the ledger itself, first-in first-out: the units still on
    hand are the most recent receipts, so each receipt day keeps
    min(received, on_hand - received later) units; stock older than the
    ledger's history falls in the oldest band.  Receipts are summed per item,
    warehouse and day before the window, so the window sorts at most one row
    per day even for the busiest item and warehouse.
    """
    d = F.lit(as_of).cast("date")
    moves = common.stock_lines(ledger_entries).where(F.col("entry_date") <= d)
    q = F.col("quantity")
    # One pass over the ledger: net movement and receipts per item, warehouse
    # and day; stock on hand and the receipt layers both derive from it.
    daily = moves.groupBy("item_code", "warehouse", "entry_date").agg(
        F.sum(q).alias("_net"), F.sum(F.when(q > 0, q)).alias("received"))
    on_hand = daily.groupBy("item_code", "warehouse").agg(F.sum("_net").alias("on_hand"))
    receipts = daily.where(F.col("received") > 0).select("item_code", "warehouse", "entry_date", "received")
    newer = Window.partitionBy("item_code", "warehouse").orderBy(F.col("entry_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    keys = ["item_code", "warehouse"]
    layers = (join_null_safe(receipts, on_hand.where(F.col("on_hand") > 0), keys)
              .withColumn("_later", F.coalesce(F.sum("received").over(newer), F.lit(0)))
              .withColumn("kept", F.least(F.col("received"),
                                          F.greatest(F.col("on_hand") - F.col("_later"), F.lit(0))))
              .where(F.col("kept") > 0)
              .select("item_code", "warehouse", F.datediff(d, "entry_date").alias("age"), "kept"))
    explained = layers.groupBy("item_code", "warehouse").agg(F.sum("kept").alias("_explained"))
    older = (join_null_safe(on_hand.where(F.col("on_hand") > 0), explained, keys, "left")
             .select("item_code", "warehouse", F.lit(10_000).alias("age"),
                     (F.col("on_hand") - F.coalesce("_explained", F.lit(0))).alias("kept"))
             .where(F.col("kept") > 0))
    aged = layers.unionByName(older)
    resolved = alternate_key_match(aged, "warehouse", warehouse_codes(warehouse_configs), "warehouse",
                                   "old_code", "_wh", "_how")
    attrs = warehouses(warehouse_configs).select(F.col("warehouse").alias("_wh"), "warehouse_type", "region")
    items = common.items(item_master).where(F.col("item_group") < max_item_group).select(
        "item_code", "item_name", "industry_code", "standard_cost", "main_supplier",
        F.coalesce("class_manager", "industry_code").alias("class_owner"))
    rows = resolved.join(attrs, "_wh", "left").join(items, "item_code")
    zero = F.lit(0).cast("decimal(38,4)")

    def band(lo: int, hi: int | None) -> F.Column:
        cond = F.col("age") >= lo if hi is None else F.col("age").between(lo, hi)
        return F.coalesce(F.sum(F.when(cond, F.col("kept"))), zero).cast("decimal(38,4)")

    out = rows.groupBy("item_code", "item_name", "industry_code", "warehouse_type", "region", "main_supplier",
                       "class_owner", "standard_cost").agg(
        *[band(lo, hi).alias(name) for name, lo, hi in AGE_BANDS],
        F.sum("kept").cast("decimal(38,4)").alias("quantity"))
    return out.select(
        d.alias("snapshot_date"), "item_code", "item_name", "industry_code", "warehouse_type", "region",
        *[name for name, _, _ in AGE_BANDS], "quantity",
        (F.col("quantity") * F.coalesce("standard_cost", F.lit(0))).cast("decimal(38,4)").alias("value"),
        F.col("main_supplier").alias("supplier"), "class_owner")


def run_stock_aging(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return stock_aging(t.ledger_entries, t.item_master, t.warehouse_configs, as_of=as_of)


# ---------------------------------------------------------------------------
# Storage costs


LOCATION_LABELS = {"MB": "North", "MT": "Central", "MN": "South"}  # location code -> label


def storage_costs(spark: SparkSession, storage_cost_rows: DataFrame, cost_centers: DataFrame,
                  item_master: DataFrame, location_labels: dict[str, str] | None = None,
                  general_trade_channel: str = "GT") -> DataFrame:
    """Monthly storage cost per item, cost centre and location: cost × rate
    (a missing rate counts as 1), non-zero results only, with the location
    label, item attributes and whether the cost centre sells general trade.

    The location labels are a small inline table built from a parameter.
    """
    labels = spark.createDataFrame(list((location_labels or LOCATION_LABELS).items()),
                                   "_location string, location_label string")
    centres = top1_per_key(cost_centers.select(code("cost_center").alias("cost_center"),
                                               F.col("name").alias("cost_center_name"), "channel"),
                           ["cost_center"], [F.col("cost_center_name")])
    items = common.items(item_master).select("item_code", "item_name", "item_group", "industry_code", "class_1")
    rows = storage_cost_rows.select(
        F.make_date("year", "month", F.lit(1)).alias("month"), code("item_code").alias("item_code"),
        code("cost_center").alias("cost_center"), code("location").alias("location"),
        (F.col("cost") * F.coalesce("rate", F.lit(1))).cast("decimal(38,4)").alias("cost"))
    rows = rows.where(F.col("cost") != 0)
    out = (rows.join(labels, rows["location"] == labels["_location"], "left")
           .join(centres, "cost_center", "left").join(items, "item_code", "left"))
    return out.select("month", "item_code", "item_name", "item_group", "industry_code", "class_1", "cost_center",
                      "cost_center_name", "location", "location_label",
                      (code("channel") == general_trade_channel).alias("general_trade"), "cost")
