"""Web-order fulfilment: how far each ordered item has come (picked, packed,
handed over), who did it, and when the marketplace saw the order ready.

A web order holds its lines, stages, packed items and marketplace events as
lists.  Each list is read where it is, with array functions; the order is
spread over its items once, at the end, and never joined back to itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code, moment
from ..sources import ErpTables

#: Stages from first to last, with the prefix of their columns.
STAGES = {"PICKING": "picked", "PACKED": "boxed", "OUT": "handed_over"}
#: The event with which each marketplace reports an order as ready for collection.
READY_STATUS = {"SAN1": "PROCESSED", "SAN2": "PACKED", "SAN3": "AWAITING"}


def _latest(stage: str) -> Column:
    """The latest active entry into a stage: ``at``, ``stage_no``, ``user_name``, ``request_no``, ``tracking_no``."""
    entries = F.filter("stages", lambda s: s["active"] & (code(s["stage"]) == stage))
    return F.array_max(F.transform(entries, lambda s: F.struct(
        F.coalesce(s["done_at"], s["created_at"]).alias("at"), s["stage_no"].alias("stage_no"),
        s["user_name"].alias("user_name"), s["request_no"].alias("request_no"), s["tracking_no"].alias("tracking_no"))))


def _parts(lines: Column) -> Column:
    """Codes of a bundle's parts at order time: those of the newest version then valid (none for plain items)."""
    valid = F.filter(F.flatten(F.transform(lines, lambda x: x["components"])), lambda c: (
        c["active"] & (c["valid_from"] <= F.col("ordered_at"))
        & (c["valid_to"].isNull() | (F.col("ordered_at") <= c["valid_to"]))))
    newest = F.array_max(F.transform(valid, lambda c: c["valid_from"]))
    return F.array_sort(F.array_distinct(F.transform(
        F.filter(valid, lambda c: c["valid_from"] == newest), lambda c: code(c["item_code"]))))


def _quantity(rows: Column) -> Column:
    return F.aggregate(rows, F.lit(0).cast("decimal(38,4)"), lambda total, x: (
        total + F.coalesce(x["quantity"], F.lit(0))).cast("decimal(38,4)"))


def ecommerce_order_details(web_orders: DataFrame, users: DataFrame, item_master: DataFrame,
                            ready_status: dict[str, str] | None = None) -> DataFrame:
    """One row per web order and ordered item that has entered a stage, over all history.

    ``stage`` is the furthest stage entered; withdrawn entries don't count, and
    of repeated ones the latest does.  A bundle shows its ``parts`` at order
    time, and ``item_code`` stays the bundle.  ``quantity`` is what was packed
    of the item, or of the bundle's first packed part, else what was ordered
    (lines of one item together).  The tracking number of the hand-over goes
    before the order's own.  ``marketplace_ready_at`` is the last time the
    marketplace reported the site's status for orders ready to collect.
    """
    ready = F.create_map(*[F.lit(x) for pair in (ready_status or READY_STATUS).items() for x in pair])
    orders = web_orders.select(
        code("order_no").alias("order_no"), code("site").alias("site"), "ordered_at", "carrier", "lines", "packed",
        F.col("tracking_no").alias("own_tracking"), *[_latest(s).alias(name) for s, name in STAGES.items()],
        F.array_max(F.transform(F.filter("events", lambda e: code(e["status"]) == ready[code("site")]),
                                lambda e: e["updated_at"])).alias("marketplace_ready_at"))
    furthest = F.coalesce(*[F.when(F.col(name).isNotNull(), F.struct(F.lit(s).alias("stage"), F.col(f"{name}.at"),
                                                                     F.col(f"{name}.request_no")))
                            for s, name in reversed(STAGES.items())])
    codes = F.array_distinct(F.transform("lines", lambda x: code(x["item_code"])))
    items = orders.withColumn("furthest", furthest).where(F.col("furthest").isNotNull()).select(
        "*", F.explode(codes).alias("item_code"))
    own = F.filter("lines", lambda x: code(x["item_code"]) == F.col("item_code"))
    items = items.withColumn("parts", _parts(own)).withColumn("ordered", _quantity(own))
    packed_codes = F.transform("packed", lambda p: code(p["item_code"]))
    first_packed = F.get(F.filter(F.concat(F.array("item_code"), F.col("parts")),
                                  lambda c: F.array_contains(packed_codes, c)), F.lit(0))
    packed = _quantity(F.filter("packed", lambda p: code(p["item_code"]) == F.col("packed_code")))
    items = items.withColumn("packed_code", first_packed).select(
        "order_no", "item_code", F.array_join("parts", ", ").alias("parts"), "site", "ordered_at", "carrier",
        F.when(F.col("packed_code").isNotNull(), packed).otherwise(F.col("ordered")).alias("quantity"),
        F.col("furthest.stage").alias("stage"), F.col("furthest.at").alias("stage_at"),
        F.col("furthest.request_no").alias("request_no"),
        *[F.col(name)[part].alias(f"{name}_{label}") for name in STAGES.values()
          for part, label in (("at", "at"), ("user_name", "by"))],
        F.coalesce("handed_over.tracking_no", "own_tracking").alias("tracking_no"), "marketplace_ready_at")
    for name in STAGES.values():
        people = users.select(F.col("user_name").alias("_user"), F.col("full_name").alias("_name"))
        items = items.join(people, F.col(f"{name}_by") == F.col("_user"), "left").withColumn(
            f"{name}_by", F.coalesce("_name", f"{name}_by")).drop("_user", "_name")
    names = item_master.select(code("item_code").alias("item_code"), "item_name")
    columns = items.columns
    return items.join(names, "item_code", "left").select(*columns[:2], "item_name", *columns[2:])


def ecommerce_order_status(web_orders: DataFrame, users: DataFrame, item_master: DataFrame, run_date: dt.date,
                           loaded_at: dt.datetime, **options) -> DataFrame:
    """The stage report for orders that reached their stage on or after the run date, with load columns."""
    since = moment(dt.datetime.combine(run_date, dt.time()))
    # an order can't reach a stage before it is placed, but may long after: only its stages tell
    moved = web_orders.where(F.exists("stages", lambda s: F.coalesce(s["done_at"], s["created_at"]) >= since))
    details = ecommerce_order_details(moved, users, item_master, **options)
    return details.where(F.col("stage_at") >= since).select(
        F.lit(run_date).alias("data_date"), moment(loaded_at).alias("loaded_at"),
        F.to_date("stage_at").alias("event_date"), "*")


def run_ecommerce_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return ecommerce_order_details(t.web_orders, t.users, t.item_master)


def run_ecommerce_order_status(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return ecommerce_order_status(t.web_orders, t.users, t.item_master, as_of,
                                  dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(1)))
