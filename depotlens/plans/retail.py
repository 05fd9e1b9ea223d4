"""Retail-channel reports: active price agreements, sales targets and store
sell-out coverage.

Targets, store listings, sell-out counts and promoters are tables of other
systems, declared in ``depotlens.sources.schemas``; the functions take them as
DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code, moment
from ..operators.joins import full_join_coalesce
from ..operators.windows import top1_per_key
from ..sources import ErpTables
from . import common

STORE_WEIGHTS = {"L": 3, "M": 2, "S": 1}  # store size -> weight in weighted coverage


def active_price_agreements(price_lists: DataFrame, item_master: DataFrame, partners: DataFrame,
                            at: dt.datetime = dt.datetime(2024, 11, 15), item_classes: DataFrame | None = None) -> DataFrame:
    """Price lines valid at ``at``, both ends included, for active items.

    Lines of discount articles and lines without a price are left out.  A line
    holds for one partner, for one retail chain, or for everybody.  With
    ``item_classes`` (``class_code``, ``description``) the names of the item's
    class and group are added to their codes.
    """
    run_time = moment(at)
    valid = price_lists.where((F.col("valid_from") <= run_time) & (F.col("valid_to") >= run_time)
                              & ~F.col("discount") & F.col("price").isNotNull())
    items = common.items(item_master).where(~F.col("discontinued")).select(
        "item_code", "item_name", code("class_1").alias("class_code"), code("class_2").alias("group_code"))
    names = partners.select(code("partner_id").alias("partner_id"), "partner_name")
    out = (valid.select("price_id", code("list_code").alias("list_code"), code("item_code").alias("item_code"),
                        code("partner_id").alias("partner_id"), code("chain").alias("chain"), "valid_from", "valid_to",
                        F.trim("unit").alias("unit"), "price")
           .join(items, "item_code").join(names, "partner_id", "left"))
    columns = ["price_id", "list_code", "item_code", "item_name", "class_code", "group_code", "partner_id",
               "partner_name", "chain", "valid_from", "valid_to", "unit", "price"]
    if item_classes is None:
        return out.select(columns)
    for kind in ("class", "group"):
        labels = item_classes.select(code("class_code").alias(f"{kind}_code"), F.col("description").alias(f"{kind}_name"))
        out = out.join(labels, f"{kind}_code", "left")
    return out.select(*columns, "class_name", "group_name")


def run_active_price_agreements(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return active_price_agreements(t.price_lists, t.item_master, t.partners, dt.datetime.combine(as_of, dt.time()))


def sales_targets(item_targets: DataFrame, industry_targets: DataFrame, partners: DataFrame, users: DataFrame,
                  agencies: DataFrame, all_industries_code: str = "ALL") -> DataFrame:
    """Positive item-quantity and industry-amount targets in one table, with
    store, promoter, agency and month start.

    The catch-all industry row is left out so that industry targets do not
    count twice.
    """
    items = item_targets.where(F.col("quantity") > 0).select(
        F.lit("ITEM").alias("target_type"), "year", "month", "cost_center", "partner_id", "user_name",
        code("item_code").alias("item_code"), "quantity")
    industries = industry_targets.where((F.col("amount") > 0) & (code("industry_code") != all_industries_code)).select(
        F.lit("INDUSTRY").alias("target_type"), "year", "month", "cost_center", "partner_id", "user_name",
        code("industry_code").alias("industry_code"), "amount")
    rows = items.unionByName(industries, allowMissingColumns=True)
    stores = top1_per_key(partners.select(code("partner_id").alias("_pid"), F.col("partner_name").alias("store_name")),
                          ["_pid"], [F.col("store_name")])
    people = top1_per_key(users.select(F.col("user_name").alias("_user"), F.col("full_name").alias("promoter_name")),
                          ["_user"], [F.col("promoter_name")])
    agency = top1_per_key(agencies.select(code("cost_center").alias("_cc"), "agency_name"), ["_cc"],
                          [F.col("agency_name")])
    out = (rows.join(stores, code(rows["partner_id"]) == stores["_pid"], "left")
           .join(people, rows["user_name"] == people["_user"], "left")
           .join(agency, code(rows["cost_center"]) == agency["_cc"], "left"))
    return out.select("target_type", F.make_date("year", "month", F.lit(1)).alias("month_start"),
                      code("cost_center").alias("cost_center"), "partner_id", "store_name", "user_name",
                      "promoter_name", "agency_name", "item_code", "industry_code", "quantity", "amount")


def sellout_coverage(store_listings: DataFrame, sell_out: DataFrame, promoters: DataFrame, partners: DataFrame,
                     coverage_targets: DataFrame) -> DataFrame:
    """Stores listing, staffed for and displaying each item, per cost centre,
    chain and item, split by store size and weighted (large 3, medium 2,
    small 1), against the target number of stores.

    Rows are the active listings plus anything with sell-out.  Listings and
    sell-out are first reduced to one row per cost centre, store and item, so
    every store counts once however many listing or stock rows it has.
    Planned coverage counts staffed stores with a listing; actual coverage
    counts staffed stores displaying stock.  No percentage is computed.
    """
    listed = (store_listings.where(F.col("active"))
              .groupBy(code("cost_center").alias("cost_center"), code("partner_id").alias("partner_id"),
                       code("item_code").alias("item_code")).agg(F.lit(True).alias("listed")))
    shown = (sell_out.groupBy(code("cost_center").alias("cost_center"), code("partner_id").alias("partner_id"),
                              code("item_code").alias("item_code"))
             .agg(F.max(F.coalesce("display_stock", F.lit(0))).alias("_display")))
    per_store = full_join_coalesce(listed, shown, ["cost_center", "partner_id", "item_code"])
    staffed = promoters.select(code("partner_id").alias("partner_id")).distinct().withColumn("staffed", F.lit(True))
    stores = top1_per_key(partners.select(code("partner_id").alias("partner_id"), code("chain").alias("chain"),
                                          code("store_size").alias("store_size")),
                          ["partner_id"], [F.col("chain")])
    rows = per_store.join(stores, "partner_id", "left").join(staffed, "partner_id", "left")
    is_listed = F.coalesce("listed", F.lit(False))
    is_staffed = F.coalesce("staffed", F.lit(False))
    displaying = is_staffed & (F.coalesce("_display", F.lit(0)) > 0)
    planned = is_staffed & is_listed
    weight = F.coalesce(F.create_map(*[x for k, v in STORE_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
                        [F.col("store_size")], F.lit(0))
    per_size = []
    for size in STORE_WEIGHTS:
        per_size.append(F.count_if(displaying & (F.col("store_size") == size)).alias(f"displaying_{size.lower()}"))
    agg = rows.groupBy("cost_center", "chain", "item_code").agg(
        F.count_if(is_listed).alias("listed_stores"),
        F.count_if(planned).alias("planned_coverage"),
        F.count_if(displaying).alias("actual_coverage"),
        *per_size,
        F.sum(F.when(planned, weight).otherwise(0)).alias("planned_weighted"),
        F.sum(F.when(displaying, weight).otherwise(0)).alias("actual_weighted"))
    targets = (coverage_targets.groupBy(code("cost_center").alias("cost_center"), code("chain").alias("chain"),
                                        code("item_code").alias("item_code"))
               .agg(F.max("target_stores").alias("target_stores")))
    out = full_join_coalesce(agg, targets, ["cost_center", "chain", "item_code"]).where(
        F.col("listed_stores").isNotNull())
    return out.withColumn("current_coverage", F.col("actual_coverage"))
