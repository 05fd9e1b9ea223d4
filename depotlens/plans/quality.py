"""Quality reports and approval workflows: quality-cost postings, inspection
grids, test-request lists and the approval status of any workflow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code, iso_week_label, moment, split_debit_credit
from ..operators.aggregates import aggregate_time_grains, workflow_counts, workflow_status
from ..operators.joins import wildcard_lookup
from ..operators.unions import union_then_sum
from ..operators.windows import latest_with_ties, top1_per_key
from ..sources import ErpTables, distinct_rows
from ..sources.incremental import by_day
from . import common


def actions(workflow_actions: DataFrame) -> DataFrame:
    """Workflow actions, each once, keyed by the normalised process id."""
    return distinct_rows(workflow_actions.select(
        "action_id", code("process_id").alias("process_id"), "level", "action", "acted_at"), "workflow_actions")


# ---------------------------------------------------------------------------
# Quality cost ledger


QC_COST_UNITS = [f"QC{k:02d}" for k in range(1, 13)]


def qc_cost_ledger(ledger_entries: DataFrame, account_prefix: str = "6277",
                   cost_units: list[str] | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Normal postings on the quality-cost account prefix and cost units, with
    the signed amount split into debit and credit (credit keeps its sign)."""
    units = cost_units or QC_COST_UNITS
    rows = ledger_entries.where((F.col("entry_type") == "N") & F.trim("account").startswith(account_prefix)
                                & code("cost_unit").isin(units))
    if run_date is not None:
        rows = by_day(rows, "entry_date", run_date)
    debit, credit = split_debit_credit("amount")
    return distinct_rows(rows.select(
        "entry_id", "entry_date", F.trim("account").alias("account"), code("cost_unit").alias("cost_unit"),
        code("cost_center").alias("cost_center"), "document", debit.alias("debit"), credit.alias("credit")),
        "ledger_entries")


def run_qc_cost_ledger(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return qc_cost_ledger(ErpTables(spark, source_dir).ledger_entries, run_date=as_of)


# ---------------------------------------------------------------------------
# Inspection grid


def qc_inspection_grid(work_requests: DataFrame, limit_pct: float = 2.5) -> DataFrame:
    """Completed and failed inspection lots by year, month, ISO week and day.

    One grouping-sets aggregation over one scan; the week grain uses the ISO
    week-year, so the first days of January can belong to the previous year.
    """
    lots = work_requests.where((F.col("workflow") == "QC_INSPECTION") & F.col("active")
                               & F.col("inspector").isNotNull() & (F.trim("inspector") != ""))
    lots = lots.select(F.to_date("requested_at").alias("day"), "status")
    grid = aggregate_time_grains(
        lots, "day", iso_week_label(F.col("day")),
        [F.count(F.lit(1)).alias("lots"),
         F.count_if(F.col("status") == "Completed").alias("completed"),
         F.count_if(F.col("status") == "Failed").alias("failed")])
    return grid.select("grain", "period", "lots", "completed", "failed", F.lit(limit_pct).alias("limit_pct"))


def run_qc_inspection_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc_inspection_grid(ErpTables(spark, source_dir).work_requests)


# ---------------------------------------------------------------------------
# Workflow status


def workflow_status_by_process(workflow_actions: DataFrame) -> DataFrame:
    """One status and done/total per process over all workflows."""
    folded = workflow_status(workflow_counts(actions(workflow_actions), "process_id"))
    return folded.select("process_id", "wf_status", "done", "total", "last_action_at")


def run_workflow_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return workflow_status_by_process(ErpTables(spark, source_dir).workflow_actions)


def latest_actions_with_ties(workflow_actions: DataFrame) -> DataFrame:
    """Every action at its process's latest action time, ties kept."""
    latest = latest_with_ties(actions(workflow_actions), ["process_id"], "acted_at")
    return latest.select("action_id", "process_id", "acted_at", "level", "action")


def run_latest_actions_with_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_actions_with_ties(ErpTables(spark, source_dir).workflow_actions)


def rd_request_list(work_requests: DataFrame, workflow_actions: DataFrame,
                    modified_since: dt.datetime | None = None) -> DataFrame:
    """Development requests with the status folded from their approval actions.

    Actions are counted per process first and joined to the requests once, so
    a request with many actions costs one joined row.
    """
    requests = work_requests.where(F.col("workflow") == "RD_REQUEST")
    if modified_since is not None:
        requests = requests.where(F.col("modified_at") >= moment(modified_since))
    counts = workflow_counts(actions(workflow_actions), "process_id")
    joined = requests.join(counts, code(requests["request_id"]) == counts["process_id"], "left")
    folded = workflow_status(joined)
    return folded.select("request_id", "request_no", "wf_status", "done", "total", "progress")


def run_rd_request_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return rd_request_list(t.work_requests, t.workflow_actions)


# ---------------------------------------------------------------------------
# Quality test requests


def qa_request_list(work_requests: DataFrame, workflow_actions: DataFrame, item_master: DataFrame,
                    partners: DataFrame, approval_level: int = 3,
                    modified_since: dt.datetime | None = None) -> DataFrame:
    """Quality test requests with level-three approval progress.

    Periodic tests take item and vendor names from master data; other tests
    keep the names typed on the request.
    """
    requests = work_requests.where((F.col("workflow") == "QA_TEST") & F.col("active"))
    if modified_since is not None:
        requests = requests.where(F.col("modified_at") >= moment(modified_since))
    a = F.col("action")
    at_level = actions(workflow_actions).where(F.col("level") == approval_level)
    progress = at_level.groupBy("process_id").agg(
        F.count_if(a.isin("APPROVAL", "REJECT")).alias("processed"),
        F.count_if(a.isNotNull() & (a != "NEW")).alias("total"))
    items = item_master.select(code("item_code").alias("_item"), F.col("item_name").alias("_master_item"))
    vendors = top1_per_key(
        partners.where(F.col("supplier_no").isNotNull())
        .select(code("supplier_no").alias("_vendor"), F.col("partner_name").alias("_master_vendor"), "partner_id"),
        ["_vendor"], [F.col("partner_id")]).drop("partner_id")
    out = (requests.join(progress, code(requests["request_id"]) == progress["process_id"], "left")
           .join(items, code(requests["item_code"]) == items["_item"], "left")
           .join(vendors, code(requests["vendor_no"]) == vendors["_vendor"], "left"))
    periodic = F.coalesce(F.col("is_periodic"), F.lit(False))
    processed = F.coalesce("processed", F.lit(0)).cast("bigint")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    return out.select(
        "request_id", "request_no", "status",
        F.when(periodic, F.col("_master_item")).otherwise(F.col("typed_item_name")).alias("item_name"),
        F.when(periodic, F.col("_master_vendor")).otherwise(F.col("typed_vendor_name")).alias("vendor_name"),
        processed.alias("processed"), total.alias("total"),
        F.concat_ws("/", processed.cast("string"), total.cast("string")).alias("progress"))


def run_qa_request_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return qa_request_list(t.work_requests, t.workflow_actions, t.item_master, t.partners)


# ---------------------------------------------------------------------------
# Warranty summary


def warranty_summary(delivery_notes: DataFrame, ledger_entries: DataFrame, item_master: DataFrame,
                     partners: DataFrame, as_of: dt.date = dt.date(2024, 11, 15),
                     excluded_industries: tuple[str, ...] = (), quotas: DataFrame | None = None) -> DataFrame:
    """Per item: sales and returned-goods intake this year and earlier, split by
    channel (general or modern trade) and by fault source, with the item's
    supplier.  No rate is computed.

    Intake is the normal return postings (subtype H) on stock; the fault
    source is the cost unit family the return was booked to: QC (quality),
    PR (production) or none (customer).  "Earlier" means any date before 1
    January of the run year.  Discontinued items are left out.  With
    ``quotas`` (per class and sub-class, a blank sub-class matching every
    sub-class) each item gets the newest most specific quota's target,
    improvement and maximum.
    """
    year_start = F.lit(dt.date(as_of.year, 1, 1))
    a = F.lit(as_of)
    channel = top1_per_key(
        partners.where(F.col("customer_no").isNotNull()).select(
            code("customer_no").alias("customer_no"), code("channel").alias("channel"), "partner_id"),
        ["customer_no"], [F.col("partner_id")]).drop("partner_id")
    sales = common.notes(delivery_notes).join(channel, "customer_no", "left")
    day = F.to_date("dispatched_at")
    ty = (day >= year_start) & (day <= a)
    before = day < year_start
    q = F.col("delivered")
    zero = F.lit(0).cast("decimal(38,4)")

    def s(cond: F.Column, value: F.Column = q) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, value)), zero).cast("decimal(38,4)")

    sold = sales.groupBy("item_code").agg(
        s(ty).alias("sold_ty"), s(before).alias("sold_before"),
        *[s(when & (F.col("channel") == c)).alias(f"sold_{c.lower()}_{label}")
          for label, when in (("ty", ty), ("before", before)) for c in ("GT", "MT")])
    returns = distinct_rows(
        ledger_entries.where((F.col("entry_type") == "N") & (F.col("subtype") == "H") & (F.col("quantity") > 0))
        .select("entry_id", code("item_code").alias("item_code"), "entry_date", "quantity",
                F.substring(code("cost_unit"), 1, 2).alias("_unit")), "ledger_entries")
    e_ty = (F.col("entry_date") >= year_start) & (F.col("entry_date") <= a)
    e_before = F.col("entry_date") < year_start
    rq = F.col("quantity")
    faults = {"quality_faults": F.col("_unit") == "QC", "production_faults": F.col("_unit") == "PR",
              "customer_returns": F.col("_unit").isNull()}
    intake = returns.groupBy("item_code").agg(
        s(e_ty, rq).alias("returned_ty"), s(e_before, rq).alias("returned_before"),
        *[s(when & fault, rq).alias(f"{name}_{label}") for label, when in (("ty", e_ty), ("before", e_before))
          for name, fault in faults.items()])
    items = common.items(item_master).where(~F.col("discontinued"))
    if excluded_industries:
        items = items.where(~F.col("industry_code").isin(list(excluded_industries)))
    items = items.select("item_code", "item_name", "industry_code", "class_1", F.col("main_supplier").alias("supplier"))
    measures = [c for c in sold.columns + intake.columns if c != "item_code"]
    facts = union_then_sum([sold, intake], ["item_code"])
    out = items.join(facts, "item_code").select(
        "item_code", "item_name", "industry_code", "class_1", "supplier",
        *[F.col(m).cast("decimal(38,4)").alias(m) for m in measures])
    out = out.where(sum((F.col(m) for m in measures), F.lit(0)) != 0)
    if quotas is None:
        return out
    keyed = out.join(common.items(item_master).select("item_code", code("class_1").alias("_class"),
                                                      code("class_2").alias("_sub")), "item_code")
    rules = quotas.select(code("class_code").alias("_q_class"), code("sub_class").alias("_q_sub"), "id",
                          "target", "improvement", "maximum", F.col("created_at").alias("_q_created"))
    best = wildcard_lookup(keyed, rules, "item_code", [("_class", "_q_class")], [("_sub", "_q_sub")],
                           [F.col("_q_created").desc_nulls_last(), F.col("id").desc_nulls_last()])
    return best.select(*out.columns, F.col("target").alias("quota_target"),
                       F.col("improvement").alias("quota_improvement"), F.col("maximum").alias("quota_maximum"))


def run_warranty_summary(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return warranty_summary(t.delivery_notes, t.ledger_entries, t.item_master, t.partners, as_of=as_of)
