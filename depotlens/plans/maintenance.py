"""Machine maintenance reports: machine list, downtime, approval history and
the monthly maintenance-hours dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code, moment, month_start, whole_hours_between
from ..operators.hierarchy import descendants, resolve_parents
from ..operators.windows import group_total, top1_per_key
from ..sources import ErpTables
from .projects import valid_tasks, with_tokens
from .quality import actions

MAINTENANCE = "MAINTENANCE"


def maintenance_requests(work_requests: DataFrame) -> DataFrame:
    return work_requests.where((F.col("workflow") == MAINTENANCE) & F.col("active"))


# ---------------------------------------------------------------------------
# Machines


def machine_list(work_requests: DataFrame) -> DataFrame:
    """Machines seen on active maintenance requests, with their latest
    custodian (the latest requester) and cost centre, and their maintenance
    group: the cost centre that raised most of the machine's requests."""
    reqs = maintenance_requests(work_requests).where(F.col("machine_id").isNotNull()).withColumn(
        "machine_id", code("machine_id"))
    latest = top1_per_key(reqs, ["machine_id"], [F.col("requested_at").desc(), F.col("request_id").desc()]).select(
        "machine_id", F.col("requested_by").alias("custodian"), F.trim("cost_center").alias("cost_center"),
        F.col("requested_at").alias("last_request_at"))
    per_group = reqs.groupBy("machine_id", F.trim("cost_center").alias("group")).agg(F.count(F.lit(1)).alias("_n"))
    group = top1_per_key(per_group, ["machine_id"], [F.col("_n").desc(), F.col("group")]).select(
        "machine_id", F.col("group").alias("maintenance_group"))
    counts = reqs.groupBy("machine_id").agg(F.count(F.lit(1)).alias("requests"))
    return latest.join(group, "machine_id", "left").join(counts, "machine_id").select(
        "machine_id", "custodian", "cost_center", "maintenance_group", "requests", "last_request_at")


def run_machine_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return machine_list(ErpTables(spark, source_dir).work_requests)


def maintenance_downtime(work_requests: DataFrame, now: dt.datetime = dt.datetime(2025, 1, 1),
                         created_since: dt.datetime | None = None) -> DataFrame:
    """Per maintenance request: whole hours from request to approval (or now)
    and the machine's all-time repair count.

    Rejected requests are hidden but still counted.  The count is an
    aggregate joined back on the machine, so a machine with many repairs is
    summed map-side rather than windowed in one task.
    """
    reqs = maintenance_requests(work_requests).withColumn("machine_id", code("machine_id"))
    with_count = group_total(reqs.withColumn("_one", F.when(F.col("machine_id").isNotNull(), F.lit(1))),
                             ["machine_id"], "_one", "repair_count")
    shown = with_count.where(F.col("status").isNull() | (F.col("status") != "Rejected"))
    if created_since is not None:
        shown = shown.where(F.col("created_at") >= moment(created_since))
    end = F.coalesce("approved_at", moment(now))
    return shown.select(
        "request_id", "machine_id", "status", "requested_at",
        whole_hours_between("requested_at", end).cast("bigint").alias("downtime_hours"),
        F.when(F.col("machine_id").isNotNull(), F.col("repair_count")).cast("bigint").alias("repair_count"))


def run_maintenance_downtime(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_downtime(ErpTables(spark, source_dir).work_requests)


# ---------------------------------------------------------------------------
# Approval history


def maintenance_history(work_requests: DataFrame, workflow_actions: DataFrame, tasks: DataFrame,
                        created_since: dt.datetime | None = None) -> DataFrame:
    """Per maintenance request: person actions, the current blocking step,
    linked task and failure counts and the first task's rating.

    Actions and tasks are each reduced to one row per request before joining.
    The blocking step is the lowest-level WAIT or REJECT (latest first, then
    highest id); without one the request is approved.  A failed linked task
    overrides the request status.
    """
    reqs = maintenance_requests(work_requests)
    if created_since is not None:
        reqs = reqs.where(F.col("created_at") >= moment(created_since))
    acts = actions(workflow_actions)
    a = F.col("action")
    # Lowest level first, then latest time, then highest id: the minimum of
    # (level, time to a far-off instant, -id) over WAIT and REJECT actions, in
    # the same pass as the person-action count; zone-free arithmetic keeps
    # the order independent of the session time zone.
    far_future = moment(dt.datetime(9999, 1, 1))
    block_order = F.struct(F.col("level").alias("level"),
                           F.timestamp_diff("MICROSECOND", F.col("acted_at"), far_future).alias("t"),
                           (-F.col("action_id")).alias("i"), a.alias("action"))
    per_process = acts.groupBy("process_id").agg(
        F.count_if(a.isNull() | (a != "WAIT")).alias("person_actions"),
        F.min(F.when(a.isin("WAIT", "REJECT"), block_order)).alias("_block"))
    linked = tasks.where(F.col("process_id").isNotNull()).select(
        code("process_id").alias("process_id"), "status", "rating", "created_at", code("task_id").alias("_tid"))
    task_stats = linked.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("task_count"), F.count_if(F.col("status") == "Fail").alias("failed_tasks"),
        F.min(F.struct("created_at", "_tid", "rating")).alias("_first"))
    out = (reqs.withColumn("process_id", code("request_id"))
           .join(per_process, "process_id", "left")
           .join(task_stats, "process_id", "left"))
    failed = F.coalesce("failed_tasks", F.lit(0))
    return out.select(
        "request_id",
        F.when(failed > 0, F.lit("HandOverFail")).otherwise(F.col("status")).alias("request_status"),
        F.coalesce("person_actions", F.lit(0)).cast("bigint").alias("person_actions"),
        F.col("_block.level").alias("blocking_level"),
        F.coalesce(F.col("_block.action"), F.lit("APPROVAL")).alias("blocking_action"),
        F.coalesce("task_count", F.lit(0)).cast("bigint").alias("task_count"),
        failed.cast("bigint").alias("failed_tasks"),
        F.col("_first.rating").alias("first_rating"))


def run_maintenance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return maintenance_history(t.work_requests, t.workflow_actions, t.tasks)


# ---------------------------------------------------------------------------
# Hours dashboard


def maintenance_hours_dashboard(tasks: DataFrame, work_requests: DataFrame,
                                end_on: dt.date | None = None) -> DataFrame:
    """Monthly task-tree hours split across beneficiary cost centres into
    repair, project and own-department hours, with a completion rate.

    Repair seeds are valid tasks with beneficiaries linked to an active
    maintenance request; project seeds are the other valid Project tasks with
    beneficiaries, except parents of another project seed.  The walk descends
    through valid children with positive hours, carrying the seed's kind;
    each task counts once per kind.  With ``end_on`` only tasks ending that
    day are summed (the daily re-computation).
    """
    nodes = with_tokens(resolve_parents(tasks))
    valid = valid_tasks(nodes)
    active_repairs = maintenance_requests(work_requests).select(code("request_id").alias("_req")).distinct()
    candidates = valid.where(F.col("n") > 0)
    repair = candidates.join(active_repairs, code(candidates["process_id"]) == active_repairs["_req"], "left_semi")
    project = (candidates.where(F.col("task_type") == "Project")
               .join(repair.select("_id"), "_id", "left_anti"))
    project_parents = project.where(F.col("_parent").isNotNull()).select(F.col("_parent").alias("_id")).distinct()
    project = project.join(project_parents, "_id", "left_anti")
    seeds = (repair.select(F.lit("REPAIR").alias("kind"), "_id", "hours")
             .unionByName(project.select(F.lit("PROJECT").alias("kind"), "_id", "hours"))
             .where(F.col("hours") > 0).select("kind", "_id"))
    walkable = valid.where(F.col("hours") > 0).select("_id", "_parent")
    walk = descendants(walkable, seeds, "kind")
    rows = walk.join(valid.select("_id", "hours", "n", "_tokens", "end_date",
                                  F.trim("manager_cost_center").alias("_own")), "_id")
    if end_on is not None:
        rows = rows.where(F.col("end_date") == F.lit(end_on))
    shares = rows.select("kind", month_start("end_date").alias("month"), "_own",
                         F.round(F.col("hours") / F.col("n"), 2).alias("_share"),
                         F.explode("_tokens").alias("_token"))
    zero = F.lit(0).cast("decimal(38,2)")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_share"))), zero).cast("decimal(38,2)")

    monthly = shares.groupBy("month").agg(
        total(F.col("kind") == "REPAIR").alias("repair_hours"),
        total(F.col("kind") == "PROJECT").alias("project_hours"),
        total(F.col("_token") == F.col("_own")).alias("own_hours"))
    monthly = monthly.withColumn("total_hours", (F.col("repair_hours") + F.col("project_hours")).cast("decimal(38,2)"))
    rate = F.when(F.col("total_hours") <= 0, F.lit(0)).otherwise(
        F.round((F.col("total_hours") - F.col("own_hours")) / F.col("total_hours") * 100, 0)).cast("int")
    return monthly.select("month", "repair_hours", "project_hours", "own_hours", "total_hours", rate.alias("rate"))


def run_maintenance_hours_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return maintenance_hours_dashboard(t.tasks, t.work_requests)
