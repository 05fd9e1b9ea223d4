"""Task trees and project tracking: roots, leaves, cycles, subtree totals,
request task walks, hour allocation, task history, plan tasks, schedule
efficiency and staff performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code, moment, month_start, tokens
from ..operators.aggregates import sum_if
from ..operators.hierarchy import cycle_members, descendants, leaves, resolve_parents, roots, subtree_totals
from ..operators.windows import top1_per_key
from ..sources import ErpTables

INVALID_STATUSES = ["Rejected", "Fail"]


def valid_tasks(tasks: DataFrame) -> DataFrame:
    """Active tasks that were neither rejected nor failed."""
    return tasks.where(F.col("active") & ~F.col("status").isin(INVALID_STATUSES))


def with_tokens(tasks: DataFrame) -> DataFrame:
    """Add the beneficiary cost-centre tokens and their number ``n``."""
    return tasks.withColumn("_tokens", tokens("beneficiaries")).withColumn("n", F.size("_tokens"))


# ---------------------------------------------------------------------------
# Tree structure


def task_tree_roots(tasks: DataFrame) -> DataFrame:
    """Every task with the root of its tree and its depth (null inside cycles)."""
    nodes = resolve_parents(tasks)
    walk = roots(nodes)
    root_ids = nodes.select(F.col("_id").alias("_root"), F.col("task_id").alias("root_id"))
    return (nodes.select("task_id", "_id").join(walk, "_id", "left").join(root_ids, "_root", "left")
            .select("task_id", "root_id", F.col("depth").cast("int").alias("depth")))


def run_task_tree_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_tree_roots(ErpTables(spark, source_dir).tasks)


def task_tree_leaves(tasks: DataFrame) -> DataFrame:
    """Tasks that are nobody's parent."""
    return leaves(tasks).select("task_id", "parent_id", "task_type", "status", "hours")


def run_task_tree_leaves(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_tree_leaves(ErpTables(spark, source_dir).tasks)


def task_tree_cycles(tasks: DataFrame) -> DataFrame:
    """Tasks that are their own ancestor, with their cycle's size and smallest member."""
    nodes = resolve_parents(tasks)
    members = cycle_members(nodes)
    return nodes.select("task_id", "_id").join(members, "_id").select("task_id", "cycle_size", "cycle_id")


def run_task_tree_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_tree_cycles(ErpTables(spark, source_dir).tasks)


def task_subtree_hours(tasks: DataFrame) -> DataFrame:
    """Size and total hours of each task's subtree, for tasks not on a cycle.

    A subtree that hangs below a cycle counts as a tree of its own.
    """
    nodes = resolve_parents(tasks)
    on_cycle = cycle_members(nodes).select("_id")
    plain = nodes.join(on_cycle, "_id", "left_anti")
    looped = on_cycle.select(F.col("_id").alias("_looped"))
    edges = plain.join(looped, F.col("_parent") == F.col("_looped"), "left").select(
        "_id", F.when(F.col("_looped").isNull(), F.col("_parent")).alias("_parent"),
        F.coalesce("hours", F.lit(0)).alias("_hours"))
    return plain.select("task_id", "_id").join(subtree_totals(edges, "_hours"), "_id").select(
        "task_id", F.col("nodes").alias("subtree_size"), F.col("total").alias("subtree_hours"))


def run_task_subtree_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_subtree_hours(ErpTables(spark, source_dir).tasks)


def request_task_descendants(tasks: DataFrame, work_requests: DataFrame) -> DataFrame:
    """All tasks below each task linked to a work request, with the request and depth."""
    nodes = resolve_parents(tasks)
    requests = work_requests.select(code("request_id").alias("request_id"), "workflow")
    seeds = (nodes.join(requests, code(nodes["process_id"]) == requests["request_id"])
             .select("request_id", "_id"))
    walk = descendants(nodes, seeds, "request_id")
    return (walk.join(requests, "request_id").join(nodes.select("_id", "task_id"), "_id")
            .select("request_id", "workflow", "task_id", F.col("depth").cast("int").alias("depth")))


def run_request_task_descendants(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return request_task_descendants(t.tasks, t.work_requests)


# ---------------------------------------------------------------------------
# Hours


def beneficiary_hours_allocation(tasks: DataFrame) -> DataFrame:
    """Each valid task's hours shared evenly over its beneficiary cost centres.

    A cost centre listed twice gets two shares.
    """
    t = with_tokens(valid_tasks(tasks)).where((F.col("hours") > 0) & (F.col("n") > 0))
    share = F.round(F.col("hours") / F.col("n"), 2)
    exploded = t.select("task_id", share.alias("_share"), F.explode("_tokens").alias("cost_center"))
    counted = exploded.groupBy("task_id", "cost_center", "_share").agg(F.count(F.lit(1)).alias("_times"))
    return counted.select("task_id", "cost_center",
                          (F.col("_share") * F.col("_times")).cast("decimal(38,2)").alias("allocated"))


def run_beneficiary_hours_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return beneficiary_hours_allocation(ErpTables(spark, source_dir).tasks)


def task_history(tasks: DataFrame, created_since: dt.datetime | None = None) -> DataFrame:
    """Leaf project tasks with hours per beneficiary, parent name and the root's
    status and beneficiaries.

    A leaf here is a valid Project task that is not the parent of another
    valid Project task.  Roots come from a walk over all tasks, so an invalid
    ancestor still counts as the root.
    """
    nodes = resolve_parents(tasks)
    projects = valid_tasks(nodes).where(F.col("task_type") == "Project")
    if created_since is not None:
        driving = projects.where(F.col("created_at") >= moment(created_since))
    else:
        driving = projects
    parents_of_projects = projects.where(F.col("_parent").isNotNull()).select(F.col("_parent").alias("_id")).distinct()
    kept = with_tokens(driving.join(parents_of_projects, "_id", "left_anti"))
    names = nodes.select(F.col("_id").alias("_parent"), F.col("task_name").alias("parent_name"))
    walk = roots(nodes).select("_id", "_root")
    root_attrs = nodes.select(F.col("_id").alias("_root"), F.col("task_id").alias("root_id"),
                              F.col("status").alias("root_status"),
                              F.col("beneficiaries").alias("root_beneficiaries"))
    out = (kept.join(names, "_parent", "left").join(walk, "_id", "left").join(root_attrs, "_root", "left"))
    hours = F.col("hours")
    per_head = (F.when(hours.isNull(), F.lit(None))
                .when(F.col("n") > 0, F.round(hours / F.col("n"), 2)).otherwise(hours))
    return out.select(
        "task_id", "task_name", "parent_name", "root_id", "root_status", "root_beneficiaries",
        F.coalesce(F.try_element_at("_tokens", F.lit(1)), F.trim("manager_cost_center")).alias("cost_center"),
        per_head.cast("decimal(38,2)").alias("hours_per_beneficiary"))


def run_task_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_history(ErpTables(spark, source_dir).tasks)


# ---------------------------------------------------------------------------
# Development plans


def rd_plan_tasks(tasks: DataFrame, work_requests: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Tasks and subtasks of development requests with inherited due date and
    planned, elapsed and actual days.

    Subtasks inherit the seed task's end date when they have none; the seed's
    end date travels with the walk, so no join back to the seed is needed.
    """
    nodes = resolve_parents(tasks)
    requests = work_requests.where(F.col("workflow") == "RD_REQUEST").select(
        code("request_id").alias("_request"), "request_no")
    seeds = (nodes.join(requests, code(nodes["process_id"]) == requests["_request"])
             .select("_request", "_id", F.col("end_date").alias("_seed_end")))
    walk = descendants(nodes, seeds, "_request", carry=["_seed_end"])
    rows = (walk.join(requests, "_request")
            .join(nodes.select("_id", "task_id", "status", "start_date", "end_date", "completed_date"), "_id"))
    due = F.coalesce("end_date", "_seed_end")
    done = F.col("status") == "Done"
    a = F.lit(as_of).cast("date")
    return rows.select(
        "request_no", "task_id", F.col("depth").cast("int").alias("depth"), "status", due.alias("due_date"),
        F.datediff(due, "start_date").alias("planned_days"),
        F.when(done, F.datediff("completed_date", "start_date")).otherwise(F.datediff(a, "start_date"))
        .alias("elapsed_days"),
        F.when(done, F.datediff("completed_date", "start_date")).otherwise(F.lit(0)).alias("actual_days"))


def run_rd_plan_tasks(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return rd_plan_tasks(t.tasks, t.work_requests, as_of=as_of)


def rd_tracking(work_requests: DataFrame, tasks: DataFrame, task_deadlines: DataFrame, users: DataFrame) -> DataFrame:
    """Schedule efficiency and repeated deadline changes per development request and department.

    Covers the active tasks linked to a request and their direct children.  A
    task belongs to its performer's cost centre (the manager's, when the
    performer is unknown).  It is due on its first authorised deadline, else on
    its end date.  Planned days of 0 count as 1; overrun is the whole plan
    while a task is open, else the days past the due date.  Efficiency is
    |1 - round(overrun / (planned + overrun), 2)| × 100 over all tasks of the
    department.

    Every authorised deadline is a change somebody approved.  One is normal, so
    ``deadline_changes`` counts those of tasks with two or more, and
    ``days_moved`` how far they moved the date from the first to the last.
    """
    nodes = resolve_parents(tasks.where(F.col("active")))
    requests = work_requests.where(F.col("workflow") == "RD_REQUEST").select(
        code("request_id").alias("_request"), "request_id", "request_no")
    linked = nodes.join(requests, code(nodes["process_id"]) == requests["_request"]).select("_request", "_id")
    children = nodes.join(linked.withColumnRenamed("_id", "_parent"), "_parent").select("_request", "_id")
    covered = linked.union(children).distinct()  # a linked task may be another one's child

    asked = F.struct("created_at", "deadline_id")
    deadlines = task_deadlines.where("authorised").groupBy(code("task_id").alias("_id")).agg(
        F.count("*").alias("deadlines"), F.min_by("to_date", asked).alias("first_due"),
        F.max_by("to_date", asked).alias("last_due"))
    people = users.select(F.col("user_name").alias("performer"), F.trim("cost_center").alias("own_center"))
    rows = covered.join(nodes, "_id").join(deadlines, "_id", "left").join(people, "performer", "left")
    due = F.coalesce("first_due", "end_date")
    planned = F.coalesce(F.datediff(due, "start_date"), F.lit(0))
    planned = F.when(planned == 0, 1).otherwise(planned)
    late = F.greatest(F.coalesce(F.datediff("completed_date", due), F.lit(0)), F.lit(0))
    repeated = F.col("deadlines") >= 2
    per_dept = rows.groupBy("_request", F.coalesce("own_center", F.trim("manager_cost_center")).alias("department")).agg(
        F.count("*").alias("tasks"), F.sum(planned).alias("planned_days"),
        F.sum(F.when(F.col("completed_date").isNull(), planned).otherwise(late)).alias("overrun_days"),
        sum_if(repeated, F.col("deadlines")).alias("deadline_changes"),
        sum_if(repeated, F.datediff("last_due", "first_due"), "bigint").alias("days_moved"))
    overrun = F.try_divide("overrun_days", F.col("planned_days") + F.col("overrun_days"))
    return per_dept.join(requests, "_request").select(
        "request_id", "request_no", "department", "tasks", "planned_days", "overrun_days",
        (F.abs(1 - F.round(F.coalesce(overrun, F.lit(0.0)), 2)) * 100).alias("efficiency"), "deadline_changes",
        "days_moved")


def run_rd_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return rd_tracking(t.work_requests, t.tasks, t.task_deadlines, t.users)


# ---------------------------------------------------------------------------
# Staff performance


def task_performance(tasks: DataFrame, excluded_division: str | None = "CC001") -> DataFrame:
    """Monthly task KPIs per performer, best score first.

    Per performer and month of the planned end date: tasks, completed tasks,
    late completions (completed after the end date) and the KPI, the share of
    tasks completed on time in percent.  A performer's division is the cost
    centre of the manager on their latest task; one division can be left out.
    """
    t = tasks.where(F.col("active") & F.col("performer").isNotNull() & F.col("end_date").isNotNull())
    division = top1_per_key(
        t.select("performer", F.trim("manager_cost_center").alias("division"), "created_at", "task_id"),
        ["performer"], [F.col("created_at").desc(), F.col("task_id").desc()]).select("performer", "division")
    done = F.col("status") == "Done"
    late = done & (F.col("completed_date") > F.col("end_date"))
    kpis = t.groupBy("performer", month_start("end_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_tasks"), F.count_if(done).alias("completed_tasks"),
        F.count_if(late).alias("late_tasks"))
    kpis = kpis.join(division, "performer", "left")
    if excluded_division is not None:
        kpis = kpis.where(F.col("division").isNull() | (F.col("division") != excluded_division))
    on_time = ((F.col("completed_tasks") - F.col("late_tasks")) * 100).cast("decimal(20,0)")
    score = F.round(on_time / F.col("total_tasks"), 2).cast("decimal(9,2)")
    return (kpis.select("performer", "division", "month", "total_tasks", "completed_tasks", "late_tasks",
                        score.alias("kpi_percent"))
            .orderBy(F.col("kpi_percent").desc(), F.col("month"), F.col("performer")))


def run_task_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return task_performance(ErpTables(spark, source_dir).tasks)
