"""Aggregation operators: conditional sums, month pivots, time grains and
workflow folding.  All run as one ``groupBy`` with partial (map-side)
aggregation, so a hot key costs one small partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_if(cond: Column, value: Column, dtype: str | None = None) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 (not null) when none."""
    v = value.cast(dtype) if dtype else value
    zero = F.lit(0).cast(dtype) if dtype else F.lit(0)
    return F.coalesce(F.sum(F.when(cond, v)), zero)


def month_offset(date_col: Column, anchor_month: Column) -> Column:
    """Whole months from ``anchor_month`` (a first-of-month date) to the date's month."""
    d = F.to_date(date_col)
    return ((F.year(d) - F.year(anchor_month)) * 12 + (F.month(d) - F.month(anchor_month)))


def pivot_relative_months(df: DataFrame, keys: Sequence[str], offset_col: str, value: Column,
                          offsets: Sequence[int], names: Sequence[str], dtype: str) -> DataFrame:
    """One column per month offset, each the conditional sum of ``value``.

    A single scan and a single aggregation produce all columns; months without
    rows give 0.
    """
    aggs = [sum_if(F.col(offset_col) == off, value, dtype).alias(n) for off, n in zip(offsets, names)]
    return df.groupBy(*keys).agg(*aggs)


# Period labels of each time grain, as Spark date patterns.
TIME_GRAIN_FORMATS = {"YEAR": "yyyy", "MONTH": "yyyy-MM", "DAY": "yyyy-MM-dd"}


def aggregate_time_grains(df: DataFrame, date_col: str, week_label: Column,
                          aggs: Sequence[Column]) -> DataFrame:
    """The same measures by year, month, ISO week and day in one pass.

    The four period labels are computed per row and fed to a single grouping
    sets aggregation, so the input is scanned once and each grain's totals
    agree by construction.
    """
    d = F.col(date_col)
    labelled = df.select(
        "*",
        F.date_format(d, TIME_GRAIN_FORMATS["YEAR"]).alias("_year"),
        F.date_format(d, TIME_GRAIN_FORMATS["MONTH"]).alias("_month"),
        week_label.alias("_week"),
        F.date_format(d, TIME_GRAIN_FORMATS["DAY"]).alias("_day"),
    )
    grouped = (labelled.groupingSets([["_year"], ["_month"], ["_week"], ["_day"]],
                                     "_year", "_month", "_week", "_day")
               .agg(*aggs, F.grouping_id().alias("_gid")))
    # grouping_id bits follow the grouping column order: year, month, week, day.
    grain = (F.when(F.col("_gid") == 7, F.lit("YEAR")).when(F.col("_gid") == 11, F.lit("MONTH"))
             .when(F.col("_gid") == 13, F.lit("WEEK")).otherwise(F.lit("DAY")))
    period = F.coalesce("_year", "_month", "_week", "_day")
    agg_names = [c for c in grouped.columns if c not in ("_year", "_month", "_week", "_day", "_gid")]
    return grouped.select(grain.alias("grain"), period.alias("period"), *agg_names)


def workflow_counts(actions: DataFrame, key: str | Column) -> DataFrame:
    """Per process, the action counts that decide its approval status."""
    a = F.col("action")
    lvl = F.col("level")
    return actions.groupBy(key).agg(
        F.count_if(a == "WAITSTOP").alias("n_waitstop"),
        F.count_if(a == "STOP").alias("n_stop"),
        F.count_if((a == "REJECT") & (lvl == 4)).alias("n_reject_l4"),
        F.count_if(a == "REJECT").alias("n_reject"),
        F.count_if(a == "APPROVAL").alias("n_approval"),
        F.count_if(a == "WAIT").alias("n_wait"),
        F.count_if(a.isNotNull() & (a != "NEW")).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("acted_at").alias("last_action_at"),
    )


def workflow_status(counts: DataFrame) -> DataFrame:
    """Fold action counts into one status, first match winning.

    WAITSTOP, then STOP, then a level-4 REJECT (DISAGREE), any other REJECT,
    APPROVAL when approvals equal the submitted actions (so a process with
    only NEW actions is approved), WAIT, and WAITSEND otherwise; a process
    without any action row (null counts after an outer join) is WAITSEND.
    ``done`` is the number of REJECT and APPROVAL actions.
    """
    c = {n: F.coalesce(F.col(n), F.lit(0)) for n in
         ("n_waitstop", "n_stop", "n_reject_l4", "n_reject", "n_approval", "n_wait", "total",
          "n_rows")}
    status = (F.when(c["n_waitstop"] > 0, "WAITSTOP")
              .when(c["n_stop"] > 0, "STOP")
              .when(c["n_reject_l4"] > 0, "DISAGREE")
              .when(c["n_reject"] > 0, "REJECT")
              .when((c["n_rows"] > 0) & (c["n_approval"] == c["total"]), "APPROVAL")
              .when(c["n_wait"] > 0, "WAIT")
              .otherwise("WAITSEND"))
    done = (c["n_reject"] + c["n_approval"]).cast("bigint")
    return (counts.withColumn("wf_status", status)
            .withColumn("done", done)
            .withColumn("total", c["total"].cast("bigint"))
            .withColumn("progress", F.concat_ws("/", done.cast("string"), c["total"].cast("string"))))
