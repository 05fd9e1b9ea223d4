"""Ranking and running-total operators.

``top1_per_key`` filters ``row_number() == 1``; Spark plans this as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
a key that holds a large share of rows is reduced map-side and does not land
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top1_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give a unique tie-breaker last)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_with_ties(df: DataFrame, keys: Sequence[str | Column], by: str) -> DataFrame:
    """All rows at their key's maximum of ``by`` (ties kept), ignoring nulls."""
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc_nulls_last())
    ranked = df.where(F.col(by).isNotNull()).withColumn("_rk", F.rank().over(w))
    return ranked.where(F.col("_rk") == 1).drop("_rk")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  value: str | Column, name: str) -> DataFrame:
    """Cumulative sum of ``value`` per key in ``order``.

    Meant for pre-aggregated rows (for example one per key and month), so the
    window partitions stay small even when a key is hot in the raw facts.
    """
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(name, F.sum(v).over(w))


def group_total(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
                name: str) -> DataFrame:
    """Group total attached to every row of the group.

    Computed as an aggregate joined back on the key rather than as a window,
    so a hot group is summed map-side instead of being sorted in one task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = [f"_gk{i}" for i in range(len(key_cols))]
    v = F.col(value) if isinstance(value, str) else value
    with_keys = df.select("*", *[k.alias(n) for k, n in zip(key_cols, names)])
    totals = with_keys.groupBy(*names).agg(F.sum(v).alias(name))
    totals = totals.select(*[F.col(n).alias(n + "_t") for n in names], name)
    cond = [with_keys[n].eqNullSafe(totals[n + "_t"]) for n in names]
    return (with_keys.join(totals, cond, "left")
            .drop(*names, *[n + "_t" for n in names]))
