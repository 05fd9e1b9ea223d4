"""Learned monthly demand forecast.

Monthly delivered units per item form the series.  For an anchor month S
(the first month to predict) each item gets features from months before S
(means over 3, 6 and 12 months, last month, same month a year earlier, the
planned forecast for the target month) and a label per horizon h = 1..3
(units of month S + h - 1).  Each monthly value is sent to the few anchors
it describes by exploding a short sequence, and one aggregation builds all
feature rows, so no dense item × month grid and no join with the anchor list
is materialised.

An MLlib linear regression with Huber loss (squared error near the fit,
absolute error beyond it, so a few huge months do not steer the fit) is
trained on past anchors whose labels end before a held-out anchor.  Its predictions
are blended with the six-month mean; the blend weight is chosen on the
held-out anchor, so the model is only trusted as far as it beat the simple
mean on data it never saw.  The model is then refitted on all anchors,
the held-out one included, to predict the forecast months.  Forecasts are
clipped at zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import code
from ..sources import ErpTables, distinct_rows
from . import common

FEATURES = ["h", "mean3", "mean6", "mean12", "last1", "same_month_ly", "planned", "months_active"]
BLENDS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _month_index(c) -> F.Column:
    d = F.to_date(c)
    return F.year(d) * 12 + F.month(d) - 1


def _index(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def monthly_units(delivery_notes: DataFrame) -> DataFrame:
    """Delivered units per item and month index, copies of lines counted once."""
    return (common.notes(delivery_notes)
            .groupBy("item_code", _month_index("dispatched_at").alias("m"))
            .agg(F.sum("delivered").cast("double").alias("y"), F.count(F.lit(1)).alias("lines")))


def monthly_plans(demand_forecasts: DataFrame) -> DataFrame:
    """Planned units per item and month index, summed over regions."""
    rows = distinct_rows(demand_forecasts.select("item_code", "month", "region", "quantity"), "demand_forecasts")
    return (rows.groupBy(code("item_code").alias("item_code"), _month_index("month").alias("m"))
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("plan")))


def _by_horizon(prefix: str) -> F.Column:
    return (F.when(F.col("h") == 1, F.col(f"{prefix}1"))
            .when(F.col("h") == 2, F.col(f"{prefix}2")).otherwise(F.col(f"{prefix}3")))


def feature_rows(units: DataFrame, plans: DataFrame, anchors: list[int]) -> DataFrame:
    """One row per item, anchor and horizon with features and label.

    Each monthly value is sent to the anchors it describes (the twelve
    anchors after it and the three it is a label for) by exploding a short
    sequence, so no join with the anchor list is needed.  Items qualify for
    an anchor when they had deliveries in the twelve months before it;
    months without deliveries count as 0.
    """
    lo, hi = min(anchors), max(anchors)
    spread = units.select("item_code", "m", "y", "lines", F.explode(F.sequence(F.col("m") - 2, F.col("m") + 12)).alias("s"))
    spread = spread.where(F.col("s").between(lo, hi) & F.col("s").isin(anchors))
    rel = F.col("m") - F.col("s")
    y = F.col("y")

    def total(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum(F.when(rel.between(first, last), y)), F.lit(0.0))

    base = spread.groupBy("item_code", "s").agg(
        (total(-3, -1) / 3).alias("mean3"), (total(-6, -1) / 6).alias("mean6"),
        (total(-12, -1) / 12).alias("mean12"), total(-1, -1).alias("last1"),
        F.count_if(rel.between(-12, -1) & (F.col("lines") > 0)).alias("months_active"),
        *[total(h - 13, h - 13).alias(f"ly{h}") for h in (1, 2, 3)],
        *[total(h - 1, h - 1).alias(f"y{h}") for h in (1, 2, 3)])
    base = base.where(F.col("months_active") > 0)
    rows = base.withColumn("h", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
    rows = rows.select("item_code", "s", "h", "mean3", "mean6", "mean12", "last1", "months_active",
                       _by_horizon("ly").alias("same_month_ly"), _by_horizon("y").alias("label"),
                       (F.col("s") + F.col("h") - 1).alias("target_m"))
    rows = rows.join(plans.select("item_code", F.col("m").alias("target_m"), "plan"), ["item_code", "target_m"], "left")
    return rows.withColumn("planned", F.coalesce("plan", F.lit(0.0))).drop("plan")


def _model(max_iter: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=max_iter)
    return Pipeline(stages=[assembler, regression])


def _blend(w: float) -> F.Column:
    return F.greatest(F.lit(0.0), F.lit(w) * F.col("prediction") + F.lit(1 - w) * F.col("mean6"))


def monthly_demand_forecast(delivery_notes: DataFrame, demand_forecasts: DataFrame,
                            first_forecast_month: dt.date = dt.date(2024, 10, 1),
                            max_iter: int = 50) -> DataFrame:
    """Three-month-ahead forecast of delivered units per item.

    Predicts the three months from ``first_forecast_month`` for every item
    with deliveries in the twelve months before it, using all history before
    that month.
    """
    # Both series are small (item x month) and are read more than once.
    units = monthly_units(delivery_notes).checkpoint()
    plans = monthly_plans(demand_forecasts).checkpoint()
    s_pred = _index(first_forecast_month)
    last_train = s_pred - 3
    validation = last_train
    first = units.agg(F.min("m")).first()[0]
    train_anchors = list(range(min(last_train, last_train if first is None else first + 1), last_train + 1))
    # built once for both fits, the validation and the prediction
    rows = feature_rows(units, plans, [*train_anchors, s_pred]).checkpoint()
    model = _model(max_iter).fit(rows.where(F.col("s") <= validation - 3))
    scored = model.transform(rows.where(F.col("s") == validation))
    errors = scored.agg(*[F.sum(F.abs(_blend(w) - F.col("label"))).alias(f"w{i}")
                          for i, w in enumerate(BLENDS)]).first()
    # the lowest weight wins ties, so the plain mean is kept unless the model beats it
    weight = BLENDS[min(range(len(BLENDS)), key=lambda i: errors[f"w{i}"])]
    final = _model(max_iter).fit(rows.where(F.col("s") <= last_train))
    out = final.transform(rows.where(F.col("s") == s_pred)).select("item_code", "target_m", _blend(weight).alias("forecast"))
    month = F.make_date((F.col("target_m") / 12).cast("int"), (F.col("target_m") % 12 + 1).cast("int"), F.lit(1))
    return out.select("item_code", month.alias("month"), F.col("forecast").cast("double").alias("forecast"))


def run_monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return monthly_demand_forecast(t.delivery_notes, t.demand_forecasts)
