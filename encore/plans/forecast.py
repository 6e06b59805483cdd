"""Daily ticket demand learned from the recorded sales.

Forward settlement needs tickets sold per ticket-day for days not yet
played.  The model learns ``sold_today`` of a ticket-day from what is known
the morning of that day: the venue's capacity, days to the event, tickets
sold so far and yesterday, the day of the week and how many runs play the
show that day.  Training and scoring are Spark ML stages (gradient-boosted
trees), so both run distributed over all ticket-days; the held-out days are
the last part of the horizon, as a forecast would face them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.operators.ticketing import TICKET_KEY

FEATURES = [
    "known_capacity",
    "capacity_unknown",
    "days_to_event",
    "sold_before",
    "occupancy_before",
    "sold_yesterday",
    "days_on_sale",
    "rate_before",
    "day_of_week",
    "n_performances",
]


def demand_features(priced: DataFrame) -> DataFrame:
    """Per ticket-day, the features known before the day's sales, and the label.

    Yesterday's sales are a lag over the ticket's days; a ticket's window
    holds at most one row per horizon day.  Ticket-days at a venue of unknown
    capacity stay in: they take the mean capacity and are marked as unknown.
    """
    mean = priced.agg(F.avg("capacity")).first()[0] or 1.0
    capacity = F.coalesce(F.col("capacity").cast("double"), F.lit(float(mean)))
    by_day = Window.partitionBy(*TICKET_KEY).orderBy("day")
    sold_before = (F.col("sold_total") - F.col("sold_today")).cast("double")
    days_on_sale = (F.row_number().over(by_day) - 1).cast("double")
    return priced.select(
        *TICKET_KEY,
        "day",
        F.col("capacity").cast("int").alias("capacity"),
        capacity.alias("known_capacity"),
        F.col("capacity").isNull().cast("double").alias("capacity_unknown"),
        F.col("days_to_event").cast("double").alias("days_to_event"),
        sold_before.alias("sold_before"),
        (sold_before / F.greatest(capacity, F.lit(1.0))).alias("occupancy_before"),
        F.coalesce(F.lag("sold_today").over(by_day), F.lit(0)).cast("double").alias("sold_yesterday"),
        days_on_sale.alias("days_on_sale"),
        (sold_before / F.greatest(days_on_sale, F.lit(1.0))).alias("rate_before"),
        F.dayofweek("day").cast("double").alias("day_of_week"),
        F.col("n_performances").cast("double").alias("n_performances"),
        F.col("sold_today").cast("double").alias("sold_today"),
    )


def fit_demand(train: DataFrame, max_iter: int = 40, max_depth: int = 4, min_per_leaf: int = 20, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the demand features, squared loss (refunds are negative)."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="sold_today", predictionCol="predicted",
                     maxIter=max_iter, maxDepth=max_depth, minInstancesPerNode=min_per_leaf, stepSize=0.05, seed=seed),
    ]
    return Pipeline(stages=stages).fit(train)


def split_by_day(features: DataFrame, holdout_from: dt.date) -> tuple[DataFrame, DataFrame]:
    cut = F.col("day") < F.lit(holdout_from)
    return features.where(cut), features.where(~cut)


def demand_forecast(priced: DataFrame, holdout_from: dt.date, **params) -> DataFrame:
    """Predicted tickets sold per held-out ticket-day, next to what was sold."""
    train, test = split_by_day(demand_features(priced), holdout_from)
    model = fit_demand(train, **params)
    return model.transform(test).select(
        *TICKET_KEY,
        "day",
        "capacity",
        F.col("days_to_event").cast("int").alias("days_to_event"),
        F.col("sold_before").cast("long").alias("sold_before"),
        F.col("sold_today").cast("long").alias("sold_today"),
        F.col("predicted").alias("predicted_sold"),
    )


def forecast_errors(forecast: DataFrame, baseline: float) -> dict[str, float]:
    """Held-out RMSE and MAE of the forecast and of a constant ``baseline``."""
    scored = forecast.select(
        F.col("sold_today").cast("double").alias("label"),
        F.col("predicted_sold").alias("model"),
        F.lit(float(baseline)).alias("constant"),
    )
    out = {}
    for name in ("model", "constant"):
        for metric in ("rmse", "mae"):
            out[f"{name}_{metric}"] = RegressionEvaluator(labelCol="label", predictionCol=name, metricName=metric).evaluate(scored)
    return out
