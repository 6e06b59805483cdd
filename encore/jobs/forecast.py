"""Demand forecast job: learn daily ticket demand and score the held-out days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.horizon import as_date
from encore.jobs.common import settlement
from encore.plans import forecast as FC

# Days from here to the horizon's end are held out and forecast.
DEFAULT_HOLDOUT_FROM = dt.date(2026, 1, 1)


def sales_demand_forecast(spark: SparkSession, data_dir: str, start=None, end=None, holdout_from=None) -> DataFrame:
    """Tickets sold per held-out ticket-day, forecast from capacity, days to the event and past sales."""
    s = settlement(spark, data_dir, start, end)
    return FC.demand_forecast(s.priced, as_date(holdout_from or DEFAULT_HOLDOUT_FROM))


def demand_forecast_accuracy(spark: SparkSession, data_dir: str, start=None, end=None, holdout_from=None) -> dict[str, float]:
    """Held-out errors of the forecast against the training mean."""
    cut = as_date(holdout_from or DEFAULT_HOLDOUT_FROM)
    s = settlement(spark, data_dir, start, end)
    features = FC.demand_features(s.priced)
    train, _ = FC.split_by_day(features, cut)
    mean = train.agg(F.avg("sold_today")).first()[0]
    return FC.forecast_errors(FC.demand_forecast(s.priced, cut), mean)
