"""Demand forecast: one prediction per held-out ticket-day, better than a constant."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.jobs import forecast, settlement


def test_forecast_covers_every_held_out_ticket_day(spark, small_dir):
    got = forecast.sales_demand_forecast(spark, small_dir)
    cut = forecast.DEFAULT_HOLDOUT_FROM
    days = settlement.ticket_days(spark, small_dir).where(F.col("day") >= F.lit(cut))
    key = ["show_id", "ticket_date", "day"]
    assert got.count() == got.select(*key).distinct().count()
    assert got.select(*key).exceptAll(days.select(*key)).count() == 0
    assert days.select(*key).exceptAll(got.select(*key)).count() == 0
    assert got.where(F.col("predicted_sold").isNull()).count() == 0


def test_forecast_beats_the_training_mean_on_held_out_days(spark, small_dir):
    errors = forecast.demand_forecast_accuracy(spark, small_dir)
    assert errors["model_rmse"] < errors["constant_rmse"]
    assert errors["model_mae"] < errors["constant_mae"]
