"""Edge cases of pricing, schedules and revenue, on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.functions.pricing import price_tier, ticket_revenue, tier_price
from encore.operators.schedule import performance_days, sponsor_due_dates

D = dt.date


def test_price_tiers_at_their_edges(spark):
    # days to event, sold so far, expected tier, expected price (list 21, capacity 100)
    cases = [(0, 29, 1, 10), (0, 30, 2, 15), (0, 49, 2, 15), (0, 50, 3, 17), (-1, 0, 3, 17), (14, 0, 3, 17), (15, 0, 4, 21)]
    df = spark.createDataFrame([(d, s) for d, s, _, _ in cases], "days_to_event int, sold_total long")
    df = df.withColumn("capacity", F.lit(100)).withColumn("price", F.lit(21).cast("decimal(18,2)"))
    out = df.withColumn("tier", price_tier(F.col("days_to_event"), F.col("capacity"), F.col("sold_total")))
    out = out.withColumn("reduced", tier_price(F.col("tier"), F.col("price")))
    got = sorted((r["days_to_event"], r["sold_total"], r["tier"], float(r["reduced"])) for r in out.collect())
    assert got == sorted((d, s, t, float(p)) for d, s, t, p in cases)


def test_event_day_with_unknown_capacity_is_tier_3(spark):
    df = spark.createDataFrame([(0, None, 0)], "days_to_event int, capacity int, sold_total long")
    assert df.select(price_tier(F.col("days_to_event"), F.col("capacity"), F.col("sold_total"))).first()[0] == 3


def test_half_units_round_away_from_zero(spark):
    df = spark.createDataFrame([(2, 15)], "tier int, price int").select(
        tier_price(F.col("tier"), F.col("price").cast("decimal(18,2)")).alias("p"),
        ticket_revenue(F.lit(60), F.lit(10).cast("decimal(18,2)")).alias("revenue"),
    )
    row = df.first()
    assert row["p"] == decimal.Decimal("11.00") and row["revenue"] == decimal.Decimal("587.00")


def sponsors(spark, rows):
    return spark.createDataFrame(
        [(i, f"s{i}", decimal.Decimal(100), anchor, 1, kind) for i, (anchor, kind) in enumerate(rows, 1)],
        "sponsor_id long, name string, amount decimal(18,2), anchor_date date, theatre_id long, donation_type string",
    )


def due_days(spark, rows, horizon, literal=False):
    due = sponsor_due_dates(sponsors(spark, rows), horizon, literal=literal)
    return sorted((r["sponsor_id"], r["day"]) for r in due.select("sponsor_id", "day").collect())


def test_monthly_from_the_31st_skips_short_months(spark):
    assert due_days(spark, [(D(2021, 1, 31), "MONTHLY")], Horizon(D(2021, 1, 1), D(2021, 4, 30))) == [
        (1, D(2021, 1, 31)),
        (1, D(2021, 3, 31)),
    ]


def test_yearly_from_29_february_pays_in_leap_years_only(spark):
    assert due_days(spark, [(D(2020, 2, 29), "YEARLY")], Horizon(D(2020, 1, 1), D(2024, 12, 31))) == [
        (1, D(2020, 2, 29)),
        (1, D(2024, 2, 29)),
    ]


def test_type_case_is_ignored_and_unknown_types_never_pay(spark):
    got = due_days(spark, [(D(2021, 1, 10), "monthly"), (D(2021, 1, 10), "WEEKLY")], Horizon(D(2021, 1, 1), D(2021, 2, 28)))
    assert got == [(1, D(2021, 1, 10)), (1, D(2021, 2, 10))]


def test_literal_recurrences_fall_due_before_their_anchor(spark):
    got = due_days(spark, [(D(2021, 2, 1), "MONTHLY")], Horizon(D(2021, 1, 1), D(2021, 1, 20)), literal=True)
    assert got == [(1, D(2021, 1, 1))]


def bookings(spark, rows):
    return spark.createDataFrame(
        [(1, 2, 3, s, e, decimal.Decimal(10), decimal.Decimal(20), decimal.Decimal(5)) for s, e in rows],
        "host_id long, company_id long, show_id long, date_start date, date_end date, "
        "travel_cost decimal(18,2), staging_cost decimal(18,2), daily_fee decimal(18,2)",
    )


def test_reversed_or_undated_runs_have_no_days(spark):
    rows = [(D(2021, 1, 5), D(2021, 1, 3)), (None, D(2021, 1, 3)), (D(2021, 1, 5), None)]
    assert performance_days(bookings(spark, rows), Horizon(D(2021, 1, 1), D(2021, 1, 31))).count() == 0


def test_run_begun_before_the_horizon_has_no_first_day_inside_it(spark):
    days = performance_days(bookings(spark, [(D(2020, 12, 30), D(2021, 1, 2))]), Horizon(D(2021, 1, 1), D(2021, 1, 31)))
    rows = sorted((r["day"], r["first_day"], r["run_days"]) for r in days.collect())
    assert rows == [(D(2021, 1, 1), False, 4), (D(2021, 1, 2), False, 4)]
