"""Scheduling: the calendar, performance days and sponsor due dates.

A run is an inclusive range of days.  Spark would plan ``day BETWEEN start
AND end`` against a calendar as a nested-loop join, so runs are expanded with
``explode(sequence(...))`` after clipping them to the horizon: a narrow,
per-row operation with no shuffle, and ranges wholly outside the horizon are
filtered before they are expanded (the filter reaches the Parquet scan).

Recurring pledges are expanded the same way: each pledge produces its
candidate due days by adding whole months to its anchor, and candidates that
``add_months`` clamped to a shorter month are dropped.  No calendar join is
needed and the work per pledge is bounded by the number of months in the
horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon

BOOKING_COLUMNS = (
    "host_id",
    "company_id",
    "show_id",
    "date_start",
    "date_end",
    "travel_cost",
    "staging_cost",
    "daily_fee",
)


def performance_days(bookings: DataFrame, horizon: Horizon) -> DataFrame:
    """One row per valid booking and day it plays within the horizon.

    ``first_day`` marks the run's own first day (not the horizon's) and
    ``run_days`` counts the whole run, never clipped, because staging is owed
    for all of it.
    """
    start, end = F.lit(horizon.start), F.lit(horizon.end)
    live = bookings.where(
        F.col("date_start").isNotNull()
        & F.col("date_end").isNotNull()
        & (F.col("date_end") >= F.col("date_start"))
        & (F.col("date_end") >= start)
        & (F.col("date_start") <= end)
    )
    days = F.explode(F.sequence(F.greatest("date_start", start), F.least("date_end", end))).alias("day")
    return live.select(*BOOKING_COLUMNS, days).select(
        "host_id",
        "company_id",
        "show_id",
        "date_start",
        "date_end",
        "day",
        (F.col("day") == F.col("date_start")).alias("first_day"),
        (F.datediff("date_end", "date_start") + 1).cast("int").alias("run_days"),
        "travel_cost",
        "staging_cost",
        "daily_fee",
    )


def active_days(performances: DataFrame) -> DataFrame:
    """Days with at least one performance, and how many."""
    return performances.groupBy("day").agg(F.count(F.lit(1)).alias("n_performances"))


def normalised_type(col="donation_type"):
    """Pledge type upper-cased with trailing spaces removed; leading spaces stay."""
    return F.upper(F.rtrim(F.col(col)))


RECURRENCE_MONTHS = {"MONTHLY": 1, "YEARLY": 12}


def sponsor_due_dates(sponsors: DataFrame, horizon: Horizon, literal: bool = False) -> DataFrame:
    """One row per pledge and day it falls due within the horizon.

    SINGLE is due on its anchor date.  MONTHLY is due every month on the
    anchor's day of month, YEARLY every year on its month and day; months or
    years without that day are skipped (a 29 February anchor pays in leap
    years only).  Recurrences start at the anchor; with ``literal`` they have
    no start and also fall due before it.  Other types never fall due.
    """
    start, end = F.lit(horizon.start), F.lit(horizon.end)
    kind = normalised_type()
    base = sponsors.where(F.col("anchor_date").isNotNull()).withColumn("_type", kind)

    single = base.where((F.col("_type") == "SINGLE") & F.col("anchor_date").between(start, end)).withColumn(
        "day", F.col("anchor_date")
    )

    step = F.when(F.col("_type") == "MONTHLY", F.lit(1)).otherwise(F.lit(12))
    # Whole steps from the anchor to the horizon's edges, widened by one on
    # each side; exact bounds are applied after the candidates are built.
    lo = F.floor(F.months_between(start, F.col("anchor_date")) / step).cast("int") - 1
    hi = F.ceil(F.months_between(end, F.col("anchor_date")) / step).cast("int") + 1
    if not literal:
        lo = F.greatest(lo, F.lit(0))
    recurring = (
        base.where(F.col("_type").isin(*RECURRENCE_MONTHS))
        .where(hi >= lo)
        .withColumn("_k", F.explode(F.sequence(lo, hi)))
        .withColumn("day", F.add_months(F.col("anchor_date"), F.col("_k") * step))
        .where(F.dayofmonth("day") == F.dayofmonth("anchor_date"))
        .where(F.col("day").between(start, end))
    )
    if not literal:
        recurring = recurring.where(F.col("day") >= F.col("anchor_date"))

    return single.unionByName(recurring.drop("_k")).select(
        "sponsor_id", "theatre_id", "day", F.col("_type").alias("donation_type"), "amount"
    )


def unpaid_pledges(sponsors: DataFrame, due: DataFrame) -> DataFrame:
    """Valid pledges with no due day in the horizon, and why."""
    kind = normalised_type()
    never = sponsors.join(due.select("sponsor_id").distinct(), "sponsor_id", "left_anti")
    reason = (
        F.when(kind.isNull() | ~kind.isin("SINGLE", "MONTHLY", "YEARLY"), F.lit("unknown_type"))
        .when(F.col("anchor_date").isNull(), F.lit("null_anchor"))
        .otherwise(F.lit("no_due_day"))
    )
    return never.select("sponsor_id", "theatre_id", "donation_type", "anchor_date", reason.alias("reason"))
