"""Ticketing: ticket-days, daily and cumulative sales, dynamic prices, ticket state.

A ticket class is a show's tickets for one event date.  It is on sale on
every day its show plays anywhere, whatever its own date, which gives one
*ticket-day* per ticket and playing day.  Per ticket-day the recorded sales
are totalled, a running total is kept and the price is set from occupancy
and days to the event.

Shuffles: performances are reduced to one row per (show, day) before they
meet the tickets, sales are pre-aggregated per (show, ticket date, day)
before they meet the ticket-days, and the running total is a window per
ticket whose partitions hold at most one row per horizon day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.dates import utc_day, utc_midnight
from encore.functions.horizon import Horizon
from encore.functions.pricing import price_tier, tier_price

TICKET_KEY = ["show_id", "ticket_date"]
TICKET_DAY_KEY = ["show_id", "ticket_date", "day"]


def show_days(performances: DataFrame) -> DataFrame:
    """One row per show and playing day: the chosen performance and the count.

    The chosen performance is the lowest in ``(date_start, host_id,
    company_id)``; more than one performance marks a clash.
    """
    chosen = F.min(F.struct("date_start", "host_id", "company_id")).alias("_chosen")
    return performances.groupBy("show_id", "day").agg(chosen, F.count(F.lit(1)).alias("n_performances")).select(
        "show_id",
        "day",
        F.col("_chosen.host_id").alias("host_id"),
        F.col("_chosen.company_id").alias("company_id"),
        "n_performances",
    )


def ticket_days(tickets: DataFrame, performances: DataFrame, theatres: DataFrame, literal: bool = False) -> DataFrame:
    """Every valid ticket on every day its show plays, with host, company and capacity.

    By default capacity is the chosen host's.  With ``literal`` the capacity
    is looked up by treating the show id as a theatre id, and shows whose id
    is no theatre's have no ticket-days at all.
    """
    per_day = show_days(performances)
    joined = tickets.select(*TICKET_KEY, "price").join(per_day, "show_id")
    seats = theatres.select("theatre_id", "capacity")
    if literal:
        joined = joined.join(seats, joined["show_id"] == seats["theatre_id"], "inner")
    else:
        joined = joined.join(seats, joined["host_id"] == seats["theatre_id"], "left")
    return joined.select(
        "show_id",
        "ticket_date",
        "day",
        "host_id",
        "company_id",
        "capacity",
        F.datediff("ticket_date", "day").alias("days_to_event"),
        "n_performances",
        "price",
    )


TICKET_DAY_COLUMNS = [
    "show_id",
    "ticket_date",
    "day",
    "host_id",
    "company_id",
    "capacity",
    "days_to_event",
    "n_performances",
]


def sales_by_ticket_day(sales: DataFrame, horizon: Horizon) -> DataFrame:
    """Tickets sold per (show, ticket date, UTC day) within the horizon.

    ``sales`` has one row per sale.  Null quantities count as 0, refunds are
    negative.  The aggregate is partial on the map side.
    """
    lo = utc_midnight(horizon.start)
    hi = utc_midnight(horizon.end + dt.timedelta(days=1))
    return (
        sales.where((F.col("ts") >= lo) & (F.col("ts") < hi))
        .withColumn("day", utc_day("ts"))
        .groupBy(*TICKET_DAY_KEY)
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("sold"))
    )


def added_up(sales: DataFrame, *apart: Column) -> DataFrame:
    """``sales`` with those of one ticket and day added up, which settle as the single ones do.

    Sales that differ in one of ``apart`` stay apart.
    """
    keys = [*TICKET_KEY, utc_day("ts").alias("_day"), *[c.alias(f"_apart{i}") for i, c in enumerate(apart)]]
    return sales.groupBy(*keys).agg(
        F.min("ts").alias("ts"),
        F.min("received_at").alias("received_at"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("quantity"),
    ).select(*TICKET_KEY, "ts", "received_at", "quantity")


def daily_sales(ticket_day_rows: DataFrame, sales: DataFrame, horizon: Horizon) -> DataFrame:
    """``sold_today`` per ticket-day; 0 when nothing sold.  Unmatched sales are ignored.

    The ticket-day columns are carried along for the pricing steps.
    """
    sold = sales_by_ticket_day(sales, horizon)
    return ticket_day_rows.join(sold, TICKET_DAY_KEY, "left").withColumn(
        "sold_today", F.coalesce(F.col("sold"), F.lit(0)).cast("long")
    ).drop("sold")


def cumulative_sales(daily: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Running total per ticket, today included.

    ``opening`` optionally carries ``sold_total`` per ticket from an earlier
    period, so a settlement can resume where another stopped.
    """
    w = Window.partitionBy(*TICKET_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("sold_today").over(w)
    if opening is not None:
        daily = daily.join(
            opening.select(*TICKET_KEY, F.col("sold_total").alias("_opening_total")), TICKET_KEY, "left"
        )
        running = running + F.coalesce(F.col("_opening_total"), F.lit(0))
    return daily.withColumn("sold_total", running.cast("long")).drop("_opening_total")


def dynamic_price(cumulative: DataFrame) -> DataFrame:
    """Reprice each ticket-day by occupancy and days to the event.

    Discounts start from the list price, so they never compound; today's
    sales count before the price is set.
    """
    tier = price_tier(F.col("days_to_event"), F.col("capacity"), F.col("sold_total"))
    return cumulative.withColumn("tier", tier).withColumn("reduced_price", tier_price(F.col("tier"), F.col("price")))


PRICED_COLUMNS = [
    "show_id",
    "ticket_date",
    "day",
    "days_to_event",
    "capacity",
    "sold_today",
    "sold_total",
    "tier",
    "reduced_price",
]


def ticket_state(tickets: DataFrame, priced: DataFrame, as_of=None, previous: DataFrame | None = None) -> DataFrame:
    """Each ticket's latest price and counters as of a day.

    Takes the ticket's latest priced ticket-day on or before ``as_of``.  A
    ticket never on sale keeps its list price and zero counters, or the
    ``previous`` state when resuming from an earlier period.
    """
    rows = priced if as_of is None else priced.where(F.col("day") <= F.lit(as_of))
    latest = rows.groupBy(*TICKET_KEY).agg(
        F.max_by(F.struct("reduced_price", "sold_total", "sold_today", "day"), "day").alias("_last")
    )
    out = tickets.select(*TICKET_KEY, "price").join(latest, TICKET_KEY, "left")
    if previous is not None:
        out = out.join(
            previous.select(
                *TICKET_KEY,
                F.col("reduced_price").alias("_p_price"),
                F.col("sold_total").alias("_p_total"),
                F.col("sold_today").alias("_p_today"),
                F.col("last_day").alias("_p_day"),
            ),
            TICKET_KEY,
            "left",
        )
        default_price, default_total, default_today, default_day = (
            F.coalesce("_p_price", "price"),
            F.coalesce(F.col("_p_total"), F.lit(0)),
            F.coalesce(F.col("_p_today"), F.lit(0)),
            F.col("_p_day"),
        )
    else:
        default_price, default_total, default_today, default_day = (
            F.col("price"),
            F.lit(0),
            F.lit(0),
            F.lit(None).cast("date"),
        )
    has = F.col("_last").isNotNull()
    return out.select(
        *TICKET_KEY,
        "price",
        F.when(has, F.col("_last.reduced_price")).otherwise(default_price).alias("reduced_price"),
        F.when(has, F.col("_last.sold_total")).otherwise(default_total).cast("long").alias("sold_total"),
        F.when(has, F.col("_last.sold_today")).otherwise(default_today).cast("long").alias("sold_today"),
        F.when(has, F.col("_last.day")).otherwise(default_day).alias("last_day"),
    )
