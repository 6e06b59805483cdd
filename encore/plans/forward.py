"""Settlement past the last known sale, with expected demand in place of sales.

Only what is known on the last day with sales may enter.  Demand for a ticket
depends on how far its event is away and on how well its show sells.  So each
later ticket-day gets the mean of its phase, times the show's own factor: what
the show sold against what its phases would have given.  Shows with little
history are drawn towards the average by a prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.operators.ticketing import TICKET_DAY_KEY, TICKET_KEY
from encore.plans.settlement import Settlement

#: Average ticket-days of sales that the prior of a show's factor weighs.
PRIOR_TICKET_DAYS = 10


def phase(days_to_event: Column) -> Column:
    """-1 after the event, else the four-week periods left to it, three at most."""
    return F.when(days_to_event < 0, -1).otherwise(F.least(F.floor(days_to_event / 28), F.lit(3))).cast("int")


def expected_demand(known: DataFrame, later: DataFrame) -> DataFrame:
    """``show_id, ticket_date, day, expected``: mean tickets sold per later ticket-day, never negative.

    ``known`` holds past ticket-days with ``sold_today``, ``later`` the ones to
    predict.  A phase without history takes the overall mean; without any
    history nothing is expected.
    """
    known = known.select("show_id", phase(F.col("days_to_event")).alias("phase"), "sold_today")
    totals = known.groupBy("show_id", "phase").agg(F.sum("sold_today").alias("sold"), F.count("*").alias("n"))
    # One row per phase: five at most.
    means = totals.groupBy("phase").agg((F.sum("sold") / F.sum("n")).alias("phase_mean"))
    overall = float(totals.agg(F.sum("sold") / F.sum("n")).first()[0] or 0.0)
    prior = F.lit(max(overall, 1e-9) * PRIOR_TICKET_DAYS)
    factors = (
        totals.join(F.broadcast(means), "phase")
        .groupBy("show_id")
        .agg(((F.sum("sold") + prior) / (F.sum(F.col("n") * F.greatest("phase_mean", F.lit(0.0))) + prior)).alias("factor"))
    )
    expected = F.coalesce("phase_mean", F.lit(overall)) * F.coalesce("factor", F.lit(1.0))
    return (
        later.withColumn("phase", phase(F.col("days_to_event")))
        .join(F.broadcast(means), "phase", "left")
        .join(factors, "show_id", "left")
        .select(*TICKET_DAY_KEY, F.greatest(expected, F.lit(0.0)).alias("expected"))
    )


def as_sales(demand: DataFrame) -> DataFrame:
    """Expected demand as whole tickets sold: one sale per ticket-day.

    Rounding the running total of a ticket instead of each day keeps its sum.
    """
    upto = Window.partitionBy(*TICKET_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.round(F.sum("expected").over(upto)).cast("long")
    by_ticket = Window.partitionBy(*TICKET_KEY).orderBy("day")
    counted = demand.withColumn("total", total)
    return counted.select(
        *TICKET_KEY,
        F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("ts"),
        (F.col("total") - F.coalesce(F.lag("total").over(by_ticket), F.lit(0))).alias("quantity"),
    )


def projection(later: Settlement, threshold=0) -> DataFrame:
    """Per valid theatre, how a projected settlement moves its budget and when it is first overdrawn.

    A theatre is overdrawn on a day on which it pays and its balance is at or
    below ``threshold``.
    """
    tickets = F.col("step") == 4
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(18,2)")
    moved = later.balanced_legs.groupBy("theatre_id").agg(
        F.sum(F.when(~tickets, F.col("delta"))).alias("other"),
        F.count_if(tickets).alias("ticket_days"),
        F.sum(F.when(tickets, F.col("delta"))).alias("income"),
        F.min(F.when((F.col("side") == "pay") & (F.col("balance") <= F.lit(threshold)), F.col("day"))).alias("first_overdraft"),
    )
    return (
        later.opening.join(moved, "theatre_id", "left")
        .select(
            "theatre_id",
            F.col("opening_budget").alias("known_budget"),
            money(F.col("other")).alias("other_net"),
            F.coalesce("ticket_days", F.lit(0)).cast("long").alias("ticket_days"),
            money(F.col("income")).alias("ticket_income"),
            "first_overdraft",
        )
        .withColumn("projected_budget", money(F.col("known_budget") + F.col("other_net") + F.col("ticket_income")))
        .select("theatre_id", "known_budget", "other_net", "ticket_days", "ticket_income", "projected_budget", "first_overdraft")
    )
