"""Corrections of ticket revenue for sales received after their day had closed.

A day closes some days after its end.  Its ticket revenue was then posted from
the sales known at that moment; later ones change the tickets sold that day and
the running total, and with it the price, of the days after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.dates import utc_day
from encore.operators import ticketing as K
from encore.operators.postings import ticket_postings


def late_totals(ticket_days: DataFrame, sales: DataFrame, lateness_days: int) -> DataFrame:
    """Tickets per ticket-day that were unknown when it closed, and the first day that closed knowing them.

    Day ``d`` closes at midnight UTC, ``lateness_days`` after its end; a sale
    received at that instant is late.
    """
    known = F.date_sub(utc_day("received_at"), lateness_days)
    return (
        sales.withColumn("day", utc_day("ts"))
        .withColumn("known_from", known)
        .where(F.col("known_from") > F.col("day"))
        .groupBy(*K.TICKET_DAY_KEY, "known_from")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("late"))
        .join(ticket_days.select(*K.TICKET_DAY_KEY), K.TICKET_DAY_KEY, "left_semi")
    )


def as_closed(priced: DataFrame, late: DataFrame) -> DataFrame:
    """Ticket-days of tickets with late sales, counted and priced from what was known at each close."""
    moved = F.explode(F.array(
        F.struct("day", (-F.col("late")).alias("change")), F.struct(F.col("known_from").alias("day"), F.col("late").alias("change"))
    ))
    changes = late.select(*K.TICKET_KEY, moved.alias("_m")).select(*K.TICKET_KEY, "_m.day", "_m.change")
    changes = changes.groupBy(*K.TICKET_DAY_KEY).agg(F.sum("change").alias("change"))
    today = late.groupBy(*K.TICKET_DAY_KEY).agg(F.sum("late").alias("late_today"))

    rows = priced.drop("tier", "reduced_price").join(late.select(*K.TICKET_KEY).distinct(), K.TICKET_KEY, "left_semi")
    rows = rows.join(today, K.TICKET_DAY_KEY, "left").withColumn("is_ticket_day", F.lit(True))
    # A ticket has a row per day of the horizon and per day of a change at most.
    so_far = Window.partitionBy(*K.TICKET_KEY).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        rows.unionByName(changes, allowMissingColumns=True)
        .withColumn("shift", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
        .where("is_ticket_day")
        .withColumn("sold_today", F.col("sold_today") - F.coalesce("late_today", F.lit(0)))
        .withColumn("sold_total", F.col("sold_total") + F.col("shift"))
    )
    return K.dynamic_price(counted.drop("change", "shift", "late_today", "is_ticket_day"))


def revenue_corrections(priced: DataFrame, sales: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Ticket postings whose amount at the close differs from the final one, with the difference."""
    closed = as_closed(priced, late_totals(priced, sales, lateness_days))
    closed = ticket_postings(closed).select(*K.TICKET_DAY_KEY, F.col("amount").alias("closed_amount"))
    final = ticket_postings(priced).select(*K.TICKET_DAY_KEY, "receiver_id", F.col("amount").alias("final_amount"))
    return (
        final.join(closed, K.TICKET_DAY_KEY)
        .where(F.col("final_amount") != F.col("closed_amount"))
        .select(
            "day", "show_id", "ticket_date", "receiver_id", "closed_amount", "final_amount",
            (F.col("final_amount") - F.col("closed_amount")).cast("decimal(18,2)").alias("correction"),
        )
    )
