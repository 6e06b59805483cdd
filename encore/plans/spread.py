"""Insolvency that spreads: hosts that cannot pay staging drag their guests down.

A theatre is insolvent from the first day on which it pays something with a
balance at or below a threshold.  From the next day on it pays no staging, which
lowers its guests' balances and can make them insolvent too.

Nothing else in a settlement depends on that, so the ledger is settled once.
Each round then takes the days of insolvency found so far, works out the staging
that was missed because of them, and finds the days again.  A theatre's day
depends on earlier days alone, so every round settles at least one more day for
good and the rounds end; in practice they are as many as the longest chain of
theatres that drag one another down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.money import MONEY, zero
from encore.plans.settlement import Settlement
from encore.session import checkpoint_root


def paying_moments(s: Settlement) -> DataFrame:
    """``theatre_id, day, after_travel, lowest``: the lowest balance at which each theatre pays.

    A day has two moments, as staging is received after travel is paid.
    """
    paying = s.balanced_legs.where("side = 'pay'").withColumn("after_travel", F.col("step") > 1)
    return paying.groupBy("theatre_id", "day", "after_travel").agg(F.min("balance").alias("lowest"))


def missed_staging(staging: DataFrame, insolvent: DataFrame) -> DataFrame:
    """``theatre_id, day, missed``: staging not received from hosts insolvent since an earlier day."""
    hosts = insolvent.select(F.col("theatre_id").alias("payer_id"), "insolvent_day")
    unpaid = staging.join(hosts, "payer_id").where("day > insolvent_day")
    return unpaid.groupBy(F.col("receiver_id").alias("theatre_id"), "day").agg(F.sum("amount").cast(MONEY).alias("missed"))


def days_of_insolvency(moments: DataFrame, missed: DataFrame, threshold) -> DataFrame:
    """``theatre_id, insolvent_day`` once the missed staging is taken off every later balance."""
    rows = moments.unionByName(missed.withColumn("after_travel", F.lit(True)), allowMissingColumns=True)
    # A theatre has a few rows per day of the horizon at most.
    so_far = Window.partitionBy("theatre_id").orderBy("day", "after_travel").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("lowest") - F.coalesce(F.sum("missed").over(so_far), F.lit(0))
    return rows.withColumn("left", left).where(F.col("left") <= F.lit(threshold)).groupBy("theatre_id").agg(F.min("day").alias("insolvent_day"))


def insolvency_spread(s: Settlement, threshold) -> DataFrame:
    """Theatres that become insolvent when insolvent hosts stop paying staging.

    Returns ``theatre_id, insolvent_day, alone_day, unpaid_staging``: the day, the
    day it would have been if everyone paid (null if never), and the staging that
    the theatre went without over the horizon.
    """
    checkpoint_root(s.tables.theatres.sparkSession)
    moments = paying_moments(s).checkpoint()
    staging = s.staging.where("receiver_id IS NOT NULL").groupBy("payer_id", "receiver_id", "day").agg(F.sum("amount").alias("amount"))
    staging = staging.join(s.opening.select(F.col("theatre_id").alias("payer_id")), "payer_id", "left_semi").checkpoint()
    nothing = staging.limit(0).select(F.col("payer_id").alias("theatre_id"), "day", F.lit(0).cast(MONEY).alias("missed"))
    alone = insolvent = days_of_insolvency(moments, nothing, threshold).checkpoint()
    while True:
        missed = missed_staging(staging, insolvent)
        found = days_of_insolvency(moments, missed, threshold).checkpoint()
        if found.join(insolvent, ["theatre_id", "insolvent_day"], "left_anti").isEmpty():
            break
        insolvent = found
    unpaid = missed.groupBy("theatre_id").agg(F.sum("missed").alias("unpaid"))
    return (
        found.join(alone.withColumnRenamed("insolvent_day", "alone_day"), "theatre_id", "left")
        .join(unpaid, "theatre_id", "left")
        .select("theatre_id", "insolvent_day", "alone_day", F.coalesce("unpaid", zero()).cast(MONEY).alias("unpaid_staging"))
    )
