"""Clearing of mutual debts with fewer transfers than there are theatres.

Debts are laid end to end on one line and claims on another of the same length.
Wherever a debtor's stretch lies over a creditor's, that debtor pays that
creditor.  Both lines are cut where either has an end, so the transfers follow
from one sorted list of ends and no pair is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.money import MONEY
from encore.session import checkpoint_root


def positions(payments: DataFrame) -> DataFrame:
    """``theatre_id, position``: received minus paid, where it is not zero."""
    sides = F.explode(F.array(
        F.struct(F.col("receiver_id").alias("theatre_id"), F.col("amount").alias("change")),
        F.struct(F.col("payer_id").alias("theatre_id"), (-F.col("amount")).cast(MONEY).alias("change")),
    ))
    moved = payments.where("receiver_id IS NOT NULL").select(sides.alias("s")).groupBy("s.theatre_id")
    return moved.agg(F.sum("s.change").cast(MONEY).alias("position")).where("position != 0")


def in_order(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` sorted over all partitions, with the number of each row's ``part``."""
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(by).withColumn("part", F.spark_partition_id()).checkpoint()


def running_total(rows: DataFrame, by: str, value: Column) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` up to each row in the order of ``by``.

    Each part adds up its own rows; one sum per part carries over to the next.
    """
    ordered = in_order(rows.withColumn("value", value), by)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ordered.groupBy("part").agg(F.sum("value").alias("of_part"))
    carried = carried.select("part", F.coalesce(F.sum("of_part").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("part").orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = (F.col("carried") + F.sum("value").over(within)).cast("decimal(28,2)")
    return ordered.join(F.broadcast(carried), "part").withColumn("total", total).drop("part", "value", "carried")


def transfers(positions: DataFrame) -> DataFrame:
    """``payer_id, receiver_id, amount``: who pays whom so that every position is met."""
    owed = running_total(positions.where("position < 0"), "theatre_id", -F.col("position"))
    due = running_total(positions.where("position > 0"), "theatre_id", F.col("position"))
    ends = owed.select("total", F.col("theatre_id").alias("payer_id")).unionByName(
        due.select("total", F.col("theatre_id").alias("receiver_id")), allowMissingColumns=True
    )
    # Where both lines end at one point, it closes a stretch of each.
    ends = in_order(ends.groupBy("total").agg(F.max("payer_id").alias("payer_id"), F.max("receiver_id").alias("receiver_id")), "total")

    # A stretch belongs to the next end on its line, in this part or a later one.
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("total"))).alias(c)
    parts = ends.groupBy("part").agg(first("payer_id"), first("receiver_id"), F.max("total").alias("last"))
    # Windows run from the last row to the first: frames that grow cost one step a row, frames that shrink start over at each.
    downward = Window.orderBy(F.desc("part"))
    later = downward.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "part",
        F.last("payer_id", ignorenulls=True).over(later).alias("next_payer"),
        F.last("receiver_id", ignorenulls=True).over(later).alias("next_receiver"),
        F.coalesce(F.lead("last").over(downward), F.lit(0)).alias("begin"),
    )
    here = Window.partitionBy("part").orderBy(F.desc("total"))
    onward = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begin = F.coalesce(F.lead("total").over(here), "begin")
    return ends.join(F.broadcast(carried), "part").select(
        F.coalesce(F.last("payer_id", ignorenulls=True).over(onward), "next_payer").alias("payer_id"),
        F.coalesce(F.last("receiver_id", ignorenulls=True).over(onward), "next_receiver").alias("receiver_id"),
        (F.col("total") - begin).cast(MONEY).alias("amount"),
    )
