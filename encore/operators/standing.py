"""The value that stood at some moment, and with it the price at each ticket sale.

A plain join on "latest one before" compares every point with every earlier
change.  Here points and changes of a key are put in one order and each point
takes the last change seen, which needs one sort and no comparison of pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.dates import utc_day, utc_midnight
from encore.functions.horizon import Horizon
from encore.functions.money import MONEY
from encore.operators.ticketing import TICKET_DAY_KEY, TICKET_KEY


def last_before(points: DataFrame, changes: DataFrame, keys: list[str], at: str) -> DataFrame:
    """``points`` with the columns of the latest of ``changes`` strictly before each, by key.

    Both have the ``keys`` and the column ``at``, an integer or date; ``changes``
    has one row per key and ``at``.  Points without an earlier change get nulls.
    """
    values = [c for c in changes.columns if c not in keys and c != at]
    change = changes.select(*keys, at, F.struct(F.col(at).alias("_at"), *values).alias("_change"))
    # At one moment points come first, so that a change there does not count for them.
    order = Window.partitionBy(*keys).orderBy(at, F.col("_change").isNotNull())
    seen = F.last("_change", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = points.withColumn("_point", F.lit(True)).unionByName(change, allowMissingColumns=True)
    found = both.withColumn("_seen", seen).where("_point")
    return found.select(*points.columns, F.col("_seen._at").alias(f"{at}_set"), *[F.col(f"_seen.{v}").alias(v) for v in values])


def standing_prices(tickets: DataFrame, priced: DataFrame, sales: DataFrame, horizon: Horizon) -> DataFrame:
    """Each sale of a known ticket within the horizon, with the price that stood and the one it was settled at.

    A day's reduced price is set at the midnight that ends the day and stands
    until the next one; before the first, the list price does.  So all sales of a
    ticket on one day have one price, and prices are looked up once per ticket
    and day with sales: a popular ticket has no more of them than days.
    """
    lo, hi = utc_midnight(horizon.start), utc_midnight(horizon.end + dt.timedelta(days=1))
    made = sales.where((F.col("ts") >= lo) & (F.col("ts") < hi)).withColumn("day", utc_day("ts"))
    days = made.select(*TICKET_DAY_KEY).distinct().join(tickets.select(*TICKET_KEY, "price"), TICKET_KEY)
    prices = priced.select(*TICKET_DAY_KEY, "reduced_price")
    standing = last_before(days, prices, TICKET_KEY, "day").select(
        *TICKET_DAY_KEY,
        F.coalesce("reduced_price", "price").cast(MONEY).alias("standing_price"),
        F.col("day_set").alias("price_day"),
    )
    standing = standing.join(prices.withColumnRenamed("reduced_price", "billed_price"), TICKET_DAY_KEY, "left")
    return made.join(standing, TICKET_DAY_KEY).select(
        "sale_id", "show_id", "ticket_date", "ts", "quantity", "standing_price", "price_day", "billed_price"
    )
