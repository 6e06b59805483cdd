"""Per-ticket daily sales totals, emitted once each day closes.

Each sale is counted once by ``sale_id`` (the deduplication state holds the
ids seen), then summed per ticket class and UTC day in a one-day tumbling
window.  The watermark trails the greatest sale time by the lateness, and in
append mode a day is emitted once the watermark passes its end, never
again; a sale already behind the watermark when it arrives is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.dates import utc_day

DEFAULT_LATENESS = "1 day"


def _day_rows(sales: DataFrame, markers: bool) -> DataFrame:
    quantity = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    if not markers:
        return sales.select("show_id", "ticket_date", "ts", quantity.alias("quantity"), F.lit(False).alias("is_marker"))
    # Every sale also feeds one row per day that marks the day as having
    # closed, so a consumer learns which days closed in a batch.
    both = F.explode(
        F.array(
            F.struct(F.col("show_id"), F.col("ticket_date"), quantity.alias("quantity"), F.lit(False).alias("is_marker")),
            F.struct(
                F.lit(None).cast("long").alias("show_id"),
                F.lit(None).cast("date").alias("ticket_date"),
                F.lit(0).cast("long").alias("quantity"),
                F.lit(True).alias("is_marker"),
            ),
        )
    ).alias("_row")
    return sales.select("ts", both).select("_row.show_id", "_row.ticket_date", "ts", "_row.quantity", "_row.is_marker")


def closed_daily_sales(sales: DataFrame, lateness: str = DEFAULT_LATENESS, markers: bool = False) -> DataFrame:
    """Tickets sold per ``(show_id, ticket_date, day)``, one row per closed day.

    With ``markers`` each closed day with any sale also yields one row with
    ``is_marker`` true and null ticket keys.
    """
    counted = sales.where(F.col("ts").isNotNull()).withWatermark("ts", lateness).dropDuplicates(["sale_id"])
    totals = (
        _day_rows(counted, markers)
        .groupBy(F.window("ts", "1 day").alias("_w"), "show_id", "ticket_date", "is_marker")
        .agg(F.sum("quantity").cast("long").alias("sold"))
        .select("show_id", "ticket_date", utc_day(F.col("_w.start")).alias("day"), "sold", "is_marker")
    )
    return totals if markers else totals.drop("is_marker")


def run_daily_sales(sales: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS, once: bool = True):
    """Append closed days to a Parquet table; the file sink's log makes it exactly once.

    ``once`` works off what has arrived and stops (``availableNow``);
    otherwise the query keeps running.  Returns the started query.
    """
    writer = (
        closed_daily_sales(sales, lateness)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
