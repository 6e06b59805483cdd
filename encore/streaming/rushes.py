"""Sales rushes: stretches in which a show sells many tickets without a longer pause.

Stretches are session windows per show.  A late sale can lengthen one or join
two; a stretch is written once, when the watermark shows that no timely sale can
touch it any more, and its state goes then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUSH_SCHEMA = "show_id long, rush_start timestamp, rush_end timestamp, n_sales long, tickets long"


def sales_rushes(sales: DataFrame, gap: str, min_tickets: int, lateness: str) -> DataFrame:
    """Rushes among ``sales``, a stream or table with one row per sale.

    A pause of exactly ``gap`` does not end a stretch.
    """
    # A session ends before its last sale plus the gap, so the gap is a moment longer.
    session = F.session_window("ts", f"{gap} 1 microsecond").alias("session")
    return (
        sales.where("ts IS NOT NULL")
        .withWatermark("ts", lateness)
        .groupBy("show_id", session)
        .agg(
            F.min("ts").alias("rush_start"),
            F.max("ts").alias("rush_end"),
            F.count("*").alias("n_sales"),
            F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("tickets"),
        )
        .where(F.col("tickets") >= min_tickets)
        .drop("session")
    )


def run_sales_rushes(sales: DataFrame, out_dir: str, checkpoint_dir: str, gap: str, min_tickets: int, lateness: str, once: bool = True):
    """Append each closed rush once to a Parquet table; returns the started query."""
    writer = sales_rushes(sales, gap, min_tickets, lateness).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer).start()
