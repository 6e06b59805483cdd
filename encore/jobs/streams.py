"""Streaming jobs over the live sales feed.

Each job streams the sales files found in a feed folder (by default the
data folder itself), works off what has arrived with an ``availableNow``
trigger, and returns the table it wrote.  Checkpoints and tables go to a
fresh folder under the session's shared work folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs.common import horizon_of
from encore.session import new_run_dir
from encore.sources.ledger_store import read_ledger, read_written
from encore.sources.tables import Tables
from encore.streaming.clean import clean_sales_stream, clean_sales_table, run_clean_sales
from encore.streaming.daily import DEFAULT_LATENESS, run_daily_sales
from encore.streaming.feed import SALES_FILES, sales_stream
from encore.streaming.rushes import RUSH_SCHEMA, run_sales_rushes
from encore.streaming.settle import COUNT_COLUMNS, run_live_settlement
from encore.streaming.watch import ALERT_SCHEMA, OpenDayWatch, run_overdraft_watch


def _feed(spark: SparkSession, data_dir: str, feed_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
    return sales_stream(spark, feed_dir or data_dir, SALES_FILES, max_files_per_trigger)


def stream_clean_sales(spark: SparkSession, data_dir: str, feed_dir=None, out_dir=None, max_files_per_trigger=None) -> DataFrame:
    """The sales feed upserted by ``sale_id`` into a table holding each sale once."""
    out = out_dir or new_run_dir(spark, "stream_clean_sales")
    run_clean_sales(_feed(spark, data_dir, feed_dir, max_files_per_trigger), f"{out}/clean", f"{out}/checkpoint").awaitTermination()
    return clean_sales_table(spark, f"{out}/clean")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, lateness: str = DEFAULT_LATENESS, feed_dir=None, out_dir=None, max_files_per_trigger=None
) -> DataFrame:
    """Per-ticket daily totals appended once each day closes under the watermark."""
    out = out_dir or new_run_dir(spark, "stream_daily_sales")
    sales = _feed(spark, data_dir, feed_dir, max_files_per_trigger)
    run_daily_sales(sales, f"{out}/daily", f"{out}/checkpoint", lateness).awaitTermination()
    return read_written(spark, f"{out}/daily", "show_id long, ticket_date date, day date, sold long").select(*COUNT_COLUMNS)


def live_settlement(
    spark: SparkSession, data_dir: str, start=None, end=None, lateness=DEFAULT_LATENESS, feed_dir=None, out_dir=None, max_files_per_trigger=None,
    threshold=0,
):
    """Run live settlement of the streamed sales against the valid tables of ``data_dir``."""
    out = out_dir or new_run_dir(spark, "live_settlement")
    sales = _feed(spark, data_dir, feed_dir, max_files_per_trigger)
    return run_live_settlement(Tables.load(spark, data_dir), sales, f"{out}/tables", f"{out}/checkpoint", lateness, horizon_of(start, end), threshold)


def stream_reprice(spark: SparkSession, data_dir: str, start=None, end=None, lateness=DEFAULT_LATENESS, **kw) -> DataFrame:
    """Ticket counters and reduced prices as of the last closed day."""
    settler = live_settlement(spark, data_dir, start, end, lateness, **kw)
    state = settler.ticket_state(spark)
    if state is None:
        return Tables.load(spark, data_dir).tickets.select(
            "show_id", "ticket_date", "price", F.col("price").alias("reduced_price"),
            F.lit(0).cast("long").alias("sold_total"), F.lit(0).cast("long").alias("sold_today"), F.lit(None).cast("date").alias("last_day"),
        )
    return state.select("show_id", "ticket_date", "price", "reduced_price", "sold_total", "sold_today", "last_day")


def stream_ticket_postings(spark: SparkSession, data_dir: str, start=None, end=None, lateness=DEFAULT_LATENESS, **kw) -> DataFrame:
    """Ticket revenue postings of every closed day, appended as days close."""
    settler = live_settlement(spark, data_dir, start, end, lateness, **kw)
    schema = "day date, show_id long, ticket_date date, receiver_id long, amount decimal(18,2)"
    return read_written(spark, settler.path("ticket_postings"), schema).select("day", "show_id", "ticket_date", "receiver_id", "amount")


def stream_overdraft_alerts(
    spark: SparkSession, data_dir: str, start=None, end=None, lateness_days: int = 1, threshold=0, feed_dir=None, out_dir=None,
    max_files_per_trigger=None,
) -> DataFrame:
    """Days on which a theatre's balance falls to ``threshold`` or below, told while the day is open.

    Returns every change in order of ``batch_id``: an alert is ``raised`` by the
    batch of sales that shows it, ``withdrawn`` if later sales or the closed day
    say otherwise, and ``confirmed`` when its day closes.
    """
    out = out_dir or new_run_dir(spark, "stream_overdraft_alerts")
    watch = OpenDayWatch(Tables.load(spark, data_dir), f"{out}/tables", horizon_of(start, end), lateness_days, threshold)
    run_overdraft_watch(_feed(spark, data_dir, feed_dir, max_files_per_trigger), watch, f"{out}/checkpoint").awaitTermination()
    return read_written(spark, watch.path("alerts"), f"batch_id long, {ALERT_SCHEMA}").select(
        "theatre_id", "day", F.col("batch_id").cast("long").alias("batch_id"), "status", "balance"
    )


def stream_sales_rushes(
    spark: SparkSession, data_dir: str, gap: str = "30 minutes", min_tickets: int = 20, lateness: str = DEFAULT_LATENESS, feed_dir=None,
    out_dir=None, max_files_per_trigger=None,
) -> DataFrame:
    """Stretches in which a show sells at least ``min_tickets`` without a pause longer than ``gap``.

    The feed first goes into the clean sales table, so each sale counts once, by
    the copy received first, without a memory of all sale ids in the stream.
    """
    out = out_dir or new_run_dir(spark, "stream_sales_rushes")
    stream_clean_sales(spark, data_dir, feed_dir, f"{out}/sales", max_files_per_trigger)
    clean = clean_sales_stream(spark, f"{out}/sales/clean")
    run_sales_rushes(clean, f"{out}/rushes", f"{out}/checkpoint", gap, min_tickets, lateness).awaitTermination()
    return read_written(spark, f"{out}/rushes", RUSH_SCHEMA).select("show_id", "rush_start", "rush_end", "n_sales", "tickets")


def stream_ledger(
    spark: SparkSession, data_dir: str, start=None, end=None, lateness=DEFAULT_LATENESS, feed_dir=None, out_dir=None, max_files_per_trigger=None
) -> DataFrame:
    """The full ledger, kept as the sales feed closes day after day.

    The feed first goes into the clean sales table, which keeps the copy of
    each sale that was received first; settlement streams from that table.
    """
    out = out_dir or new_run_dir(spark, "stream_ledger")
    stream_clean_sales(spark, data_dir, feed_dir, f"{out}/sales", max_files_per_trigger)
    clean = clean_sales_stream(spark, f"{out}/sales/clean")
    settler = run_live_settlement(
        Tables.load(spark, data_dir), clean, f"{out}/tables", f"{out}/checkpoint", lateness, horizon_of(start, end), with_ledger=True
    )
    return read_ledger(spark, settler.path("ledger"))
