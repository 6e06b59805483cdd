"""Live settlement: reprice tickets, post revenue and watch balances as days close.

The closed-day totals of the sales stream (with day markers) feed a
``foreachBatch`` handler.  Each batch that closes new days settles exactly
those days, resuming from the state the previous batch saved: ticket
counters and prices, closing budgets and the last transaction id.  Every
output is written under its batch id and a one-row progress record is
written last, so a replayed batch reads the same previous state and
overwrites its own outputs with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.plans.settlement import Settlement
from encore.sources.ledger_store import load_state, read_written, save_state
from encore.sources.tables import Tables
from encore.streaming.daily import DEFAULT_LATENESS, closed_daily_sales

COUNT_COLUMNS = ["show_id", "ticket_date", "day", "sold"]


def overdraft_alerts(balanced_legs: DataFrame, threshold=0) -> DataFrame:
    """Legs after which a theatre's balance reaches ``threshold`` or below, having been above it.

    A row filter on the balance before and after each leg: no window and no
    shuffle beyond what the balances already took.
    """
    limit = F.lit(threshold)
    before = F.col("balance") - F.col("delta")
    return balanced_legs.where((F.col("balance") <= limit) & (before > limit)).select(
        "theatre_id", "day", "step", "transaction_id", "delta", "balance"
    )


def closed_through(watermark: str) -> dt.date:
    """The last day whose end (next midnight UTC) is at or before a watermark."""
    instant = dt.datetime.fromisoformat(watermark.replace("Z", "+00:00"))
    return instant.date() - dt.timedelta(days=1)


class ClosedDaySettler:
    """``foreachBatch`` handler settling the days each batch closes.

    Tables written under ``out_dir``, each partitioned by ``batch_id``:
    ``daily`` (closed-day totals), ``ticket_postings``, ``alerts``,
    ``state`` (saved settlement state), ``progress`` (the last day settled)
    and, if ``with_ledger`` is set, ``ledger`` (all five steps, also by day).
    """

    def __init__(self, tables: Tables, out_dir: str, horizon: Horizon | None = None, threshold=0, with_ledger: bool = False):
        self.tables = tables
        self.out = out_dir.rstrip("/")
        self.horizon = horizon or Horizon()
        self.threshold = threshold
        self.with_ledger = with_ledger
        self.query = None  # the streaming query that feeds this handler, once started

    def path(self, name: str, batch_id: int | None = None) -> str:
        root = f"{self.out}/{name}"
        return root if batch_id is None else f"{root}/batch_id={batch_id}"

    def previous(self, spark: SparkSession, batch_id: int):
        """The progress row of the latest batch before ``batch_id``, if any."""
        progress = read_written(spark, self.path("progress"), "batch_id long, through date")
        return progress.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            newest = batch.where(F.col("is_marker")).agg(F.max("day")).first()[0]
            if newest is None:
                return
            counts = batch.where(~F.col("is_marker")).select(*COUNT_COLUMNS)
            counts.write.mode("overwrite").parquet(self.path("daily", batch_id))
            self.settle_through(batch.sparkSession, counts, newest, batch_id)
        finally:
            batch.unpersist()

    def settle_through(self, spark: SparkSession, counts: DataFrame, newest: dt.date, batch_id: int) -> None:
        """Settle the days after the previous batch's last one through ``newest``."""
        prev = self.previous(spark, batch_id)
        start = self.horizon.start if prev is None else prev["through"] + dt.timedelta(days=1)
        end = min(newest, self.horizon.end)
        if end < start:
            return
        state = None if prev is None else load_state(spark, self.path("state", prev["batch_id"]))
        # Closed-day totals stand in for the sales of their day.
        sales = counts.where(F.col("day").between(F.lit(start), F.lit(end))).select(
            "show_id", "ticket_date", F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("ts"), F.col("sold").alias("quantity")
        )
        s = Settlement(self.tables.with_sales(sales), Horizon(start, end), state=state)
        s.ticket_postings.select("day", "show_id", "ticket_date", "receiver_id", "amount").write.mode("overwrite").parquet(
            self.path("ticket_postings", batch_id)
        )
        overdraft_alerts(s.numbered_legs, self.threshold).write.mode("overwrite").parquet(self.path("alerts", batch_id))
        if self.with_ledger:
            # Only this batch's folder is replaced when the batch is replayed, whatever days it holds.
            s.ledger().write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(
                self.path("ledger", batch_id)
            )
        save_state(s, self.path("state", batch_id))
        spark.range(1).select(F.lit(end).alias("through")).write.mode("overwrite").parquet(self.path("progress", batch_id))

    def close_out(self, spark: SparkSession, watermark: str | None, last_batch_id: int) -> None:
        """Settle closed days that had no sales at all after the stream stops.

        Such days close without a marker; the final watermark shows them.
        The outputs go under the next batch id, which a restarted stream
        recomputes from the same previous state.
        """
        if not watermark:
            return
        empty = spark.createDataFrame([], "show_id long, ticket_date date, day date, sold long")
        self.settle_through(spark, empty, closed_through(watermark), last_batch_id + 1)

    def ticket_state(self, spark: SparkSession) -> DataFrame | None:
        """Ticket state saved by the latest batch."""
        last = self.previous(spark, 1 << 62)
        return None if last is None else spark.read.parquet(f"{self.path('state', last['batch_id'])}/tickets")


def run_live_settlement(
    tables: Tables,
    sales: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = DEFAULT_LATENESS,
    horizon: Horizon | None = None,
    threshold=0,
    once: bool = True,
    with_ledger: bool = False,
) -> ClosedDaySettler:
    """Run live settlement over a sales stream.

    With ``once`` the query works off what has arrived, stops, and settles
    any trailing closed days without sales; otherwise it keeps
    running, and the settler's ``query`` stops or awaits it.
    """
    settler = ClosedDaySettler(tables, out_dir, horizon, threshold, with_ledger)
    writer = (
        closed_daily_sales(sales, lateness, markers=True)
        .writeStream.foreachBatch(settler)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if not once:
        settler.query = writer.start()
        return settler
    settler.query = query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    progress = query.lastProgress
    if progress is not None:
        settler.close_out(sales.sparkSession, (progress.get("eventTime") or {}).get("watermark"), progress["batchId"])
    return settler
