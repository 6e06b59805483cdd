"""Overdraft alerts while a day is still open, withdrawn if the day turns out otherwise.

Each batch of sales goes into a sales store kept by day.  Days that can get no
more timely sales are settled for good, from the state that the days before left.
The open days after them are settled provisionally from the sales so far, and the
alerts that follow are compared with those that stand.  A batch reads the sales of
days it closes or that are still open, however long the stream has run, and
no sale ids are held in streaming state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.plans.settlement import Settlement, SettlementState
from encore.sources.ledger_store import load_state, read_written, save_state
from encore.sources.sales_store import merge_sales, read_sales
from encore.sources.tables import Tables

ALERT_SCHEMA = "theatre_id long, day date, status string, balance decimal(18,2)"

RAISED, CONFIRMED, WITHDRAWN = "raised", "confirmed", "withdrawn"

DAY = dt.timedelta(days=1)


def overdrawn_days(s: Settlement, threshold) -> DataFrame:
    """``theatre_id, day, balance``: days on which a balance falls to the threshold, and how low it gets."""
    limit = F.lit(threshold)
    fell = (F.col("balance") <= limit) & (F.col("balance") - F.col("delta") > limit)
    return s.balanced_legs.where(fell).groupBy("theatre_id", "day").agg(F.min("balance").alias("balance"))


class OpenDayWatch:
    """``foreachBatch`` handler that raises, confirms and withdraws alerts.

    Under ``out_dir`` it keeps the sales store (``sales_store``) and, by batch id,
    ``alerts`` (what changed), ``standing`` (provisional alerts after the batch),
    ``state`` (the settlement of closed days) and ``progress``, written last.  A
    replayed batch starts from what the one before it left and writes the same.
    """

    def __init__(self, tables: Tables, out_dir: str, horizon: Horizon, lateness_days: int = 1, threshold=0):
        self.tables, self.out, self.horizon = tables, out_dir.rstrip("/"), horizon
        self.lateness, self.threshold = dt.timedelta(days=lateness_days), threshold

    def path(self, name: str, batch_id: int | None = None) -> str:
        return f"{self.out}/{name}" + ("" if batch_id is None else f"/batch_id={batch_id}")

    def settle(self, spark: SparkSession, first: dt.date, last: dt.date, state: SettlementState | None) -> Settlement | None:
        """The days ``first`` to ``last`` within the horizon, from the sales stored so far."""
        if min(last, self.horizon.end) < first:
            return None
        days = Horizon(first, min(last, self.horizon.end))
        return Settlement(self.tables.with_sales(read_sales(spark, self.path("sales_store"), days)), days, state=state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_sales(batch, self.path("sales_store"))
        progress = read_written(spark, self.path("progress"), "batch_id long, newest date, through date, state_id long")
        prev = progress.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        newest = batch.agg(F.max(F.col("ts")).cast("long")).first()[0]  # seconds
        newest = max((d for d in (prev and prev["newest"], newest and dt.date(1970, 1, 1) + dt.timedelta(seconds=newest)) if d), default=None)
        if newest is None:
            return
        through = prev["through"] if prev else self.horizon.start - DAY
        state_id = prev["state_id"] if prev else None
        state = None if state_id is None else load_state(spark, self.path("state", state_id))

        # A day is closed when a sale was made later than its end by more than the lateness.
        closing = self.settle(spark, through + DAY, newest - self.lateness - DAY, state)
        found = spark.createDataFrame([], "theatre_id long, day date, balance decimal(18,2), final boolean")
        if closing:
            save_state(closing, self.path("state", batch_id))
            through, state_id = closing.horizon.end, batch_id
            state = load_state(spark, self.path("state", batch_id))
            found = found.unionByName(overdrawn_days(closing, self.threshold).withColumn("final", F.lit(True)))
        still_open = self.settle(spark, through + DAY, newest, state)
        if still_open:
            found = found.unionByName(overdrawn_days(still_open, self.threshold).withColumn("final", F.lit(False)))
        found = found.checkpoint()

        standing = read_written(spark, self.path("standing"), "batch_id long, theatre_id long, day date, before decimal(18,2)")
        standing = standing.where(F.col("batch_id") == (prev["batch_id"] if prev else -1)).select("theatre_id", "day", "before")
        status = (
            F.when(F.col("final"), CONFIRMED).when(F.col("balance").isNull(), WITHDRAWN).when(F.col("before").isNull(), RAISED)
        )
        changes = found.join(standing, ["theatre_id", "day"], "full").withColumn("status", status).where("status IS NOT NULL")
        changes = changes.select("theatre_id", "day", "status", F.coalesce("balance", "before").alias("balance"))
        changes.write.mode("overwrite").parquet(self.path("alerts", batch_id))
        left = found.where("NOT final").select("theatre_id", "day", F.col("balance").alias("before"))
        left.write.mode("overwrite").parquet(self.path("standing", batch_id))
        done = spark.createDataFrame([(newest, through, state_id)], "newest date, through date, state_id long")
        done.write.mode("overwrite").parquet(self.path("progress", batch_id))


def run_overdraft_watch(sales: DataFrame, watch: OpenDayWatch, checkpoint_dir: str, once: bool = True):
    """Feed a stream of delivered sales to ``watch``; returns the started query."""
    writer = sales.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if once else writer).start()
