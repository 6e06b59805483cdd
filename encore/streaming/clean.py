"""The clean sales table: each sale once, from its earliest delivery.

A ``foreachBatch`` upsert: within a batch the earliest received copy of each
sale is kept, and sales already in the table from earlier batches are left
out.  The feed arrives in ``received_at`` order, so the copy kept is the
earliest overall.  Rows are written under the batch id and the lookup reads
only earlier batches, so a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import utc_day
from encore.sources.validate import collapse_sales
from encore.sources.ledger_store import read_written

CLEAN_COLUMNS = ["sale_id", "show_id", "ticket_date", "ts", "first_received_at", "day", "quantity", "channel"]

CLEAN_SCHEMA = (
    "sale_id long, show_id long, ticket_date date, ts timestamp, first_received_at timestamp, day date, "
    "quantity int, channel string"
)


class SalesUpserter:
    """``foreachBatch`` handler inserting sales not yet in the clean table."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        first = collapse_sales(batch)
        # Only the id column of earlier batches is read.
        known = read_written(spark, self.out, f"batch_id long, {CLEAN_SCHEMA}").where(F.col("batch_id") < batch_id)
        first = first.join(known.select("sale_id"), "sale_id", "left_anti")
        first.select(
            "sale_id",
            "show_id",
            "ticket_date",
            "ts",
            F.col("received_at").alias("first_received_at"),
            utc_day("ts").alias("day"),
            "quantity",
            "channel",
        ).write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")


def run_clean_sales(sales: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True):
    """Upsert the sales stream into the clean table; returns the query."""
    writer = sales.writeStream.foreachBatch(SalesUpserter(out_dir)).option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, out_dir, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def clean_sales_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table as a stream of the sales that each batch added.

    An empty part makes sure that there is a folder to stream before the first sale.
    """
    spark.createDataFrame([], CLEAN_SCHEMA).write.mode("ignore").parquet(f"{out_dir}/batch_id=-1")
    return spark.readStream.schema(f"{CLEAN_SCHEMA}, batch_id long").parquet(out_dir).select(*CLEAN_COLUMNS)
