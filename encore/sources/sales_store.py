"""Ticket sales kept by day: each sale once, brought up to date by merging new deliveries.

The store has two Parquet tables:

``sales``
    One row per sale, its copy received first, partitioned by the UTC day it was
    made on.  A settlement of some days reads those partitions alone.
``index``
    Which day each sale is on, added to by every merge.  An earlier copy of a
    sale may turn up later with another day; the index tells where the old row
    lies, so no merge has to search all days.  It is sorted by sale id, and as
    ids mostly grow with time, a merge skips most of it by row-group bounds.

A merge reads and rewrites only days on which something may change.  It can be
repeated: one that was cut short is completed by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import utc_day
from encore.functions.horizon import Horizon
from encore.session import checkpoint_root
from encore.sources.ledger_store import read_written
from encore.sources.schemas import typed_schema
from encore.sources.validate import collapse_sales, typed

SALES_COLUMNS = [f.name for f in typed_schema("ticket_sales").fields]
SALES_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in typed_schema("ticket_sales").fields) + ", day date"
INDEX_SCHEMA = "sale_id long, day date"


def stored_sales(spark: SparkSession, path: str) -> DataFrame:
    """All stored sales with their ``day``."""
    rows = read_written(spark, f"{path}/sales", SALES_SCHEMA)
    return rows.where("sale_id IS NOT NULL").select(*SALES_COLUMNS, F.col("day").cast("date").alias("day"))


def read_sales(spark: SparkSession, path: str, horizon: Horizon) -> DataFrame:
    """Sales made within the horizon, in the form of validated ``ticket_sales``.

    Only the horizon's day partitions are read.
    """
    within = F.col("day").between(F.lit(horizon.start), F.lit(horizon.end))
    return stored_sales(spark, path).where(within).select(*SALES_COLUMNS)


def on_days(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    return rows.where(F.col("day").isin(days) if days else F.lit(False))


def days_of(rows: DataFrame) -> list[dt.date]:
    """The distinct days of a table, one value per calendar day at most."""
    return sorted(r["day"] for r in rows.select("day").distinct().collect())


def merge_sales(deliveries: DataFrame, path: str) -> DataFrame:
    """Merge delivered ``ticket_sales`` rows into the store and return what changed by day.

    A sale is stored by its copy received first.  An earlier copy replaces a
    stored one and moves the sale if its day differs; later copies and repeats
    change nothing.  However the feed is split and in whatever order its parts
    are merged, the store ends up the same.  Rows without ``sale_id`` or ``ts``
    belong to no day and are left out.

    Returns ``day, sales_before, sales_after, tickets_before, tickets_after`` for
    each day with changed rows.  Days without a change keep their files.
    """
    spark = deliveries.sparkSession
    checkpoint_root(spark)
    dated = typed(deliveries, "ticket_sales").where("sale_id IS NOT NULL AND ts IS NOT NULL")
    new = collapse_sales(dated).withColumn("day", utc_day("ts")).checkpoint()
    ids = new.agg(F.min("sale_id").alias("low"), F.max("sale_id").alias("high")).first()
    known = read_written(spark, f"{path}/index", INDEX_SCHEMA).where(F.col("sale_id").between(F.lit(ids["low"]), F.lit(ids["high"])))
    known = known.join(new.select("sale_id"), "sale_id", "left_semi").distinct().checkpoint()

    stored = on_days(stored_sales(spark, path), sorted({*days_of(known), *days_of(new)}))
    stored = stored.join(new.select("sale_id"), "sale_id", "left_semi")
    first = collapse_sales(stored.unionByName(new).drop("day")).withColumn("day", utc_day("ts")).checkpoint()
    sign = lambda rows, n: rows.select(*new.columns, F.lit(n).alias("sign"))
    changes = sign(first, 1).unionByName(sign(stored, -1)).groupBy(*new.columns).agg(F.sum("sign").alias("sign"))
    changes = changes.where("sign != 0").checkpoint()

    days = days_of(changes)
    before = on_days(stored_sales(spark, path), days)
    tickets = lambda weight: F.sum(weight * F.coalesce("quantity", F.lit(0)))
    report = (
        sign(before, 1).withColumn("old", F.lit(1))
        .unionByName(changes.withColumn("old", F.lit(0)))
        .groupBy("day")
        .agg(
            F.sum("old").cast("long").alias("sales_before"),
            F.sum("sign").cast("long").alias("sales_after"),
            tickets(F.col("old")).cast("long").alias("tickets_before"),
            tickets(F.col("sign")).cast("long").alias("tickets_after"),
        )
        .checkpoint()
    )
    if days:
        gone, come = changes.where("sign < 0").select("sale_id", "day"), changes.where("sign > 0").drop("sign")
        # A day left without sales is replaced by a row without id, as a write only replaces days it has rows for.
        empty = report.where("sales_after = 0").select("day")
        kept = before.join(gone, ["sale_id", "day"], "left_anti").unionByName(come).unionByName(empty, allowMissingColumns=True)
        write_days(kept, f"{path}/sales")
    added = first.select("sale_id", "day").join(known, ["sale_id", "day"], "left_anti").checkpoint()
    if not added.isEmpty():
        added.repartitionByRange("sale_id").sortWithinPartitions("sale_id").write.mode("append").parquet(f"{path}/index")
    return report


def write_days(rows: DataFrame, path: str) -> None:
    """Replace the days that ``rows`` hold and no others; a busy day is split over several files."""
    n = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (
        rows.repartitionByRange(n, "day", "sale_id")
        .sortWithinPartitions("day", "show_id", "ticket_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
