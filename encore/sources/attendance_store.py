"""Attendance kept as one quantile sketch per venue and month.

A sketch has a bounded size however many days or venues feed it, and sketches
merge.  So the quantiles of any span of months come from a few small rows, and
neither sales nor ticket-days are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.sources.ledger_store import read_written

#: Size parameter of the sketches: ranks are off by less than 1 % of the values, merged or not.
SKETCH_SIZE = 800

SCHEMA = "host_id long, n_days long, sketch binary, month date"


def write_attendance(occupancy: DataFrame, path: str) -> None:
    """Replace the months that ``occupancy`` (``host_id, day, seats_sold``) covers, and no others.

    A month is replaced as a whole, so pass all of its days.
    """
    sketches = occupancy.groupBy("host_id", F.trunc("day", "month").alias("month")).agg(
        F.count("seats_sold").alias("n_days"), F.kll_sketch_agg_bigint("seats_sold", SKETCH_SIZE).alias("sketch")
    )
    writer = sketches.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(path)


def attendance(spark: SparkSession, path: str, horizon: Horizon) -> DataFrame:
    """Median and 90th percentile of seats sold per day at each venue, by quarter and over all months of the horizon.

    Returns ``host_id, quarter, n_days, p50, p90``; ``quarter`` is null in the
    rows over all months.  Only partitions of the horizon's months are read.
    """
    first = horizon.start.replace(day=1)
    months = read_written(spark, path, SCHEMA).where(F.col("month").between(F.lit(first), F.lit(horizon.end)))
    months = months.withColumn("quarter", F.trunc("month", "quarter"))
    host, quarter = F.col("host_id"), F.col("quarter")
    merged = months.groupingSets([[host, quarter], [host]], host, quarter).agg(
        F.sum("n_days").alias("n_days"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )
    at = lambda rank: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
    return merged.select("host_id", "quarter", "n_days", at(0.5).alias("p50"), at(0.9).alias("p90"))
