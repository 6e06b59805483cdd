"""What changed between two written ledgers, found without reading the days that agree.

Each ledger has a small table of checksums beside it, one per day and summed up
by month.  Months that differ are searched for days that differ, and only those
days' postings are read and compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.ledger_store import LEDGER_SCHEMA, read_ledger, read_written

#: What makes a posting.  Ids and balances follow from all postings before, so they are not compared.
POSTING = ["day", "payer_id", "receiver_id", "amount", "label"]

SUMS_SCHEMA = "n_postings long, checksum decimal(38,0), day date, month date"


def write_sums(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> None:
    """Bring the checksums of the ledger under ``path`` up to date for days that were just written.

    Checksums do not depend on the order of rows.  A day whose postings are all
    gone gets a checksum of zero.
    """
    days = read_written(spark, f"{path}/ledger", LEDGER_SCHEMA).where(F.col("day").between(F.lit(start), F.lit(end)))
    # Hashes pass over nulls, so where they stand is hashed too.  A sum tells repeated postings apart, unlike an exclusive or.
    posting = F.xxhash64(*POSTING, *(F.isnull(c) for c in POSTING)).cast("decimal(20,0)")
    checksum = F.sum(F.when(F.col("transaction_id").isNotNull(), posting).otherwise(0))
    sums = days.groupBy("day").agg(F.count("transaction_id").alias("n_postings"), checksum.cast("decimal(38,0)").alias("checksum"))
    writer = sums.withColumn("month", F.trunc("day", "month")).repartition(1).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("month", "day").parquet(f"{path}/sums")


def differing_days(spark: SparkSession, before: str, after: str) -> list[dt.date]:
    """Days whose postings differ between the ledgers under two folders; at most one value per calendar day."""

    def differing(level: str, within: list[dt.date] | None) -> list[dt.date]:
        sides = []
        for path, sign in ((before, -1), (after, 1)):
            sums = read_written(spark, f"{path}/sums", SUMS_SCHEMA)
            sums = sums if within is None else sums.where(F.col("month").isin(within))
            sides.append(sums.select(F.col(level).cast("date").alias("at"), *((F.col(c) * sign).alias(c) for c in ("n_postings", "checksum"))))
        # Differences of a month's days could only cancel out by chance of the hashes.
        total = sides[0].unionByName(sides[1]).groupBy("at").agg(F.sum("n_postings").alias("n"), F.sum("checksum").alias("sum"))
        return sorted(r["at"] for r in total.where("n != 0 OR sum != 0").collect())

    months = differing("month", None)
    return differing("day", months) if months else []


def changed_postings(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Postings that only one of two ledgers has: ``day, payer_id, receiver_id, amount, label, change``.

    ``change`` is how many more of equal postings the later ledger has, negative
    for those that are gone.  A posting with another amount shows as one gone and
    one new.
    """
    days = differing_days(spark, before, after)
    within = F.col("day").isin(days) if days else F.lit(False)
    signed = lambda path, sign: read_ledger(spark, f"{path}/ledger").where(within).select(*POSTING, F.lit(sign).alias("sign"))
    total = signed(before, -1).unionByName(signed(after, 1)).groupBy(*POSTING).agg(F.sum("sign").alias("change"))
    return total.where("change != 0")
