"""Every version of the ledger through later settlements, to be read as of any past moment.

Each settlement run adds one folder to a log and changes no other.  It holds the
rows that the run gave new values, a closing entry for each earlier version that
it replaced or dropped, and a row without id that marks the run.  A version's end is looked up when reading, so
nothing written is ever deleted or rewritten by a later run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import utc_midnight
from encore.operators.ledger import LEDGER_COLUMNS
from encore.sources.ledger_store import LEDGER_SCHEMA, read_written

LOG_SCHEMA = f"{LEDGER_SCHEMA}, known_from timestamp, known_to timestamp, run date"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, LOG_SCHEMA)


def versions(log: DataFrame) -> DataFrame:
    """One row per ledger row and version: the ledger's columns, ``known_from`` and ``known_to``."""
    log = log.where("transaction_id IS NOT NULL")
    ends = log.where("known_to IS NOT NULL").select("transaction_id", "known_from", "known_to")
    opened = log.where("known_to IS NULL").drop("known_to", "run")
    return opened.join(ends, ["transaction_id", "known_from"], "left").select(*LEDGER_COLUMNS, "known_from", "known_to")


def as_known(spark: SparkSession, path: str, at: dt.date) -> DataFrame:
    """The ledger as it was known at midnight UTC starting the day ``at``."""
    moment = utc_midnight(at)
    current = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    # Runs after that moment are not read.
    return versions(read_log(spark, path).where(F.col("run") <= F.lit(at))).where(current).select(*LEDGER_COLUMNS)


def add_run(ledger: DataFrame, path: str, run: dt.date) -> None:
    """Record ``ledger`` as what the settlement at midnight UTC starting ``run`` found.

    Runs are added in order of time.  Repeating the latest replaces its own
    entries; repeating an earlier one changes nothing.
    """
    spark = ledger.sparkSession
    runs = {r["run"] for r in read_log(spark, path).select("run").distinct().collect()}  # one per settlement
    if any(run < r for r in runs):
        if run in runs:
            return
        raise ValueError(f"the ledger was settled after {run} already")
    before = versions(read_log(spark, path).where(F.col("run") < F.lit(run))).where("known_to IS NULL")
    values = F.struct(*LEDGER_COLUMNS[1:])
    old = before.select("transaction_id", "known_from", values.alias("old"))
    both = old.join(ledger.select("transaction_id", values.alias("new")), "transaction_id", "full")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    entry = lambda side, start, end: F.when(
        F.col(side).isNotNull(), F.struct(F.col(side).alias("values"), start.alias("known_from"), end.alias("known_to"))
    )
    now, never = utc_midnight(run), F.lit(None).cast("timestamp")
    entries = F.explode(F.array_compact(F.array(entry("old", F.col("known_from"), now), entry("new", now, never))))
    log = changed.select("transaction_id", entries.alias("e")).select("transaction_id", "e.values.*", "e.known_from", "e.known_to")
    log = log.unionByName(spark.range(1).select(now.alias("known_from")), allowMissingColumns=True)
    log.select(*LEDGER_COLUMNS, "known_from", "known_to").write.mode("overwrite").parquet(f"{path}/run={run.isoformat()}")
