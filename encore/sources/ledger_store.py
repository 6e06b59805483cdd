"""The written ledger and the state a settlement saves.

The ledger is Parquet partitioned by ``day``.  Writes use dynamic partition
overwrite, so rewriting some days replaces exactly those days and leaves the
others untouched, and rerunning a write gives the same table.  Reads with
day bounds prune partitions.

Saved state, next to the ledger, lets a later run resume: closing budgets,
ticket state and a one-row marker with the last id and the last settled day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ledger import LEDGER_COLUMNS
from encore.plans.settlement import Settlement, SettlementState


LEDGER_SCHEMA = (
    "transaction_id long, day date, payer_id long, receiver_id long, "
    "balance decimal(18,2), amount decimal(18,2), label string"
)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a job wrote.  One without rows or files yet is an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if any(sign in str(err) for sign in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "Unable to infer schema")):
            return spark.createDataFrame([], schema)
        raise


def write_ledger(ledger: DataFrame, path: str, start: dt.date, end: dt.date) -> None:
    """Write the ledger of ``start`` to ``end``, replacing those days and no others.

    A day that was written before and has no postings any more is replaced by a
    marker row without id, which readers skip, as a write only replaces days it
    has rows for.

    Rows are range-partitioned on ``transaction_id``, which grows with the
    day, so each task writes a contiguous run of days and a busy day is
    split across tasks instead of landing in one.
    """
    spark = ledger.sparkSession
    rows = ledger.select(*LEDGER_COLUMNS)
    before = read_written(spark, path, LEDGER_SCHEMA).where(F.col("day").between(F.lit(start), F.lit(end)))
    # At most one value per day of the horizon.
    days = [r["day"] for r in before.select("day").distinct().collect()]
    if days:
        old = spark.createDataFrame([(d,) for d in days], "day date")
        gone = old.join(rows.select("day").distinct(), "day", "left_anti")
        rows = rows.unionByName(gone, allowMissingColumns=True)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        rows.repartitionByRange(n, "transaction_id")
        .sortWithinPartitions("transaction_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The written ledger, optionally between two days (inclusive)."""
    df = read_written(spark, path, LEDGER_SCHEMA).where(F.col("transaction_id").isNotNull())
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return df.select(*LEDGER_COLUMNS)


def save_state(settlement: Settlement, path: str) -> None:
    """Save closing budgets, ticket state and the last id used for a later resume.

    Ids have no gaps, so the last one follows from the number of postings, and
    state can be saved without numbering them.
    """
    budgets = settlement.closing_budgets()
    budgets.select("theatre_id", "opening_budget", "closing_budget").write.mode("overwrite").parquet(f"{path}/budgets")
    settlement.ticket_state().write.mode("overwrite").parquet(f"{path}/tickets")
    last = (F.count("*") + settlement.start_id - 1).cast("long").alias("last_id")
    marker = settlement.movements.agg(last).select("last_id", F.lit(settlement.horizon.end).alias("through"))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{path}/marker")


def load_state(spark: SparkSession, path: str, last_id: int | None = None) -> SettlementState:
    """Read saved state; the marker is a single row, read on the driver."""
    marker = spark.read.parquet(f"{path}/marker").first()
    through = marker["through"]
    if isinstance(through, dt.datetime):
        through = through.date()
    return SettlementState(
        budgets=spark.read.parquet(f"{path}/budgets"),
        tickets=spark.read.parquet(f"{path}/tickets"),
        last_id=int(marker["last_id"]) if last_id is None else last_id,
        through=through,
    )


def last_state_before(spark: SparkSession, path: str, day: dt.date) -> dt.date | None:
    """The last day before ``day`` that a settlement saved its state for."""
    marker = read_written(spark, f"{path}/*/marker", "last_id long, through date")
    return marker.where(F.col("through") < F.lit(day)).agg(F.max("through")).first()[0]
