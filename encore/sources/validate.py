"""Typed load and validation of the raw inputs.

Order of work, per table:

1. cast to the typed schema (money to ``decimal(18,2)``, half up to cents);
2. collapse exact repeated rows to one, and collapse sales redelivered under
   one ``sale_id`` to their earliest received copy;
3. reject each remaining row for the first reason that holds: ``null_key``,
   ``repeated_key`` (every row sharing a key that must be unique),
   ``bad_dates`` (bookings with a missing date or ending before they start),
   ``null_money`` (money that settlement needs is missing).

Everything downstream works on the valid rows only.  Rejected rows are kept
as a quarantine with their table and reason so they can be fixed at source.

Repeated keys are found by counting rows per key and joining the counts back
rather than with a window, so a key carried by a huge number of rows is
pre-aggregated map-side and split by adaptive skew handling instead of
landing in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.raw import RawTables
from encore.sources.schemas import KEYS, REQUIRED_MONEY, TABLES, UNIQUE_KEYS, typed_schema

REASONS = ("null_key", "repeated_key", "bad_dates", "null_money")


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast a raw table to its typed schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed_schema(table).fields])


def collapse_sales(sales: DataFrame) -> DataFrame:
    """One row per ``sale_id``: the copy received first.

    Ties on ``received_at`` between differing copies resolve by the smallest
    row, so the result never depends on partitioning.  Few sales have copies,
    so rows are dealt by sale first: aggregating before that would sort whole
    files in memory and hardly drop a row.
    """
    rest = [c for c in sales.columns if c not in ("sale_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_first")
    return sales.repartition("sale_id").groupBy("sale_id").agg(first).select("sale_id", *[F.col(f"_first.{c}").alias(c) for c in sales.columns if c != "sale_id"])


def collapse(df: DataFrame, table: str) -> DataFrame:
    """Exact repeats collapse to one row; sales also collapse by ``sale_id``.

    For sales one aggregation does both, since exact copies of a sale share
    its id and its earliest copy.
    """
    return collapse_sales(df) if table == "ticket_sales" else df.dropDuplicates()


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def classify(df: DataFrame, table: str) -> DataFrame:
    """Add ``reason``: why the row is rejected, or null when it is valid."""
    checks: list[tuple[str, Column]] = []
    if table in KEYS:
        checks.append(("null_key", _any_null(KEYS[table])))
    if table in UNIQUE_KEYS:
        key = list(UNIQUE_KEYS[table])
        counts = df.where(~_any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
        df = df.join(counts, key, "left")
        checks.append(("repeated_key", F.coalesce(F.col("_key_rows"), F.lit(0)) > 1))
    if table == "bookings":
        checks.append(
            ("bad_dates", F.col("date_start").isNull() | F.col("date_end").isNull() | (F.col("date_end") < F.col("date_start")))
        )
    if table in REQUIRED_MONEY:
        checks.append(("null_money", _any_null(REQUIRED_MONEY[table])))
    reason = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    out = df.withColumn("reason", reason)
    return out.drop("_key_rows") if "_key_rows" in out.columns else out


@dataclass(frozen=True)
class Validated:
    """Valid rows of every table, and the rejected rows with their reason."""

    valid: dict
    rejected: dict

    def rejection_counts(self) -> DataFrame:
        """One row per table and reason with at least one rejected row."""
        parts = [
            rej.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "reason", "n_rows"
            )
            for name, rej in self.rejected.items()
        ]
        return reduce(DataFrame.unionByName, parts)

    def quarantine(self) -> DataFrame:
        """Rejected rows of all tables in one frame: table, reason and the row as JSON."""
        parts = [
            rej.select(
                F.lit(name).alias("table_name"),
                "reason",
                F.to_json(F.struct(*[c for c in rej.columns if c != "reason"])).alias("row"),
            )
            for name, rej in self.rejected.items()
        ]
        return reduce(DataFrame.unionByName, parts)


def validate(raw: RawTables) -> Validated:
    valid, rejected = {}, {}
    for name in TABLES:
        df = collapse(typed(raw.get(name), name), name)
        if name in KEYS or name in UNIQUE_KEYS or name in REQUIRED_MONEY:
            classified = classify(df, name)
            valid[name] = classified.where(F.col("reason").isNull()).select(*df.columns)
            rejected[name] = classified.where(F.col("reason").isNotNull()).select(*df.columns, "reason")
        else:
            valid[name] = df
    return Validated(valid, rejected)


def write_validated(spark: SparkSession, validated: Validated, out_dir: str) -> None:
    """Write each valid table, and the quarantine partitioned by table."""
    for name, df in validated.valid.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/valid/{name}")
    validated.quarantine().write.mode("overwrite").partitionBy("table_name").parquet(f"{out_dir}/quarantine")
