"""Typed reads of the raw input tables.

Each table is one Parquet file or folder named after it under a data folder.
Columns are selected and cast to a fixed schema, so a file that carries extra
columns or wider types still reads the same way, and the scan reads only the
columns the job needs (Catalyst prunes the rest).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.schemas import RAW_SCHEMAS, TABLES


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table, cast to its fixed schema."""
    schema = RAW_SCHEMAS[table]
    df = spark.read.parquet(table_path(data_dir, table))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The seven raw inputs, as read."""

    theatres: DataFrame
    shows: DataFrame
    productions: DataFrame
    bookings: DataFrame
    tickets: DataFrame
    sponsors: DataFrame
    ticket_sales: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(**{name: read_raw(spark, data_dir, name) for name in TABLES})

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
