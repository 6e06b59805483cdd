"""The validated inputs every settlement job starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.sources.raw import RawTables
from encore.sources.validate import Validated, validate


@dataclass(frozen=True)
class Tables:
    """Valid rows of the inputs; ``sales`` is the feed with one row per sale."""

    theatres: DataFrame
    shows: DataFrame
    productions: DataFrame
    bookings: DataFrame
    tickets: DataFrame
    sponsors: DataFrame
    sales: DataFrame

    @classmethod
    def from_validated(cls, validated: Validated) -> "Tables":
        v = validated.valid
        return cls(
            theatres=v["theatres"],
            shows=v["shows"],
            productions=v["productions"],
            bookings=v["bookings"],
            tickets=v["tickets"],
            sponsors=v["sponsors"],
            sales=v["ticket_sales"],
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Read the raw tables under ``data_dir`` and keep their valid rows."""
        return cls.from_validated(validate(RawTables.read(spark, data_dir)))

    def with_sales(self, sales: DataFrame) -> "Tables":
        return Tables(self.theatres, self.shows, self.productions, self.bookings, self.tickets, self.sponsors, sales)
