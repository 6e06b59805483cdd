"""Audit jobs over the raw and validated inputs.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file
per input table, and returns the offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import horizon_of
from encore.operators import integrity as V
from encore.operators.schedule import performance_days
from encore.session import new_run_dir
from encore.sources.ledger_store import read_written
from encore.sources.raw import RawTables, read_raw
from encore.sources.tables import Tables
from encore.sources.validate import validate, write_validated


def load_validate_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of the seven tables; writes the valid rows and a quarantine.

    Returns one row per table and reason with the number of rejected rows,
    read back from the written quarantine.
    """
    out = out_dir or new_run_dir(spark, "load_validate_inputs")
    validated = validate(RawTables.read(spark, data_dir))
    write_validated(spark, validated, out)
    quarantine = read_written(spark, f"{out}/quarantine", "table_name string, reason string, row string")
    return quarantine.groupBy("table_name", "reason").count().withColumnRenamed("count", "n_rows")


def _key_violations(spark: SparkSession, data_dir: str, table: str, key) -> DataFrame:
    return V.key_violations(read_raw(spark, data_dir, table), list(key))


def key_violations_theatres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue ids that are null or carried by several rows."""
    return _key_violations(spark, data_dir, "theatres", ["theatre_id"])


def key_violations_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ids that are null or carried by several rows."""
    return _key_violations(spark, data_dir, "shows", ["show_id"])


def key_violations_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket keys (show, event date) that are null or carried by several rows."""
    return _key_violations(spark, data_dir, "tickets", ["show_id", "ticket_date"])


def key_violations_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pledge ids that are null or carried by several rows."""
    return _key_violations(spark, data_dir, "sponsors", ["sponsor_id"])


def key_violations_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking keys (host, company, show) that are null or carried by several rows."""
    return _key_violations(spark, data_dir, "bookings", ["host_id", "company_id", "show_id"])


def key_violations_productions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production keys (theatre, show) that are null or carried by several rows."""
    return _key_violations(spark, data_dir, "productions", ["theatre_id", "show_id"])


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids delivered more than once, and whether the copies disagree."""
    return V.repeated_sales(read_raw(spark, data_dir, "ticket_sales"))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child ids naming no parent row, per reference between tables."""
    return V.orphan_rows(RawTables.read(spark, data_dir))


def booking_overlaps_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of valid runs at one venue that share a day."""
    return V.booking_overlaps(Tables.load(spark, data_dir).bookings, "host_id")


def booking_overlaps_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of valid runs of one show that share a day."""
    return V.booking_overlaps(Tables.load(spark, data_dir).bookings, "show_id")


def runs_without_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid runs whose performing company is not a recorded producer of the show."""
    t = Tables.load(spark, data_dir)
    return V.runs_without_production(t.bookings, t.productions)


def unmatched_sales(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Sales settlement cannot count: outside the horizon, unknown ticket, or not playing."""
    t = Tables.load(spark, data_dir)
    h = horizon_of(start, end)
    return V.unmatched_sales(t.sales, t.tickets, performance_days(t.bookings, h), h)


def late_sales(spark: SparkSession, data_dir: str, lateness_seconds: int = 86400) -> DataFrame:
    """Raw sales rows that arrive behind the event-time watermark."""
    return V.late_sales(read_raw(spark, data_dir, "ticket_sales"), lateness_seconds)
