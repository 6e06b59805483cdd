"""Shared plumbing of the jobs: parameters, loading and writing runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession

from encore.functions.horizon import DEFAULT_END, DEFAULT_START, Horizon
from encore.operators.ticketing import added_up
from encore.plans.settlement import Settlement
from encore.session import new_run_dir
from encore.sources.ledger_store import save_state, write_ledger
from encore.sources.sales_store import read_sales
from encore.sources.tables import Tables


def horizon_of(start=None, end=None) -> Horizon:
    return Horizon(start or DEFAULT_START, end or DEFAULT_END)


def settlement(
    spark: SparkSession, data_dir: str, start=None, end=None, literal: bool = False, sales_dir: str | None = None
) -> Settlement:
    """A settlement of the tables under ``data_dir``.

    With ``sales_dir``, a store that ``merge_sales_store`` keeps, only the
    horizon's days of sales are read; else the whole feed is.
    """
    tables, horizon = Tables.load(spark, data_dir), horizon_of(start, end)
    if sales_dir is not None:
        tables = tables.with_sales(read_sales(spark, sales_dir, horizon))
    return Settlement(tables, horizon, literal=literal)


def with_sales_added_up(tables: Tables, *apart: Column) -> Tables:
    """``tables`` with the sales of each ticket and day added up and written, for jobs that settle them more than once."""
    spark = tables.sales.sparkSession
    path = new_run_dir(spark, "sales_added_up")
    added_up(tables.sales, *apart).write.parquet(path)
    return tables.with_sales(spark.read.parquet(path))


def state_dir(out_dir: str, through: dt.date) -> str:
    return f"{out_dir}/state/through={through.isoformat()}"


def write_settlement(s: Settlement, out_dir: str, from_day: dt.date | None = None) -> None:
    """Write a settlement's ledger (days >= ``from_day`` only, if given), budgets,
    ticket state and the marker to resume from."""
    ledger = s.ledger()
    if from_day is not None:
        ledger = ledger.where(ledger["day"] >= from_day)
    write_ledger(ledger, f"{out_dir}/ledger", max(s.horizon.start, from_day or s.horizon.start), s.horizon.end)
    save_state(s, state_dir(out_dir, s.horizon.end))
