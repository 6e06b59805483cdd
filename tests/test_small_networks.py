"""Ledger and audit edge cases on tiny networks written by the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from encore.jobs import audits, reports, settlement
from encore.sources.schemas import RAW_SCHEMAS

D = dt.date
START, END = D(2021, 1, 1), D(2021, 1, 10)


def write_network(spark, theatres, bookings, sponsors=(), tickets=()):
    out = tempfile.mkdtemp(prefix="net-")
    shows = sorted({b[2] for b in bookings} | {t[0] for t in tickets}) or [1]
    rows = {
        "theatres": theatres,
        "shows": [(s, f"show {s}", 0.0, 0.0) for s in shows],
        "productions": [(b[1], b[2]) for b in bookings],
        "bookings": bookings,
        "tickets": list(tickets),
        "sponsors": list(sponsors),
        "ticket_sales": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


def test_two_fees_on_one_day_both_show_the_day_end_balance(spark):
    theatres = [(1, 100, 100.0, "A"), (2, 100, 0.0, "B"), (3, 100, 0.0, "C")]
    bookings = [(2, 1, 1, D(2021, 1, 2), D(2021, 1, 2), 0.0, 0.0, 10.0), (3, 1, 2, D(2021, 1, 2), D(2021, 1, 2), 0.0, 0.0, 20.0)]
    data = write_network(spark, theatres, bookings)
    ledger = settlement.settle_period(spark, data, START, END)
    fees = ledger.where((F.col("label") == "Comedian Fees") & (F.col("payer_id") == 1))
    assert sorted(float(r["balance"]) for r in fees.collect()) == [70.0, 70.0]


def test_a_run_ending_on_the_day_another_starts_clashes_once(spark):
    theatres = [(1, 100, 0.0, "A"), (2, 100, 0.0, "B"), (3, 100, 0.0, "C")]
    bookings = [(1, 2, 1, D(2021, 1, 1), D(2021, 1, 3), 0.0, 0.0, 0.0), (1, 3, 2, D(2021, 1, 3), D(2021, 1, 5), 0.0, 0.0, 0.0)]
    pairs = audits.booking_overlaps_by_host(spark, write_network(spark, theatres, bookings)).collect()
    assert len(pairs) == 1
    assert (pairs[0]["first_shared_day"], pairs[0]["shared_days"]) == (D(2021, 1, 3), 1)


def test_a_theatre_that_only_receives_is_in_the_net_balance_only_by_default(spark):
    theatres = [(1, 100, 0.0, "A"), (2, 100, 0.0, "B"), (3, 100, 0.0, "C")]
    bookings = [(2, 1, 1, D(2021, 1, 2), D(2021, 1, 3), 5.0, 7.0, 1.0)]
    sponsors = [(1, "s", 50.0, D(2021, 1, 2), 3, "SINGLE")]
    data = write_network(spark, theatres, bookings, sponsors)
    default = {r["theatre_id"]: float(r["net"]) for r in reports.net_balance(spark, data, START, END).collect()}
    literal = {r["theatre_id"] for r in reports.net_balance_literal(spark, data, START, END).collect()}
    assert default[3] == 50.0
    assert 3 not in literal
