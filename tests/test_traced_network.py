"""A small network traced by hand, and a written ledger that stays right over several runs.

Three companies play ten days in March, all figures invented for this test.
Company 1 is away at venue 2 and at home on the same day, so the literal mode,
which changes a budget once per day, step and side, loses some of its costs.
"""

from __future__ import annotations

import datetime as dt

import pytest

from encore.jobs import audits, reports, settlement, streams
from encore.jobs.common import write_settlement
from encore.functions.horizon import Horizon
from encore.plans.settlement import Settlement
from encore.sources.schemas import RAW_SCHEMAS
from encore.sources.tables import Tables


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


AWAY = (2, 1, 11, day(2), day(3), 40.0, 15.0, 6.0)  # host, company, show, first and last day, travel, staging, fee
HOME = (1, 1, 12, day(2), day(2), 9.0, 20.0, 8.0)
LATE = (2, 3, 13, day(3), day(5), 10.0, 5.0, 3.0)


def network(spark, folder, bookings=(AWAY, HOME, LATE)) -> str:
    def sale(i, n, quantity):
        at = dt.datetime(2025, 3, n, 18)
        return {"sale_id": i, "show_id": 11, "ticket_date": day(3), "ts": at, "received_at": at, "quantity": quantity, "channel": "web"}

    rows = {
        "theatres": [(1, 120, 1000.0, "Ems"), (2, 80, 500.0, "Ulm"), (3, 50, 0.0, "Aix"), (4, 60, 250.0, "Gex")],
        "shows": [(s, f"show {s}", 0.0, 0.0) for s in (11, 12, 13)],
        "productions": [(b[1], b[2]) for b in bookings],
        "bookings": list(bookings),
        "tickets": [(11, day(3), 20.0)],
        "sponsors": [(1, "bakery", 100.0, day(4), 3, "MONTHLY"), (2, "bank", 70.0, day(8), 4, "SINGLE")],
        "ticket_sales": [sale(1, 2, 30), sale(2, 3, 10)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return network(spark, tmp_path_factory.mktemp("network"))


SPAN = (day(1), day(10))


def ledger_rows(df):
    return sorted(map(tuple, df.collect()))


def test_ledger_totals(spark, data):
    got = {r["label"]: (r["n_rows"], float(r["total_amount"])) for r in reports.ledger_totals_by_label(spark, data, *SPAN).collect()}
    # 30 tickets at 16 give 469.2 and 10 give 156.4 after fees, each rounded.
    assert got == {
        "Travel Costs": (2, 50), "Staging Costs": (3, 65), "Comedian Fees": (6, 29), "Ticket Sold": (2, 625), "Sponsors": (2, 170)
    }


def test_closing_budgets(spark, data):
    got = {r["theatre_id"]: float(r["closing_budget"]) for r in settlement.closing_budgets(spark, data, *SPAN).collect()}
    assert got == {1: 1575, 2: 455, 3: 96, 4: 320}


def test_literal_budgets_change_once_a_day(spark, data):
    # On 2 March company 1 pays its away travel of 40; of the fees only the home
    # run's 8 counts, as it has the lowest key.
    # Nothing plays on 8 March, so the second pledge is lost too.
    got = {r["theatre_id"]: float(r["closing_budget"]) for r in settlement.closing_budgets_literal(spark, data, *SPAN).collect()}
    assert got == {1: 956, 2: 455, 3: 96, 4: 250}


def test_ticket_state_and_overdraft(spark, data):
    state = settlement.ticket_state(spark, data, *SPAN).first()
    assert (state["last_day"], float(state["reduced_price"]), state["sold_total"]) == (day(3), 16.0, 40)
    assert [tuple(r) for r in reports.first_overdraft(spark, data, *SPAN).collect()] == [(3, day(3))]


def test_reports_without_ids_need_no_checkpoint(spark, data):
    s = Settlement(Tables.load(spark, data), Horizon(*SPAN))
    for df in (s.closing_budgets(), s.day_totals, s.entries()):
        assert "ExistingRDD" not in df._jdf.queryExecution().executedPlan().toString()


def test_ids_go_on_after_quiet_days(spark, data, tmp_path):
    tables, out = Tables.load(spark, data), str(tmp_path / "out")
    write_settlement(Settlement(tables, Horizon(day(1), day(5))), out)
    assert settlement.resume_settlement(spark, tables, out, day(5), day(7)).count() == 0
    settlement.resume_settlement(spark, tables, out, day(7), day(10))
    whole = settlement.settle_period(spark, data, *SPAN)
    assert ledger_rows(settlement.ledger_history(spark, data, ledger_dir=out)) == ledger_rows(whole)


def test_days_that_lost_their_postings_are_cleared(spark, data, tmp_path):
    out = str(tmp_path / "out")
    settlement.settle_period(spark, data, *SPAN, out_dir=out)
    moved = network(spark, tmp_path / "moved", (AWAY, HOME, (2, 3, 13, day(6), day(7), 10.0, 5.0, 3.0)))
    fresh = ledger_rows(settlement.settle_period(spark, moved, *SPAN))
    backfilled = settlement.backfill_ledger_days(spark, moved, *SPAN, from_day=day(3), ledger_dir=out)
    assert ledger_rows(backfilled) == fresh
    assert day(5) not in {r[1] for r in fresh}


def test_nothing_to_report_is_an_empty_table(spark, data):
    assert audits.load_validate_inputs(spark, data).count() == 0
    assert settlement.settle_period(spark, data, day(20), day(22)).count() == 0
    for job in (streams.stream_daily_sales, streams.stream_ticket_postings, streams.stream_sales_rushes):
        assert job(spark, data, lateness="30 days").count() == 0
