"""Settlement jobs: the steps, the ledger, budgets, ticket state and reruns.

Each takes ``(spark, data_dir)`` plus optional parameters (the horizon
``start`` and ``end`` default to 2025-01-01 and 2026-06-30) and returns a
DataFrame.  Jobs that write take an ``out_dir``; without one they write to a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.dates import utc_midnight
from encore.functions.horizon import as_date
from encore.jobs.common import horizon_of, settlement, state_dir, with_sales_added_up, write_settlement
from encore.operators import schedule as S
from encore.operators import ticketing as K
from encore.operators.admission import admit_runs
from encore.operators.clearing import positions, transfers
from encore.operators.corrections import revenue_corrections
from encore.operators.postings import LABELS, RUN_KEY, TICKET_POSTING_COLUMNS
from encore.operators.standing import standing_prices
from encore.plans.forward import as_sales, expected_demand, projection
from encore.plans.settlement import Settlement, resume
from encore.session import checkpoint_root, new_run_dir
from encore.sources.ledger_changes import changed_postings, write_sums
from encore.sources.ledger_store import last_state_before, load_state, read_ledger, save_state, write_ledger
from encore.sources.ledger_versions import add_run, read_log, versions
from encore.sources.raw import read_raw, table_path
from encore.sources.sales_store import merge_sales
from encore.sources.tables import Tables

STEP_COLUMNS = ["day", "payer_id", "receiver_id", "amount", "label", *RUN_KEY]
SPONSOR_COLUMNS = ["day", "sponsor_id", "payer_id", "receiver_id", "amount", "label"]


# schedule -----------------------------------------------------------------
def performance_days(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One row per valid booking and day it plays within the horizon."""
    return settlement(spark, data_dir, start, end).performances


def active_days(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Horizon days on which at least one show plays, with the count of performances."""
    return settlement(spark, data_dir, start, end).active_days


def sponsor_due_dates(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """When each valid pledge falls due within the horizon."""
    return settlement(spark, data_dir, start, end).due


def sponsor_due_dates_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Due dates as originally computed: recurrences also fall due before their anchor."""
    return settlement(spark, data_dir, start, end, literal=True).due


def unpaid_pledges(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Valid pledges that never fall due within the horizon, and why."""
    s = settlement(spark, data_dir, start, end)
    return S.unpaid_pledges(s.tables.sponsors, s.due)


# ticketing ----------------------------------------------------------------
def ticket_days(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every valid ticket on every day its show plays, with host, company and capacity."""
    return settlement(spark, data_dir, start, end).ticket_days.select(*K.TICKET_DAY_COLUMNS)


def ticket_days_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Ticket-days found by treating the show id as a theatre id, as originally."""
    return settlement(spark, data_dir, start, end, literal=True).ticket_days.select(*K.TICKET_DAY_COLUMNS)


def daily_sales(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Tickets sold per ticket-day from the recorded feed, each sale once."""
    return settlement(spark, data_dir, start, end).daily.select(*K.TICKET_DAY_KEY, "sold_today")


def cumulative_sales(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Running total of tickets sold per ticket across the horizon, today included."""
    return settlement(spark, data_dir, start, end).cumulative.select(*K.TICKET_DAY_KEY, "sold_today", "sold_total")


def dynamic_price(spark: SparkSession, data_dir: str, start=None, end=None, sales_dir: str | None = None) -> DataFrame:
    """Each ticket-day repriced by occupancy and days to the event."""
    return settlement(spark, data_dir, start, end, sales_dir=sales_dir).priced.select(*K.PRICED_COLUMNS)


def price_at_sale(spark: SparkSession, data_dir: str, start=None, end=None, sales_dir: str | None = None) -> DataFrame:
    """The price that stood when each ticket sale was made, next to the one it was settled at."""
    s = settlement(spark, data_dir, start, end, sales_dir=sales_dir)
    return standing_prices(s.tables.tickets, s.priced, s.tables.sales, s.horizon)


#: From here on sales count as newly delivered unless the caller says otherwise.
DEFAULT_NEW_FROM = dt.date(2026, 6, 1)


def merge_sales_store(spark: SparkSession, data_dir: str, new_from=None, store_dir: str | None = None) -> DataFrame:
    """Merge newly delivered sales into a store kept by day; returns the days that changed.

    Sales received from ``new_from`` on are merged into the store at
    ``store_dir``.  Without one, a store is first built from all earlier rows.
    The days returned are those to settle again.
    """
    feed, since = read_raw(spark, data_dir, "ticket_sales"), utc_midnight(as_date(new_from or DEFAULT_NEW_FROM))
    store = store_dir or new_run_dir(spark, "merge_sales_store")
    if store_dir is None:
        merge_sales(feed.where(F.col("received_at") < since), store)
    return merge_sales(feed.where(F.col("received_at") >= since), store)


def ticket_state(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Each ticket's latest price and counters as of a day (default: the horizon's end)."""
    s = settlement(spark, data_dir, start, end)
    return s.ticket_state(as_of or s.horizon.end)


def ticket_state_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Ticket state as originally left: only shows whose id is a theatre's go on sale."""
    s = settlement(spark, data_dir, start, end, literal=True)
    return s.ticket_state(s.horizon.end)


# postings -----------------------------------------------------------------
def travel_postings(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 1: an away company pays its travel on the first day of each run."""
    return settlement(spark, data_dir, start, end).travel.select(*STEP_COLUMNS)


def travel_postings_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 1 as originally logged: home runs too, without effect on the budget."""
    return settlement(spark, data_dir, start, end, literal=True).travel.select(*STEP_COLUMNS, "payer_delta")


def staging_postings(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 2: the host pays the company staging for the whole run on its first day."""
    return settlement(spark, data_dir, start, end).staging.select(*STEP_COLUMNS)


def fee_postings(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 3: the company pays its performers' fee on every day of a run."""
    return settlement(spark, data_dir, start, end).fees.select(*STEP_COLUMNS)


def fee_postings_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 3 as originally logged: the travel cost is written as the amount."""
    return settlement(spark, data_dir, start, end, literal=True).fees.select(*STEP_COLUMNS, "payer_delta")


def ticket_postings(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 4: the performing company banks each ticket-day's revenue."""
    return settlement(spark, data_dir, start, end).ticket_postings.select(*TICKET_POSTING_COLUMNS)


def ticket_postings_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 4 as originally logged, with zero rows for shows that can never sell."""
    return settlement(spark, data_dir, start, end, literal=True).ticket_postings.select(*TICKET_POSTING_COLUMNS)


def sponsor_postings(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 5: each theatre receives the pledges due that day."""
    return settlement(spark, data_dir, start, end).sponsor_postings.select(*SPONSOR_COLUMNS)


def sponsor_postings_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Step 5 as originally run: only on days some show plays, recurrences without start."""
    return settlement(spark, data_dir, start, end, literal=True).sponsor_postings.select(*SPONSOR_COLUMNS)


# ledger -------------------------------------------------------------------
def running_balances(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One leg per valid account touched by each posting, with the balance after it."""
    return settlement(spark, data_dir, start, end).running_balances()


def closing_budgets(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Opening budget plus every posting's effect up to a day, per valid theatre."""
    s = settlement(spark, data_dir, start, end)
    return s.closing_budgets(as_of)


def closing_budgets_literal(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """Budgets after the literal settlement: one change per theatre, day, step and side."""
    s = settlement(spark, data_dir, start, end, literal=True)
    return s.closing_budgets(as_of)


def _settle_and_write(spark, data_dir, start, end, literal, out_dir, name, sales_dir=None) -> DataFrame:
    out = out_dir or new_run_dir(spark, name)
    s = settlement(spark, data_dir, start, end, literal=literal, sales_dir=sales_dir)
    write_settlement(s, out)
    return read_ledger(spark, f"{out}/ledger")


def settle_period(
    spark: SparkSession, data_dir: str, start=None, end=None, out_dir: str | None = None, sales_dir: str | None = None
) -> DataFrame:
    """Settle the horizon: write the numbered ledger by day, closing budgets and ticket state.

    ``sales_dir`` names a sales store to read in place of the raw feed.  Returns
    the written ledger.
    """
    return _settle_and_write(spark, data_dir, start, end, False, out_dir, "settle_period", sales_dir)


def settle_period_literal(spark: SparkSession, data_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Settle as the original procedures did, bugs included; writes the literal ledger."""
    return _settle_and_write(spark, data_dir, start, end, True, out_dir, "settle_period_literal")


DEFAULT_SPLIT = dt.date(2025, 9, 30)


def settle_increment(
    spark: SparkSession, data_dir: str, start=None, end=None, split=None, out_dir: str | None = None
) -> DataFrame:
    """Settle up to ``split``, save state, then resume from the saved state to ``end``.

    Returns the ledger rows of the resumed days, which equal those of one
    uninterrupted settlement, ids and balances included.
    """
    out = out_dir or new_run_dir(spark, "settle_increment")
    h = horizon_of(start, end)
    cut = as_date(split or DEFAULT_SPLIT)
    tables = Tables.load(spark, data_dir)
    write_settlement(Settlement(tables, h.through(cut)), out)
    increment = resume_settlement(spark, tables, out, cut, h.end)
    return increment


def resume_settlement(spark: SparkSession, tables: Tables, out_dir: str, through, end) -> DataFrame:
    """Resume from the state saved for ``through``; append the new days and save new state."""
    state = load_state(spark, state_dir(out_dir, as_date(through)))
    s = resume(tables, end, state)
    write_settlement(s, out_dir)
    return read_ledger(spark, f"{out_dir}/ledger", start=state.through + dt.timedelta(days=1), end=s.horizon.end)


DEFAULT_BACKFILL_FROM = dt.date(2026, 1, 1)


def backfill_ledger_days(
    spark: SparkSession, data_dir: str, start=None, end=None, from_day=None, out_dir: str | None = None, ledger_dir: str | None = None,
    unchanged_before=None,
) -> DataFrame:
    """Re-settle from ``from_day`` and replace only those days of a written ledger.

    Balances and ids of later days depend on everything before, so the
    horizon is settled again on the current tables, but only partitions of
    days on or after ``from_day`` are rewritten.  Without ``ledger_dir`` a
    ledger is first written by a settlement of the same horizon.

    A caller who knows that nothing changed before some day (``merge_sales_store``
    reports the days that did) passes it as ``unchanged_before``.  Settling then
    starts from the last state saved before that day, if there is one.
    """
    out = out_dir or new_run_dir(spark, "backfill_ledger_days")
    first = as_date(from_day or DEFAULT_BACKFILL_FROM)
    target = ledger_dir or out
    tables, h = with_sales_added_up(Tables.load(spark, data_dir)), horizon_of(start, end)
    if ledger_dir is None:
        write_settlement(Settlement(tables, h), target)
    saved = unchanged_before and last_state_before(spark, f"{target}/state", min(as_date(unchanged_before), first))
    if saved and h.start <= saved < h.end:
        s = resume(tables, h.end, load_state(spark, state_dir(target, saved)))
    else:
        s = Settlement(tables, h)
    write_settlement(s, target, from_day=first)
    return read_ledger(spark, f"{target}/ledger")


def ledger_changes(spark: SparkSession, data_dir: str, start=None, end=None, known_at=None, out_dir: str | None = None) -> DataFrame:
    """Postings that sales received after a day add to or take from the ledger of the days before it.

    Writes the ledger as it was settled at midnight UTC starting ``known_at`` and
    as it is now, each with checksums by day, and compares the days that differ.
    """
    out = out_dir or new_run_dir(spark, "ledger_changes")
    at = as_date(known_at or DEFAULT_BACKFILL_FROM)
    tables, h = Tables.load(spark, data_dir), horizon_of(start, end)
    h = h.through(min(at - dt.timedelta(days=1), h.end))
    known = tables.with_sales(tables.sales.where(F.col("received_at") < utc_midnight(at)))
    for path, seen in ((f"{out}/before", known), (f"{out}/after", tables)):
        write_ledger(Settlement(seen, h).ledger(), f"{path}/ledger", h.start, h.end)
        write_sums(spark, path, h.start, h.end)
    return changed_postings(spark, f"{out}/before", f"{out}/after")


DEFAULT_CUTOFF = dt.date(2025, 12, 31)


def forward_settlement(
    spark: SparkSession, data_dir: str, start=None, end=None, cutoff=None, out_dir: str | None = None
) -> DataFrame:
    """Settle the days after ``cutoff`` with expected demand, and project budgets and first overdrafts.

    Sales after ``cutoff`` are not looked at.  The projected ledger goes to a
    folder of its own (``out_dir``), apart from any ledger of recorded sales.
    Returns one row per valid theatre.
    """
    out = out_dir or new_run_dir(spark, "forward_settlement")
    h, last = horizon_of(start, end), as_date(cutoff or DEFAULT_CUTOFF)
    tables = Tables.load(spark, data_dir)
    known = Settlement(tables, h.through(last))
    save_state(known, f"{out}/known")
    state = load_state(spark, f"{out}/known")
    demand = as_sales(expected_demand(known.priced, resume(tables, h.end, state).ticket_days))
    demand.write.mode("overwrite").parquet(f"{out}/demand")
    later = resume(tables.with_sales(spark.read.parquet(f"{out}/demand")), h.end, state)
    write_settlement(later, out)
    return projection(later)


def late_sale_corrections(
    spark: SparkSession, data_dir: str, start=None, end=None, lateness_days: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Ticket revenue owed for sales received after their day had closed, as postings of their own.

    The ledger of closed days stays as it was written; the differences are
    appended beside it, one posting per ticket-day.
    """
    out = out_dir or new_run_dir(spark, "late_sale_corrections")
    s = settlement(spark, data_dir, start, end)
    found = revenue_corrections(s.priced, s.tables.sales, lateness_days)
    posted = found.withColumns({"payer_id": F.lit(None).cast("long"), "amount": F.col("correction"), "label": F.lit(LABELS[4])})
    posted.write.mode("overwrite").parquet(f"{out}/corrections")
    return spark.read.parquet(f"{out}/corrections").select(found.columns)


#: Midnights (UTC) at which the ledger is settled unless the caller names others.
DEFAULT_RUNS = (dt.date(2026, 1, 1), dt.date(2026, 4, 1), dt.date(2026, 7, 1))


def ledger_as_known(spark: SparkSession, data_dir: str, start=None, end=None, runs=DEFAULT_RUNS, out_dir: str | None = None) -> DataFrame:
    """Settle at several moments from the sales received by then, and keep every version of the ledger.

    A run settles up to the day before it.  Returns all versions;
    ``ledger_versions.as_known`` reads the ledger of any moment back.
    """
    out = f"{out_dir or new_run_dir(spark, 'ledger_as_known')}/versions"
    runs, h = sorted(map(as_date, runs)), horizon_of(start, end)
    known_by = [F.col("received_at") < utc_midnight(run) for run in runs]
    tables = with_sales_added_up(Tables.load(spark, data_dir), *known_by)
    for run in runs:
        last = min(run - dt.timedelta(days=1), h.end)
        if last >= h.start:
            received = tables.sales.where(F.col("received_at") < utc_midnight(run))
            add_run(Settlement(tables.with_sales(received), h.through(last)).ledger(), out, run)
    return versions(read_log(spark, out))


def debt_clearing(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Transfers that clear the staging money theatres owe each other, fewer than there are theatres."""
    return transfers(positions(settlement(spark, data_dir, start, end).staging))


def clash_free_schedule(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Booked runs with no venue playing two on one day, and which runs were refused for which.

    Writes the admitted runs as a bookings table that the other jobs can read,
    and the refused ones beside it.
    """
    out = out_dir or new_run_dir(spark, "clash_free_schedule")
    bookings = Tables.load(spark, data_dir).bookings
    checkpoint_root(spark)
    decided = admit_runs(bookings).checkpoint()
    decided.where("admitted").select(bookings.columns).write.mode("overwrite").parquet(table_path(out, "bookings"))
    decided.where("NOT admitted").write.mode("overwrite").parquet(table_path(out, "refused"))
    return decided.select(
        "host_id", "company_id", "show_id", "date_start", "date_end", "admitted",
        "blocker_company_id", "blocker_show_id", "blocker_date_end",
    )


def ledger_history(
    spark: SparkSession, data_dir: str, from_day=None, to_day=None, ledger_dir: str | None = None
) -> DataFrame:
    """Read a written ledger back between two days; open bounds read everything.

    Without ``ledger_dir``, a ledger is first written by a default settlement.
    """
    target = ledger_dir
    if target is None:
        target = new_run_dir(spark, "ledger_history")
        write_settlement(settlement(spark, data_dir), target)
    return read_ledger(spark, f"{target}/ledger", from_day, to_day)
