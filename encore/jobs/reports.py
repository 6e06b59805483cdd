"""Report jobs over a settlement.

Each takes ``(spark, data_dir)`` plus optional horizon ``start`` and ``end``
and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import horizon_of, settlement
from encore.plans import reports as R
from encore.plans import spread
from encore.session import new_run_dir
from encore.sources.attendance_store import attendance, write_attendance

INSOLVENCY_THRESHOLD = -30000


def tickets_by_theatre(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Tickets sold per host venue over the horizon, each sale once."""
    return R.tickets_by_theatre(settlement(spark, data_dir, start, end))


def tickets_by_theatre_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Tickets sold per theatre as originally reported: show ids matched to theatre ids."""
    return R.tickets_by_theatre_literal(settlement(spark, data_dir, start, end, literal=True))


def avg_daily_tickets(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Average tickets sold per horizon day at each host venue."""
    return R.avg_daily_tickets(settlement(spark, data_dir, start, end))


def avg_daily_tickets_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The literal per-theatre total divided by 60, as originally reported."""
    return R.avg_daily_tickets_literal(settlement(spark, data_dir, start, end, literal=True))


def average_load(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Mean seats sold per ticket at each host venue."""
    return R.average_load(settlement(spark, data_dir, start, end))


def average_load_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Average load over the literal pairs of tickets, bookings and id-matched theatres."""
    return R.average_load_literal(settlement(spark, data_dir, start, end, literal=True))


def current_prices(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Current price of each ticket with every booking of its show."""
    return R.current_prices(settlement(spark, data_dir, start, end))


def current_prices_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Current prices joined as originally: show ids matched to theatre ids."""
    return R.current_prices_literal(settlement(spark, data_dir, start, end, literal=True))


def occupancy_by_host_day(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Seats sold per venue and day against capacity."""
    return R.occupancy_by_host_day(settlement(spark, data_dir, start, end))


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Approximate median and 90th percentile of seats sold per day at each venue."""
    return R.approx_daily_sales_quantiles(settlement(spark, data_dir, start, end))


def attendance_quantiles(spark: SparkSession, data_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Median and 90th percentile of daily attendance per venue, by quarter and overall, from sketches kept by month.

    The sketches stay in ``out_dir``, where ``attendance_store.attendance`` answers
    for any other span of months without reading sales.
    """
    out = f"{out_dir or new_run_dir(spark, 'attendance_quantiles')}/attendance"
    write_attendance(R.occupancy_by_host_day(settlement(spark, data_dir, start, end)), out)
    return attendance(spark, out, horizon_of(start, end))


def show_payback(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Which shows have earned back their production and distribution costs on tour, and when."""
    return R.show_payback(settlement(spark, data_dir, start, end))


def heavy_hitter_shows(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Shows selling at least one percent of all tickets."""
    return R.heavy_hitter_shows(settlement(spark, data_dir, start, end))


def show_revenue(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Tickets sold, revenue and playing days per show."""
    return R.show_revenue(settlement(spark, data_dir, start, end))


def price_tier_mix(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Ticket-days, tickets and revenue per show and price tier."""
    return R.price_tier_mix(settlement(spark, data_dir, start, end))


def oversold_ticket_days(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Ticket-days whose cumulative sales exceed the host's capacity."""
    return R.oversold_ticket_days(settlement(spark, data_dir, start, end))


def touring_cities(spark: SparkSession, data_dir: str, company=None) -> DataFrame:
    """Cities of the venues each company's away runs visit; repeats kept."""
    return R.touring_cities(settlement(spark, data_dir), company)


def touring_cities_literal(spark: SparkSession, data_dir: str, host=None) -> DataFrame:
    """The original touring report: filtered on the host, giving the visitors' cities."""
    return R.touring_cities_literal(settlement(spark, data_dir), host)


def touring_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and host pair: away runs, playing days and the money they move."""
    return R.touring_network(settlement(spark, data_dir))


def home_away_costs(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each company's run costs split between home and away runs."""
    return R.home_away_costs(settlement(spark, data_dir, start, end))


def idle_theatres(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Theatres that neither host nor perform, with the sponsor money they still receive."""
    return R.idle_theatres(settlement(spark, data_dir, start, end))


def sponsor_income_by_month(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Sponsor money falling due per theatre and calendar month."""
    return R.sponsor_income_by_month(settlement(spark, data_dir, start, end))


def net_balance(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Money received minus money paid per id in the ledger."""
    return R.net_balance(settlement(spark, data_dir, start, end).entries())


def net_balance_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Net balance as originally reported, from payers only, over the literal ledger."""
    return R.net_balance_literal(settlement(spark, data_dir, start, end, literal=True).entries())


def ledger_totals_by_label(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Row counts and total amounts of the ledger per kind of movement."""
    return R.ledger_totals_by_label(settlement(spark, data_dir, start, end).entries())


def monthly_theatre_pnl(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Income and costs per theatre, month and kind of movement."""
    return R.monthly_theatre_pnl(settlement(spark, data_dir, start, end).entries())


def first_overdraft(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """First day each valid paying theatre's logged balance reaches zero or below."""
    return R.first_overdraft(settlement(spark, data_dir, start, end), 0)


def first_overdraft_literal(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """First overdraft as originally grouped, income rows included, over the literal ledger."""
    return R.first_overdraft_literal(settlement(spark, data_dir, start, end, literal=True), 0)


def insolvency_date(spark: SparkSession, data_dir: str, start=None, end=None, threshold=INSOLVENCY_THRESHOLD) -> DataFrame:
    """First day each valid paying theatre's balance falls to the insolvency threshold."""
    return R.first_overdraft(settlement(spark, data_dir, start, end), threshold)


def insolvency_date_literal(
    spark: SparkSession, data_dir: str, start=None, end=None, threshold=INSOLVENCY_THRESHOLD
) -> DataFrame:
    """Insolvency date as originally grouped, over the literal ledger."""
    return R.first_overdraft_literal(settlement(spark, data_dir, start, end, literal=True), threshold)


def red_on_booking_costs(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """First day each theatre goes to zero or below on run costs alone."""
    return R.red_on_booking_costs(settlement(spark, data_dir, start, end))


def daily_balances(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """End-of-day balance of each theatre on each day it has ledger movements."""
    return R.daily_balances(settlement(spark, data_dir, start, end))


def lowest_balance(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The lowest balance each theatre reaches, and the first day it does."""
    return R.lowest_balance(settlement(spark, data_dir, start, end))


def days_in_red(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Horizon days each theatre ends below zero."""
    return R.days_in_red(settlement(spark, data_dir, start, end))


def budget_reconciliation(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Budgets against the ledger per theatre, in both modes, with the gaps."""
    default = settlement(spark, data_dir, start, end)
    literal = settlement(spark, data_dir, start, end, literal=True)
    return R.budget_reconciliation(default, literal)


def insolvency_spread(spark: SparkSession, data_dir: str, start=None, end=None, threshold=INSOLVENCY_THRESHOLD) -> DataFrame:
    """Theatres that become insolvent when insolvent hosts stop paying staging, and since when."""
    return spread.insolvency_spread(settlement(spark, data_dir, start, end), threshold)


def ledger_subtotals(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Income and costs by theatre, city and network, by month and over the horizon, by label and in total."""
    s = settlement(spark, data_dir, start, end)
    return R.ledger_subtotals(s.entries(), s.tables.theatres)
