"""Reports over a settlement: attendance, prices, balances and the network.

Each report is an aggregation over frames of a ``Settlement``.  Reports that
read balances use the legs (one row per account touched) rather than the
numbered ledger when ids are not part of the answer, which saves the global
sort that numbering needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.money import MONEY, money_sum
from encore.functions.pricing import ticket_revenue
from encore.operators import ledger as L
from encore.operators import postings as P
from encore.plans.settlement import Settlement

TICKET_KEY = ["show_id", "ticket_date"]


# attendance ---------------------------------------------------------------
def tickets_by_theatre(s: Settlement) -> DataFrame:
    """Tickets sold per chosen host venue; each sale counted once."""
    return s.daily.groupBy("host_id").agg(F.sum("sold_today").cast("long").alias("tickets_sold"))


def avg_daily_tickets(s: Settlement) -> DataFrame:
    """Tickets sold per host per horizon day, integer quotient toward zero."""
    n_days = s.horizon.n_days
    return tickets_by_theatre(s).select(
        "host_id", (F.col("tickets_sold") / F.lit(n_days)).cast("long").alias("avg_daily")
    )


def average_load(s: Settlement) -> DataFrame:
    """Mean seats sold per ticket at each host venue (a seat count)."""
    per_ticket = s.daily.groupBy("host_id", *TICKET_KEY).agg(F.sum("sold_today").alias("_total"))
    return per_ticket.groupBy("host_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_tickets"), F.avg("_total").cast("double").alias("average_load")
    )


def literal_pairs(s: Settlement, state: DataFrame) -> DataFrame:
    """Ticket states joined to bookings on the show alone and to the theatre whose id is the show's."""
    bookings = s.tables.bookings.select("show_id", "host_id", "company_id", "date_start")
    theatres = s.tables.theatres.select(F.col("theatre_id"))
    return state.join(bookings, "show_id").join(theatres, F.col("show_id") == F.col("theatre_id"))


def tickets_by_theatre_literal(s: Settlement) -> DataFrame:
    pairs = literal_pairs(s, s.ticket_state())
    return pairs.groupBy("theatre_id").agg(F.sum("sold_total").cast("long").alias("tickets_sold"))


def avg_daily_tickets_literal(s: Settlement, days: int = 60) -> DataFrame:
    return tickets_by_theatre_literal(s).select(
        "theatre_id", (F.col("tickets_sold") / F.lit(days)).cast("long").alias("avg_daily")
    )


def average_load_literal(s: Settlement) -> DataFrame:
    pairs = literal_pairs(s, s.ticket_state())
    return pairs.groupBy("theatre_id").agg(F.avg("sold_total").cast("double").alias("average_load"))


def current_prices(s: Settlement) -> DataFrame:
    """Current price of each ticket with every valid booking of its show."""
    state = s.ticket_state()
    bookings = s.tables.bookings.select("show_id", "host_id", "company_id", "date_start")
    return state.join(bookings, "show_id").select(
        "show_id", "ticket_date", "host_id", "company_id", "date_start", "reduced_price"
    )


def current_prices_literal(s: Settlement) -> DataFrame:
    pairs = literal_pairs(s, s.ticket_state())
    return pairs.select("reduced_price", "show_id", "theatre_id", "ticket_date")


def occupancy_by_host_day(s: Settlement) -> DataFrame:
    """Seats sold per venue and day against its capacity."""
    per = s.daily.groupBy("host_id", "day").agg(
        F.sum("sold_today").cast("long").alias("seats_sold"), F.max("capacity").alias("capacity")
    )
    load = F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(None).cast("double")).otherwise(
        F.col("seats_sold").cast("double") / F.col("capacity").cast("double")
    )
    return per.select("host_id", "day", "seats_sold", "capacity", load.alias("load_factor"))


def approx_daily_sales_quantiles(s: Settlement, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of seats sold per day at each venue.

    ``percentile_approx`` keeps a bounded sketch per venue and merges
    sketches across partitions, so a venue with a huge history is never
    gathered whole; its rank error is at most ``1/accuracy`` of the venue's
    rows.
    """
    occ = occupancy_by_host_day(s)
    q = F.percentile_approx("seats_sold", [0.5, 0.9], accuracy)
    return occ.groupBy("host_id").agg(F.count(F.lit(1)).cast("long").alias("n_days"), q.alias("_q")).select(
        "host_id", "n_days", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def show_revenue(s: Settlement) -> DataFrame:
    """Tickets sold, revenue and playing days per show with ticket-days."""
    play = s.performances.groupBy("show_id").agg(F.countDistinct("day").cast("long").alias("play_days"))
    sold = s.ticket_postings.groupBy("show_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_ticket_days"),
        F.sum("sold_today").cast("long").alias("tickets_sold"),
        money_sum("amount").alias("revenue"),
    )
    return sold.join(play, "show_id").select("show_id", "play_days", "n_ticket_days", "tickets_sold", "revenue")


def show_payback(s: Settlement) -> DataFrame:
    """Per valid show, its investment, what it earned on tour and the day it was paid back.

    Earnings are what performing companies receive for the show minus what they
    pay for it: an away host's staging money is income, staging at home a cost.
    """
    away = F.col("host_id") != F.col("company_id")
    parts = [
        s.travel.select("show_id", "day", (-F.col("amount")).alias("earned")),
        s.staging.select("show_id", "day", F.when(away, F.col("amount")).otherwise(-F.col("amount")).alias("earned")),
        s.fees.select("show_id", "day", (-F.col("amount")).alias("earned")),
        s.ticket_postings.select("show_id", "day", F.col("amount").alias("earned")),
    ]
    # A show has one total per day of the horizon at most.
    by_day = reduce(DataFrame.unionByName, parts).groupBy("show_id", "day").agg(F.sum("earned").alias("earned"))
    upto = Window.partitionBy("show_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    invested = (F.col("production_cost") + F.col("distribution_cost")).cast(MONEY)
    shows = s.tables.shows.select("show_id", invested.alias("investment"))
    reached = F.when(F.col("so_far") >= F.col("investment"), F.col("day"))
    return (
        shows.join(by_day.withColumn("so_far", F.sum("earned").over(upto)), "show_id", "left")
        .groupBy("show_id", "investment")
        .agg(F.coalesce(F.sum("earned"), F.lit(0)).cast(MONEY).alias("earnings"), F.min(reached).alias("payback_day"))
        .select("show_id", "investment", "earnings", (F.col("investment") - F.col("earnings")).cast(MONEY).alias("remaining"), "payback_day")
    )


def heavy_hitter_shows(s: Settlement, share: float = 0.01) -> DataFrame:
    """Shows selling at least ``share`` of all tickets.

    Per-show totals aggregate partially on the map side, so this costs one
    small shuffle whatever the skew, and the grand total is a scalar
    subquery.  The totals are exact, which is within any allowed error.
    """
    per_show = s.daily.groupBy("show_id").agg(F.sum("sold_today").cast("long").alias("est_tickets"))
    total = per_show.select(F.sum("est_tickets")).scalar()
    return per_show.where(F.col("est_tickets") >= F.lit(share) * total).select("show_id", "est_tickets")


def price_tier_mix(s: Settlement) -> DataFrame:
    """Ticket-days, tickets and revenue per show and price tier."""
    rows = s.priced.select(
        "show_id", "tier", "sold_today", ticket_revenue(F.col("sold_today"), F.col("reduced_price")).alias("_revenue")
    )
    return rows.groupBy("show_id", "tier").agg(
        F.count(F.lit(1)).cast("long").alias("n_ticket_days"),
        F.sum("sold_today").cast("long").alias("tickets_sold"),
        money_sum("_revenue").alias("revenue"),
    )


def oversold_ticket_days(s: Settlement) -> DataFrame:
    return s.priced.where(F.col("capacity").isNotNull() & (F.col("sold_total") > F.col("capacity"))).select(
        "show_id",
        "ticket_date",
        "day",
        "host_id",
        "capacity",
        "sold_total",
        (F.col("sold_total") - F.col("capacity")).cast("long").alias("excess"),
    )


# network ------------------------------------------------------------------
def touring_cities(s: Settlement, company=None) -> DataFrame:
    """Cities of the venues each company's away runs visit; repeats kept."""
    b = s.tables.bookings.where(F.col("host_id") != F.col("company_id"))
    if company is not None:
        b = b.where(F.col("company_id") == F.lit(company))
    hosts = s.tables.theatres.select(F.col("theatre_id").alias("host_id"), "city")
    return b.join(hosts, "host_id").select("company_id", "host_id", "city")


def touring_cities_literal(s: Settlement, host=None) -> DataFrame:
    """As originally queried: filtered on the host, returning the visitors' cities."""
    b = s.tables.bookings.where(F.col("host_id") != F.col("company_id"))
    if host is not None:
        b = b.where(F.col("host_id") == F.lit(host))
    companies = s.tables.theatres.select(F.col("theatre_id").alias("company_id"), "city")
    return b.join(companies, "company_id").select("host_id", "company_id", "city")


def touring_network(s: Settlement) -> DataFrame:
    """Per company and host: away runs, their days and the money they move."""
    b = s.tables.bookings.where(F.col("host_id") != F.col("company_id"))
    days = F.datediff("date_end", "date_start") + 1
    return b.groupBy("company_id", "host_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.sum(days).cast("long").alias("run_days"),
        money_sum("travel_cost").alias("travel"),
        money_sum(F.col("staging_cost") * days).alias("staging"),
        money_sum(F.col("daily_fee") * days).alias("fees"),
    )


def home_away_costs(s: Settlement) -> DataFrame:
    """Each company's run costs split between home and away runs."""
    p = s.performances
    home = F.col("host_id") == F.col("company_id")
    first = F.col("first_day")
    staging = F.col("staging_cost") * F.col("run_days")
    zero = F.lit(0)
    return (
        p.withColumn("kind", F.when(home, F.lit("home")).otherwise(F.lit("away")))
        .groupBy("company_id", "kind")
        .agg(
            F.sum(F.when(first, 1).otherwise(0)).cast("long").alias("n_runs"),
            F.count(F.lit(1)).cast("long").alias("play_days"),
            money_sum(F.when(first & ~home, F.col("travel_cost")).otherwise(zero)).alias("travel"),
            money_sum(F.when(first & home, staging).otherwise(zero)).alias("staging_paid"),
            money_sum(F.when(first & ~home, staging).otherwise(zero)).alias("staging_received"),
            money_sum("daily_fee").alias("fees"),
        )
    )


def idle_theatres(s: Settlement) -> DataFrame:
    """Valid theatres that neither host nor perform, with the sponsor money they receive."""
    busy = s.performances.select(F.col("host_id").alias("theatre_id")).unionByName(
        s.performances.select(F.col("company_id").alias("theatre_id"))
    )
    income = s.sponsor_postings.groupBy(F.col("receiver_id").alias("theatre_id")).agg(money_sum("amount").alias("_income"))
    return (
        s.tables.theatres.join(busy, "theatre_id", "left_anti")
        .join(income, "theatre_id", "left")
        .select("theatre_id", "city", F.coalesce(F.col("_income"), F.lit(0)).cast(MONEY).alias("sponsor_income"))
    )


def sponsor_income_by_month(s: Settlement) -> DataFrame:
    return s.due.groupBy("theatre_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_due"), money_sum("amount").alias("amount_due")
    )


# ledger -------------------------------------------------------------------
def _sides(ledger: DataFrame, extra=()) -> DataFrame:
    """One row per non-null id on each side of a ledger row, with signed amounts."""
    pay = ledger.where(F.col("payer_id").isNotNull()).select(
        F.col("payer_id").alias("theatre_id"), *extra, F.lit(0).cast(MONEY).alias("_in"), F.col("amount").alias("_out")
    )
    receive = ledger.where(F.col("receiver_id").isNotNull()).select(
        F.col("receiver_id").alias("theatre_id"), *extra, F.col("amount").alias("_in"), F.lit(0).cast(MONEY).alias("_out")
    )
    return pay.unionByName(receive)


def net_balance(ledger: DataFrame) -> DataFrame:
    """Received minus paid per id on either side of the ledger."""
    return (
        _sides(ledger)
        .groupBy("theatre_id")
        .agg(money_sum("_in").alias("received"), money_sum("_out").alias("paid"))
        .withColumn("net", (F.col("received") - F.col("paid")).cast(MONEY))
    )


def net_balance_literal(ledger: DataFrame) -> DataFrame:
    """As originally queried: starting from payers, so ids that never pay are lost."""
    payers = ledger.where(F.col("payer_id").isNotNull()).select(F.col("payer_id").alias("theatre_id")).distinct()
    return net_balance(ledger).join(payers, "theatre_id", "left_semi").select("theatre_id", "net")


def ledger_totals_by_label(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n_rows"), money_sum("amount").alias("total_amount"))


def monthly_theatre_pnl(ledger: DataFrame) -> DataFrame:
    month = F.trunc("day", "month").alias("month")
    return (
        _sides(ledger, extra=(month, "label"))
        .groupBy("theatre_id", "month", "label")
        .agg(money_sum("_in").alias("income"), money_sum("_out").alias("cost"), F.count(F.lit(1)).cast("long").alias("n_postings"))
    )


def ledger_subtotals(ledger: DataFrame, theatres: DataFrame) -> DataFrame:
    """Income and costs of valid theatres at every level of place, time and label in one pass.

    Entries are first summed by theatre, month and label, so that only those sums
    are repeated for the twelve levels.  ``grouping`` tells a level's total from a
    theatre without a city.
    """
    city = F.lower(F.trim("city")).alias("city")
    base = (
        _sides(ledger, extra=(F.trunc("day", "month").alias("month"), "label"))
        .join(theatres.select("theatre_id", city), "theatre_id")
        .groupBy("theatre_id", "city", "month", "label")
        .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"), F.count("*").alias("_n"))
    )
    places, times, labels = (["theatre_id", "city"], ["city"], []), (["month"], []), (["label"], [])
    sets = [[F.col(c) for c in [*p, *t, *k]] for p in places for t in times for k in labels]
    level = F.when(F.grouping("theatre_id") == 0, "theatre").when(F.grouping("city") == 0, "city").otherwise("network")
    return (
        base.groupingSets(sets, "theatre_id", "city", "month", "label")
        .agg(level.alias("level"), money_sum("_in").alias("income"), money_sum("_out").alias("cost"), F.sum("_n").cast("long").alias("n_entries"))
        .select("level", "city", "theatre_id", "month", "label", "income", "cost", "n_entries")
    )


def first_overdraft(s: Settlement, threshold=0) -> DataFrame:
    """First day each valid paying theatre's logged balance is at or below ``threshold``."""
    legs = s.balanced_legs.where((F.col("side") == "pay") & (F.col("balance") <= F.lit(threshold)))
    return legs.groupBy(F.col("theatre_id").alias("payer_id")).agg(F.min("day").alias("first_day"))


def first_overdraft_literal(s: Settlement, threshold=0) -> DataFrame:
    """As originally grouped: by payer, income rows without a payer forming one group."""
    ledger = s.ledger()
    return ledger.where(F.col("balance") <= F.lit(threshold)).groupBy("payer_id").agg(F.min("day").alias("first_day"))


def red_on_booking_costs(s: Settlement) -> DataFrame:
    """First day a theatre's balance from run costs alone reaches zero or below."""
    costs = P.unified(1, s.travel).unionByName(P.unified(2, s.staging)).unionByName(P.unified(3, s.fees))
    legs, _ = L.leg_balances(L.make_legs(costs, s.opening))
    paying = legs.where((F.col("side") == "pay") & (F.col("balance") <= 0))
    return paying.groupBy("theatre_id").agg(F.min("day").alias("first_day"))


def daily_balances(s: Settlement) -> DataFrame:
    return s.day_totals.select("theatre_id", "day", F.col("n_legs").cast("long").alias("n_legs"), "day_delta", "end_balance")


def lowest_balance(s: Settlement) -> DataFrame:
    lowest = F.min(F.struct("balance", "day")).alias("_low")
    return (
        s.balanced_legs.groupBy("theatre_id", "opening_budget")
        .agg(lowest)
        .select("theatre_id", "opening_budget", F.col("_low.balance").alias("lowest_balance"), F.col("_low.day").alias("first_day"))
    )


def days_in_red(s: Settlement) -> DataFrame:
    """Horizon days each theatre ends below zero, and the first of them.

    Each end-of-day balance holds until the theatre's next day with legs, so
    red days are summed over those intervals; the window per theatre holds at
    most one row per horizon day.
    """
    end = F.lit(s.horizon.end)
    start = F.lit(s.horizon.start)
    w = Window.partitionBy("theatre_id").orderBy("day")
    spans = s.day_totals.select(
        "theatre_id",
        "day",
        "end_balance",
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), end).alias("_until"),
    )
    red = spans.where(F.col("end_balance") < 0).groupBy("theatre_id").agg(
        F.sum(F.datediff("_until", "day") + 1).alias("_red"), F.min("day").alias("_first_red")
    )
    first_leg = s.day_totals.groupBy("theatre_id").agg(F.min("day").alias("_first_leg"))
    theatres = s.opening.join(red, "theatre_id", "left").join(first_leg, "theatre_id", "left")
    before_first = F.coalesce(F.date_sub(F.col("_first_leg"), 1), end)
    opening_red = F.col("opening_budget") < 0
    early_days = F.when(opening_red & (before_first >= start), F.datediff(before_first, start) + 1).otherwise(0)
    return theatres.select(
        "theatre_id",
        (F.coalesce(F.col("_red"), F.lit(0)) + early_days).cast("long").alias("days_in_red"),
        F.when(opening_red & (before_first >= start), start).otherwise(F.col("_first_red")).alias("first_red_day"),
    )


def budget_reconciliation(s: Settlement, literal: Settlement) -> DataFrame:
    """Per theatre: closing budget against the ledger's net, in both modes."""
    closing = s.closing_budgets()
    net = net_balance(s.entries()).select("theatre_id", "net")
    closing_lit = literal.closing_budgets().select("theatre_id", F.col("closing_budget").alias("closing_budget_literal"))
    net_lit = net_balance(literal.entries()).select("theatre_id", F.col("net").alias("net_literal"))
    out = closing.join(net, "theatre_id", "left").join(closing_lit, "theatre_id", "left").join(net_lit, "theatre_id", "left")
    z = F.lit(0)
    net_c, net_l = F.coalesce(F.col("net"), z), F.coalesce(F.col("net_literal"), z)
    return out.select(
        "theatre_id",
        "opening_budget",
        "closing_budget",
        net_c.cast(MONEY).alias("net"),
        (F.col("closing_budget") - F.col("opening_budget") - net_c).cast(MONEY).alias("gap"),
        "closing_budget_literal",
        net_l.cast(MONEY).alias("net_literal"),
        (F.col("closing_budget_literal") - F.col("opening_budget") - net_l).cast(MONEY).alias("gap_literal"),
    )
