"""The five kinds of money movement posted by settlement.

1. travel: an away company pays its travel cost on the first day of a run;
2. staging: the host pays the company staging for the whole run on its first
   day (at home the host still pays and nobody receives);
3. fees: the company pays its performers' daily fee on every day it plays;
4. tickets: the company banks each ticket-day's revenue at that day's price;
5. sponsors: a theatre receives each pledge on the days it falls due.

Each function returns its step's rows with the columns a user inspects.
``unified`` turns any of them into the common posting layout the ledger is
built from: amount, the signed effect on each side's budget, and the source
key that orders postings within a day and step.

The ``literal`` variants reproduce how the original procedures logged
postings, for comparison: home travel gets a row that changes nothing, the
fee row logs the travel cost as its amount, and shows whose id matches no
theatre log zero-amount ticket rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.money import MONEY, to_money, zero
from encore.functions.pricing import ticket_revenue

LABELS = {
    1: "Travel Costs",
    2: "Staging Costs",
    3: "Comedian Fees",
    4: "Ticket Sold",
    5: "Sponsors",
}

RUN_KEY = ["host_id", "company_id", "show_id", "date_start", "date_end"]
RUN_COSTS = ["travel_cost", "staging_cost", "daily_fee"]


def null_id() -> Column:
    return F.lit(None).cast("long")


def _label(step: int) -> Column:
    return F.lit(LABELS[step]).alias("label")


def travel_postings(performances: DataFrame, literal: bool = False) -> DataFrame:
    """Step 1 on the first day of each run within the horizon.

    Default: away runs only.  Literal: home runs too, with no budget effect
    (``payer_delta`` 0).
    """
    first = performances.where(F.col("first_day"))
    away = F.col("host_id") != F.col("company_id")
    cols = [
        "day",
        F.col("company_id").alias("payer_id"),
        null_id().alias("receiver_id"),
        to_money(F.col("travel_cost")).alias("amount"),
        _label(1),
        *RUN_KEY,
        *RUN_COSTS,
    ]
    if literal:
        delta = F.when(away, -F.col("travel_cost")).otherwise(zero()).cast(MONEY).alias("payer_delta")
        return first.select(*cols, delta)
    return first.where(away).select(*cols)


def staging_postings(performances: DataFrame) -> DataFrame:
    """Step 2: staging for the whole run, paid by the host on the run's first day."""
    away = F.col("host_id") != F.col("company_id")
    return performances.where(F.col("first_day")).select(
        "day",
        F.col("host_id").alias("payer_id"),
        F.when(away, F.col("company_id")).otherwise(null_id()).alias("receiver_id"),
        to_money(F.col("staging_cost") * F.col("run_days")).alias("amount"),
        _label(2),
        *RUN_KEY,
        *RUN_COSTS,
    )


def fee_postings(performances: DataFrame, literal: bool = False) -> DataFrame:
    """Step 3: the daily fee on every day a run plays.

    Literal: the logged amount is the travel cost while the budget is charged
    the fee (``payer_delta``).
    """
    amount = F.col("travel_cost") if literal else F.col("daily_fee")
    cols = [
        "day",
        F.col("company_id").alias("payer_id"),
        null_id().alias("receiver_id"),
        to_money(amount).alias("amount"),
        _label(3),
        *RUN_KEY,
        *RUN_COSTS,
    ]
    if literal:
        return performances.select(*cols, (-F.col("daily_fee")).cast(MONEY).alias("payer_delta"))
    return performances.select(*cols)


TICKET_POSTING_COLUMNS = [
    "day",
    "show_id",
    "ticket_date",
    "payer_id",
    "receiver_id",
    "sold_today",
    "reduced_price",
    "amount",
    "label",
]


def ticket_postings(priced: DataFrame) -> DataFrame:
    """Step 4: per ticket-day, the company banks ``0.9775 * sold * price``, rounded.

    Zero amounts are kept; net refunds give negative amounts.
    """
    return priced.select(
        "day",
        "show_id",
        "ticket_date",
        null_id().alias("payer_id"),
        F.col("company_id").alias("receiver_id"),
        "sold_today",
        "reduced_price",
        ticket_revenue(F.col("sold_today"), F.col("reduced_price")).alias("amount"),
        _label(4),
    )


def ticket_postings_literal(
    priced_literal: DataFrame, tickets: DataFrame, performances: DataFrame, theatres: DataFrame
) -> DataFrame:
    """Step 4 as originally logged.

    Ticket-days found through the show-id-as-theatre-id lookup post as usual.
    Every other ticket of a playing show logs a zero row per day and
    performing company, since it can never sell.
    """
    sold = ticket_postings(priced_literal)
    companies = performances.select("show_id", "day", "company_id").distinct()
    unsellable = (
        tickets.select("show_id", "ticket_date", "price")
        .join(theatres.select(F.col("theatre_id").alias("show_id")), "show_id", "left_anti")
        .join(companies, "show_id")
    )
    never_sold = unsellable.select(
        "day",
        "show_id",
        "ticket_date",
        null_id().alias("payer_id"),
        F.col("company_id").alias("receiver_id"),
        F.lit(0).cast("long").alias("sold_today"),
        F.col("price").alias("reduced_price"),
        zero().alias("amount"),
        _label(4),
    )
    return sold.unionByName(never_sold)


def sponsor_postings(due: DataFrame) -> DataFrame:
    """Step 5: each pledge due that day, paid into the theatre from outside."""
    return due.select(
        "day",
        "sponsor_id",
        null_id().alias("payer_id"),
        F.col("theatre_id").alias("receiver_id"),
        to_money(F.col("amount")).alias("amount"),
        _label(5),
    )


# Ledger order within a day and step: the source key.  Run postings sort by
# the booking, ticket postings by ticket (and company), sponsor postings by
# pledge.  Columns a step does not use are null, so they never reorder it.
SOURCE_KEY = [
    "k_host",
    "k_company",
    "k_ticket_date",
    "k_show",
    "k_start",
    "k_end",
    "k_travel",
    "k_staging",
    "k_fee",
    "k_receiver",
    "k_sponsor",
]
LEDGER_ORDER = ["day", "step", *SOURCE_KEY]

UNIFIED_COLUMNS = ["day", "step", "label", "payer_id", "receiver_id", "amount", "payer_delta", "receiver_delta", *SOURCE_KEY]


def unified(step: int, rows: DataFrame) -> DataFrame:
    """Common posting layout for the ledger.

    ``payer_delta`` and ``receiver_delta`` are the budget effects; they equal
    ``-amount`` and ``amount`` unless a literal step logged something else.
    """
    c = F.col
    null_date, null_money, null_long = F.lit(None).cast("date"), F.lit(None).cast(MONEY), null_id()
    payer_delta = c("payer_delta") if "payer_delta" in rows.columns else -c("amount")
    payer_delta = F.when(c("payer_id").isNotNull(), payer_delta.cast(MONEY))
    receiver_delta = F.when(c("receiver_id").isNotNull(), c("amount").cast(MONEY))
    if step in (1, 2, 3):
        key = [
            c("host_id"), c("company_id"), null_date, c("show_id"), c("date_start"), c("date_end"),
            c("travel_cost"), c("staging_cost"), c("daily_fee"), null_long, null_long,
        ]
    elif step == 4:
        key = [
            null_long, null_long, c("ticket_date"), c("show_id"), null_date, null_date,
            null_money, null_money, null_money, c("receiver_id"), null_long,
        ]
    else:
        key = [
            null_long, null_long, null_date, null_long, null_date, null_date,
            null_money, null_money, null_money, null_long, c("sponsor_id"),
        ]
    return rows.select(
        "day",
        F.lit(step).alias("step"),
        "label",
        "payer_id",
        "receiver_id",
        c("amount").cast(MONEY).alias("amount"),
        payer_delta.alias("payer_delta"),
        receiver_delta.alias("receiver_delta"),
        *[k.alias(name) for k, name in zip(key, SOURCE_KEY)],
    )


def all_postings(travel: DataFrame, staging: DataFrame, fees: DataFrame, tickets: DataFrame, sponsors: DataFrame) -> DataFrame:
    parts = [unified(1, travel), unified(2, staging), unified(3, fees), unified(4, tickets), unified(5, sponsors)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
