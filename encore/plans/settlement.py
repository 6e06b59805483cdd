"""Settlement of the network over a horizon, as one lazy Spark plan.

No cost, price or sale depends on a budget, so the original day-by-day loop
reduces to running sums: tickets sold per ticket and money per account.  Any
horizon is therefore one plan without iteration:

.. code-block:: text

    bookings -> performance days -+-> travel, staging, fees ---------------+
                                  +-> ticket-days -> daily sales ->        |
                                      cumulative sales -> prices -> ticket +-> postings
    sponsors -> due dates -> sponsor postings -----------------------------+
    postings -> ids -> legs -> running balances -> ledger, budgets

A settlement can also resume from saved state (closing budgets, ticket
counters and the last id) to continue exactly as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.horizon import Horizon
from encore.functions.money import MONEY, whole_units
from encore.operators import ledger as L
from encore.operators import postings as P
from encore.operators import schedule as S
from encore.operators import ticketing as K
from encore.sources.tables import Tables


@dataclass(frozen=True)
class SettlementState:
    """What a settlement leaves for the next one to resume from.

    ``budgets``: ``theatre_id, closing_budget`` per valid theatre.
    ``tickets``: ticket state (counters, price, last day) per valid ticket.
    ``last_id``: the last transaction id used; ``through``: the last day settled.
    """

    budgets: DataFrame
    tickets: DataFrame
    last_id: int
    through: dt.date


class Settlement:
    """Lazily built frames of one settlement run.

    ``literal`` reproduces the original procedures, bugs included; the
    default computes their evident intent with a ledger that reconciles.
    """

    def __init__(self, tables: Tables, horizon: Horizon | None = None, literal: bool = False, state: SettlementState | None = None):
        self.tables = tables
        self.horizon = horizon or Horizon()
        self.literal = literal
        self.state = state
        if state is not None and state.through + dt.timedelta(days=1) != self.horizon.start:
            raise ValueError(f"state ends on {state.through}; the horizon must start the day after")

    # schedule --------------------------------------------------------------
    @cached_property
    def performances(self) -> DataFrame:
        return S.performance_days(self.tables.bookings, self.horizon)

    @cached_property
    def active_days(self) -> DataFrame:
        return S.active_days(self.performances)

    @cached_property
    def due(self) -> DataFrame:
        return S.sponsor_due_dates(self.tables.sponsors, self.horizon, literal=self.literal)

    # ticketing -------------------------------------------------------------
    @cached_property
    def ticket_days(self) -> DataFrame:
        return K.ticket_days(self.tables.tickets, self.performances, self.tables.theatres, literal=self.literal)

    @cached_property
    def daily(self) -> DataFrame:
        return K.daily_sales(self.ticket_days, self.tables.sales, self.horizon)

    @cached_property
    def cumulative(self) -> DataFrame:
        opening = self.state.tickets if self.state is not None else None
        return K.cumulative_sales(self.daily, opening)

    @cached_property
    def priced(self) -> DataFrame:
        return K.dynamic_price(self.cumulative)

    def ticket_state(self, as_of=None) -> DataFrame:
        previous = self.state.tickets if self.state is not None else None
        return K.ticket_state(self.tables.tickets, self.priced, as_of, previous)

    # postings --------------------------------------------------------------
    @cached_property
    def travel(self) -> DataFrame:
        return P.travel_postings(self.performances, literal=self.literal)

    @cached_property
    def staging(self) -> DataFrame:
        return P.staging_postings(self.performances)

    @cached_property
    def fees(self) -> DataFrame:
        return P.fee_postings(self.performances, literal=self.literal)

    @cached_property
    def ticket_postings(self) -> DataFrame:
        if self.literal:
            return P.ticket_postings_literal(self.priced, self.tables.tickets, self.performances, self.tables.theatres)
        return P.ticket_postings(self.priced)

    @cached_property
    def sponsor_postings(self) -> DataFrame:
        due = self.due
        if self.literal:
            due = due.join(self.active_days.select("day"), "day", "left_semi")
        return P.sponsor_postings(due)

    @cached_property
    def postings(self) -> DataFrame:
        return P.all_postings(self.travel, self.staging, self.fees, self.ticket_postings, self.sponsor_postings)

    # accounts --------------------------------------------------------------
    @cached_property
    def opening(self) -> DataFrame:
        """``theatre_id, opening_budget`` of every valid theatre at the horizon's start."""
        if self.state is not None:
            return self.state.budgets.select("theatre_id", F.col("closing_budget").cast(MONEY).alias("opening_budget"))
        return self.tables.theatres.select("theatre_id", F.col("opening_budget").cast(MONEY).alias("opening_budget"))

    # numbered postings and accounts -----------------------------------------
    @cached_property
    def start_id(self) -> int:
        return (self.state.last_id if self.state is not None else 0) + 1

    @cached_property
    def numbered_postings(self) -> DataFrame:
        """Postings with consecutive ids, materialised once (checkpoint).

        The ledger and all that is written with it read from here: the plan
        upstream of the postings is large, and cutting it once keeps both
        planning and recovery after a lost executor cheap.
        """
        return L.number_postings(self.postings, self.start_id)

    @property
    def movements(self) -> DataFrame:
        """Postings for results that need no ids: the numbered ones if they are
        there already, else the plain ones, which saves the global sort."""
        return self.numbered_postings if "numbered_postings" in self.__dict__ else self.postings

    @property
    def legs(self) -> DataFrame:
        return L.make_legs(self.movements, self.opening, literal=self.literal)

    @property
    def balanced_legs(self) -> DataFrame:
        return L.leg_balances(self.legs)[0]

    @property
    def day_totals(self) -> DataFrame:
        return L.leg_balances(self.legs)[1]

    @property
    def numbered_legs(self) -> DataFrame:
        """Balanced legs that carry their posting's id."""
        return L.leg_balances(L.make_legs(self.numbered_postings, self.opening, literal=self.literal))[0]

    def closing_budgets(self, as_of=None) -> DataFrame:
        return L.closing_budgets(self.opening, self.legs, as_of)

    def entries(self) -> DataFrame:
        """Ledger rows without balances: what sums over the ledger need.

        Literal mode logs amounts in whole units.
        """
        rows = self.movements
        if self.literal:
            rows = rows.withColumn("amount", whole_units(F.col("amount")))
        return rows.select("day", "step", "payer_id", "receiver_id", "amount", "label")

    def running_balances(self) -> DataFrame:
        return self.numbered_legs.select("transaction_id", "theatre_id", "day", "step", "delta", "balance")

    def ledger(self) -> DataFrame:
        rows = L.ledger_rows(self.numbered_postings, self.numbered_legs, self.opening, literal=self.literal)
        return rows.select(*L.LEDGER_COLUMNS)


def settle(tables: Tables, horizon: Horizon | None = None, literal: bool = False) -> Settlement:
    return Settlement(tables, horizon, literal)


def resume(tables: Tables, end, state: SettlementState) -> Settlement:
    """Continue a settlement from saved state through ``end``."""
    return Settlement(tables, Horizon(state.through + dt.timedelta(days=1), end), state=state)
