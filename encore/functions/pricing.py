"""Occupancy- and date-driven ticket pricing.

The first matching tier wins, always starting from the list price ``P`` so
discounts never compound:

1. event day, known capacity and ``sold_total < 0.3 * capacity``: ``P / 2`` truncated
2. event day, known capacity and ``sold_total < 0.5 * capacity``: ``0.7 * P``
3. fewer than 15 days to the event, the event day and past events included: ``0.8 * P``
4. otherwise ``P``

Tiers 2-4 round to whole units, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.money import (
    REVENUE_SHARE,
    TIER1_OCCUPANCY,
    TIER2_FACTOR,
    TIER2_OCCUPANCY,
    TIER3_FACTOR,
    TIER3_MAX_DAYS,
    truncate_units,
    whole_units,
)


def price_tier(days_to_event: Column, capacity: Column, sold_total: Column) -> Column:
    event_day = days_to_event == 0
    known = capacity.isNotNull()
    return (
        F.when(event_day & known & (sold_total < F.lit(TIER1_OCCUPANCY) * capacity), F.lit(1))
        .when(event_day & known & (sold_total < F.lit(TIER2_OCCUPANCY) * capacity), F.lit(2))
        .when(days_to_event < TIER3_MAX_DAYS, F.lit(3))
        .otherwise(F.lit(4))
    )


def tier_price(tier: Column, list_price: Column) -> Column:
    return (
        F.when(tier == 1, truncate_units(list_price / 2))
        .when(tier == 2, whole_units(list_price * F.lit(TIER2_FACTOR)))
        .when(tier == 3, whole_units(list_price * F.lit(TIER3_FACTOR)))
        .otherwise(whole_units(list_price))
    )


def ticket_revenue(sold_today: Column, reduced_price: Column) -> Column:
    """Money banked for a ticket-day, rounded to whole units."""
    return whole_units(F.lit(REVENUE_SHARE) * sold_today * reduced_price)
