"""Money as exact decimals.

All amounts are ``decimal(18,2)``: sums do not depend on partition order and
prices compare exactly against fractions of a capacity.  Python float
literals would silently turn these expressions into doubles, so constants are
``Decimal``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# Share of a ticket's price the performing company banks: 85% of buyers pay
# in full and 15% get 15% off, so 0.85 + 0.15 * 0.85 = 0.9775.
REVENUE_SHARE = Decimal("0.9775")

# Occupancy thresholds of the event-day tiers and the tier price factors.
TIER1_OCCUPANCY = Decimal("0.3")
TIER2_OCCUPANCY = Decimal("0.5")
TIER2_FACTOR = Decimal("0.7")
TIER3_FACTOR = Decimal("0.8")
TIER3_MAX_DAYS = 15


def zero() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def to_money(col) -> Column:
    """Cast to ``decimal(18,2)``; doubles round half up to cents."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def whole_units(col: Column) -> Column:
    """Round to a whole unit, halves away from zero, kept as money."""
    return F.round(col, 0).cast(MONEY)


def truncate_units(col: Column) -> Column:
    """Drop the fraction, toward zero, kept as money."""
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast(MONEY)


def money_sum(col) -> Column:
    """Sum of money columns, typed back to ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY)
