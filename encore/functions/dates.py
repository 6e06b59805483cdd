"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal of midnight UTC starting ``day``."""
    seconds = (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    return F.timestamp_seconds(F.lit(seconds))


def month_start(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def days_between(later, earlier) -> Column:
    return F.datediff(later, earlier)
