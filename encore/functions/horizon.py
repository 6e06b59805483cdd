"""The settlement horizon: an inclusive range of days."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 6, 30)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Horizon:
    """Days ``start`` to ``end``, both included."""

    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        if self.end < self.start:
            raise ValueError(f"horizon ends before it starts: {self.start}..{self.end}")

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def from_day(self, day) -> "Horizon":
        return Horizon(as_date(day), self.end)

    def through(self, day) -> "Horizon":
        return Horizon(self.start, as_date(day))
