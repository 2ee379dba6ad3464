"""Report parameters: the period, the grace length that defines churn, and the viewing history start."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportPeriod:
    """One report: churn dates in [start, end] (inclusive) under a grace length of ``grace_days``."""

    period_id: int
    start: dt.date
    end: dt.date
    grace_days: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        object.__setattr__(self, "grace_days", int(self.grace_days))
        object.__setattr__(self, "period_id", int(self.period_id))
        if self.end < self.start:
            raise ValueError(f"period_end {self.end} is before period_start {self.start}")


DEFAULT_HISTORY_START = dt.date(2022, 1, 1)


@dataclass(frozen=True)
class ReportParams:
    """Parameters of a single-period report.

    The defaults describe the example run used by the job entry points: the third
    quarter of 2026 with a 90-day grace period and viewing history from 2022-01-01.
    Falsy overrides passed to :meth:`with_overrides` are ignored, so a caller can
    forward optional settings without clearing defaults.
    """

    period_start: dt.date = dt.date(2026, 7, 1)
    period_end: dt.date = dt.date(2026, 9, 30)
    grace_days: int = 90
    history_start: dt.date = DEFAULT_HISTORY_START
    period_id: int = field(default=1)

    def __post_init__(self) -> None:
        object.__setattr__(self, "period_start", as_date(self.period_start))
        object.__setattr__(self, "period_end", as_date(self.period_end))
        object.__setattr__(self, "history_start", as_date(self.history_start))
        object.__setattr__(self, "grace_days", int(self.grace_days))
        if self.period_end < self.period_start:
            raise ValueError(f"period_end {self.period_end} is before period_start {self.period_start}")

    def with_overrides(self, **overrides) -> "ReportParams":
        return replace(self, **{k: v for k, v in overrides.items() if v})

    @property
    def period(self) -> ReportPeriod:
        return ReportPeriod(self.period_id, self.period_start, self.period_end, self.grace_days)


#: The last month that the session log covers to the end with time left to see who returns.
LATEST_MONTH = ReportParams("2026-10-01", "2026-10-31", 90)
