"""Run parameters: the reporting period, the reference time and the KPI thresholds."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field
from datetime import UTC, date, datetime


def utc(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, tzinfo=UTC)


def as_utc(instant: datetime) -> datetime:
    """Convert ``instant`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def add_months(instant: datetime, months: int) -> datetime:
    """Add calendar months, clamping the day to the last day of the target month."""
    year, month = divmod(instant.year * 12 + instant.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return instant.replace(year=year, month=month + 1, day=min(instant.day, last_day))


def month_number(instant: date) -> int:
    """Return the months since January 1970, matching ``functions.periods.month_index``."""
    return (instant.year - 1970) * 12 + instant.month - 1


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    The current time is captured once, so all models in a run agree on which periods are complete.

    Attributes:
        now: The run's reference time. KPIs exclude the incomplete month or quarter containing it.
        start_date: The first date to load and report on.
        active_months: The lookback window, in months, for counting a contributor as active.
        concentration_pct: The percentage of merged pull requests that defines core contributors.
    """

    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    start_date: date = date(2023, 1, 1)
    active_months: int = 3
    concentration_pct: int = 80

    def __post_init__(self) -> None:
        object.__setattr__(self, "now", as_utc(self.now))
        if self.active_months < 1:
            raise ValueError("active_months must be at least 1")
        if not 0 < self.concentration_pct <= 100:
            raise ValueError("concentration_pct must lie between 1 and 100")

    @property
    def start(self) -> datetime:
        """Midnight UTC on the start date."""
        return utc(self.start_date.year, self.start_date.month, self.start_date.day)

    @property
    def first_month(self) -> datetime:
        """The start of the first full month on or after the start date."""
        return add_months(self.start.replace(day=1), 0 if self.start.day == 1 else 1)

    @property
    def current_month(self) -> datetime:
        """The start of the current, incomplete month."""
        return utc(self.now.year, self.now.month)

    @property
    def current_quarter(self) -> datetime:
        """The start of the current, incomplete quarter."""
        return add_months(self.current_month, -((self.now.month - 1) % 3))

    @property
    def complete_months(self) -> tuple[datetime, datetime]:
        """The half-open range for monthly KPIs, covering complete months only."""
        return self.first_month, self.current_month

    @property
    def finished_quarters(self) -> tuple[datetime, datetime]:
        """The half-open range for quarterly KPIs. The first quarter may be partial."""
        return self.start, self.current_quarter

    @property
    def active_since(self) -> datetime:
        """The activity cutoff. A contributor is active if they contributed at or after it."""
        return add_months(
            utc(self.now.year, self.now.month, self.now.day), -self.active_months
        )


# Query functions default to a fixed reference time so that results are reproducible for the same
# input tables. Pass ``Settings()`` to use the current time, as the CLI does.
PINNED_SETTINGS = Settings(now=utc(2026, 3, 15, 12))
