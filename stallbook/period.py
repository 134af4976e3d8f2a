"""The reporting period: which purchases count as confirmed history and which are still open."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.columns import PURCHASED_AT
from stallbook.functions.calendar import start_of_day, is_in_date_range
from stallbook.functions.status import is_delivered

DEFAULT_CUTOFF_DAY = "20180903"
DEFAULT_START_MONTH = "201808"

# Ledgers published under the legacy boundary opened the period on this day of the start month.
LEGACY_OPENING_DAY = 10

ONE_DAY = timedelta(days=1)


class PeriodError(ValueError):
    """Raised when a day, month or period parameter is invalid."""


def parse_day(text: str) -> date:
    """Parse a date in yyyyMMdd format."""
    return _parse_date(str(text), f"{text!r} is not a valid day (yyyyMMdd)")


def parse_month(text: str) -> date:
    """Parse a month in yyyyMM format and return its first day."""
    return _parse_date(f"{text}01", f"{text!r} is not a valid month (yyyyMM)")


def _parse_date(digits: str, error_message: str) -> date:
    if not re.fullmatch(r"[0-9]{8}", digits):
        raise PeriodError(error_message)
    try:
        return date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
    except ValueError as error:
        raise PeriodError(error_message) from error


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - ONE_DAY


@dataclass(frozen=True)
class ReportingPeriod:
    """The open period, from ``start`` to ``cutoff`` inclusive.

    Orders in the open period may still be confirmed, so they are reported regardless of status.
    Earlier orders are reported only if they were delivered.
    """

    start: date
    cutoff: date

    @classmethod
    def parse(
        cls,
        cutoff_day: str = DEFAULT_CUTOFF_DAY,
        start_month: str = DEFAULT_START_MONTH,
        legacy_boundary: bool = False,
    ) -> "ReportingPeriod":
        """Build the period from job parameters, raising ``PeriodError`` if any are invalid."""
        start = parse_month(start_month)
        cutoff = parse_day(cutoff_day)
        if cutoff < start:
            raise PeriodError(
                f"cut-off day {cutoff_day} lies before start month {start_month}"
            )
        return cls(
            start.replace(day=LEGACY_OPENING_DAY) if legacy_boundary else start, cutoff
        )

    @classmethod
    def from_note(cls, metadata: dict) -> "ReportingPeriod":
        """Restore the period that a stored table was built for from its metadata."""
        return cls(
            date.fromisoformat(metadata["start"]),
            date.fromisoformat(metadata["cutoff"]),
        )

    def as_note(self) -> dict:
        """Serialize the period as metadata to store with a table."""
        return {"start": self.start.isoformat(), "cutoff": self.cutoff.isoformat()}

    def is_open(self) -> Column:
        """Return whether an order was purchased in the open period."""
        return is_in_date_range(PURCHASED_AT, self.start, self.cutoff)

    def is_reported(self) -> Column:
        """Return whether an order belongs in the purchase ledger."""
        return self.is_open() | (
            is_delivered() & (F.col(PURCHASED_AT) < start_of_day(self.start))
        )

    def months_changed_from(self, other: "ReportingPeriod") -> set[str]:
        """Return the months (yyyyMM) containing a day that the two periods treat differently."""
        min_start, max_start = sorted((self.start, other.start))
        min_cutoff, max_cutoff = sorted((self.cutoff, other.cutoff))
        changed_ranges = (
            (min_start, max_start - ONE_DAY),
            (min_cutoff + ONE_DAY, max_cutoff),
        )
        return {
            f"{first_day + timedelta(days=offset):%Y%m}"
            for first_day, last_day in changed_ranges
            for offset in range((last_day - first_day).days + 1)
        }
