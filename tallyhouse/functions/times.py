"""Date and time helpers for timezone-naive (wall-clock) timestamps.

Several built-ins (``date_trunc``, ``date_format``, ``unix_timestamp``) first convert a naive
timestamp to the session time zone, which shifts values that fall in a daylight saving gap. These
helpers avoid that shift.
"""

from dataclasses import dataclass
from datetime import date

UNKNOWN = "unknown"


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive). Both may be datetimes."""

    start: date
    end: date

    @classmethod
    def months_before(cls, as_of: date, months: int = 12) -> "Period":
        """Return the last ``months`` full calendar months before the month of ``as_of``."""
        if months < 1:
            raise ValueError(f"A report needs at least one month, not {months}")
        return cls(add_months(as_of, -months), add_months(as_of, 0))

    @classmethod
    def month_of(cls, day: date) -> "Period":
        """Return the calendar month containing ``day``."""
        return cls(add_months(day, 0), add_months(day, 1))

    def months(self) -> list[date]:
        """List the first day of each month from ``start`` up to, but excluding, ``end``'s month."""
        num_months = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return [add_months(self.start, offset) for offset in range(num_months)]

    def contains(self, time: str) -> str:
        """Build a range predicate directly on the column, so it can be pushed down to the scan."""
        return f"({time} >= TIMESTAMP_NTZ '{self.start}' AND {time} < TIMESTAMP_NTZ '{self.end}')"


def month_start(time: str) -> str:
    """Truncate ``time`` to the first day of its month, as a date."""
    return f"trunc(date({time}), 'MM')"


def month_label(time: str) -> str:
    """Format ``time`` as ``yyyy-MM``, or ``unknown`` if it is null."""
    return f"coalesce(date_format({month_start(time)}, 'yyyy-MM'), '{UNKNOWN}')"


def day_label(time: str) -> str:
    """Format ``time`` as ``yyyy-MM-dd``, or ``unknown`` if it is null."""
    return f"coalesce(string(date({time})), '{UNKNOWN}')"


def hour_start(time: str) -> str:
    """Truncate ``time`` to the start of the hour."""
    return f"make_timestamp_ntz(year({time}), month({time}), day({time}), hour({time}), 0, 0)"


def whole_seconds(time: str) -> str:
    """Convert ``time`` to wall-clock seconds since the epoch, truncating fractional seconds."""
    return (
        f"(unix_date(date({time})) * 86400L"
        f" + hour({time}) * 3600 + minute({time}) * 60 + second({time}))"
    )
