"""Network-local time helpers. They use epoch milliseconds and ignore the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The network reports dates and hours in GMT+8.
OFFSET_MS = 8 * HOUR_MS
LOCAL_ZONE = timezone(timedelta(milliseconds=OFFSET_MS))

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[start_ms, end_ms)`` in epoch milliseconds."""

    start_ms: int
    end_ms: int

    def __post_init__(self):
        if self.end_ms < self.start_ms:
            raise ValueError(f"{self} ends before it starts")

    def whole_hours(self) -> TimeRange:
        """Return the range expanded to the enclosing hour boundaries."""
        return TimeRange(
            self.start_ms - self.start_ms % HOUR_MS,
            self.end_ms + -self.end_ms % HOUR_MS,
        )


def epoch_ms(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive values as network-local time."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=LOCAL_ZONE)
    return (moment - _EPOCH) // timedelta(milliseconds=1)


def get_last_complete_hour(as_of: datetime) -> TimeRange:
    """Return the latest full hour ending at or before ``as_of``."""
    end_ms = epoch_ms(as_of) // HOUR_MS * HOUR_MS
    return TimeRange(end_ms - HOUR_MS, end_ms)


def format_hour_labels(time_ms: int) -> tuple[str, str]:
    """Return the ``date_id`` and ``hour_id`` (no leading zero) for a timestamp."""
    local_time = (_EPOCH + timedelta(milliseconds=time_ms)).astimezone(LOCAL_ZONE)
    return local_time.date().isoformat(), str(local_time.hour)


def floor_time(column: str, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``."""
    return expr(f"{column} - pmod({column}, {step_ms})")


def local_day(column: str) -> Column:
    """Convert a timestamp to a network-local date."""
    return expr(
        f"date_from_unix_date(CAST(({column} + {OFFSET_MS}) DIV {DAY_MS} AS INT))"
    )


def local_date(column: str) -> Column:
    """Format a timestamp as a network-local ``yyyy-MM-dd`` string."""
    return local_day(column).cast("string")


def local_hour(column: str) -> Column:
    """Extract the network-local hour of day (0 to 23) from a timestamp."""
    return expr(f"CAST(pmod({column} + {OFFSET_MS}, {DAY_MS}) DIV {HOUR_MS} AS INT)")
