"""Date and time arithmetic on timestamps without time zone (``TIMESTAMP_NTZ``).

``timestampdiff``, ``date_trunc`` and ``date_format`` convert these values through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The functions here are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`; negative if `end` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole minutes from `start` to `end`; negative if `end` is earlier."""
    return (_to_column(end) - _to_column(start)).cast("interval minute").cast("bigint")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 00:00, with no time zone adjustment."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``. Inverse of `to_epoch_seconds`."""
    return F.expr(_EPOCH) + _to_column(seconds).cast("interval second")


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `interval_seconds` since the epoch."""
    return from_epoch_seconds(
        F.floor(to_epoch_seconds(timestamp) / interval_seconds) * interval_seconds
    )


def ntz_to_utc(timestamp: Column | str) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC, for time windows, which require a timestamp with time zone."""
    return F.timestamp_seconds(to_epoch_seconds(timestamp))


def utc_to_ntz(instant: Column | str) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC, truncated to seconds. Inverse of `ntz_to_utc`."""
    return from_epoch_seconds(F.unix_seconds(instant))


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(timestamp), "month")


def weekday_name(timestamp: Column | str) -> Column:
    """Return the English weekday name (``Monday`` to ``Sunday``), regardless of locale."""
    return F.get(F.expr(f"array{WEEKDAYS}"), F.weekday(date_of(timestamp)))
