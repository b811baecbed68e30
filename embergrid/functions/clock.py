"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` first cast to the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, timestamp_micros, unix_micros, weekday

HOUR_SECONDS = 3600

_DAYS_IN_400_YEARS = 146_097
_EVENT_TIME_SHIFT_MICROS = 5 * _DAYS_IN_400_YEARS * 24 * HOUR_SECONDS * 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def epoch_seconds(ts: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since 1970-01-01 00:00:00."""
    return (ts - _epoch()).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``. Inverse of :func:`epoch_seconds`."""
    return _epoch() + seconds_interval(1) * seconds


def to_event_time(ts: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a UTC event time for watermarks, offset by +2,000 years.

    Spark's initial watermark is the Unix epoch, so events at or before it would otherwise be
    dropped. The offset is a whole number of weeks, which preserves window alignment.
    """
    micros = (ts - _epoch()).cast("decimal(18,6)") * 1_000_000
    return timestamp_micros(micros.cast("long") + _EVENT_TIME_SHIFT_MICROS)


def from_event_time(event_time: Column) -> Column:
    """Convert an event time back to a ``TIMESTAMP_NTZ``. Inverse of :func:`to_event_time`."""
    micros = unix_micros(event_time) - _EVENT_TIME_SHIFT_MICROS
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * micros


def hour_of_week(ts: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return weekday(ts) * 24 + hour(ts)
