"""Event-time hours.

Event times are epoch milliseconds.  An hour is labelled by its local
wall-clock start as ``yyyy-MM-dd HH:00:00``.  Labels are computed from
TIMESTAMP_NTZ arithmetic, so they do not depend on the session time zone;
another zone is applied explicitly with ``convert_timezone``.  When clocks go
back, both instants of the repeated hour get one label; a skipped hour gets
none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Valid event times lie in [0, 9999-12-31 00:00:00 UTC).
MIN_EVENT_MS = 0
MAX_EVENT_MS = 253_402_214_400_000

HOUR_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00\z"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def in_event_range(ms: Column) -> Column:
    """True when ``ms`` is a valid event time."""
    return (ms >= MIN_EVENT_MS) & (ms < MAX_EVENT_MS)


def utc_wall_clock(ms: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of epoch ``ms``."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def hour_start(ms: Column) -> Column:
    """Epoch ms of the start of the UTC hour holding ``ms``."""
    return ms - F.pmod(ms, F.lit(MS_PER_HOUR))


def hour_label(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:00:00`` wall-clock hour of epoch ``ms`` in zone ``tz``."""
    wall = utc_wall_clock(ms)
    if tz != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    # Cast to text, not formatted: formatting goes through the session's time zone.
    return F.concat(F.substring(wall.cast("string"), 1, 13), F.lit(":00:00"))


def label_to_ms(label: Column) -> Column:
    """Epoch ms of a UTC hour label; NULL unless it names a real hour exactly."""
    instant = F.try_to_timestamp(F.concat(label, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    ms = F.unix_millis(instant)
    return F.when(label.rlike(HOUR_PATTERN) & (hour_label(ms) == label), ms)


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)
