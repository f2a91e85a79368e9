"""Epoch-millisecond arithmetic for event-time windows.

Windows are aligned to the Unix epoch and labelled by their exclusive end. All
arithmetic stays in 64-bit integers (``pmod``), never in floating point, so a
time one millisecond before a boundary lands in the right window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS

_UNITS_MS = {
    "millisecond": 1,
    "second": SECOND_MS,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": 24 * HOUR_MS,
}


def duration_ms(duration: str | int) -> int:
    """``"1 hour"``, ``"5 minutes"`` or a number of milliseconds as an int."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS_MS:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return int(amount) * _UNITS_MS[unit]


def window_end_ms(event_ms: Column, length_ms: int) -> Column:
    """End of the epoch-aligned window ``[end - length, end)`` holding the time."""
    return event_ms - F.pmod(event_ms, F.lit(length_ms)) + F.lit(length_ms)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` column, whatever the session zone."""
    return F.unix_millis(ts)


def wall_clock(ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of an epoch-ms value in zone ``tz``.

    Built from an NTZ epoch so that formatting it does not depend on the
    session time zone.
    """
    utc = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
