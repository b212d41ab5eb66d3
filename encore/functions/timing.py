"""Durations and tick arithmetic.

Windows and ticks are aligned to 1970-01-01 UTC and computed on the
microsecond value of a timestamp, so results do not depend on the session time
zone.  Durations are given as Spark interval text (``"2 seconds"``,
``"1 hour"``) or as a number of seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def micros(duration) -> int:
    """Microseconds in ``duration`` (interval text such as ``"2 seconds"`` or seconds)."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    total = 0
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", duration.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {duration!r}")
    for amount, unit in parts:
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown unit {unit!r} in {duration!r}")
        total += int(round(float(amount) * _UNIT_MICROS[unit]))
    return total


def interval(us: int) -> str:
    """Interval text for ``us`` microseconds, as ``window()`` accepts it."""
    return f"{us} microseconds"


def ts_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _UNIT_MICROS["day"]).cast("int"))


def floor_to(ts: Column, step_us: int) -> Column:
    """``ts`` rounded down to a whole multiple of ``step_us`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))
