"""Time helpers: window alignment and zone-less window bounds.

Windows are aligned to whole multiples of their width since 1970-01-01 UTC,
computed with integer arithmetic on epoch microseconds so that any width
(one minute, five minutes, an hour, a day) is one cheap projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def parse_duration(duration: str | int) -> int:
    """'1 minute', '10 seconds', '5 minutes', '1 hour' -> microseconds; an int is
    taken as microseconds already."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1000, "second": MICROS_PER_SECOND,
             "minute": MICROS_PER_MINUTE, "hour": 60 * MICROS_PER_MINUTE,
             "day": 24 * 60 * MICROS_PER_MINUTE}[unit]
    return int(float(amount) * scale)


def floor_micros(ts: Column, width_us: int) -> Column:
    """Epoch microseconds of ``ts`` floored to a multiple of ``width_us``."""
    us = F.unix_micros(ts.cast("timestamp"))
    return us - F.pmod(us, F.lit(width_us))
