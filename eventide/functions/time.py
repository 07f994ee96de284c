"""Event-time expressions on epoch milliseconds.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of
the size (or slide) since the epoch, so a record exactly on a boundary opens
the next window. ``pmod`` keeps the floor correct for instants before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
TEN_SECONDS_MS = 10_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds (sub-millisecond digits truncated)."""
    return F.unix_millis(_col(ts))


def floor_ms(ms: Column | str, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms``."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms).cast("long"))


def window_start_ms(ts: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds timestamp ``ts``."""
    return floor_ms(epoch_ms(ts), size_ms)


def second_of_minute(ms: Column | str) -> Column:
    """``floor(ms / 1000) mod 60`` with floor division, as a long."""
    within_minute = F.pmod(_col(ms), F.lit(MINUTE_MS).cast("long"))
    return (floor_ms(within_minute, SECOND_MS) / F.lit(SECOND_MS)).cast("long")

