"""Epoch-aligned, half-open event-time windows in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long window holding ``ts`` (microsecond exact)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def window_end(start: Column | str, seconds: int) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    return F.timestamp_micros(F.unix_micros(s) + F.lit(seconds * 1_000_000))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
