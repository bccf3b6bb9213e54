"""Epoch-aligned time intervals.

A batch of ``n`` seconds is the interval ``[n*k, n*k + n)`` seconds since the epoch. Bounds are
computed from microseconds since the epoch, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_instant(ts: Column, ntz: bool = False) -> Column:
    """A ``timestamp`` instant; a ``timestamp_ntz`` value is read as UTC wall time."""
    if not ntz:
        return ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def interval_end(ts: Column, seconds: int) -> Column:
    """End (exclusive) of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width) + width)


def shift(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def sliding_starts(ts: Column, length: int, slide: int) -> Column:
    """Array of the starts of every ``length``/``slide`` window holding ``ts``, oldest first.

    ``length`` must be a multiple of ``slide``; each instant falls in ``length // slide``
    windows.
    """
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    last = interval_start(ts, slide)
    return F.array(*[shift(last, -slide * i) for i in reversed(range(length // slide))])
