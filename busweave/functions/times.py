"""Strict timestamp parsing and epoch arithmetic for ``timestamp_ntz`` data.

All times are local wall-clock ``timestamp_ntz`` values, so none of these
helpers depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def parse_iso_seconds(text) -> Column:
    """Read exactly ``yyyy-MM-dd HH:mm:ss``; anything else (or an impossible date) is null."""
    t = _c(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, t.try_cast("timestamp_ntz"))


def parse_dmy_seconds(text) -> Column:
    """Read exactly ``dd-MM-yyyy HH:mm:ss``; anything else is null."""
    t = _c(text)
    pattern = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}:\d{2}:\d{2})$"
    iso = F.regexp_replace(t, pattern, "$3-$2-$1 $4")
    return F.when(t.rlike(pattern), iso.try_cast("timestamp_ntz"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``."""
    return F.timestamp_diff("SECOND", _epoch(), _c(ts))


def epoch_millis_to_ntz(ms) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _c(ms), _epoch())


def epoch_millis_to_date(ms) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(86_400_000)).cast("int"))


def seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds (truncated toward zero)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def minutes_between(start, end) -> Column:
    """``end - start`` in fractional minutes, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def add_seconds(ts, seconds) -> Column:
    """Shift a timestamp by a (possibly negative) number of seconds."""
    return F.timestamp_add("SECOND", seconds if isinstance(seconds, Column) else F.lit(seconds), _c(ts))

