"""Route and vehicle code rules shared by planner, ticketing and matcher data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def normalize_route(route) -> Column:
    """Canonical bus route code.

    One trailing ``.0`` is removed (routes that went through a float), then
    codes shorter than three characters are left-padded with ``0``:
    ``22.0`` and ``22`` give ``022``; ``944`` and ``1234`` are unchanged.
    Null stays null.  ``lpad`` alone would truncate longer codes, hence the
    length guard.
    """
    r = F.regexp_replace(_c(route), r"\.0$", "")
    return F.when(F.length(r) < 3, F.lpad(r, 3, "0")).otherwise(r)


def is_terminal_code(bus_code) -> Column:
    """True when a tap's vehicle code is only digits: a terminal turnstile."""
    return F.coalesce(_c(bus_code).rlike("^[0-9]+$"), F.lit(False))
