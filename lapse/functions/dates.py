"""Raw ``yyyyMMdd`` integer dates.

A raw date is valid only as an 8-digit integer naming a real calendar day;
any other value (too short, negative, 20170230, NULL) is "no date". Parsing
uses ``try_to_date`` so ANSI mode never raises on dirty input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the feature job: payment cutoff, log start and recent-window start.
CUTOFF_DATE = "2017-03-31"
LOG_START_DATE = "2016-12-01"
RECENT_START_DATE = "2017-03-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c) -> Column:
    """DATE named by an 8-digit yyyyMMdd integer, else NULL."""
    c = _col(c)
    return F.when(c.between(10_000_000, 99_999_999),
                  F.try_to_date(c.cast("string"), "yyyyMMdd"))


def compact_int(day: str) -> int:
    """'2016-12-01' -> 20161201, for filters that can reach the file scan."""
    d = _dt.date.fromisoformat(day)
    return d.year * 10_000 + d.month * 100 + d.day


def days_until(cutoff: str, c) -> Column:
    """Days from a DATE column to the cutoff; negative when the date is later."""
    return F.datediff(F.lit(cutoff).cast("date"), _col(c))
