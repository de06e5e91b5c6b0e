"""Strict parsing of zone-less times and whole-month recency.

Raw times read ``yyyy-MM-dd HH:mm:ss`` with no zone. A plain cast is lenient
(it accepts one-digit months, a ``T`` separator, a trailing ``Z`` and padding),
so every parse is guarded by an exact pattern first; the cast then rejects dates
that do not exist, such as 30 February. Results are ``TIMESTAMP_NTZ`` and
``DATE``, so no session time zone or daylight-saving rule can shift them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ; null when null, blank, malformed or not a real time."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def calendar_date(c: Column | str) -> Column:
    """The text before the first space, read as a real ``yyyy-MM-dd`` date, else null."""
    day = F.substring_index(_col(c), " ", 1)
    return F.when(day.rlike(DATE_PATTERN), day.try_cast("date"))


def is_recent(day: Column, as_of: _dt.date, months: int) -> Column:
    """True when ``day`` is under ``months`` whole calendar months before ``as_of``.

    ``add_months`` clamps to the month end, which reproduces whole-month age
    counting (a day exactly ``months`` months old is not recent). Future days are
    recent: there is no lower bound.
    """
    return F.add_months(day, months) > F.lit(as_of)
