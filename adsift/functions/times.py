"""Parsing of the click logs' text times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits, and nothing after it.
CLICK_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?\z"


def parse_click_time(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.f]`` as a UTC timestamp; anything else is NULL.

    The fraction is decimal (``.59`` is 0.59 s).  Surrounding spaces, other
    separators, impossible dates (month 13, day 32) and words such as ``NULL``
    give NULL rather than an error or the current time.  The result does not
    depend on the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    # The pattern fixes every field's place, so the cast only has to reject impossible dates and times.
    return F.when(t.rlike(CLICK_TIME_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
