"""Column expressions on times: parameters as literals, labels and durations.

Timestamps are naive wall-clock values; the session zone is UTC so that
formatting never shifts them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import col_

# Clock label of display tiles, e.g. "01: 05 PM" (a space after the colon).
TILE_CLOCK = "hh: mm a"
# Clock label of digest lines, e.g. "01:05 PM".
DIGEST_CLOCK = "hh:mm a"
# Day label of tiles, e.g. "Sun Mar 01"; of listings and digests, "Sun, Mar 01".
TILE_DAY = "EEE MMM dd"
LISTING_DAY = "EEE, MMM dd"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def ts_lit(value: datetime | date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: datetime | date | str) -> Column:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def midnight(value: datetime | date) -> datetime:
    """The start of the value's date."""
    return datetime(value.year, value.month, value.day)


def add_days(value: datetime | date, days: float) -> datetime:
    return (value if isinstance(value, datetime) else midnight(value)) + timedelta(days=days)


def floor_second(value: datetime) -> datetime:
    return value.replace(microsecond=0)


def minutes_mod_day(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end after reducing the span modulo one day,
    so whole days drop and a negative span wraps round."""
    secs = F.timestamp_diff("SECOND", col_(start), col_(end))
    return F.floor(F.pmod(secs, F.lit(86400)) / 60).cast("bigint")


def timing_label(start: Column | str, end: Column | str, clock: str) -> Column:
    """``<start> - <end> (N mins)``; NULL when either time is NULL."""
    s, e = col_(start), col_(end)
    return F.concat(F.date_format(s, clock), F.lit(" - "), F.date_format(e, clock),
                    F.lit(" ("), minutes_mod_day(s, e).cast("string"), F.lit(" mins)"))


def floor_minute(c: Column | str) -> Column:
    return F.date_trunc("minute", col_(c)).cast("timestamp_ntz")


MINUTES_A_DAY = 24 * 60


def minute_number(c: str) -> Column:
    """Wall-clock minutes from the start of 1970; a day's first minute is a multiple of MINUTES_A_DAY."""
    return F.unix_date(F.to_date(c)).cast("bigint") * MINUTES_A_DAY + F.hour(c) * 60 + F.minute(c)
