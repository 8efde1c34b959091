"""Date and time expressions.

All expressions here give the same answer whatever the session time zone is:
local dates are derived from epoch microseconds, never from the session's
rendering of a timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Trailing periods of the snapshot capture, in days before as_of ('ytd' is 1 January).
TRAILING_PERIOD_DAYS = {"3mo": 90, "6mo": 180, "1yr": 365, "5yr": 1825}
# Order in which the capture reports its trailing periods.
TRAILING_PERIODS = ("3mo", "6mo", "ytd", "1yr", "5yr")
# History the capture reads before as_of, in days (six years of 365 days).
CAPTURE_HISTORY_DAYS = 2190

# Calendar periods of the performance job: months before as_of ('30D' is days, 'YTD' is 1 January).
CALENDAR_PERIOD_MONTHS = {"3M": 3, "6M": 6, "5Y": 60}
CALENDAR_PERIODS = ("30D", "3M", "6M", "YTD", "5Y")


def as_date(value: str | dt.date) -> dt.date:
    """Accept a date or ISO text and return a ``datetime.date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_instant(value: dt.date | dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; a bare date means its UTC midnight."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of instant ``ts`` on the wall clock of IANA zone ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; the shifted epoch microseconds are then cut to whole days, so the
    session time zone plays no part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = F.col(zone) if isinstance(zone, str) else zone
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of instant ``ts`` in UTC (the date a UTC-converting job sees)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def to_utc_wall_clock(ts: Column | str) -> Column:
    """Instant ``ts`` as a zone-less UTC wall-clock timestamp (TIMESTAMP_NTZ)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def feed_ts_bounds(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants that bracket every bar whose local date lies in [start, end].

    Zone offsets stay within a day of UTC, so a bar of local date d is stamped
    inside (d - 1 day, d + 2 days). The bounds are used as a redundant filter on
    the raw timestamp so that Parquet row groups outside the range are skipped.
    """
    lo = utc_instant(start - dt.timedelta(days=1))
    hi = utc_instant(end + dt.timedelta(days=2))
    return lo, hi


def trailing_period_start(label: str, as_of: dt.date) -> dt.date:
    """First day of a trailing capture period ('3mo', '6mo', '1yr', '5yr' in days; 'ytd')."""
    as_of = as_date(as_of)
    if label == "ytd":
        return dt.date(as_of.year, 1, 1)
    if label not in TRAILING_PERIOD_DAYS:
        raise ValueError(f"unknown trailing period {label!r}")
    return as_of - dt.timedelta(days=TRAILING_PERIOD_DAYS[label])


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month offset clamped to the month's end, as Spark's add_months does."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def calendar_period_start(label: str, as_of: dt.date) -> dt.date:
    """First day of a performance period: '30D', '3M', '6M', '5Y', 'YTD'; others mean '6M'."""
    as_of = as_date(as_of)
    if label == "30D":
        return as_of - dt.timedelta(days=30)
    if label == "YTD":
        return dt.date(as_of.year, 1, 1)
    return add_months(as_of, -CALENDAR_PERIOD_MONTHS.get(label, 6))


def last_weekday_of_month(d: Column) -> Column:
    """The last Monday-to-Friday day of ``d``'s month (holidays ignored)."""
    end = F.last_day(d)
    # weekday(): Monday = 0 ... Sunday = 6; step back from a weekend to Friday.
    return F.date_sub(end, F.greatest(F.weekday(end) - F.lit(4), F.lit(0)))


def is_last_weekday_of_month(d: Column) -> Column:
    return d == last_weekday_of_month(d)


def last_weekday_of_month_py(year: int, month: int) -> dt.date:
    """Python twin of :func:`last_weekday_of_month` for job scheduling."""
    end = add_months(dt.date(year, month, 1), 1) - dt.timedelta(days=1)
    return end - dt.timedelta(days=max(end.weekday() - 4, 0))


def month_ends_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last weekday of every calendar month from ``first``'s month to ``last``'s."""
    out, cur = [], dt.date(first.year, first.month, 1)
    while cur <= last:
        out.append(last_weekday_of_month_py(cur.year, cur.month))
        cur = add_months(cur, 1)
    return out


def date_stamps(ts: Column) -> Column:
    """ISO timestamp, year, date and run stamp of a UTC instant, as text."""
    wall = to_utc_wall_clock(ts)
    return F.struct(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss").alias("iso"),
        F.date_format(wall, "yyyy").alias("year"),
        F.date_format(wall, "yyyy-MM-dd").alias("date"),
        F.date_format(wall, "yyyyMMdd_HHmmss").alias("run_id"),
    )


def _dates(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates]).cast("array<date>")


def date_before(d: Column, dates: list[dt.date]) -> Column:
    """The last of ``dates`` before ``d``, NULL without one."""
    return F.array_max(F.filter(_dates(dates), lambda x: x < d))


def date_after(d: Column, dates: list[dt.date]) -> Column:
    """The first of ``dates`` after ``d``, NULL without one."""
    return F.array_min(F.filter(_dates(dates), lambda x: x > d))
