"""Time expressions for exchange-local clocks, calendars and lenient parsing.

All timestamps are ``timestamp_ntz``. Daily bars carry the close instant in
UTC; the exchange runs on UTC+05:30 all year (no daylight saving), so the
local wall clock is the UTC label plus a fixed 330 minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Exchange zone offset from UTC, in minutes (UTC+05:30, no daylight saving).
EXCHANGE_OFFSET_MINUTES = 330
# Regular session: refresh anchor 09:21:59, session end 15:30:00.
SESSION_OPEN = "09:21:00"
SESSION_REFRESH = "09:21:59"
SESSION_CLOSE = "15:30:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text such as '2026-11-14 00:00:00'."""
    return F.lit(str(value)).cast("timestamp_ntz")


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus a whole number of days."""
    return F.timestamp_add("DAY", F.lit(-int(days)), ts)


def months_before(ts: Column, months: int) -> Column:
    return F.timestamp_add("MONTH", F.lit(-int(months)), ts)


def to_local_time(c) -> Column:
    """UTC label to exchange wall clock (the shift is applied once)."""
    return F.timestamp_add("MINUTE", F.lit(EXCHANGE_OFFSET_MINUTES), _col(c))


def local_date(c) -> Column:
    """Exchange-local calendar date of a UTC-labelled timestamp."""
    return F.to_date(to_local_time(c))


def on_five_minute_mark(c) -> Column:
    """True when the minute of the hour is a multiple of five (seconds ignored)."""
    return F.minute(_col(c)) % 5 == 0


def usable_close(c="close") -> Column:
    """A price that the loads accept: present and not zero."""
    return _col(c).isNotNull() & (_col(c) != 0)


def week_of_year_monday(c) -> Column:
    """Monday-first week number 0..53; days before the first Monday are week 0.

    Same numbering as the C library's ``%W``: (day of year - 1 + 7 - weekday) // 7
    with Monday as weekday 0.
    """
    d = _col(c)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def eod_label(c, shift_days: int = 1) -> Column:
    """Local date of a daily bar plus ``shift_days``, as midnight timestamp_ntz."""
    return F.date_add(local_date(c), int(shift_days)).cast("timestamp_ntz")


def parse_lenient_time(c) -> Column:
    """Parse text like '2026-06-17T06:25:47+05:30' leniently.

    'T' becomes a space, a trailing '+05:30' or '+00:00' is dropped (not
    applied), the rest must read as 'yyyy-MM-dd HH:mm:ss'; anything else
    (including impossible dates) gives null instead of an error. The value
    is built as a wall-clock timestamp, so the session time zone plays no part.
    """
    text = F.regexp_replace(_col(c), "T", " ")
    text = F.regexp_replace(text, r"(\+05:30|\+00:00)$", "")
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    part = lambda i: F.regexp_extract(text, pattern, i).try_cast("int")
    parsed = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(text.rlike(pattern), parsed)


def session_refresh_at(c, every_minutes: int = 10) -> Column:
    """When a result computed at local time ``c`` should be refreshed.

    Weekend: next Monday at 09:21:59. Before 09:21:00: same day 09:21:59.
    After 15:30:00: next calendar day 09:21:59. In session: the next multiple
    of ``every_minutes`` (or the current minute when it already is one) at
    second 59.
    """
    t = _col(c)
    n = int(every_minutes)
    day = F.to_date(t)
    anchor = lambda d: F.timestamp_add("SECOND", F.lit(9 * 3600 + 21 * 60 + 59),
                                       d.cast("timestamp_ntz"))
    clock = F.date_format(t, "HH:mm:ss.SSSSSS")
    dow = F.dayofweek(t)  # 1 = Sunday, 7 = Saturday
    minute_start = F.date_trunc("minute", t)
    step = (F.lit(n) - F.minute(t) % n) % n
    in_session = F.timestamp_add("SECOND", F.lit(59),
                                 F.timestamp_add("MINUTE", step, minute_start))
    return (F.when(dow == 7, anchor(F.date_add(day, 2)))
            .when(dow == 1, anchor(F.date_add(day, 1)))
            .when(clock < F.lit(SESSION_OPEN), anchor(day))
            .when(clock > F.lit(f"{SESSION_CLOSE}.000000"), anchor(F.date_add(day, 1)))
            .otherwise(in_session)).cast("timestamp_ntz")


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, fractions dropped toward zero.

    Computed on the wall-clock values, independent of the session time zone.
    """
    return F.timestamp_diff("SECOND", earlier, later).cast("long")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def raw_window_superset(c, as_of, days: int, slack_days: int = 1) -> Column:
    """A plain range on the stored time column that contains a derived-time window.

    Windows are often stated on a derived time (the local date, a minute
    bucket), which a Parquet scan cannot prune by. This superset range on
    the stored column itself is pushed into the scan; the exact window
    filter is applied as well.
    """
    r = ts_lit(as_of) if isinstance(as_of, str) else as_of
    col = _col(c)
    return ((col > days_before(r, int(days) + slack_days))
            & (col < F.timestamp_add("DAY", F.lit(slack_days), r)))
