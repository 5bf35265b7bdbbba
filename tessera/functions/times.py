"""Time parsing that does not depend on the session time zone.

Wall-clock values are parsed to ``TIMESTAMP_NTZ`` and shifted with interval arithmetic; epoch
seconds become UTC dates through day numbers, so a non-UTC session zone changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first; Monday is day 1 and Sunday day 7.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str, pattern: str, shape: str | None = None) -> Column:
    """Parse text to ``TIMESTAMP_NTZ`` with a strict pattern; NULL on any mismatch.

    ``shape`` is an optional full-match regex that the text must satisfy first (Spark's parser
    accepts some lower-case or shorter forms the layout does not allow).
    """
    t = _col(text)
    ok = F.try_to_timestamp(t, F.lit(pattern)).isNotNull()
    if shape is not None:
        ok = ok & t.rlike(shape)
    return F.when(ok, F.to_timestamp_ntz(t, F.lit(pattern)))


def shift_hours(ts: Column | str, hours: Column | str, sign: int = -1) -> Column:
    """Add (``sign=1``) or subtract (``sign=-1``) a per-row whole-hour offset."""
    return F.timestamp_add("HOUR", _col(hours) * F.lit(sign), _col(ts))


def epoch_day(seconds: Column | str) -> Column:
    """Days since 1970-01-01 for epoch seconds, rounding toward minus infinity."""
    return F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).try_cast("int")


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(epoch_day(seconds))


def english_day_name(date: Column | str) -> Column:
    """Full English day name of a date or NTZ timestamp; NULL stays NULL."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    # get() is 0-based and NULL-safe; element_at on a literal array maps a NULL index to the
    # last element in this Spark version.
    return F.get(names, F.weekday(_col(date)))


def monday_first_index(day_name: Column | str) -> Column:
    """1 for Monday through 7 for Sunday; NULL for NULL or an unknown label."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.nullif(F.array_position(names, _col(day_name)), F.lit(0)).cast("int")


def log_event_time(value: Column | str) -> Column:
    """UTC event time from a line starting ``yyMMdd HHmmss`` (two-digit years are 20xx).

    The six date digits must open the line and be followed by one white-space character and six
    time digits. Invalid dates or times give NULL.
    """
    v = _col(value)
    head = r"^(\d{6})\s(\d{6})"
    d = F.regexp_extract(v, head, 1)
    t = F.regexp_extract(v, head, 2)
    sec = F.substring(t, 5, 2).cast("int")
    ts = F.try_make_timestamp(
        F.lit(2000) + F.substring(d, 1, 2).cast("int"),
        F.substring(d, 3, 2).cast("int"),
        F.substring(d, 5, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 3, 2).cast("int"),
        sec,
        F.lit("UTC"),
    )
    return F.when((d != "") & (sec < 60), ts)
