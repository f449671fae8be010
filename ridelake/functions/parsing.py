"""Column expressions that read raw trip text into typed values.

Every function returns a built-in Spark expression, so it stays inside
whole-stage code generation. Bad input gives NULL instead of an error, which
holds whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.schemas import MONEY_TYPE

# Raw times are written "dd/MM/yyyy hh:mm:ss a": two-digit day, month, hour
# (01-12), minute and second, four-digit year, a space, then AM or PM.
DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
TIME_LAYOUTS = {
    DAY_FIRST: "dd/MM/yyyy hh:mm:ss a",
    MONTH_FIRST: "MM/dd/yyyy hh:mm:ss a",
}

# Shape check shared by both layouts. Calendar validity (day 31 of February,
# month 13) is left to the timestamp constructor, which yields NULL for it.
TIME_TEXT_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"

# Integer part of a count written as optional sign, digits and optional
# fraction, with optional surrounding white space ("1.9" reads as 1).
INTEGER_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"

# A double written plainly or with an exponent, or NaN / Inf / Infinity in any
# case, with optional sign and surrounding white space. Other text, such as a
# type suffix ("1.5d"), a hexadecimal float or digit separators, is unreadable.
DOUBLE_TEXT_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: Column | str, layout: str | Column = DAY_FIRST, time_zone: str = "UTC") -> Column:
    """Parse a raw trip time strictly, as a wall-clock time in ``time_zone``.

    ``layout`` is ``"day_first"`` or ``"month_first"``, or a string column
    holding one of them per row. Anything that is not exactly in the layout
    (unpadded fields, leading spaces, trailing text, impossible dates) is NULL.
    """
    s = _col(text)
    first = s.substr(1, 2).try_cast("int")
    second = s.substr(4, 2).try_cast("int")
    if isinstance(layout, str):
        if layout not in TIME_LAYOUTS:
            raise ValueError(f"unknown time layout {layout!r}")
        day, month = (first, second) if layout == DAY_FIRST else (second, first)
    else:
        month_first = layout == F.lit(MONTH_FIRST)
        day = F.when(month_first, second).otherwise(first)
        month = F.when(month_first, first).otherwise(second)
    hour12 = s.substr(12, 2).try_cast("int")
    hour = hour12 % 12 + F.when(s.substr(21, 2) == "PM", 12).otherwise(0)
    parsed = F.try_make_timestamp(
        s.substr(7, 4).try_cast("int"),
        month,
        day,
        hour,
        s.substr(15, 2).try_cast("int"),
        s.substr(18, 2).try_cast("int"),
        F.lit(time_zone),
    )
    return F.when(s.rlike(TIME_TEXT_PATTERN), parsed)


def date_key_from_text(text: Column | str, layout: str | Column = DAY_FIRST) -> Column:
    """The yyyyMMdd pickup day of a raw time, NULL where the text does not parse.

    The parsed time is a wall clock in the zone it is read in, so its calendar
    day is the day written in the text.
    """
    s = _col(text)
    if isinstance(layout, str):
        day, month = (s.substr(1, 2), s.substr(4, 2)) if layout == DAY_FIRST else (s.substr(4, 2), s.substr(1, 2))
    else:
        month_first = layout == F.lit(MONTH_FIRST)
        day = F.when(month_first, s.substr(4, 2)).otherwise(s.substr(1, 2))
        month = F.when(month_first, s.substr(1, 2)).otherwise(s.substr(4, 2))
    return F.when(parse_trip_time(s, layout).isNotNull(), F.concat(s.substr(7, 4), month, day))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as its UTC wall-clock time (zone-free), whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_date_key(ts: Column | str) -> Column:
    """The yyyyMMdd text of an instant's UTC calendar day."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return F.hour(utc_wall_clock(ts))


def duration_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """Dropoff minus pickup in whole seconds (negative if dropoff is earlier)."""
    return F.unix_seconds(_col(dropoff)) - F.unix_seconds(_col(pickup))


def trip_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Trip length in minutes as a double."""
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def cast_money(text: Column | str) -> Column:
    """Read an amount as decimal(17,4), rounding half up; bad text is NULL."""
    return _col(text).try_cast(MONEY_TYPE)


def cast_passenger_count(text: Column | str) -> Column:
    """Integer part of a whole or decimal count; other text or overflow is NULL."""
    return F.regexp_extract(_col(text), INTEGER_TEXT_PATTERN, 1).try_cast("int")


def cast_double(text: Column | str) -> Column:
    """Read text as double (plain, exponent, NaN or Infinity); other text is NULL."""
    s = _col(text)
    return F.when(s.rlike(DOUBLE_TEXT_PATTERN), s.try_cast("double"))


def cast_distance(text: Column | str) -> Column:
    """Read a distance as double; NaN and Infinity are allowed, other text is NULL."""
    return cast_double(text)


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(text))
