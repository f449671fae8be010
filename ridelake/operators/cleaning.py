"""Validity rules for raw trip rows.

Each rule is a boolean column over the raw text columns. A rule that cannot be
evaluated (NULL or unparseable input) fails, so every rule is wrapped in
``coalesce(..., false)``. The rules are kept as data so that filtering,
quarantining and quality reporting all use the same definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parsing import (
    DAY_FIRST,
    cast_distance,
    cast_money,
    cast_passenger_count,
    duration_seconds,
    parse_trip_time,
)
from ridelake.schemas import ESSENTIAL_COLUMNS, RAW_TRIP_COLUMNS

MIN_DURATION_SECONDS = 60

# Columns holding the parsed pickup and dropoff times while rows are checked.
PICKUP_TIME = "_pickup_time"
DROPOFF_TIME = "_dropoff_time"

# Rule names in the order they are checked; the first failing one is the
# reason a row is rejected.
RULE_ORDER = ["missing_essential", "passenger_count", "trip_distance", "fare_amount", "duration"]


def has_essentials() -> Column:
    """Pickup time, both location ids, fare and total are all present (not NULL)."""
    return _all([F.col(c).isNotNull() for c in ESSENTIAL_COLUMNS])


def positive_passenger_count() -> Column:
    """The integer part of the passenger count is above zero."""
    return F.coalesce(cast_passenger_count("passenger_count") > 0, F.lit(False))


def nonzero_trip_distance() -> Column:
    """The distance reads as a double other than zero (NaN and negatives pass)."""
    return F.coalesce(cast_distance("trip_distance") != 0, F.lit(False))


def positive_fare() -> Column:
    """The fare, read as decimal(17,4) rounded half up, is above zero."""
    return F.coalesce(cast_money("fare_amount") > 0, F.lit(False))


Times = tuple[Column, Column]


def parsed_times(layout: str | Column = DAY_FIRST) -> Times:
    """Pickup and dropoff times parsed from the raw text."""
    return parse_trip_time("tpep_pickup_datetime", layout), parse_trip_time("tpep_dropoff_datetime", layout)


def with_parsed_times(raw: DataFrame, layout: str | Column = DAY_FIRST) -> DataFrame:
    """Add the parsed pickup and dropoff times as ``_pickup_time`` and ``_dropoff_time``.

    Both the validity rules and the typed projection need these times.
    Catalyst would otherwise copy the parsing expression into the filter and
    again into the projection, so each text would be parsed twice. A
    one-row ``inline`` generator produces the two columns once per row, and
    later expressions refer to its output instead of repeating the parse.
    """
    pickup, dropoff = parsed_times(layout)
    return raw.select("*", F.inline(F.array(F.struct(pickup.alias(PICKUP_TIME), dropoff.alias(DROPOFF_TIME)))))


def long_enough(
    layout: str | Column = DAY_FIRST, min_seconds: int = MIN_DURATION_SECONDS, times: Times | None = None
) -> Column:
    """Dropoff is more than ``min_seconds`` after pickup, both read strictly."""
    pickup, dropoff = times or parsed_times(layout)
    return F.coalesce(duration_seconds(pickup, dropoff) > min_seconds, F.lit(False))


def rules(
    layout: str | Column = DAY_FIRST, min_seconds: int = MIN_DURATION_SECONDS, times: Times | None = None
) -> dict[str, Column]:
    """The five validity rules by name, in checking order.

    ``times`` are already parsed pickup and dropoff columns (see
    ``with_parsed_times``); by default they are parsed from the text.
    """
    return {
        "missing_essential": has_essentials(),
        "passenger_count": positive_passenger_count(),
        "trip_distance": nonzero_trip_distance(),
        "fare_amount": positive_fare(),
        "duration": long_enough(layout, min_seconds, times),
    }


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def is_clean(
    layout: str | Column = DAY_FIRST, min_seconds: int = MIN_DURATION_SECONDS, times: Times | None = None
) -> Column:
    """All five rules hold."""
    return _all(list(rules(layout, min_seconds, times).values()))


def first_failed_rule(
    layout: str | Column = DAY_FIRST, min_seconds: int = MIN_DURATION_SECONDS, times: Times | None = None
) -> Column:
    """Name of the first rule a row breaks, NULL for a clean row."""
    out = None
    for name, ok in rules(layout, min_seconds, times).items():
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def drop_missing_essentials(raw: DataFrame) -> DataFrame:
    """Keep rows whose essential columns are all non-NULL."""
    return raw.where(has_essentials())


def filter_passenger_count(raw: DataFrame) -> DataFrame:
    """Keep rows whose passenger count is positive."""
    return raw.where(positive_passenger_count())


def filter_trip_distance(raw: DataFrame) -> DataFrame:
    """Keep rows whose distance is a double other than zero."""
    return raw.where(nonzero_trip_distance())


def filter_fare_amount(raw: DataFrame) -> DataFrame:
    """Keep rows whose rounded fare is positive."""
    return raw.where(positive_fare())


def filter_min_duration(raw: DataFrame, layout: str | Column = DAY_FIRST, min_seconds: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Keep rows whose trip lasts more than ``min_seconds``."""
    return raw.where(long_enough(layout, min_seconds))


def parsed() -> Times:
    """The columns added by ``with_parsed_times``."""
    return F.col(PICKUP_TIME), F.col(DROPOFF_TIME)


def clean_trips(raw: DataFrame, layout: str | Column = DAY_FIRST, min_seconds: int = MIN_DURATION_SECONDS) -> DataFrame:
    """Rows passing all five rules; columns stay raw text and repeats are kept."""
    checked = with_parsed_times(raw, layout).where(is_clean(layout, min_seconds, parsed()))
    return checked.drop(PICKUP_TIME, DROPOFF_TIME)


def quarantine_invalid_trips(
    raw: DataFrame, layout: str | Column = DAY_FIRST, keep: list[str] | None = None
) -> DataFrame:
    """Rows that cleaning drops, with the first rule each one breaks.

    ``keep`` lists the raw columns to carry (default: the 17 trip columns plus
    ``source_file`` when present).
    """
    if keep is None:
        keep = RAW_TRIP_COLUMNS + (["source_file"] if "source_file" in raw.columns else [])
    return (
        with_parsed_times(raw, layout)
        .select(*keep, first_failed_rule(layout, times=parsed()).alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )


def limit_trips(raw: DataFrame, n: int | None) -> DataFrame:
    """At most ``n`` raw rows in no particular order; ``n`` of 0 or less means all."""
    if n is None or n <= 0:
        return raw
    return raw.limit(n)
