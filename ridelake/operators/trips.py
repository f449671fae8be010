"""Typing and de-duplication of clean trip rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parsing import DAY_FIRST, MONTH_FIRST, cast_distance, cast_money, cast_passenger_count
from ridelake.operators import cleaning as C
from ridelake.operators.enrich import maybe_broadcast
from ridelake.schemas import MONEY_COLUMNS, TYPED_TRIP_COLUMNS, TYPED_TRIP_SCHEMA
from ridelake.sinks.workspace import cut_lineage


def typed_columns(layout: str | Column = DAY_FIRST, times: C.Times | None = None) -> list[Column]:
    """The 18 typed trip columns as expressions over the raw text columns.

    ``times`` are already parsed pickup and dropoff columns; by default the
    times are parsed here.
    """
    pickup, dropoff = times or C.parsed_times(layout)
    return [
        _date_key(pickup, layout).alias("date"),
        F.col("VendorID").alias("vendor_id"),
        pickup.alias("pickup_timestamp"),
        dropoff.alias("dropoff_timestamp"),
        cast_passenger_count("passenger_count").alias("passenger_count"),
        cast_distance("trip_distance").alias("trip_distance"),
        F.col("RatecodeID").alias("ratecode_id"),
        F.col("store_and_fwd_flag"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("payment_type"),
    ] + [cast_money(c).alias(c) for c in MONEY_COLUMNS]


def _date_key(pickup: Column, layout: str | Column) -> Column:
    # The time is a wall clock in the zone it was read in, so its day is the
    # day written in the text; take those digits where the time parsed.
    s = F.col("tpep_pickup_datetime")
    if isinstance(layout, str):
        day, month = (s.substr(1, 2), s.substr(4, 2)) if layout == DAY_FIRST else (s.substr(4, 2), s.substr(1, 2))
    else:
        month_first = layout == F.lit(MONTH_FIRST)
        day = F.when(month_first, s.substr(4, 2)).otherwise(s.substr(1, 2))
        month = F.when(month_first, s.substr(1, 2)).otherwise(s.substr(4, 2))
    return F.when(pickup.isNotNull(), F.concat(s.substr(7, 4), month, day))


def type_trips(clean: DataFrame, layout: str | Column = DAY_FIRST, carry: list[str] | None = None) -> DataFrame:
    """Turn clean raw rows into the fixed typed schema, one row per input row.

    ``carry`` names raw columns to keep after the typed ones (for reports
    that need, say, the source file); by default none are kept.
    """
    return clean.select(*typed_columns(layout), *(carry or []))


def cast_trip_measures(raw: DataFrame) -> DataFrame:
    """Counts and distance cast, codes copied as text."""
    return raw.select(
        F.col("VendorID").alias("vendor_id"),
        cast_passenger_count("passenger_count").alias("passenger_count"),
        cast_distance("trip_distance").alias("trip_distance"),
        F.col("RatecodeID").alias("ratecode_id"),
        F.col("store_and_fwd_flag"),
        F.col("payment_type"),
    )


def cast_money_amounts(raw: DataFrame) -> DataFrame:
    """The seven charge amounts as decimal(17,4)."""
    return raw.select(*[cast_money(c).alias(c) for c in MONEY_COLUMNS])


def conform_trip_schema(typed: DataFrame) -> DataFrame:
    """Bind typed rows to the fixed schema by name, checking every type.

    ``DataFrame.to`` reorders by name and fails on a missing column or a type
    it would have to narrow, so values pass through unchanged.
    """
    return typed.to(TYPED_TRIP_SCHEMA)


def dedup_trips(typed: DataFrame) -> DataFrame:
    """One row per distinct combination of the 18 typed columns.

    NULLs compare equal, as do NaNs. Copies are collapsed map-side before the
    shuffle, so a trip repeated many times costs one row per map task.
    """
    return typed.select(*TYPED_TRIP_COLUMNS).dropDuplicates()


def row_digest(columns: list[str]) -> list[Column]:
    """Two numbers, ``digest_1`` and ``digest_2``, that stand for the values of ``columns``: 128 bits of hash.

    Hashing skips NULLs, so the places of the NULLs are hashed as well.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return [F.xxhash64(F.lit(n), nulls, *columns).alias(f"digest_{n}") for n in (1, 2)]


def trip_digest() -> list[Column]:
    """The ``row_digest`` of a whole typed trip."""
    return row_digest(TYPED_TRIP_COLUMNS)


def duplicate_trip_report(typed: DataFrame) -> DataFrame:
    """Typed trips occurring at least twice, with their number of copies.

    Digests are counted first, so that only trips which seem to repeat are held and grouped whole.
    """
    names = ["digest_1", "digest_2"]
    repeated = typed.select(*trip_digest()).groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*names)
    return (
        typed.select("*", *trip_digest())
        .join(maybe_broadcast(cut_lineage(repeated)), names, "left_semi")
        .groupBy(*TYPED_TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def typed_clean_trips(raw: DataFrame, layout: str | Column = DAY_FIRST, carry: list[str] | None = None) -> DataFrame:
    """Clean raw rows in the typed schema, parsing each time text once.

    The same rows and values as ``type_trips(clean_trips(raw))``.
    """
    checked = C.with_parsed_times(raw, layout).where(C.is_clean(layout, times=C.parsed()))
    return checked.select(*typed_columns(layout, C.parsed()), *(carry or []))


def distinct_clean_trips(raw: DataFrame, layout: str | Column = DAY_FIRST) -> DataFrame:
    """Clean, type and de-duplicate raw trip rows: the trip fact table."""
    return dedup_trips(typed_clean_trips(raw, layout))
