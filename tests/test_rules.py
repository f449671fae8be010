"""Row-level cleaning and typing rules, on rows built here.

Each case is one valid base trip with a single raw value changed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions import parsing as P
from ridelake.operators import cleaning as C
from ridelake.operators import trips as T
from ridelake.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, TYPED_TRIP_COLUMNS, TYPED_TRIP_SCHEMA
from tests.made_up_trips import trip, trips

# A made-up trip for the tests; each case below changes one of its raw values.
BASE = {
    "VendorID": "1",
    "tpep_pickup_datetime": "03/04/2017 01:00:00 PM",
    "tpep_dropoff_datetime": "03/04/2017 01:10:00 PM",
    "passenger_count": "1",
    "trip_distance": "2.5",
    "RatecodeID": "1",
    "store_and_fwd_flag": "N",
    "PULocationID": "1",
    "DOLocationID": "2",
    "payment_type": "1",
    "fare_amount": "10.5",
    "extra": "0.5",
    "mta_tax": "0.5",
    "tip_amount": "2",
    "tolls_amount": "0",
    "improvement_surcharge": "0.3",
    "total_amount": "13.8",
}

# (raw column, raw value, kept?, typed column, typed value)
CASES = [
    ("tpep_pickup_datetime", None, False, None, None),
    ("PULocationID", None, False, None, None),
    ("DOLocationID", None, False, None, None),
    ("fare_amount", None, False, None, None),
    ("total_amount", None, False, None, None),
    ("tpep_dropoff_datetime", None, False, None, None),
    ("VendorID", None, True, "vendor_id", None),
    ("total_amount", "1,000.50", True, "total_amount", None),
    ("total_amount", "-3", True, "total_amount", Decimal("-3.0000")),
    ("total_amount", " ", True, "total_amount", None),
    ("passenger_count", "0", False, None, None),
    ("passenger_count", "abc", False, None, None),
    ("passenger_count", "0.9", False, None, None),
    ("passenger_count", "1e1", False, None, None),
    ("passenger_count", "2147483648", False, None, None),
    ("passenger_count", "1.9", True, "passenger_count", 1),
    ("passenger_count", " 3 ", True, "passenger_count", 3),
    ("trip_distance", "0.00", False, None, None),
    ("trip_distance", "-0.0", False, None, None),
    ("trip_distance", "-1.5", True, "trip_distance", -1.5),
    ("trip_distance", "NaN", True, "trip_distance", float("nan")),
    ("trip_distance", "n/a", False, None, None),
    ("trip_distance", "1.5d", False, None, None),
    ("trip_distance", "0x1p3", False, None, None),
    ("trip_distance", "1_000", False, None, None),
    ("trip_distance", " -Infinity ", True, "trip_distance", float("-inf")),
    ("trip_distance", "2e1", True, "trip_distance", 20.0),
    ("fare_amount", "1_000", False, None, None),
    ("fare_amount", "1.5d", False, None, None),
    ("fare_amount", " 1e1 ", True, "fare_amount", Decimal("10.0000")),
    ("fare_amount", "0.00004", False, None, None),
    ("fare_amount", "0.00005", True, "fare_amount", Decimal("0.0001")),
    ("fare_amount", "10000000000000", False, None, None),
    ("fare_amount", "-5", False, None, None),
    ("tip_amount", "n/a", True, "tip_amount", None),
    ("tpep_dropoff_datetime", "03/04/2017 01:01:00 PM", False, None, None),
    ("tpep_dropoff_datetime", "03/04/2017 01:01:01 PM", True, "dropoff_timestamp", dt.datetime(2017, 4, 3, 13, 1, 1)),
    ("tpep_dropoff_datetime", "03/04/2017 12:59:00 PM", False, None, None),
    ("tpep_pickup_datetime", "03/04/2017 12:05:00 AM", True, "pickup_timestamp", dt.datetime(2017, 4, 3, 0, 5)),
    ("tpep_dropoff_datetime", "04/13/2017 01:10:00 PM", False, None, None),
    ("tpep_pickup_datetime", "3/4/2017 1:00:00 PM", False, None, None),
    ("tpep_pickup_datetime", " 03/04/2017 01:00:00 PM", False, None, None),
    ("tpep_pickup_datetime", "03/04/2017 01:00:00 PM EST", False, None, None),
    ("tpep_pickup_datetime", "31/02/2017 01:00:00 PM", False, None, None),
    ("tpep_pickup_datetime", "03/04/2017 00:05:00 AM", False, None, None),
    ("tpep_dropoff_datetime", "03/04/2017 01:10:60 PM", False, None, None),
    ("PULocationID", "007", True, "pickup_location_id", "007"),
    ("store_and_fwd_flag", "N~garbled~" * 30, True, "store_and_fwd_flag", "N~garbled~" * 30),
]


def _row(column, value):
    row = dict(BASE)
    row[column] = value
    return tuple(row[c] for c in RAW_TRIP_COLUMNS)


@pytest.mark.parametrize("column, value, kept, typed_col, typed_value", CASES)
def test_single_value_change(spark, column, value, kept, typed_col, typed_value):
    raw = spark.createDataFrame([_row(column, value)], RAW_TRIP_SCHEMA)
    clean = C.clean_trips(raw)
    assert clean.count() == (1 if kept else 0)
    if kept and typed_col:
        got = T.type_trips(clean).first()[typed_col]
        if isinstance(typed_value, float) and typed_value != typed_value:
            assert got != got
        else:
            assert got == typed_value


def test_base_row_types_to_the_fixed_schema(spark):
    raw = spark.createDataFrame([_row("VendorID", "1")], RAW_TRIP_SCHEMA)
    typed = T.type_trips(C.clean_trips(raw))
    assert typed.schema.simpleString() == TYPED_TRIP_SCHEMA.simpleString()
    row = typed.first()
    assert row.date == "20170403"
    assert row.fare_amount == Decimal("10.5000")


def test_first_failed_rule_follows_rule_order(spark):
    rows = [_row("VendorID", "1")]
    bad = dict(BASE, passenger_count="0", trip_distance="0", fare_amount="0")
    rows.append(tuple(bad[c] for c in RAW_TRIP_COLUMNS))
    bad2 = dict(BASE, fare_amount="0", tpep_dropoff_datetime=None)
    rows.append(tuple(bad2[c] for c in RAW_TRIP_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    reasons = sorted((r.reject_reason for r in C.quarantine_invalid_trips(raw, keep=RAW_TRIP_COLUMNS).collect()))
    assert reasons == ["fare_amount", "passenger_count"]


def test_clean_plus_quarantine_is_the_input_and_cleaning_is_idempotent(spark, small_tables):
    from ridelake.sources import tables

    raw = tables.trip_records(spark, small_tables).select(*RAW_TRIP_COLUMNS, "source_file")
    clean = C.clean_trips(raw)
    rejected = C.quarantine_invalid_trips(raw).drop("reject_reason")
    assert clean.count() + rejected.count() == raw.count()
    assert clean.unionByName(rejected).exceptAll(raw).count() == 0
    assert C.clean_trips(clean).exceptAll(clean).count() == 0


def test_dedup_collapses_copies_equal_after_typing(spark):
    rows = [_row("fare_amount", "10.5"), _row("fare_amount", "10.50"), _row("fare_amount", "10.5")]
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    typed = T.type_trips(C.clean_trips(raw))
    assert T.dedup_trips(typed).count() == 1
    report = T.duplicate_trip_report(typed).collect()
    assert [r.copies for r in report] == [3]


def test_duration_does_not_depend_on_the_session_time_zone(spark):
    raw = spark.createDataFrame(
        [_row("tpep_pickup_datetime", "12/03/2017 01:59:30 AM")], RAW_TRIP_SCHEMA
    ).withColumn("tpep_dropoff_datetime", F.lit("12/03/2017 03:00:10 AM"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = raw.select(
            P.duration_seconds(P.parse_trip_time("tpep_pickup_datetime"), P.parse_trip_time("tpep_dropoff_datetime"))
        ).first()[0]
        day = raw.select(P.utc_date_key(P.parse_trip_time("tpep_pickup_datetime"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 3640
    assert day == "20170312"


def test_month_first_layout(spark):
    df = spark.createDataFrame([("04/13/2017 01:10:00 PM",), ("03/04/2017 01:00:00 PM",)], "t string")
    got = [r[0] for r in df.select(P.parse_trip_time("t", P.MONTH_FIRST)).collect()]
    assert got == [dt.datetime(2017, 4, 13, 13, 10), dt.datetime(2017, 3, 4, 13, 0)]
    keys = [r[0] for r in df.select(P.date_key_from_text("t", P.MONTH_FIRST)).collect()]
    assert keys == ["20170413", "20170304"]


def test_rules_hold_with_ansi_mode_off(spark):
    rows = [_row("passenger_count", "abc"), _row("fare_amount", "1,000.50"), _row("VendorID", "1")]
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = sorted(map(tuple, T.type_trips(C.clean_trips(raw)).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    on = sorted(map(tuple, T.type_trips(C.clean_trips(raw)).collect()))
    assert off == on and len(on) == 1


def test_implausible_speeds(spark):
    from ridelake.plans.trip_jobs import implausible_speed_trips_of

    rows = [_row("trip_distance", "2.5"), _row("trip_distance", "-20"), _row("trip_distance", "NaN"), _row("trip_distance", "Infinity")]
    fact = T.dedup_trips(T.typed_clean_trips(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)))
    # Ten minutes: 2.5 miles is 15 mph, 20 miles is 120 mph; NaN and infinite distances are not judged.
    got = implausible_speed_trips_of(fact).collect()
    assert [(r.trip_distance, round(r.speed_mph, 6)) for r in got] == [(-20.0, 120.0)]


def test_as_of_enrichment_picks_the_document_in_force(spark):
    import datetime as dt

    from ridelake.operators import enrich as E

    v1, v2 = dt.datetime(2017, 1, 1), dt.datetime(2017, 3, 1)
    # Made-up zone versions: location 1 is renamed when the second document is published.
    versions = spark.createDataFrame(
        [(v1, v2, "North", "1", "1", 1.0, 1.0, "Old"), (v2, None, "North", "1", "1", 1.0, 1.0, "New")],
        "valid_from timestamp, valid_to timestamp, borough string, location_id string, objectid string, "
        "shape_area double, shape_leng double, zone string",
    )
    trips = spark.createDataFrame(
        [("a", dt.datetime(2016, 12, 31, 23)), ("b", v1), ("c", v2 - dt.timedelta(seconds=1)), ("d", v2), ("e", dt.datetime(2017, 6, 1))],
        "trip string, pickup_timestamp timestamp",
    ).withColumn("pickup_location_id", F.lit("1"))
    got = {r.trip: r.pickup_zone for r in E.enrich_as_of(trips, versions, "pickup", "pickup_timestamp").collect()}
    assert got == {"a": None, "b": "Old", "c": "Old", "d": "New", "e": "New"}


def test_a_trailing_newline_is_not_a_time(spark):
    from ridelake.functions import parsing

    df = spark.createDataFrame([("13/01/2017 02:29:46 PM\n",), ("13/01/2017 02:29:46 PM",)], "t string")
    assert [r.p is None for r in df.select(parsing.parse_trip_time("t").alias("p")).collect()] == [True, False]


def test_only_repeated_trips_are_grouped_whole(spark):
    start = dt.datetime(2017, 1, 1)
    plain = trip(start, 5, "1")
    at = TYPED_TRIP_COLUMNS.index("trip_distance")
    # Zeros of either sign are equal, as are NaNs and NULLs.
    odd = [(*plain[:at], distance, *plain[at + 1 :]) for distance in (0.0, -0.0, float("nan"), float("nan"), None, None)]
    single = [trip(start + dt.timedelta(minutes=i), 5, "1") for i in range(50)]
    report = T.duplicate_trip_report(trips(spark, odd + single))
    assert [r.copies for r in report.collect()] == [2, 2, 2]
    assert "LeftSemi" in report._jdf.queryExecution().executedPlan().toString()
