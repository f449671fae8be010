"""Report semantics on small fact tables built here (made-up trips)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ridelake.plans import analytics
from ridelake.schemas import TYPED_TRIP_SCHEMA, ZONE_SCHEMA


def _trip(day: str, pu: str, payment: str = "1", total: str = "10", seconds: int = 600, n: int = 0):
    start = dt.datetime(int(day[:4]), int(day[4:6]), int(day[6:]), 10, 0, n)
    amount = Decimal(total)
    return (day, "1", start, start + dt.timedelta(seconds=seconds), 1, 1.0, "1", "N", pu, "2", payment,
            amount, Decimal(0), Decimal(0), Decimal(1), Decimal(0), Decimal(0), amount)


def _names(spark):
    zones = spark.createDataFrame(
        [("North", "1", "1", 1.0, 1.0, "One"), ("South", "2", "2", 1.0, 1.0, "Two")], ZONE_SCHEMA
    )
    return analytics.zone_names(zones)


def test_rolling_week_counts_missing_days_as_zero(spark):
    days = ["20170101", "20170101", "20170103", "20170107", "20170108", "20170115"]
    fact = spark.createDataFrame([_trip(d, "1", n=i) for i, d in enumerate(days)], TYPED_TRIP_SCHEMA)
    got = {r.date: (r.trips, r.trips_7d) for r in analytics.rolling_7day_zone_trips_of(fact).collect()}
    assert got == {"20170101": (2, 2), "20170103": (1, 3), "20170107": (1, 4), "20170108": (1, 3), "20170115": (1, 1)}


def test_cube_levels_and_unmatched_boroughs(spark):
    trips = [_trip("20170101", "1", "1", "10", n=0), _trip("20170102", "2", "2", "5", n=1), _trip("20170201", "9", "1", "1", n=2)]
    fact = spark.createDataFrame(trips, TYPED_TRIP_SCHEMA)
    rows = analytics.zone_revenue_cube_of(fact, _names(spark)).collect()
    by_key = {(r.borough, r.payment_type, r.pickup_month, r.grouping_level): (r.trips, r.total) for r in rows}
    assert by_key[(None, None, None, 7)] == (3, Decimal("16.0000"))
    assert by_key[(None, "1", None, 5)] == (2, Decimal("11.0000"))
    assert by_key[(None, None, "201701", 6)] == (2, Decimal("15.0000"))
    # The trip at an id with no zone keeps a NULL borough, distinct from the rolled-up NULL by its level.
    assert by_key[(None, "1", "201702", 0)] == (1, Decimal("1.0000"))
    assert {lvl for (_, _, _, lvl) in by_key} == set(range(8))


def test_suggestion_needs_thirty_trips_and_breaks_ties_by_id(spark):
    trips = [_trip("20170101", "2", n=i % 60) for i in range(30)] + [_trip("20170101", "1", n=i % 60) for i in range(30)]
    trips += [_trip("20170102", "9", total="100", n=i) for i in range(29)]
    fact = spark.createDataFrame(trips, TYPED_TRIP_SCHEMA)
    rows = analytics.suggest_pickup_zone_by_hour_of(fact, _names(spark)).collect()
    assert [(r.hour, r.pickup_location_id, r.pickup_zone, r.trips) for r in rows] == [(10, "1", "One", 30)]


def test_top_routes_order_ties_by_ids(spark):
    trips = [_trip("20170101", pu, n=i) for i, pu in enumerate(["2", "1", "3", "1", "2"])]
    fact = spark.createDataFrame(trips, TYPED_TRIP_SCHEMA)
    rows = analytics.top_routes_of(fact, k=2).collect()
    assert [(r.rank, r.pickup_location_id, r.trips) for r in rows] == [(1, "1", 2), (2, "2", 2)]


def test_top_zones_per_borough_leave_out_unmatched_ids(spark):
    trips = [_trip("20170101", pu, n=i) for i, pu in enumerate(["1", "1", "2", "9", "9", "9"])]
    fact = spark.createDataFrame(trips, TYPED_TRIP_SCHEMA)
    rows = analytics.top_pickup_zones_per_borough_of(fact, _names(spark)).collect()
    assert sorted((r.borough, r.rank, r.pickup_location_id, r.trips) for r in rows) == [
        ("North", 1, "1", 2), ("South", 1, "2", 1)
    ]


def test_late_arrivals_on_hand_made_tables(spark, tmp_path):
    from ridelake.plans import trip_jobs
    from ridelake.schemas import RAW_TRIP_COLUMNS

    def raw(pickup: str, file: str):
        row = dict.fromkeys(RAW_TRIP_COLUMNS, "1")
        row.update(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup.replace(":00:00", ":30:00"),
                   trip_distance="2.5", fare_amount="10", total_amount="12")
        return tuple(row[c] for c in RAW_TRIP_COLUMNS) + (None, file)

    # Made-up rows: landed exactly 35 days after the first pickup (not late), 35 days and one second
    # after the second (late), and one row whose file is not in the manifest.
    records = [raw("01/01/2017 10:00:00 AM", "a.csv"), raw("01/01/2017 09:00:00 AM", "b.csv"),
               raw("01/01/2017 11:00:00 AM", "unknown.csv")]
    cols = ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS) + ", congestion_surcharge string, source_file string"
    spark.createDataFrame(records, cols).write.parquet(str(tmp_path / "trip_records.parquet"))
    landed = dt.datetime(2017, 2, 5, 10, 0, 0)
    spark.createDataFrame(
        [("a.csv", landed, "h"), ("b.csv", landed + dt.timedelta(hours=1, seconds=1), "h")],
        "file_name string, landed_at timestamp, header string",
    ).write.parquet(str(tmp_path / "trip_files.parquet"))
    (r,) = trip_jobs.late_trip_arrivals(spark, str(tmp_path)).collect()
    assert (r.date, r.trip_rows, r.late_rows, r.max_delay_days) == ("20170101", 3, 1, 35)


def test_time_layout_classification(spark):
    from ridelake.plans.trip_jobs import time_layouts

    # Made-up pickup texts per file: 13/01 parses only day first, 01/13 only month first, 03/04 both ways.
    rows = [
        ("day.csv", "13/01/2017 10:00:00 AM"), ("day.csv", "03/04/2017 10:00:00 AM"),
        ("month.csv", "01/13/2017 10:00:00 AM"), ("month.csv", "03/04/2017 10:00:00 AM"),
        ("mixed.csv", "13/01/2017 10:00:00 AM"), ("mixed.csv", "01/13/2017 10:00:00 AM"),
        ("none.csv", "3/4/2017 10:00:00 AM"), ("none.csv", "03/04/2017 10:00:00 AM"), ("none.csv", None),
    ]
    df = spark.createDataFrame(rows, "source_file string, tpep_pickup_datetime string")
    got = {r.source_file: (r.times, r.day_first_only, r.month_first_only, r.both_layouts, r.no_layout, r.layout)
           for r in time_layouts(df).collect()}
    assert got == {
        "day.csv": (2, 1, 0, 1, 0, "day_first"),
        "month.csv": (2, 0, 1, 1, 0, "month_first"),
        "mixed.csv": (2, 1, 1, 0, 0, "mixed"),
        "none.csv": (2, 0, 0, 1, 1, "unknown"),
    }


def test_fare_total_mismatches_on_hand_made_rows(spark, tmp_path):
    from ridelake.plans import trip_jobs
    from ridelake.schemas import RAW_TRIP_COLUMNS

    def raw(total: str, tip: str, congestion, pu: str):
        row = dict.fromkeys(RAW_TRIP_COLUMNS, "0")
        row.update(VendorID="1", tpep_pickup_datetime="01/01/2017 10:00:00 AM", tpep_dropoff_datetime="01/01/2017 10:30:00 AM",
                   passenger_count="1", trip_distance="2.5", PULocationID=pu, DOLocationID="2",
                   fare_amount="10.10", extra="0.5", mta_tax="0.5", tip_amount=tip, improvement_surcharge="0.3",
                   total_amount=total)
        return tuple(row[c] for c in RAW_TRIP_COLUMNS) + (congestion, "f.csv")

    # Made-up rows: parts sum to 11.40 (+2.5 congestion where given).
    rows = [raw("11.40", "0", None, "1"), raw("13.90", "0", "2.5", "2"), raw("12", "0", None, "3"),
            raw("11.40", "n/a", None, "4"), raw("11.40", "0", "x", "5"), raw("1,000.50", "0", None, "6")]
    cols = ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS) + ", congestion_surcharge string, source_file string"
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "trip_records.parquet"))
    got = [(r.PULocationID, r.total_amount, r.parts_sum, r.difference) for r in trip_jobs.fare_total_mismatches(spark, str(tmp_path)).collect()]
    assert got == [("3", Decimal("12.0000"), Decimal("11.4000"), Decimal("0.6000"))]


def test_fanout_report_lists_objectids_as_text_without_nulls(spark):
    from ridelake.operators import zones as Z

    # Made-up dimension rows: id 5 has three objects (one without an objectid), id 1 has one.
    dim = spark.createDataFrame(
        [("N", "5", "10", 1.0, 1.0, "A"), ("N", "5", "9", 1.0, 1.0, "B"), ("N", "5", None, 1.0, 1.0, "C"),
         ("N", "1", "1", 1.0, 1.0, "D")],
        ZONE_SCHEMA,
    )
    got = [(r.location_id, r.zone_rows, r.objectids) for r in Z.zone_fanout_report(dim).collect()]
    assert got == [("5", 3, ["10", "9"])]


def test_unmatched_ids_per_role_on_hand_made_tables(spark, tmp_path):
    import json

    from ridelake.plans import enrich_jobs
    from ridelake.schemas import RAW_TRIP_COLUMNS

    def raw(pu: str, do: str, minute: int):
        row = dict.fromkeys(RAW_TRIP_COLUMNS, "1")
        row.update(tpep_pickup_datetime=f"01/01/2017 10:{minute:02d}:00 AM", tpep_dropoff_datetime="01/01/2017 11:30:00 AM",
                   trip_distance="2.5", fare_amount="10", total_amount="12", PULocationID=pu, DOLocationID=do)
        return tuple(row[c] for c in RAW_TRIP_COLUMNS) + (None, "f.csv")

    # Made-up trips: zone ids are 1 and 5; '007' and ' 5' match no zone as written.
    rows = [raw("1", "007", 0), raw("007", "5", 1), raw("007", " 5", 2), raw("007", " 5", 2)]
    cols = ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS) + ", congestion_surcharge string, source_file string"
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "trip_records.parquet"))
    feats = [{"type": "Feature", "properties": {"borough": "N", "location_id": loc, "objectid": loc, "shape_area": "1",
              "shape_leng": "1", "zone": "Z"}, "geometry": None} for loc in ("1", "5")]
    docs = spark.createDataFrame(
        [(1, "z.geojson", dt.datetime(2017, 1, 1), "FeatureCollection", json.dumps(feats))],
        "doc_id bigint, file_name string, published_at timestamp, doc_type string, features string",
    )
    from pyspark.sql import functions as F

    from ridelake.schemas import FEATURE_TYPE

    docs.withColumn("features", F.from_json("features", f"array<{FEATURE_TYPE.simpleString()}>")).write.parquet(
        str(tmp_path / "zone_documents.parquet")
    )
    got = {(r.role, r.location_id): r.trips for r in enrich_jobs.unmatched_location_report(spark, str(tmp_path)).collect()}
    assert got == {("pickup", "007"): 2, ("dropoff", "007"): 1, ("dropoff", " 5"): 1}


def test_tip_rates_per_payment_type(spark):
    base = _trip("20170101", "1", "1", n=0)
    fare_at, tip_at, pay_at = 11, 14, 10
    rows = []
    for i, (payment, fare, tip) in enumerate([("1", "10", "2"), ("1", "10", "0"), (None, "5", None), ("2", "4", "1")]):
        row = list(base)
        row[2] = row[2] + dt.timedelta(minutes=i)
        row[pay_at], row[fare_at] = payment, Decimal(fare)
        row[tip_at] = None if tip is None else Decimal(tip)
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {r.payment_type: (r.trips, r.tipped_trips, r.tip_rate) for r in analytics.payment_type_tip_rates_of(fact).collect()}
    assert got == {"1": (2, 1, 0.1), None: (1, 0, None), "2": (1, 1, 0.25)}


def test_daily_summary_nan_and_null_rules(spark):
    import math

    rows = []
    for i, (day, distance, tip) in enumerate([("20170101", 2.0, "1"), ("20170101", float("nan"), None), ("20170102", 3.0, None),
                                              ("20170102", None, None)]):
        row = list(_trip(day, "1", n=i))
        row[5] = distance
        row[14] = None if tip is None else Decimal(tip)
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {r.date: r for r in analytics.daily_trip_summary_of(fact).collect()}
    assert got["20170101"].trips == 2 and math.isnan(got["20170101"].distance) and got["20170101"].tips == Decimal("1.0000")
    assert got["20170102"].distance == 3.0 and got["20170102"].avg_distance == 3.0 and got["20170102"].tips is None


def test_duration_buckets(spark):
    trips = [_trip("20170101", "1", seconds=s, n=i) for i, s in enumerate([61, 299, 300, 7199, 7200, 90000])]
    fact = spark.createDataFrame(trips, TYPED_TRIP_SCHEMA)
    got = {(r.borough, r.bucket_start): r.trips for r in analytics.trip_duration_histogram_of(fact, _names(spark)).collect()}
    assert got == {("North", 0): 2, ("North", 5): 1, ("North", 115): 1, ("North", 120): 2}


def test_flow_matrix_groups_unmatched_ids_as_null(spark):
    rows = []
    for i, (pu, do, total) in enumerate([("1", "2", "10"), ("1", "2", "5"), ("9", "2", None), ("2", "9", "3")]):
        row = list(_trip("20170101", pu, n=i))
        row[9] = do
        row[17] = None if total is None else Decimal(total)
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {(r.pickup_borough, r.dropoff_borough): (r.trips, r.total) for r in analytics.borough_flow_matrix_of(fact, _names(spark)).collect()}
    assert got == {("North", "South"): (2, Decimal("15.0000")), (None, "South"): (1, None), ("South", None): (1, Decimal("3.0000"))}


def test_earnings_rank_shares_ranks_on_ties(spark):
    rows = []
    for i, (pu, fare, tip) in enumerate([("1", "10", None), ("2", "9", "1"), ("9", "5", "0"), ("9", "1", "0")]):
        row = list(_trip("20170101", pu, n=i))
        row[11] = Decimal(fare)
        row[14] = None if tip is None else Decimal(tip)
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {r.pickup_location_id: (r.pickup_zone, r.trips, r.earnings, r.rank)
           for r in analytics.pickup_zone_earnings_rank_of(fact, _names(spark)).collect()}
    assert got == {"1": ("One", 1, Decimal("10.0000"), 1), "2": ("Two", 1, Decimal("10.0000"), 1), "9": (None, 2, Decimal("6.0000"), 3)}


def test_vendor_shares_sum_to_one_per_day(spark):
    rows = []
    for i, (day, vendor) in enumerate([("20170101", "1"), ("20170101", "1"), ("20170101", None), ("20170102", "2")]):
        row = list(_trip(day, "1", n=i))
        row[1] = vendor
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {(r.date, r.vendor_id): (r.trips, round(r.share, 9)) for r in analytics.vendor_daily_share_of(fact).collect()}
    assert got == {("20170101", "1"): (2, round(2 / 3, 9)), ("20170101", None): (1, round(1 / 3, 9)), ("20170102", "2"): (1, 1.0)}


def test_hourly_earnings_per_minute_and_null_totals(spark):
    rows = []
    for i, (pu, tip, total) in enumerate([("1", "2", "20"), ("1", None, None), ("2", None, None)]):
        row = list(_trip("20170101", pu, n=i))
        row[11], row[14] = Decimal("10"), None if tip is None else Decimal(tip)
        row[17] = None if total is None else Decimal(total)
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {r.pickup_location_id: (r.hour, r.trips, r.avg_total, round(r.earnings_per_minute, 9))
           for r in analytics.hourly_zone_earnings_of(fact).collect()}
    # Ten-minute trips: (12 + 10) earned over 20 minutes for id 1, 10 over 10 minutes for id 2.
    assert got == {"1": (10, 2, 20.0, 1.1), "2": (10, 1, None, 1.0)}


def test_zone_lookup_takes_smallest_names_independently(spark):
    from ridelake.operators import zones as Z

    dim = spark.createDataFrame(
        [("South", "5", "1", 1.0, 1.0, "Alpha"), ("North", "5", "2", 1.0, 1.0, "Beta"), (None, "6", "3", 1.0, 1.0, None)],
        ZONE_SCHEMA,
    )
    got = {r.location_id: (r.zone, r.borough) for r in Z.zone_lookup(dim).collect()}
    assert got == {"5": ("Alpha", "North"), "6": (None, None)}


def test_passenger_distribution_shares(spark):
    rows = []
    for i, (day, count) in enumerate([("20170101", 1), ("20170101", 1), ("20170101", 3), ("20170101", 2)]):
        row = list(_trip(day, "1", n=i))
        row[4] = count
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    got = {r.passenger_count: (r.trips, r.share) for r in analytics.passenger_count_distribution_of(fact).collect()}
    assert got == {1: (2, 0.5), 2: (1, 0.25), 3: (1, 0.25)}


def test_route_average_distance_skips_nan_and_null(spark):
    rows = []
    for i, distance in enumerate([2.0, float("nan"), None, 4.0]):
        row = list(_trip("20170101", "1", seconds=600 + 60 * i, n=i))
        row[5] = distance
        rows.append(tuple(row))
    fact = spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
    (r,) = analytics.top_routes_of(fact).collect()
    assert (r.rank, r.trips, r.avg_distance, r.avg_minutes) == (1, 4, 3.0, 11.5)
