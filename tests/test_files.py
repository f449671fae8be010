"""Reading trip CSV and zone GeoJSON files, and writing partitioned Parquet.

All inputs are small, made-up files written by the tests themselves.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.operators import cleaning as C
from ridelake.schemas import ENRICHED_TRIP_COLUMNS, ENRICHED_TRIP_SCHEMA, RAW_TRIP_COLUMNS
from ridelake.sinks import parquet
from ridelake.sources import files

HEADER = ",".join(RAW_TRIP_COLUMNS)
# A made-up trip line for the tests.
LINE = "1,03/04/2017 01:00:00 PM,03/04/2017 01:10:00 PM,1,2.5,1,N,{pu},{do},1,10.5,0.5,0.5,2,0,0.3,13.8"


def _write(path, header, lines):
    path.write_text("\n".join([header] + lines) + "\n")
    return str(path)


def test_folder_read_binds_each_file_by_its_own_header(spark, tmp_path):
    _write(tmp_path / "a.csv", HEADER, [LINE.format(pu="1", do="2")])
    swapped = HEADER.replace("PULocationID,DOLocationID", "DOLocationID,PULocationID") + ",airport_fee"
    # In the swapped file the fields are written in header order: dropoff first.
    _write(tmp_path / "b.csv", swapped, [LINE.format(pu="9", do="3") + ",", LINE.format(pu="8", do="4") + ","])
    (tmp_path / "sub").mkdir()
    _write(tmp_path / "sub" / "c.csv", HEADER, [LINE.format(pu="5", do="6")])
    (tmp_path / "notes.txt").write_text("not a trip file")
    df = files.read_trip_csv_folder(spark, str(tmp_path))
    got = sorted((r.source_file, r.PULocationID, r.DOLocationID) for r in df.collect())
    assert got == [("a.csv", "1", "2"), ("b.csv", "3", "9"), ("b.csv", "4", "8")]


def test_missing_column_is_null_in_folder_read_and_an_error_for_one_file(spark, tmp_path):
    short_header = HEADER.replace(",total_amount", "")
    line = LINE.format(pu="1", do="2").rsplit(",", 1)[0]
    path = _write(tmp_path / "a.csv", short_header, [line])
    assert files.read_trip_csv_folder(spark, str(tmp_path)).first().total_amount is None
    with pytest.raises(ValueError):
        files.read_trip_csv(spark, path)
    with pytest.raises(ValueError):
        files.read_trip_csv_files(spark, [path], strict=True)


def test_empty_fields_are_null_and_short_and_long_rows(spark, tmp_path):
    empty_vendor = "," + LINE.format(pu="1", do="2").split(",", 1)[1]
    spaced = " " + LINE.format(pu="1", do="2")[1:]
    short = ",".join(LINE.format(pu="1", do="2").split(",")[:10])
    long = LINE.format(pu="1", do="2") + ",x,y"
    path = _write(tmp_path / "a.csv", HEADER, [empty_vendor, spaced, short, long])
    rows = files.read_trip_csv(spark, path).collect()
    assert rows[0].VendorID is None
    assert rows[1].VendorID == " "
    assert rows[2].payment_type == "1" and rows[2].fare_amount is None and rows[2].total_amount is None
    assert rows[3].total_amount == "13.8"


def test_quoted_amount_with_thousands_separator(spark, tmp_path):
    line = LINE.format(pu="1", do="2").rsplit(",", 1)[0] + ',"1,000.50"'
    path = _write(tmp_path / "a.csv", HEADER, [line])
    row = files.read_trip_csv(spark, path).first()
    assert row.total_amount == "1,000.50"


def test_limit(spark, tmp_path):
    path = _write(tmp_path / "a.csv", HEADER, [LINE.format(pu=str(i), do="2") for i in range(10)])
    raw = files.read_trip_csv(spark, path)
    assert C.limit_trips(raw, 0).count() == 10
    assert C.limit_trips(raw, -3).count() == 10
    assert C.limit_trips(raw, 4).count() == 4
    assert C.limit_trips(raw, 4).exceptAll(raw).count() == 0


def _feature(loc, obj, borough=" North ", zone="Harbor "):
    return {
        "type": "Feature",
        "properties": {"borough": borough, "location_id": loc, "objectid": obj, "shape_area": "0.0007",
                       "shape_leng": "0.11 ", "zone": zone},
        "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]},
    }


def test_geojson_document(spark, tmp_path):
    doc = {"type": "FeatureCollection", "features": [_feature(" 1", "1"), _feature("1", "1"), _feature("2", "2", None)]}
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps(doc, indent=2))
    rows = files.scan_zones_geojson(spark, str(path)).collect()
    assert len(rows) == 3
    assert rows[0].location_id == "1" and rows[0].borough == "North" and rows[0].zone == "Harbor"
    assert rows[0].shape_leng == 0.11
    assert rows[2].borough is None


def test_geojson_empty_and_malformed(spark, tmp_path):
    empty = tmp_path / "empty.geojson"
    empty.write_text('{"type": "FeatureCollection", "features": []}')
    assert files.scan_zones_geojson(spark, str(empty)).count() == 0
    bad = tmp_path / "bad.geojson"
    bad.write_text('{"type": "FeatureCollection", "features": [{"type": "Feature", "prop')
    with pytest.raises(Exception):
        files.scan_zones_geojson(spark, str(bad)).count()


def _enriched(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_TRIP_SCHEMA)


def _trip(date, borough):
    import datetime as dt
    from decimal import Decimal

    ts = dt.datetime(int(date[:4]), int(date[4:6]), int(date[6:]), 10)
    amount = Decimal("1.0000")
    return (date, "1", ts, ts, 1, 1.0, "1", "N", "007", "2", "1") + (amount,) * 7 + (borough, "Z", 1.0, 1.0, None, None, None, None)


def test_partitioned_write_and_read_back(spark, tmp_path):
    rows = [_trip("20170403", "North"), _trip("20170403", None), _trip("20170404", "")]
    path = parquet.write_partitioned(_enriched(spark, rows), str(tmp_path), "date, pickup_borough")
    assert path.endswith("trips_by_date_pickup_borough")
    back = parquet.read_partitioned(spark, path)
    assert back.columns == ENRICHED_TRIP_COLUMNS
    assert dict(back.dtypes)["date"] == "string"
    got = sorted((r.date, r.pickup_borough or "", r.pickup_borough is None, r.pickup_location_id) for r in back.collect())
    assert got == [("20170403", "", True, "007"), ("20170403", "North", False, "007"), ("20170404", "", True, "007")]
    leaf = sorted(p.name for p in (tmp_path / "trips_by_date_pickup_borough" / "date=20170403").iterdir())
    assert leaf == ["pickup_borough=North", "pickup_borough=__HIVE_DEFAULT_PARTITION__"]


def test_append_twice_doubles_and_overwrite_replaces_everything(spark, tmp_path):
    rows = [_trip("20170103", "A"), _trip("20170203", "B")]
    df = _enriched(spark, rows)
    parquet.write_partitioned(df, str(tmp_path))
    path = parquet.write_partitioned(df, str(tmp_path))
    assert parquet.read_partitioned(spark, path).count() == 4
    parquet.write_partitioned(df.where(F.col("date") < "20170201"), str(tmp_path), overwrite=True)
    assert [r.date for r in parquet.read_partitioned(spark, path).collect()] == ["20170103"]
    assert not (tmp_path / "trips_by_date" / "date=20170203").exists()
    parquet.write_partitioned(df.limit(0), str(tmp_path), overwrite=True)
    assert parquet.read_partitioned(spark, path).count() == 0


def test_replace_partitions_keeps_other_dates(spark, tmp_path):
    df = _enriched(spark, [_trip("20170103", "A"), _trip("20170203", "B")])
    path = parquet.write_partitioned(df, str(tmp_path))
    parquet.replace_partitions(_enriched(spark, [_trip("20170203", "C"), _trip("20170203", "D")]), path, ["date"])
    got = sorted((r.date, r.pickup_borough) for r in parquet.read_partitioned(spark, path).collect())
    assert got == [("20170103", "A"), ("20170203", "C"), ("20170203", "D")]


def test_unknown_partition_column_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        parquet.write_partitioned(_enriched(spark, [_trip("20170103", "A")]), str(tmp_path), "date, nope")


def test_repartition_puts_each_value_in_one_partition(spark):
    df = _enriched(spark, [_trip(f"201701{d:02d}", "A") for d in range(1, 29)] * 3)
    parts = parquet.repartition_by_columns(df, ["date"]).select("date", F.spark_partition_id().alias("p"))
    per_value = parts.groupBy("date").agg(F.countDistinct("p").alias("n")).collect()
    assert all(r.n == 1 for r in per_value) and len(per_value) == 28


def test_compaction_writes_the_fewest_files(spark, tmp_path):
    rows = [_trip("20170103", "A")] * 5 + [_trip("20170103", None)] + [_trip("20170104", "B")] * 30
    df, cols = _enriched(spark, rows), ["date", "pickup_borough"]
    path = parquet.write_partitioned(df.repartition(8), str(tmp_path), cols, regroup=None)
    original = {p: p.stat().st_mtime_ns for p in tmp_path.glob("trips_by_*/**/*")}
    sizes = [p.stat().st_size for p in tmp_path.glob("trips_by_*/date=20170104/*/*.parquet")]
    parquet.show_dataset(spark, "compacted_trips", path, cols)
    before = Counter(tuple(r) for r in spark.table("compacted_trips").collect())
    new = parquet.compact_partitioned(spark, path, cols, target_file_bytes=-(-sum(sizes) // 3))
    # The original dataset is not touched, so its readers never see a partial rewrite.
    assert {p: p.stat().st_mtime_ns for p in tmp_path.glob("trips_by_*/**/*") if ".compacted-" not in str(p)} == original
    files = Counter(f.parent.name for f in tmp_path.glob("*.compacted-*/date=*/*/*.parquet"))
    assert files["pickup_borough=__HIVE_DEFAULT_PARTITION__"] == 1 and files["pickup_borough=B"] == 3
    assert {spark.read.parquet(str(f)).count() for f in tmp_path.glob("*.compacted-*/date=20170104/*/*.parquet")} <= set(range(6, 15))
    parquet.show_dataset(spark, "compacted_trips", new, cols)
    after = spark.table("compacted_trips")
    assert after.columns == ENRICHED_TRIP_COLUMNS and all(".compacted-" in f for f in after.inputFiles())
    assert Counter(tuple(r) for r in after.collect()) == before == Counter(tuple(r) for r in rows)
    empty = parquet.write_partitioned(df.where("false"), str(tmp_path / "none"))
    assert parquet.read_partitioned(spark, parquet.compact_partitioned(spark, empty, ["date"])).count() == 0


def test_headers_are_read_concurrently_and_in_order(spark, tmp_path):
    paths = [_write(tmp_path / f"f{i}.csv", HEADER + (",extra" if i % 2 else ""), []) for i in range(40)]
    headers = files.read_header_lines(spark, paths)
    assert list(headers) == paths
    assert all(headers[p].endswith(",extra") == (i % 2 == 1) for i, p in enumerate(paths))


def test_command_line_options():
    from ridelake.plans import ingest

    opts = ingest.parse_args(
        ["--input-dir", "in", "--output-dir", "out", "--zones-file", "z.geojson", "--load-all",
         "--partition-by", "date, pickup_borough", "--limit", "5"]
    )
    assert opts.load_all and opts.trips_file is None and opts.limit == 5 and opts.regroup == "rebalance"
    with pytest.raises(SystemExit):
        ingest.parse_args(["--input-dir", "in", "--output-dir", "out", "--zones-file", "z", "--load-all", "--trips-file", "a.csv"])
    with pytest.raises(ValueError):
        ingest.read_raw_trips(None, ingest.IngestOptions("in", "out", "z", trips_file="a.csv", load_all=True))


def test_landed_file_headers(spark, tmp_path):
    from ridelake.plans.trip_jobs import landed_file_headers

    _write(tmp_path / "ok.csv", HEADER, [])
    _write(tmp_path / "swapped.csv", HEADER.replace("PULocationID,DOLocationID", "DOLocationID,PULocationID"), [])
    _write(tmp_path / "short.csv", HEADER.replace(",fare_amount", "") + ",airport_fee", [])
    got = {r.file_name: (r.status, r.missing, r.extra) for r in landed_file_headers(spark, str(tmp_path)).collect()}
    assert got == {
        "ok.csv": ("ok", [], []),
        "swapped.csv": ("reordered", [], []),
        "short.csv": ("missing_columns", ["fare_amount"], ["airport_fee"]),
    }


def test_geojson_property_missing_everywhere_is_null(spark, tmp_path):
    feats = []
    for f in (_feature("1", "1"), _feature("2", "2")):
        del f["properties"]["zone"]
        del f["properties"]["shape_area"]
        feats.append(f)
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": feats}))
    rows = files.scan_zones_geojson(spark, str(path)).collect()
    assert [(r.location_id, r.zone, r.shape_area, r.shape_leng) for r in rows] == [("1", None, None, 0.11), ("2", None, None, 0.11)]


def test_quoted_and_spaced_headers(spark, tmp_path):
    quoted = ",".join(f'"{c}"' for c in RAW_TRIP_COLUMNS)
    one = _write(tmp_path / "a.csv", quoted, [LINE.format(pu="1", do="2")])
    _write(tmp_path / "b.csv", HEADER.replace(",", ", "), [LINE.format(pu="3", do="4")])
    got = sorted((r.VendorID, r.PULocationID, r.DOLocationID) for r in files.read_trip_csv_folder(spark, str(tmp_path)).collect())
    assert got == [("1", "1", "2"), ("1", "3", "4")]
    assert files.read_trip_csv(spark, one).first().PULocationID == "1"
    assert files.read_trip_csv(spark, str(tmp_path / "b.csv")).first().PULocationID == "3"
    lines = spark.createDataFrame([(quoted,), (HEADER.replace(",", ", "),)], "h string")
    assert all(r[0] == RAW_TRIP_COLUMNS for r in lines.select(files.header_names(F.col("h"))).collect())
