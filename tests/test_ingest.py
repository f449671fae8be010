"""The ingestion job end to end on CSV and GeoJSON files written here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ridelake.plans import ingest
from ridelake.sinks import parquet
from tests.made_up_trips import trip, trips
from tests.recovery_inputs import HEADER, write_landing, zones


def _zones_file(folder):
    feats = []
    for loc, obj, borough, zone in [("1", "1", " North ", "Harbor "), ("5", "2", "North", "Hill"), ("5", "3", "South", "Hill B")]:
        feats.append({
            "type": "Feature",
            "properties": {"borough": borough, "location_id": loc, "objectid": obj, "shape_area": "1", "shape_leng": "2", "zone": zone},
            "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]},
        })
    (folder / "zones.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": feats}, indent=1))
    return "zones.geojson"


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write_landing(folder)
    return folder, _zones_file(folder)


def test_ingest_all_files_appends_and_overwrites(spark, landing, tmp_path):
    folder, zones = landing
    opts = ingest.IngestOptions(str(folder), str(tmp_path / "out"), zones, load_all=True)
    path = ingest.ingest_trips(spark, opts)
    first = parquet.read_partitioned(spark, path)
    # Trips: a(1,1) a(2,1) b(3,5) c(4,7) c(1,5); pickup 5 has two zone rows.
    assert first.count() == 7
    assert {r.pickup_borough for r in first.where("pickup_location_id = '1'").collect()} == {"North"}
    ingest.ingest_trips(spark, opts)
    assert parquet.read_partitioned(spark, path).count() == 14
    opts.overwrite = True
    opts.trips_file, opts.load_all = "trips_a.csv", False
    ingest.ingest_trips(spark, opts)
    assert sorted(r.date for r in parquet.read_partitioned(spark, path).collect()) == ["20170201", "20170202"]


def test_nested_partitions_and_one_file_per_folder(spark, landing, tmp_path):
    folder, zones = landing
    opts = ingest.IngestOptions(
        str(folder), str(tmp_path / "out"), zones, load_all=True, partition_by=" date , pickup_borough", regroup="repartition"
    )
    path = ingest.ingest_trips(spark, opts)
    assert path.endswith("trips_by_date_pickup_borough")
    leaves = [p for p in (tmp_path / "out" / "trips_by_date_pickup_borough").glob("date=*/pickup_borough=*")]
    assert leaves and all(len(list(p.glob("*.parquet"))) == 1 for p in leaves)
    assert parquet.read_partitioned(spark, path).count() == 7


def test_single_file_must_have_every_required_column(spark, landing, tmp_path):
    folder, zones = landing
    (folder / "short.csv").write_text(HEADER.replace(",total_amount", "") + "\n")
    opts = ingest.IngestOptions(str(folder), str(tmp_path / "out"), zones, trips_file="short.csv")
    with pytest.raises(ValueError):
        ingest.ingest_trips(spark, opts)


def test_trial_limit(spark, landing, tmp_path):
    folder, zones = landing
    opts = ingest.IngestOptions(str(folder), str(tmp_path / "out"), zones, load_all=True, limit=2)
    rows = parquet.read_partitioned(spark, ingest.ingest_trips(spark, opts)).count()
    assert 0 <= rows <= 4


def test_command_line_fails_with_an_error_status(landing, tmp_path):
    import os
    import subprocess
    import sys

    folder, _ = landing
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run(
        [sys.executable, "-m", "ridelake", "--input-dir", str(folder), "--output-dir", str(tmp_path / "out"),
         "--zones-file", "missing.geojson", "--load-all"],
        cwd=repo, capture_output=True, timeout=600,
    )
    assert run.returncode != 0
    assert b"missing.geojson" in run.stderr


def test_trips_are_regrouped_before_they_get_zones(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(parquet, "write_partitioned", lambda df, *_, **options: written.append((df, options["regroup"])))
    made_up = trips(spark, [trip(dt.datetime(2017, 2, 1, 8), 10, "1")])
    ingest.write_enriched(made_up, zones(spark), str(tmp_path))
    ingest.write_enriched(made_up, zones(spark), str(tmp_path), "pickup_borough")
    (by_date, regroup), (_, regroup_by_borough) = written
    plan = by_date._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join LeftOuter") < plan.index("RebalancePartitions")
    assert regroup is None and regroup_by_borough == "rebalance"
