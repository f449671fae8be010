"""The stored borough report, on trip files and zone documents made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ridelake.plans import borough_report
from ridelake.schemas import RAW_TRIP_COLUMNS
from tests.recovery_inputs import trip_line

MANIFEST = "file_name string, landed_at timestamp"
PROPERTIES = "struct<borough: string, location_id: string, objectid: string, shape_area: string, shape_leng: string, zone: string>"
DOCUMENTS = f"doc_id bigint, file_name string, published_at timestamp, features array<struct<properties: {PROPERTIES}>>"


def day(n: int) -> dt.datetime:
    return dt.datetime(2017, 3, n)


def documents(spark, *rows):
    """Rows of day of publication, then borough by location."""
    made = []
    for n, (published, boroughs) in enumerate(rows):
        features = [((borough, place, str(i), None, None, place),) for i, (place, borough) in enumerate(boroughs.items())]
        made.append((n, f"zones_{published}.geojson", day(published), features))
    return spark.createDataFrame(made, DOCUMENTS)


def records(spark, files: dict[str, list[str]]):
    rows = [(*[value or None for value in line.split(",")], name) for name, lines in files.items() for line in lines]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*RAW_TRIP_COLUMNS, "source_file"]))


def manifest(spark, landed: dict[str, int]):
    return spark.createDataFrame([(name, day(n)) for name, n in landed.items()], MANIFEST)


def state(spark, folder):
    """The newest trips and total of each day and borough, without those that have no trips left."""
    newest = {}
    for r in sorted(borough_report.borough_report_changes(spark, folder).collect(), key=lambda r: (r.event_at, r.event_file)):
        newest[r.date, r.pickup_borough] = (r.trips, r.total)
    return {key: value for key, value in newest.items() if value[0]}


FILES = {
    "a.csv": [trip_line(1, "1"), trip_line(1, "1"), trip_line(1, "2"), trip_line(2, "9")],
    "b.csv": [trip_line(1, "1"), trip_line(1, "3")],
    "unlisted.csv": [trip_line(5, "1")],
}


def test_every_event_is_a_difference(spark, tmp_path):
    folder = str(tmp_path)
    raw, landed = records(spark, FILES), {"a.csv": 2, "b.csv": 4}
    # Location 1 moves from North to South, 2 is dropped, and 3 is new.
    zones = documents(spark, (1, {"1": " North ", "2": "North"}), (3, {"1": "South", "3": "South"}))
    assert borough_report.update_borough_report(spark, folder, raw, manifest(spark, landed), zones) == 4
    changes = borough_report.borough_report_changes(spark, folder).collect()
    one = Decimal(trip_line(1, "1").split(",")[RAW_TRIP_COLUMNS.index("total_amount")])
    assert {(r.event_at.day, r.event_file, r.date[-2:], r.pickup_borough, r.trips, r.total) for r in changes} == {
        (2, "a.csv", "01", "North", 2, 2 * one),
        (2, "a.csv", "02", None, 1, one),
        (3, "zones_3.geojson", "01", "North", 0, None),
        (3, "zones_3.geojson", "01", "South", 1, one),
        (3, "zones_3.geojson", "01", None, 1, one),
        (4, "b.csv", "01", "South", 2, 2 * one),
    }
    assert len(changes) == 6
    assert borough_report.update_borough_report(spark, folder, raw, manifest(spark, landed), zones) == 0
    assert len(borough_report.borough_report_changes(spark, folder).collect()) == 6
    # A file older than those applied would change what was reported in between.
    with pytest.raises(ValueError, match="unlisted.csv is older"):
        borough_report.update_borough_report(spark, folder, raw, manifest(spark, landed | {"unlisted.csv": 3}), zones)


@pytest.mark.parametrize("table", ["locations", "events"])
def test_a_stopped_update_is_applied_once(spark, tmp_path, monkeypatch, table):
    raw = records(spark, FILES)
    first = documents(spark, (1, {"1": "North", "2": "North"}))
    both = documents(spark, (1, {"1": "North", "2": "North"}), (3, {"1": "South", "3": "South"}))
    landed = {"a.csv": 2, "b.csv": 4, "unlisted.csv": 5}
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    borough_report.update_borough_report(spark, steps, raw, manifest(spark, {"a.csv": 2}), first)
    before, store = state(spark, steps), borough_report._store

    def stop(rows, folder, name, update):
        if name == table:
            raise RuntimeError("stopped")
        store(rows, folder, name, update)

    monkeypatch.setattr(borough_report, "_store", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        borough_report.update_borough_report(spark, steps, raw, manifest(spark, landed), both)
    monkeypatch.undo()
    assert state(spark, steps) == before
    assert borough_report.update_borough_report(spark, steps, raw, manifest(spark, landed), both) == 3
    borough_report.update_borough_report(spark, whole, raw, manifest(spark, landed), both)
    one, many = (borough_report.borough_report_changes(spark, folder).collect() for folder in (steps, whole))
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_no_events_and_no_rows(spark, tmp_path):
    empty = records(spark, {})
    assert borough_report.update_borough_report(spark, str(tmp_path), empty, manifest(spark, {}), documents(spark)) == 0
    assert borough_report.borough_report_changes(spark, str(tmp_path)).count() == 0
    assert borough_report.update_borough_report(spark, str(tmp_path), empty, manifest(spark, {"a.csv": 1}), documents(spark)) == 1
    assert borough_report.borough_report_changes(spark, str(tmp_path)).count() == 0
