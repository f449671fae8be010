"""Refreshing stored zone columns, on trips and zones made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from ridelake.operators.enrich import enrich_both
from ridelake.plans.refresh import refresh_zone_attributes
from ridelake.schemas import ZONE_SCHEMA
from ridelake.sinks import parquet
from tests.made_up_trips import trip, trips


def zones(spark, *rows):
    return spark.createDataFrame([(borough, place, str(i), None, 1.0, name) for i, (place, borough, name) in enumerate(rows)], ZONE_SCHEMA)


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_only_changed_dates_are_rewritten(spark, tmp_path):
    days = [dt.datetime(2017, 1, day, 9) for day in (1, 2, 3, 4)]
    rows = [trip(days[0], 5, "1", "2"), trip(days[0], 6, "1", "2"), trip(days[1], 5, "2", "2"), trip(days[2], 5, "3", "9"), trip(days[3], 5, "9", "4")]
    fact = trips(spark, rows)
    old = zones(spark, ("1", "North", "Pier"), ("2", "South", "Mill"), ("4", "South", "Dock"), ("4", "South", "Dock"))
    # Zone 1 is renamed, 3 is new, and 4 has one object fewer with the same attributes.
    new = zones(spark, ("1", "North", "Quay"), ("2", "South", "Mill"), ("3", None, "Hill"), ("4", "South", "Dock"))
    path = parquet.write_partitioned(enrich_both(fact, old), str(tmp_path), ["date"])
    before = files(path)
    assert refresh_zone_attributes(spark, path, new) == ["20170101", "20170103", "20170104"]
    stored = Counter(tuple(r) for r in parquet.read_partitioned(spark, path).collect())
    assert stored == Counter(tuple(r) for r in enrich_both(fact, new).select(*parquet.read_partitioned(spark, path).columns).collect())
    after = files(path)
    assert {name for name in before if "20170102" in name} <= set(after)
    assert refresh_zone_attributes(spark, path, new) == [] and files(path) == after


def test_empty_dataset(spark, tmp_path):
    dimension = zones(spark, ("1", "North", "Pier"))
    path = parquet.write_partitioned(enrich_both(trips(spark, []), dimension), str(tmp_path), ["date"])
    assert refresh_zone_attributes(spark, path, dimension) == []
