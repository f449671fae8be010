"""Shared areas of polygons made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ridelake.operators import overlay
from tests.made_up_trips import trip, trips

FEATURE = "feature struct<properties: struct<location_id: string>, geometry: struct<coordinates: array<array<array<array<double>>>>>>"


def features(spark, shapes):
    """``shapes``: (location id, polygons), each polygon a list of rings of points."""
    floats = [(place, polygons and [[[[float(x) for x in p] for p in ring] for ring in polygon] for polygon in polygons]) for place, polygons in shapes]
    return spark.createDataFrame([(((place,), (polygons,)),) for place, polygons in floats], FEATURE)


def box(x, y, width, height):
    return [[x, y], [x + width, y], [x + width, y + height], [x, y + height], [x, y]]


def overlaps(spark, old, new, **options):
    rows = overlay.zone_overlaps(features(spark, old), features(spark, new), **options).collect()
    return {(r.old_location_id, r.new_location_id): (pytest.approx(r.overlap_area, abs=1e-12), pytest.approx(r.share)) for r in rows}


def test_hand_made_shapes(spark):
    ell = [[0, 0], [0.2, 0], [0.2, 0.1], [0.1, 0.1], [0.1, 0.2], [0, 0.2]]
    ring = [box(1, 1, 0.3, 0.3), box(1.1, 1.1, 0.1, 0.1)[::-1]]
    old = [(" L ", [[ell]]), ("ring", [ring]), (None, [[ell]]), ("none", None), ("L", [[ell[2:] + ell[:2]]]), ("L", [[ell[::-1]]])]
    new = [("square", [[box(0.05, 0.05, 0.1, 0.1)]]), ("hole", [[box(1.05, 1.05, 0.2, 0.2)], [box(5, 5, 1, 1)]]), ("edge", [[box(0.2, 0, 0.1, 0.1)]])]
    assert overlaps(spark, old, new) == {("L", "square"): (0.0075, 0.25), ("ring", "hole"): (0.03, 0.375)}
    assert overlaps(spark, new, new)["square", "square"] == (0.01, 1.0)
    assert overlaps(spark, old, new, least_area=0.01).keys() == {("ring", "hole")}
    assert overlaps(spark, [], new) == {}


def clipped_area(a, b):
    """The area of ``a`` after cutting it along each edge of the convex polygon ``b``."""
    for (x1, y1), (x2, y2) in zip(b, b[1:] + b[:1], strict=True):
        kept = []
        for p, q in zip(a, a[1:] + a[:1], strict=True):
            side_p, side_q = ((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x, y in (p, q))
            if side_p >= 0:
                kept.append(p)
            if side_p * side_q < 0:
                t = side_p / (side_p - side_q)
                kept.append([p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])])
        a = kept
        if not a:
            return 0.0
    return sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(a, a[1:] + a[:1], strict=True)) / 2


def test_random_convex_shapes_equal_clipping(spark):
    pick = random.Random(8)

    def shape():
        x, y = pick.uniform(-0.3, 0.3), pick.uniform(-0.3, 0.3)
        angles = sorted(pick.uniform(0, 2 * math.pi) for _ in range(pick.randint(3, 9)))
        return [[x + 0.1 * math.cos(t), y + 0.1 * math.sin(t)] for t in angles]

    old, new = ([(str(i), shape()) for i in range(25)] for _ in range(2))
    wanted = {(a, b): clipped_area(p, q) for a, p in old for b, q in new}
    found = overlay.zone_overlaps(*(features(spark, [(i, [[s]]) for i, s in side]) for side in (old, new)), least_area=1e-9).collect()
    assert {(r.old_location_id, r.new_location_id): r.overlap_area for r in found} == {k: pytest.approx(v, abs=1e-12) for k, v in wanted.items() if v > 1e-9}


def test_pickups_are_spread_by_area(spark):
    day = dt.datetime(2017, 1, 1)
    shares = spark.createDataFrame([("1", "a", 1.0, 0.25), ("1", "b", 1.0, 0.75), ("2", "b", 1.0, 1.0)], "old_location_id string, new_location_id string, overlap_area double, share double")
    rows = overlay.carried_pickups(trips(spark, [trip(day, i, "1") for i in range(2, 6)]), shares)
    assert {(r[0], r[1]): r.trips for r in rows.select(F.col("old_location_id"), "new_location_id", "trips").collect()} == {("1", "a"): 1.0, ("1", "b"): 3.0, ("2", "b"): 0.0}
