"""Areas that the polygons of two zone documents share.

A point lies in a polygon if more of its upper than of its lower edges are above
it. So the polygon is the sum of the strips below its edges, counted positive for upper and
negative for lower ones, and what two polygons share is the sum over pairs of edges of
what two strips share: the area below the lower of two lines, which has a closed form. That holds for any
shape, with holes, without building the common polygon.

Polygons meet through a grid over their bounding boxes, and a pair is taken only in the cell
with the lower left corner of what its boxes share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parsing import trim_spaces
from ridelake.operators.geometry import _at, _edges
from ridelake.sinks.workspace import cut_lineage

CELL_DEGREES = 0.05


def zone_edges(features: DataFrame) -> DataFrame:
    """The edges of every distinct polygon per trimmed location id, from left to right.

    ``features`` has one exploded ``feature`` per row. Each row is one polygon with its ``location_id``, its ``edges``
    (``x1, y1, x2, y2`` and ``side``, 1 for upper and -1 for lower edges) and its bounding box. Polygons that differ only in a ring's
    direction or starting point are the same. Features without a location id or geometry have no rows.
    """
    polygons = features.select(
        trim_spaces(F.col("feature.properties.location_id")).alias("location_id"),
        F.explode("feature.geometry.coordinates").alias("polygon"),
    ).where("location_id IS NOT NULL")

    def edges_of(ring: Column, place: Column) -> Column:
        # A ring's edges run left above it and right below it, or the other way round if it turns clockwise; holes count the other way.
        turn = F.signum(_edges(ring, lambda a, b: _at(a, 0) * _at(b, 1) - _at(b, 0) * _at(a, 1)))
        turn = F.when(place == 0, turn).otherwise(-turn)

        def edge(point: Column, i: Column) -> Column:
            other = _at(ring, F.pmod(i + 1, F.size(ring)))
            ends = F.array_sort(F.array(*[F.struct(_at(p, 0).alias("x"), _at(p, 1).alias("y")) for p in (point, other)]))
            side = F.signum(_at(point, 0) - _at(other, 0)) * turn
            return F.struct(ends[0]["x"].alias("x1"), ends[0]["y"].alias("y1"), ends[1]["x"].alias("x2"), ends[1]["y"].alias("y2"), side.alias("side"))

        return F.transform(ring, edge)

    edges = F.flatten(F.transform("polygon", edges_of))
    upright = F.filter(edges, lambda e: e["side"] != 0)
    whole = polygons.select("location_id", F.array_sort(upright).alias("edges")).where(F.size("edges") > 0).dropDuplicates()
    box = [
        f(F.concat(F.col(f"edges.{a}"), F.col(f"edges.{b}"))).alias(name)
        for name, f, a, b in (("left", F.array_min, "x1", "x1"), ("right", F.array_max, "x2", "x2"), ("low", F.array_min, "y1", "y2"), ("high", F.array_max, "y1", "y2"))
    ]
    return whole.select("location_id", "edges", *box)


def _cells(polygons: DataFrame, cell: float) -> DataFrame:
    for name, first, last in (("column", "left", "right"), ("row", "low", "high")):
        polygons = polygons.withColumn(name, F.explode(F.sequence(F.floor(F.col(first) / cell), F.floor(F.col(last) / cell))))
    return polygons


def _below_both(base: Column) -> Column:
    """The area between ``base`` and the lower of the lines of edges ``a`` and ``b``, over the longitudes that both span."""
    a, b = F.col("a"), F.col("b")
    start, end = F.greatest(a["x1"], b["x1"]), F.least(a["x2"], b["x2"])

    def height(e: Column, x: Column) -> Column:
        return e["y1"] - base + (e["y2"] - e["y1"]) * (x - e["x1"]) / (e["x2"] - e["x1"])

    at_start, at_end = height(a, start) - height(b, start), height(a, end) - height(b, end)
    # The mean height of the lower line: that of b, less what a is below it on the way.
    lines_cross = at_start * at_end < 0
    below = F.least(at_start, at_end)
    less = F.when(lines_cross, below * below / (2 * (F.abs(at_start) + F.abs(at_end)))).otherwise(-(F.least(at_start, F.lit(0.0)) + F.least(at_end, F.lit(0.0))) / 2)
    return (end - start) * ((height(b, start) + height(b, end)) / 2 - less)


def polygon_areas(polygons: DataFrame) -> DataFrame:
    """The planar ``area`` of each location, summed over its polygons in the form of ``zone_edges``."""
    strip = F.aggregate("edges", F.lit(0.0), lambda sum_, e: sum_ + e["side"] * (e["x2"] - e["x1"]) * ((e["y1"] + e["y2"]) / 2 - F.col("low")))
    return polygons.groupBy("location_id").agg(F.sum(strip).alias("area"))


def zone_overlaps(old: DataFrame, new: DataFrame, least_area: float = 0.0, cell: float = CELL_DEGREES) -> DataFrame:
    """Pairs of an old and a new location that share more than ``least_area`` square degrees.

    ``old`` and ``new`` have one exploded ``feature`` per row. Returns ``old_location_id``, ``new_location_id``,
    ``overlap_area``, summed over their polygons, and its ``share`` of the old location's area.
    """
    before, after = cut_lineage(zone_edges(old)), zone_edges(new)
    a = _cells(before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns]).withColumnsRenamed({f"old_{c}": c for c in ("left", "right", "low", "high")}), cell)
    b = _cells(after, cell).select("column", "row", *[F.col(c).alias(f"new_{c}") for c in after.columns])
    corner_x, corner_y = F.greatest("left", "new_left"), F.greatest("low", "new_low")
    met = a.join(b, ["column", "row"]).where((corner_x < F.least("right", "new_right")) & (corner_y < F.least("high", "new_high")))
    met = met.where((F.floor(corner_x / cell) == F.col("column")) & (F.floor(corner_y / cell) == F.col("row")))
    names = ["old_location_id", "new_location_id"]
    edges = met.select(*names, "low", "new_edges", F.explode("old_edges").alias("a")).select(*names, "low", "a", F.explode("new_edges").alias("b"))
    edges = edges.where((F.col("a.x1") < F.col("b.x2")) & (F.col("b.x1") < F.col("a.x2")))
    shared = edges.groupBy(*names).agg(F.sum(F.col("a.side") * F.col("b.side") * _below_both(F.col("low"))).alias("overlap_area"))
    areas = polygon_areas(before).withColumnRenamed("location_id", "old_location_id")
    found = shared.where(F.col("overlap_area") > least_area).join(areas, "old_location_id")
    return found.select(*names, "overlap_area", (F.col("overlap_area") / F.col("area")).alias("share"))


def carried_pickups(fact: DataFrame, overlaps: DataFrame) -> DataFrame:
    """The ``overlaps`` with the pickups of each old location spread by area over the new ones, as ``trips``."""
    pickups = fact.groupBy(F.col("pickup_location_id").alias("old_location_id")).agg(F.count(F.lit(1)).alias("pickups"))
    trips = F.coalesce(F.col("share") * F.col("pickups"), F.lit(0.0)).alias("trips")
    return overlaps.join(pickups, "old_location_id", "left").select(*overlaps.columns, trips)
