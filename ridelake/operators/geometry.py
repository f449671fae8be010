"""Planar measures and topology of zone polygons.

A zone object's geometry is a MultiPolygon: polygons of rings of
[longitude, latitude] positions, read as planar coordinates. Per-object
measures are array expressions evaluated inside each row (no Python); the
adjacency between zones is a join on exactly equal positions, and connected
areas are the connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parsing import trim_spaces
from ridelake.operators.components import smallest_reachable


def _at(arr: Column, i: Column | int) -> Column:
    """Element ``i`` (0-based) of an array, NULL when out of range, in any ANSI mode."""
    return F.try_element_at(arr, (i if isinstance(i, Column) else F.lit(i)) + 1)


def _edges(ring: Column, edge) -> Column:
    """Sum of ``edge(a, b)`` over consecutive positions, the last one joined to the first.

    A ring with fewer than two positions has no edges and sums to 0.
    """
    n = F.size(ring)
    total = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc + edge(_at(ring, i), _at(ring, F.pmod(i + 1, n))),
    )
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring (closing edge included if the ring is open)."""
    cross = _edges(ring, lambda a, b: _at(a, 0) * _at(b, 1) - _at(b, 0) * _at(a, 1))
    return F.abs(cross) / 2.0


def ring_length(ring: Column) -> Column:
    """Length of one ring's boundary, edge by edge."""
    return _edges(ring, lambda a, b: F.hypot(_at(b, 0) - _at(a, 0), _at(b, 1) - _at(a, 1)))


def ring_vertices(ring: Column) -> Column:
    """Positions of a ring, not counting a closing position that repeats the first."""
    n = F.coalesce(F.size(ring), F.lit(0))
    closed = F.when(n > 1, _at(ring, 0) == _at(ring, n - 1)).otherwise(F.lit(False))
    return F.greatest(n, F.lit(0)) - F.when(closed, 1).otherwise(0)


def polygon_area(polygon: Column) -> Column:
    """Outer ring area minus the areas of the later rings (holes); 0 for no rings."""
    holes = F.aggregate(
        F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0))), F.lit(0.0), lambda acc, r: acc + ring_area(r)
    )
    return F.when(F.size(polygon) > 0, ring_area(_at(polygon, 0)) - holes).otherwise(F.lit(0.0))


def geometry_measures(coordinates: Column) -> list[Column]:
    """n_vertices, bounding box, area and perimeter of a MultiPolygon's coordinates."""
    rings = F.flatten(coordinates)
    positions = F.flatten(rings)
    lons = F.transform(positions, lambda p: _at(p, 0))
    lats = F.transform(positions, lambda p: _at(p, 1))
    return [
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + ring_vertices(r)).cast("bigint").alias("n_vertices"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        F.aggregate(coordinates, F.lit(0.0), lambda acc, poly: acc + polygon_area(poly)).alias("area"),
        F.aggregate(rings, F.lit(0.0), lambda acc, r: acc + ring_length(r)).alias("perimeter"),
    ]


def zone_geometry_stats(features: DataFrame) -> DataFrame:
    """One row per (trimmed location_id, trimmed objectid) with its polygon measures.

    ``features`` has one exploded ``feature`` per row. Exact copies of an
    object are counted once.
    """
    objects = features.select(
        trim_spaces(F.col("feature.properties.location_id")).alias("location_id"),
        trim_spaces(F.col("feature.properties.objectid")).alias("objectid"),
        F.col("feature.geometry.coordinates").alias("coordinates"),
    ).dropDuplicates()
    measured = objects.select("location_id", "objectid", *geometry_measures(F.col("coordinates")))
    return measured.groupBy("location_id", "objectid").agg(
        F.sum("n_vertices").cast("bigint").alias("n_vertices"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.sum("area").alias("area"),
        F.sum("perimeter").alias("perimeter"),
    )


def zone_positions(features: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """Distinct (trimmed location_id, lon, lat) positions of every zone object."""
    return (
        features.select(
            trim_spaces(F.col("feature.properties.location_id")).alias("location_id"),
            *(keep or []),
            F.explode(F.flatten(F.flatten(F.col("feature.geometry.coordinates")))).alias("p"),
        )
        .select("*", _at(F.col("p"), 0).alias("lon"), _at(F.col("p"), 1).alias("lat"))
        .drop("p")
        .dropDuplicates()
    )


def _id_order(c: str) -> list[Column]:
    return [F.col(c).try_cast("long"), F.col(c)]


def shared_vertex_pairs(positions: DataFrame) -> DataFrame:
    """Pairs of zones with at least one exactly equal position, and how many they share.

    Positions are joined on (lon, lat); each shared position yields the few
    zones meeting there, so the join output is proportional to the result.
    """
    a = positions.select(F.col("location_id").alias("location_a"), "lon", "lat")
    b = positions.select(F.col("location_id").alias("location_b"), "lon", "lat")
    first = F.struct(*_id_order("location_a")) < F.struct(*_id_order("location_b"))
    return (
        a.join(b, ["lon", "lat"])
        .where(first)
        .groupBy("location_a", "location_b")
        .agg(F.count(F.lit(1)).alias("shared_vertices"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest id (as an integer, then as text) it can reach.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (either direction
    is enough).
    """

    def ordered(c: str) -> Column:
        return F.struct(*[x.alias(n) for x, n in zip(_id_order(c), ["n", "t"])]).alias(c)

    found = smallest_reachable(edges.select(ordered("src"), ordered("dst")))
    labels = found.select(F.col("id.t").alias("id"), F.col("component.t").alias("component"))
    return nodes.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
