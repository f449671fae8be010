"""Polygon measures, shared vertices and connected areas on shapes built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import geometry as G
from ridelake.schemas import FEATURE_TYPE

SQUARE_WITH_HOLE = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                     [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]]
NEXT_DOOR = [[[[4.0, 0.0], [6.0, 0.0], [6.0, 2.0], [4.0, 2.0], [4.0, 0.0]]]]
FAR = [[[[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 10.0]]]]
TOUCHES_NEXT_DOOR = [[[[6.0, 2.0], [7.0, 2.0], [7.0, 3.0], [6.0, 2.0]]]]


def _features(spark, items):
    rows = [
        ({"type": "Feature", "properties": {"borough": b, "location_id": loc, "objectid": obj, "shape_area": None,
                                            "shape_leng": None, "zone": None},
          "geometry": {"type": "MultiPolygon", "coordinates": coords}},)
        for loc, obj, b, coords in items
    ]
    return spark.createDataFrame(rows, f"feature {FEATURE_TYPE.simpleString()}")


def test_measures_of_a_square_with_a_hole(spark):
    feats = _features(spark, [(" 1", "7", "A", SQUARE_WITH_HOLE), ("1", "7", "A", SQUARE_WITH_HOLE)])
    r = G.zone_geometry_stats(feats).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.location_id, r.objectid, r.n_vertices) == ("1", "7", 8)
    assert (r.min_lon, r.max_lon, r.min_lat, r.max_lat) == (0.0, 4.0, 0.0, 4.0)
    assert r.area == pytest.approx(15.0)
    assert r.perimeter == pytest.approx(20.0)


def test_open_ring_is_closed_for_area_and_length(spark):
    open_triangle = [[[[0.0, 0.0], [3.0, 0.0], [0.0, 4.0]]]]
    r = G.zone_geometry_stats(_features(spark, [("2", "1", "A", open_triangle)])).first()
    assert r.n_vertices == 3
    assert r.area == pytest.approx(6.0)
    assert r.perimeter == pytest.approx(12.0)


def test_shared_vertices_and_components(spark):
    feats = _features(
        spark,
        [("10", "1", "A", SQUARE_WITH_HOLE), ("9", "2", "A", NEXT_DOOR), ("3", "3", "A", FAR),
         ("12", "4", "B", TOUCHES_NEXT_DOOR), ("11", "5", "A", TOUCHES_NEXT_DOOR)],
    )
    pairs = {(r.location_a, r.location_b): r.shared_vertices for r in G.shared_vertex_pairs(G.zone_positions(feats)).collect()}
    assert pairs == {("9", "10"): 1, ("9", "11"): 1, ("9", "12"): 1, ("11", "12"): 3}
    nodes = feats.select(F.trim(F.col("feature.properties.location_id")).alias("id"))
    same_borough = spark.createDataFrame([("9", "10"), ("9", "11")], "src string, dst string")
    labels = {r.id: r.component for r in G.connected_components(nodes, same_borough).collect()}
    assert labels == {"10": "9", "9": "9", "11": "9", "3": "3", "12": "12"}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_degenerate_shapes_do_not_fail(spark, ansi):
    shapes = [[[[]]], [[[[1.0, 1.0]]]], [[]], [], [[[[0.0, 0.0], [1.0, 0.0]]]]]
    feats = _features(spark, [(str(i), str(i), "A", c) for i, c in enumerate(shapes)])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        rows = {r.location_id: r for r in G.zone_geometry_stats(feats).collect()}
        pairs = G.shared_vertex_pairs(G.zone_positions(feats)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert set(rows) == {"0", "1", "2", "3", "4"}
    assert rows["1"].n_vertices == 1 and rows["1"].area == 0.0 and rows["1"].perimeter == 0.0
    assert rows["4"].area == 0.0 and rows["4"].perimeter == pytest.approx(2.0)
    assert rows["3"].area == 0.0 and rows["3"].n_vertices == 0
    assert pairs == []


def test_zone_version_diff_on_two_documents(spark):
    import datetime as dt

    from ridelake.operators import zones as Z
    from ridelake.schemas import FEATURE_TYPE

    def feature(loc, obj, borough, zone):
        return {"type": "Feature", "properties": {"borough": borough, "location_id": loc, "objectid": obj,
                "shape_area": None, "shape_leng": None, "zone": zone}, "geometry": None}

    # Made-up documents: 1 is unchanged (NULL borough in both), 2 is renamed, 3 is removed, 4 is added,
    # and 5 has two objects whose smallest objectid keeps its name.
    old = [feature("1", "1", None, "A"), feature("2", "2", "N", "B"), feature("3", "3", "N", "C"),
           feature(" 5", "5", "S", "E"), feature("5", "9", "S", "Other")]
    new = [feature("1", "1", None, "A"), feature("2", "2", "N", "B2"), feature("4", "4", "N", "D"),
           feature("5", "5", "S", "E"), feature("5", "8", "S", "Changed")]
    docs = spark.createDataFrame(
        [(1, "v1.geojson", dt.datetime(2017, 1, 1), "FeatureCollection", old),
         (2, "v2.geojson", dt.datetime(2017, 3, 1), "FeatureCollection", new)],
        f"doc_id bigint, file_name string, published_at timestamp, doc_type string, features array<{FEATURE_TYPE.simpleString()}>",
    )
    got = {r.location_id: (r.change_type, r.old_zone, r.new_zone) for r in Z.zone_version_diff(docs).collect()}
    assert got == {"2": ("changed", "B", "B2"), "3": ("removed", "C", None), "4": ("added", None, "D")}


def test_a_long_chain_gets_one_label(spark):
    nodes = spark.range(300).selectExpr("string(id) id")
    edges = spark.range(299).selectExpr("string(id) src", "string(id + 1) dst")
    labels = G.connected_components(nodes, edges).collect()
    assert len(labels) == 300 and {r.component for r in labels} == {"0"}
