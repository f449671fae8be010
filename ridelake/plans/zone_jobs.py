"""Jobs over the zone GeoJSON documents: flattening, the dimension and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.parsing import trim_spaces
from ridelake.operators import geometry as G
from ridelake.operators import zones as Z
from ridelake.plans import sql_text as S
from ridelake.schemas import ZONE_COLUMNS
from ridelake.sources import tables


def _latest_features(spark: SparkSession, folder: str) -> DataFrame:
    return Z.explode_features(Z.latest_document(tables.zone_documents(spark, folder)))


def explode_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feature of the latest document: its type, properties and geometry."""
    return _latest_features(spark, folder).select(
        F.col("feature.type").alias("feature_type"),
        F.col("feature.properties").alias("properties"),
        F.col("feature.geometry").alias("geometry"),
    )


EXPLODE_FEATURES_SQL = (
    "SELECT f.type AS feature_type, f.properties AS properties, f.geometry AS geometry "
    f"FROM (SELECT unnest(features) AS f FROM {S.LATEST_DOC})"
)


def zone_dimension_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized zones of every document with the interval it was in force.

    A document is in force from its ``published_at`` until the next one is
    published; ``valid_to`` is NULL for the newest.
    """
    return Z.zone_dimension_versions(tables.zone_documents(spark, folder)).select(
        "valid_from", "valid_to", *ZONE_COLUMNS
    )


ZONE_DIMENSION_VERSIONS_SQL = f"""
WITH docs AS (SELECT *, timezone('UTC', published_at) AS valid_from,
    timezone('UTC', lead(published_at) OVER (ORDER BY published_at, doc_id)) AS valid_to FROM zone_documents)
SELECT valid_from, valid_to, borough, location_id, objectid, shape_area, shape_leng, zone
FROM (SELECT DISTINCT * FROM ({S.zone_rows_sql('docs', 'doc_id, valid_from, valid_to, ')}))
"""


def flatten_zone_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Properties of every feature of the latest document, untouched."""
    return Z.flatten_zone_properties(_latest_features(spark, folder))


FLATTEN_ZONE_PROPERTIES_SQL = (
    "SELECT f.properties.borough AS borough, f.properties.location_id AS location_id, "
    "f.properties.objectid AS objectid, f.properties.shape_area AS shape_area, "
    "f.properties.shape_leng AS shape_leng, f.properties.zone AS zone "
    f"FROM (SELECT unnest(features) AS f FROM {S.LATEST_DOC})"
)


def trim_zone_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Text properties of every feature with surrounding spaces removed."""
    return Z.trim_zone_strings(Z.flatten_zone_properties(_latest_features(spark, folder)))


TRIM_ZONE_STRINGS_SQL = (
    "SELECT trim(f.properties.borough, ' ') AS borough, trim(f.properties.location_id, ' ') AS location_id, "
    "trim(f.properties.objectid, ' ') AS objectid, trim(f.properties.zone, ' ') AS zone "
    f"FROM (SELECT unnest(features) AS f FROM {S.LATEST_DOC})"
)


def normalize_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed properties with the two shape measures as double, repeats kept."""
    return Z.normalize_zones(Z.flatten_zone_properties(_latest_features(spark, folder)))


NORMALIZE_ZONES_SQL = S.zone_rows_sql()


def dedup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized zones of the latest document."""
    return Z.dedup_zones(Z.normalize_zones(Z.flatten_zone_properties(_latest_features(spark, folder))))


DEDUP_ZONES_SQL = f"WITH {S.DIM_CTE} SELECT * FROM dim"


def build_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension both enrichment roles use."""
    return Z.build_zone_dimension(tables.zone_documents(spark, folder))


BUILD_ZONE_DIMENSION_SQL = DEDUP_ZONES_SQL


def zone_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids with several zone rows, with their objectids."""
    return Z.zone_fanout_report(Z.build_zone_dimension(tables.zone_documents(spark, folder)))


ZONE_FANOUT_REPORT_SQL = f"""
WITH {S.DIM_CTE}
SELECT location_id, CAST(count(*) AS BIGINT) AS zone_rows,
  list_sort(list(objectid) FILTER (WHERE objectid IS NOT NULL)) AS objectids
FROM dim GROUP BY location_id HAVING count(*) >= 2
"""


def zone_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Locations added, removed or changed between the two latest documents."""
    return Z.zone_version_diff(tables.zone_documents(spark, folder))


ZONE_VERSION_DIFF_SQL = f"""
WITH docs AS (SELECT *, row_number() OVER (ORDER BY published_at DESC, doc_id DESC) AS recency FROM zone_documents),
z AS (SELECT DISTINCT * FROM ({S.zone_rows_sql('(SELECT * FROM docs WHERE recency <= 2)', 'recency, ')})),
picked AS (SELECT recency, location_id, arg_min(borough, objectid) AS borough, arg_min(zone, objectid) AS zone,
    count(objectid) AS with_id FROM z GROUP BY recency, location_id),
o AS (SELECT * FROM picked WHERE recency = 2), n AS (SELECT * FROM picked WHERE recency = 1)
SELECT * FROM (
  SELECT coalesce(o.location_id, n.location_id) AS location_id,
    CASE WHEN o.recency IS NULL THEN 'added' WHEN n.recency IS NULL THEN 'removed'
      WHEN o.borough IS DISTINCT FROM n.borough OR o.zone IS DISTINCT FROM n.zone THEN 'changed' END AS change_type,
    o.borough AS old_borough, n.borough AS new_borough, o.zone AS old_zone, n.zone AS new_zone
  FROM o FULL OUTER JOIN n ON o.location_id IS NOT DISTINCT FROM n.location_id)
WHERE change_type IS NOT NULL
"""


def zone_geometry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices, bounding box, planar area and perimeter of each zone object."""
    return G.zone_geometry_stats(_latest_features(spark, folder))


_RING_AREA = (
    "(CASE WHEN len(r) >= 2 THEN abs(list_sum(list_transform(range(len(r)), lambda i: "
    "r[i + 1][1] * r[(i + 1) % len(r) + 1][2] - r[(i + 1) % len(r) + 1][1] * r[i + 1][2]))) / 2 ELSE 0 END)"
)
_RING_LENGTH = (
    "(CASE WHEN len(r) >= 2 THEN list_sum(list_transform(range(len(r)), lambda i: "
    "sqrt(pow(r[(i + 1) % len(r) + 1][1] - r[i + 1][1], 2) + pow(r[(i + 1) % len(r) + 1][2] - r[i + 1][2], 2)))) "
    "ELSE 0 END)"
)

ZONE_GEOMETRY_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT trim(f.properties.location_id, ' ') AS location_id, trim(f.properties.objectid, ' ') AS objectid,
    f.geometry.coordinates AS c FROM (SELECT unnest(features) AS f FROM {S.LATEST_DOC})),
m AS (SELECT location_id, objectid,
    list_sum(list_transform(flatten(c), lambda r: len(r) - CASE WHEN len(r) > 1 AND r[1] = r[len(r)] THEN 1 ELSE 0 END)) AS n_vertices,
    list_min(list_transform(flatten(flatten(c)), lambda p: p[1])) AS min_lon,
    list_max(list_transform(flatten(flatten(c)), lambda p: p[1])) AS max_lon,
    list_min(list_transform(flatten(flatten(c)), lambda p: p[2])) AS min_lat,
    list_max(list_transform(flatten(flatten(c)), lambda p: p[2])) AS max_lat,
    list_sum(list_transform(c, lambda poly: CASE WHEN len(poly) > 0 THEN list_transform([poly[1]], lambda r: {_RING_AREA})[1]
        - coalesce(list_sum(list_transform(poly[2:], lambda r: {_RING_AREA})), 0) ELSE 0 END)) AS area,
    list_sum(list_transform(flatten(c), lambda r: {_RING_LENGTH})) AS perimeter
  FROM o)
SELECT location_id, objectid, CAST(sum(n_vertices) AS BIGINT) AS n_vertices, min(min_lon) AS min_lon, max(max_lon) AS max_lon,
  min(min_lat) AS min_lat, max(max_lat) AS max_lat, sum(area) AS area, sum(perimeter) AS perimeter
FROM m GROUP BY location_id, objectid
"""


def zone_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of zones whose polygons share at least one exact vertex."""
    return G.shared_vertex_pairs(G.zone_positions(_latest_features(spark, folder)))


_POSITIONS = f"""pos AS (SELECT DISTINCT location_id, p[1] AS lon, p[2] AS lat FROM (
    SELECT trim(f.properties.location_id, ' ') AS location_id, unnest(flatten(flatten(f.geometry.coordinates))) AS p
    FROM (SELECT unnest(features) AS f FROM {S.LATEST_DOC})))"""

ZONE_ADJACENCY_SQL = f"""
WITH {_POSITIONS}
SELECT a.location_id AS location_a, b.location_id AS location_b, CAST(count(*) AS BIGINT) AS shared_vertices
FROM pos a JOIN pos b ON a.lon = b.lon AND a.lat = b.lat
WHERE (try_cast(a.location_id AS BIGINT), a.location_id) < (try_cast(b.location_id AS BIGINT), b.location_id)
GROUP BY ALL
"""


def borough_zone_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone with the smallest zone id of its connected area of touching, same-borough zones."""
    features = _latest_features(spark, folder)
    positions = G.zone_positions(features)
    nodes = features.select(
        trim_spaces(F.col("feature.properties.location_id")).alias("id"),
        trim_spaces(F.col("feature.properties.borough")).alias("borough"),
    ).groupBy("id").agg(F.min("borough").alias("borough"))
    pairs = G.shared_vertex_pairs(positions)
    na = nodes.select(F.col("id").alias("location_a"), F.col("borough").alias("borough_a"))
    nb = nodes.select(F.col("id").alias("location_b"), F.col("borough").alias("borough_b"))
    edges = (
        pairs.join(na, "location_a")
        .join(nb, "location_b")
        .where(F.col("borough_a").eqNullSafe(F.col("borough_b")))
        .select(F.col("location_a").alias("src"), F.col("location_b").alias("dst"))
    )
    labels = G.connected_components(nodes.select("id"), edges)
    return nodes.join(labels, "id").select(F.col("id").alias("location_id"), "borough", "component")


BOROUGH_ZONE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_POSITIONS},
nodes AS (SELECT trim(f.properties.location_id, ' ') AS id, min(trim(f.properties.borough, ' ')) AS borough
  FROM (SELECT unnest(features) AS f FROM {S.LATEST_DOC}) GROUP BY 1),
edges AS (SELECT DISTINCT a.location_id AS src, b.location_id AS dst FROM pos a JOIN pos b ON a.lon = b.lon AND a.lat = b.lat
  JOIN nodes na ON na.id = a.location_id JOIN nodes nb ON nb.id = b.location_id
  WHERE a.location_id <> b.location_id AND na.borough IS NOT DISTINCT FROM nb.borough),
reach(src, dst) AS (SELECT id, id FROM nodes UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT n.id AS location_id, n.borough,
  arg_min(r.dst, (try_cast(r.dst AS BIGINT), r.dst)) AS component
FROM nodes n JOIN reach r ON r.src = n.id GROUP BY n.id, n.borough
"""
