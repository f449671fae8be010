"""Jobs that add zone attributes to the distinct trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import enrich as E
from ridelake.operators import trips as T
from ridelake.operators import zones as Z
from ridelake.plans import sql_text as S
from ridelake.schemas import TYPED_TRIP_COLUMNS
from ridelake.sinks import parquet
from ridelake.sources import tables


def trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean typed trips of every raw row in the folder."""
    return T.distinct_clean_trips(tables.trip_records(spark, folder))


def zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension of the latest zone document in ``folder``."""
    return Z.build_zone_dimension(tables.zone_documents(spark, folder))


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips with pickup and dropoff zone attributes (fan-out kept)."""
    return E.enrich_both(trip_fact(spark, folder), zone_dimension(spark, folder))


def _role_sql(role: str) -> str:
    key = f"{role}_location_id"
    return (
        f"WITH {S.FACT_CTE}, {S.DIM_CTE} SELECT t.*, z.borough AS {role}_borough, z.zone AS {role}_zone, "
        f"z.shape_area AS {role}_shape_area, z.shape_leng AS {role}_shape_leng "
        f"FROM fact t LEFT JOIN dim z ON t.{key} = z.location_id"
    )


def enrich_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips with the pickup zone's borough, name and shape measures."""
    return E.enrich(trip_fact(spark, folder), zone_dimension(spark, folder), "pickup")


ENRICH_PICKUP_SQL = _role_sql("pickup")


def enrich_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips with the dropoff zone's borough, name and shape measures."""
    return E.enrich(trip_fact(spark, folder), zone_dimension(spark, folder), "dropoff")


ENRICH_DROPOFF_SQL = _role_sql("dropoff")


def enrich_both(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips with pickup, then dropoff, zone attributes."""
    return enriched_trips(spark, folder)


ENRICH_BOTH_SQL = f"WITH {S.FACT_CTE}, {S.DIM_CTE} {S.enriched_sql()}"


def enrich_pickup_unhinted(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup enrichment with the join strategy left to the optimizer."""
    return E.enrich_pickup_unhinted(trip_fact(spark, folder), zone_dimension(spark, folder), TYPED_TRIP_COLUMNS)


ENRICH_PICKUP_UNHINTED_SQL = ENRICH_PICKUP_SQL


def enrich_pickup_as_of_zone_version(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup attributes from the zone document in force at each trip's pickup time."""
    versions = Z.zone_dimension_versions(tables.zone_documents(spark, folder))
    return E.enrich_as_of(trip_fact(spark, folder), versions, "pickup", "pickup_timestamp")


ENRICH_PICKUP_AS_OF_ZONE_VERSION_SQL = f"""
WITH {S.FACT_CTE},
docs AS (SELECT *, timezone('UTC', published_at) AS valid_from,
    timezone('UTC', lead(published_at) OVER (ORDER BY published_at, doc_id)) AS valid_to FROM zone_documents),
vz AS (SELECT DISTINCT * FROM ({S.zone_rows_sql('docs', 'doc_id, valid_from, valid_to, ')}))
SELECT t.*, z.borough AS pickup_borough, z.zone AS pickup_zone, z.shape_area AS pickup_shape_area,
  z.shape_leng AS pickup_shape_leng
FROM fact t LEFT JOIN vz z ON t.pickup_location_id = z.location_id
  AND z.valid_from <= t.pickup_timestamp AND (z.valid_to IS NULL OR t.pickup_timestamp < z.valid_to)
"""


def unmatched_location_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per role and location id text with no zone: the number of distinct trips using it."""
    fact = trip_fact(spark, folder)
    ids = E.maybe_broadcast(zone_dimension(spark, folder).select("location_id").distinct())
    # One pass over the trips: each trip yields its pickup and its dropoff id.
    roles = F.explode(
        F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_location_id").alias("location_id")) for r in ("pickup", "dropoff")])
    )
    both = fact.select(roles.alias("u")).select("u.role", "u.location_id")
    return (
        both.join(ids, "location_id", "left_anti")
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


UNMATCHED_LOCATION_REPORT_SQL = f"""
WITH {S.FACT_CTE}, {S.DIM_CTE},
u AS (SELECT 'pickup' AS role, pickup_location_id AS location_id FROM fact
      UNION ALL SELECT 'dropoff', dropoff_location_id FROM fact)
SELECT role, location_id, CAST(count(*) AS BIGINT) AS trips FROM u
WHERE location_id NOT IN (SELECT location_id FROM dim WHERE location_id IS NOT NULL)
GROUP BY role, location_id
"""


def repartition_by_columns(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Enriched trips regrouped so all rows of one partition value share a task partition."""
    return parquet.repartition_by_columns(enriched_trips(spark, folder), columns or ["date"])


REPARTITION_BY_COLUMNS_SQL = ENRICH_BOTH_SQL
