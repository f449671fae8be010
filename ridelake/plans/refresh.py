"""Bring the zone columns of stored trips up to date when a new zone document is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import enrich as E
from ridelake.operators.trips import row_digest
from ridelake.schemas import TYPED_TRIP_COLUMNS, ZONE_ATTRIBUTES
from ridelake.sinks import parquet
from ridelake.sinks.workspace import cut_lineage, remove_run_folder, run_folder

LOCATIONS = ["pickup_location_id", "dropoff_location_id"]
ATTRIBUTES = [f"{role}_{name}" for role in ("pickup", "dropoff") for name, _ in ZONE_ATTRIBUTES]


def outdated_dates(stored: DataFrame, zones: DataFrame) -> DataFrame:
    """The dates of ``stored`` enriched trips whose zone columns or copies differ from what ``zones`` give.

    Per date and pair of locations, the stored attributes and the number of copies of each trip are
    compared with those that the zones would give that pair. Only counts and hashes of each
    trip and its attributes are shuffled, not the trips.
    """
    keys = ["date", *LOCATIONS, "digest_1", "digest_2"]
    trip = F.xxhash64(*TYPED_TRIP_COLUMNS).alias("trip")
    copies = (F.count(F.lit(1)) / F.count_distinct("trip")).alias("copies")
    held = cut_lineage(stored.select("date", *LOCATIONS, *row_digest(ATTRIBUTES), trip).groupBy(*keys).agg(copies))
    pairs = held.select("date", *LOCATIONS).distinct()
    given = E.enrich_both(pairs, zones).select("date", *LOCATIONS, *row_digest(ATTRIBUTES))
    wanted = given.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("copies"))
    sides = held.withColumn("side", F.lit(1)).unionByName(wanted.withColumn("side", F.lit(-1)))
    differing = sides.groupBy(*keys, "copies").agg(F.sum("side").alias("side")).where("side != 0")
    return differing.select("date").distinct()


def refresh_zone_attributes(spark: SparkSession, dataset: str, zones: DataFrame) -> list[str]:
    """Rewrite the zone columns of the trips stored by date in ``dataset`` from the dimension ``zones``.

    Each trip then occurs as often as the zones match it; its own columns stay. Only the folders of dates that
    change are replaced, so a second refresh with the same zones writes nothing. Neither raw trips nor the
    earlier zones are read. Returns the rewritten dates (at most one per day of the data).
    """
    stored = parquet.read_partitioned(spark, dataset)
    dates = sorted(row.date for row in outdated_dates(stored, zones).collect())
    if dates:
        trips = stored.where(F.col("date").isin(dates)).select(*TYPED_TRIP_COLUMNS).dropDuplicates()
        # Stored apart first, as the folders read are those replaced; without zones, which are added on the way back.
        apart = run_folder(spark, "refreshed-trips")
        trips.write.parquet(apart)
        parquet.replace_partitions(E.enrich_both(spark.read.schema(trips.schema).parquet(apart), zones), dataset, ["date"])
        remove_run_folder(spark, apart)
    return dates
