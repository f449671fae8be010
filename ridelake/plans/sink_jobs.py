"""Write the enriched trips as partitioned Parquet and read them back.

Each job writes into a new folder under the session's shared checkpoint
folder and returns the dataset as read back, so the rows returned are the
rows stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.enrich_jobs import ENRICH_BOTH_SQL, enriched_trips, trip_fact, zone_dimension
from ridelake.plans.ingest import write_enriched
from ridelake.plans.trip_jobs import DEDUP_TRIPS_SQL
from ridelake.schemas import TYPED_TRIP_SCHEMA
from ridelake.sinks import parquet, workspace


def sink_parquet_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write under ``trips_by_date/date=<value>/`` and read back with the fixed schema."""
    out = workspace.run_folder(spark, "sink-partitioned")
    path = write_enriched(trip_fact(spark, folder), zone_dimension(spark, folder), out)
    return parquet.read_partitioned(spark, path)


SINK_PARQUET_PARTITIONED_SQL = ENRICH_BOTH_SQL


def sink_parquet_multi_column(spark: SparkSession, folder: str) -> DataFrame:
    """Write nested by date then pickup borough and read back."""
    out = workspace.run_folder(spark, "sink-multi")
    path = parquet.write_partitioned(enriched_trips(spark, folder), out, "date, pickup_borough")
    return parquet.read_partitioned(spark, path)


SINK_PARQUET_MULTI_COLUMN_SQL = ENRICH_BOTH_SQL


def sink_parquet_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the same rows twice to a new dataset; every row comes back twice.

    The trips are cleaned, de-duplicated and grouped by date once, in a table that both appends read.
    """
    out = workspace.run_folder(spark, "sink-append")
    fact, zones = build_trip_fact_table(spark, folder), zone_dimension(spark, folder)
    write_enriched(fact, zones, out, regroup=None)
    path = write_enriched(fact, zones, out, regroup=None)
    return parquet.read_partitioned(spark, path)


SINK_PARQUET_APPEND_SQL = f"SELECT * FROM ({ENRICH_BOTH_SQL}) UNION ALL SELECT * FROM ({ENRICH_BOTH_SQL})"

OVERWRITE_BEFORE_DATE = "20170201"


def sink_parquet_overwrite(spark: SparkSession, folder: str, before: str = OVERWRITE_BEFORE_DATE) -> DataFrame:
    """Write everything, then replace the whole dataset with the rows dated before ``before``."""
    out = workspace.run_folder(spark, "sink-overwrite")
    fact, zones = trip_fact(spark, folder), zone_dimension(spark, folder)
    write_enriched(fact, zones, out)
    path = write_enriched(fact.where(F.col("date") < before), zones, out, overwrite=True)
    return parquet.read_partitioned(spark, path)


SINK_PARQUET_OVERWRITE_SQL = f"SELECT * FROM ({ENRICH_BOTH_SQL}) WHERE date < '{OVERWRITE_BEFORE_DATE}'"


def write_trip_fact(spark: SparkSession, folder: str, output_dir: str) -> str:
    """Write the distinct clean trips once, partitioned by pickup date; return the path.

    Reports (``analytics.*_of``, ``approx.*_of``) can then read this table
    instead of cleaning and de-duplicating the raw rows again, and a date
    filter on it prunes whole partitions.
    """
    return parquet.write_partitioned(trip_fact(spark, folder), output_dir, ["date"])


def read_trip_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored trip fact table with its fixed 18-column schema."""
    return parquet.read_partitioned(spark, path, TYPED_TRIP_SCHEMA)


def build_trip_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the distinct clean trips by pickup date and return them as read back."""
    return read_trip_fact(spark, write_trip_fact(spark, folder, workspace.run_folder(spark, "trip-fact")))


BUILD_TRIP_FACT_TABLE_SQL = DEDUP_TRIPS_SQL
