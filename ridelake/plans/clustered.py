"""Store trips so that a filter on pickup location, pickup time or both reads few files.

The files form a grid: locations are cut, in text order, into bands of about as many trips, and each band is
cut by time into slices of about as many trips. So every file holds a narrow range of both columns, which
Parquet's statistics let readers skip. A busy location gets more slices instead of a larger file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.enrich import maybe_broadcast
from ridelake.plans.dispatch import detected_trip_fact
from ridelake.schemas import TYPED_TRIP_COLUMNS
from ridelake.sinks.workspace import cut_lineage, remove_run_folder, run_folder

FILES = 64
BANDS = 8


def with_file_numbers(trips: DataFrame, files: int = FILES, bands: int = BANDS) -> DataFrame:
    """``trips`` with the number of their file, ``file_number``, from 0 to about ``files``.

    The cuts come from counts per location and per hour, whose number does not grow with the trips.
    """
    hour = F.floor(F.unix_seconds("pickup_timestamp") / 3600)
    hours = cut_lineage(trips.groupBy("pickup_location_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    locations = hours.groupBy("pickup_location_id").agg(F.sum("n").alias("n"))
    total = locations.agg(F.sum("n")).first()[0] or 1
    up_to = Window.orderBy("pickup_location_id")
    band = F.floor((F.sum("n").over(up_to) - F.col("n") / 2) * bands / total)
    banded = cut_lineage(locations.select("pickup_location_id", band.alias("band")))
    slots = hours.join(maybe_broadcast(banded), "pickup_location_id").groupBy("band", "hour").agg(F.sum("n").alias("n"))
    all_of_band = F.sum("n").over(Window.partitionBy("band"))
    before = F.sum("n").over(Window.partitionBy("band").orderBy("hour")) - F.col("n") / 2
    slices = F.greatest(F.lit(1), F.round(all_of_band * files / total))
    slots = slots.select("band", "hour", F.floor(before * slices / all_of_band).alias("slice"))
    number = F.dense_rank().over(Window.orderBy("band", "slice")) - 1
    numbers = slots.select("band", "slice").distinct().select("band", "slice", number.alias("file_number"))
    slots = cut_lineage(slots.join(numbers, ["band", "slice"]).drop("slice"))
    placed = trips.withColumn("hour", hour).join(maybe_broadcast(banded), "pickup_location_id")
    return placed.join(maybe_broadcast(slots), ["band", "hour"]).select(*trips.columns, "file_number")


def write_clustered(trips: DataFrame, path: str, files: int = FILES, bands: int = BANDS) -> None:
    """Write ``trips`` to the new folder ``path`` as about ``files`` files, each for some locations and times."""
    spark, apart = trips.sparkSession, run_folder(trips.sparkSession, "unclustered-trips")
    trips.write.parquet(apart)  # the cuts and the files are both made from these
    numbered = with_file_numbers(spark.read.schema(trips.schema).parquet(apart), files, bands)
    last = numbered.agg(F.max("file_number")).first()[0] or 0
    dealt = numbered.repartitionById(last + 1, F.col("file_number").cast("int")).drop("file_number")
    dealt.sortWithinPartitions("pickup_location_id", "pickup_timestamp").write.parquet(path)
    remove_run_folder(spark, apart)


def cluster_trips_by_zone_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Store the distinct trips in clustered files and read them back with the name of their file."""
    path = run_folder(spark, "clustered")
    write_clustered(detected_trip_fact(spark, folder), path)
    return spark.read.parquet(path).select(*TYPED_TRIP_COLUMNS, F.col("_metadata.file_name").alias("file"))
