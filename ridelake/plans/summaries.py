"""A stored summary of fares and routes per day, from which any range of days is answered.

The summaries are sketches that can be merged: quantile sketches of the fares and distinct-count sketches of the
routes. A day's row stays a few kilobytes however many trips it has, and neither trips nor
raw rows are read again for an answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.dispatch import detected_trip_fact
from ridelake.sinks.workspace import run_folder

FARE_SKETCH_SIZE = 1000  # keeps the rank of a quantile within half a per cent
ROUTE_SKETCH_BITS = 14  # keeps the number of routes within about one per cent


def daily_summaries(fact: DataFrame) -> DataFrame:
    """One row per ``date``: its number of trips and sketches of its fares and of its pairs of locations."""
    return fact.groupBy("date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.kll_sketch_agg_double(F.col("fare_amount").cast("double"), FARE_SKETCH_SIZE).alias("fares"),
        F.hll_sketch_agg(F.xxhash64("pickup_location_id", "dropoff_location_id"), ROUTE_SKETCH_BITS).alias("routes"),
    )


def merged_summaries(summaries: DataFrame, group: Column) -> DataFrame:
    """Trips, median and 90th percentile fare and distinct routes of each ``group`` of the days in ``summaries``.

    A route seen on several days counts once. Median and percentile are fares whose rank is within two per cent.
    """
    merged = summaries.groupBy(group).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares").alias("fares"), F.hll_union_agg("routes").alias("routes")
    )
    return merged.select(
        merged.columns[0],
        "trips",
        *[F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(name) for q, name in ((0.5, "p50_fare"), (0.9, "p90_fare"))],
        F.hll_sketch_estimate("routes").cast("double").alias("distinct_routes"),
    )


def stored_daily_trip_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary of every day, then answer each month and all days together from the stored rows."""
    path = run_folder(spark, "summaries")
    daily_summaries(detected_trip_fact(spark, folder)).write.parquet(path)
    stored = spark.read.parquet(path)
    months = stored.select("*", F.explode(F.array(F.substring("date", 1, 6), F.lit("all"))).alias("month"))
    return merged_summaries(months, F.col("month"))
