"""Approximate and sampled summaries of the distinct clean trips.

All of them are mergeable partial aggregates (quantile sketches, HyperLogLog
registers, counts), so a pickup zone holding a large share of the trips is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans import sql_text as S
from ridelake.plans.enrich_jobs import trip_fact

# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01


def approx_fare_quantiles_by_zone_of(fact: DataFrame) -> DataFrame:
    """Per pickup id: exact trips and approximate median and 90th percentile fare."""
    return (
        fact.groupBy("pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("fare_amount").alias("_fares"),
            F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
        .where(F.col("_fares") > 0)
        .select("pickup_location_id", "trips", F.col("_q")[0].alias("p50_fare"), F.col("_q")[1].alias("p90_fare"))
    )


def approx_fare_quantiles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """``approx_fare_quantiles_by_zone_of`` over the distinct trips in ``folder``."""
    return approx_fare_quantiles_by_zone_of(trip_fact(spark, folder))


def approx_distinct_dropoffs_per_pickup_of(fact: DataFrame) -> DataFrame:
    """Per pickup id: exact trips and an estimate of distinct dropoff ids."""
    return (
        fact.groupBy("pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct("dropoff_location_id", DISTINCT_RSD).cast("double").alias("distinct_dropoffs"),
        )
    )


def approx_distinct_dropoffs_per_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """``approx_distinct_dropoffs_per_pickup_of`` over the distinct trips in ``folder``."""
    return approx_distinct_dropoffs_per_pickup_of(trip_fact(spark, folder))


SAMPLE_FRACTION = 0.01


def sample_distinct_trips(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Each distinct trip kept independently with probability ``fraction``.

    A hash of the seed and all columns decides, so the same seed gives the
    same sample however the trips are partitioned. A one-row generator puts it
    into a column of its own: as part of the filter, the optimizer would
    copy it for every renamed column in later joins.
    """
    fact = trip_fact(spark, folder)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *fact.columns), 11) / F.lit(float(2**53))
    drawn = fact.select("*", F.explode(F.array(chance)).alias("_chance"))
    return drawn.where(F.col("_chance") < fraction).drop("_chance")


HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_pickup_zones_of(fact: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Pickup ids holding at least ``share`` of all distinct trips, with their trip counts.

    Counts per id are exact (a count is itself a mergeable sketch, combined
    map-side). The total is a scalar subquery over the same per-id
    aggregate, so Spark reuses that shuffle instead of recomputing the trips
    and no single task sees all ids.
    """
    per_id = fact.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("est_trips"))
    total = per_id.select(F.sum("est_trips")).scalar()
    return per_id.where(F.col("est_trips") >= F.lit(share) * total)


def heavy_hitter_pickup_zones(spark: SparkSession, folder: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """``heavy_hitter_pickup_zones_of`` over the distinct trips in ``folder``."""
    return heavy_hitter_pickup_zones_of(trip_fact(spark, folder), share)


HEAVY_HITTER_PICKUP_ZONES_SQL = f"""
WITH {S.FACT_CTE}, c AS (SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS est_trips FROM fact GROUP BY pickup_location_id)
SELECT * FROM c WHERE est_trips >= {HEAVY_HITTER_SHARE} * (SELECT sum(est_trips) FROM c)
"""
