"""How busy pickup locations are over time: trips under way at once, and lasting changes of their daily trips."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import parsing as P
from ridelake.plans import sql_text as S
from ridelake.plans.dispatch import detected_trip_fact
from ridelake.plans.enrich_jobs import trip_fact


def peak_trips_in_progress_of(fact: DataFrame) -> DataFrame:
    """Per pickup id, the most trips under way at one moment and the first moment with so many.

    A trip is under way from its pickup until just before its dropoff. Starts and ends are summed
    per second, then per day; the days before a day give the trips already under way, so the moments of
    one day are summed up on their own and a busy location is spread over its days.
    """
    moves = F.array(*[F.struct(F.col(at).alias("at"), F.lit(n).alias("change")) for at, n in (("pickup_timestamp", 1), ("dropoff_timestamp", -1))])
    changes = (
        fact.select("pickup_location_id", F.inline(moves))
        .groupBy("pickup_location_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", F.unix_date(P.utc_wall_clock("at").cast("date")))
    )
    earlier = Window.partitionBy("pickup_location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("pickup_location_id", "day").agg(F.sum("change").alias("left"))
    days = days.select("pickup_location_id", "day", F.coalesce(F.sum("left").over(earlier), F.lit(0)).alias("before"))
    until = Window.partitionBy("pickup_location_id", "day").orderBy("at")
    busy = changes.withColumn("since", F.sum("change").over(until)).join(days, ["pickup_location_id", "day"])
    # Negated seconds, so that the earliest of equal peaks is the largest.
    moment = F.struct((F.col("before") + F.col("since")).alias("trips"), (-F.unix_micros("at")).alias("early"))
    return (
        busy.groupBy("pickup_location_id")
        .agg(F.max(moment).alias("peak"))
        .select("pickup_location_id", F.col("peak.trips").alias("peak_trips"), F.timestamp_micros(-F.col("peak.early")).alias("peak_start"))
    )


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """``peak_trips_in_progress_of`` over the distinct trips in ``folder``."""
    return peak_trips_in_progress_of(detected_trip_fact(spark, folder))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH {S.DETECTED_FACT_CTE},
e AS (SELECT pickup_location_id, pickup_timestamp AS moment, 1 AS change FROM fact
  UNION ALL SELECT pickup_location_id, dropoff_timestamp, -1 FROM fact),
r AS (SELECT pickup_location_id, moment, sum(change) OVER (PARTITION BY pickup_location_id ORDER BY moment) AS trips FROM e)
SELECT pickup_location_id, CAST(trips AS BIGINT) AS peak_trips, min(moment) AS peak_start FROM r
  SEMI JOIN (SELECT pickup_location_id, max(trips) AS trips FROM r GROUP BY ALL) USING (pickup_location_id, trips)
GROUP BY ALL
"""

FIRST_DAY, LAST_DAY = "20170101", "20170630"
BREAK_COST = 5.0


def level_segments(counts: np.ndarray, break_cost: float = BREAK_COST) -> list[tuple[int, int]]:
    """First and last place of each segment in the cheapest split of a series.

    A split costs the squared differences from each segment's mean, and for each break ``break_cost`` times one
    plus the mean squared step between neighbours.
    """
    n = len(counts)
    price = break_cost * (1 + (np.diff(counts) ** 2).mean()) if n > 1 else break_cost
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts**2))
    cost, start = np.zeros(n + 1), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(1, n + 1):
        first = np.arange(end)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + price + spread
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    segments, end = [], n
    while end:
        segments.append((int(start[end]), end - 1))
        end = start[end]
    return segments[::-1]


def daily_trip_level_breaks_of(fact: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY, break_cost: float = BREAK_COST) -> DataFrame:
    """Per pickup id, the stretches of days between lasting changes of its daily trips, with their mean.

    Days without trips count 0. Only ids with trips from ``first_day`` to ``last_day`` have a series. Trips are
    counted per day first, so each series is one row with a number for each day.
    """
    days = pd.date_range(first_day, last_day).strftime("%Y%m%d").tolist()
    place = F.datediff(F.to_date("date", "yyyyMMdd"), F.to_date(F.lit(first_day), "yyyyMMdd"))
    daily = fact.where(F.col("date").between(first_day, last_day)).groupBy("pickup_location_id", place.alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    series = daily.groupBy("pickup_location_id").agg(F.collect_list(F.struct("day", "trips")).alias("days"))
    series = series.select("pickup_location_id", F.col("days.day").alias("days"), F.col("days.trips").alias("trips"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for location, at, trips in batch.itertuples(index=False):
                counts = np.zeros(len(days))
                counts[at] = trips
                rows += [(location, days[a], days[b], counts[a : b + 1].mean()) for a, b in level_segments(counts, break_cost)]
            yield pd.DataFrame(rows, columns=["pickup_location_id", "from_date", "to_date", "trips_per_day"])

    return series.mapInPandas(split, "pickup_location_id string, from_date string, to_date string, trips_per_day double")


def daily_trip_level_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """``daily_trip_level_breaks_of`` over the distinct trips in ``folder``."""
    return daily_trip_level_breaks_of(trip_fact(spark, folder))
