"""Reports over the distinct clean trips.

Each report ``name_of(fact[, names])`` is a DataFrame function over a trip
fact table (distinct typed trips, for example one written once by the
ingestion and read back with date partition pruning) and the zone-name
lookup; ``name(spark, folder)`` builds both from the landing tables.

Reports that group by zone or borough first aggregate by location id, which
collapses the trips map-side, and only then join the small one-row-per-id
zone lookup. So a hot pickup zone costs one partial aggregate per task and
the join touches per-id rows, not trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import parsing as P
from ridelake.operators import zones as Z
from ridelake.operators.enrich import maybe_broadcast
from ridelake.plans import sql_text as S
from ridelake.plans.enrich_jobs import trip_fact, zone_dimension

SUM_TYPE = "decimal(27,4)"


def _seconds() -> Column:
    return P.duration_seconds("pickup_timestamp", "dropoff_timestamp")


def _earnings() -> Column:
    return F.col("fare_amount") + F.coalesce(F.col("tip_amount"), F.lit(0))


def zone_names(dimension: DataFrame) -> DataFrame:
    """One row per exact location id with its smallest zone and borough text.

    Broadcast after a size check; every report joins it onto per-id rows.
    """
    return maybe_broadcast(Z.zone_lookup(dimension))


def _role(names: DataFrame, role: str = "pickup") -> DataFrame:
    return names.select(
        F.col("location_id").alias(f"{role}_location_id"),
        F.col("zone").alias(f"{role}_zone"),
        F.col("borough").alias(f"{role}_borough"),
    )


def _fact_and_names(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return trip_fact(spark, folder), zone_names(zone_dimension(spark, folder))


# ------------------------------------------------------------ per day


def daily_trip_summary_of(fact: DataFrame) -> DataFrame:
    """Per pickup day: trips, passengers, distance, fares, tips, totals and mean distance."""
    return (
        fact.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
            F.sum("trip_distance").alias("distance"),
            F.sum("fare_amount").cast(SUM_TYPE).alias("fare"),
            F.sum("tip_amount").cast(SUM_TYPE).alias("tips"),
            F.sum("total_amount").cast(SUM_TYPE).alias("total"),
            F.count("trip_distance").alias("_distances"),
        )
        .withColumn("avg_distance", F.try_divide(F.col("distance"), F.col("_distances").cast("double")))
        .drop("_distances")
    )


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``daily_trip_summary_of`` over the distinct trips in ``folder``."""
    return daily_trip_summary_of(trip_fact(spark, folder))


DAILY_TRIP_SUMMARY_SQL = f"""
WITH {S.FACT_CTE}
SELECT date, CAST(count(*) AS BIGINT) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
  sum(trip_distance) AS distance, CAST(sum(fare_amount) AS DECIMAL(27,4)) AS fare,
  CAST(sum(tip_amount) AS DECIMAL(27,4)) AS tips, CAST(sum(total_amount) AS DECIMAL(27,4)) AS total,
  sum(trip_distance) / nullif(count(trip_distance), 0) AS avg_distance
FROM fact GROUP BY date
"""


def _share_of_day(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy("date", key).agg(F.count(F.lit(1)).alias("trips"))
    day_total = F.sum("trips").over(Window.partitionBy("date"))
    return counts.withColumn("share", F.col("trips") / day_total.cast("double"))


def vendor_daily_share_of(fact: DataFrame) -> DataFrame:
    """Per pickup day and vendor: trips and the vendor's share of the day."""
    return _share_of_day(fact, "vendor_id")


def vendor_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """``vendor_daily_share_of`` over the distinct trips in ``folder``."""
    return vendor_daily_share_of(trip_fact(spark, folder))


VENDOR_DAILY_SHARE_SQL = f"""
WITH {S.FACT_CTE}, c AS (SELECT date, vendor_id, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY date, vendor_id)
SELECT *, trips / sum(trips) OVER (PARTITION BY date) AS share FROM c
"""


def passenger_count_distribution_of(fact: DataFrame) -> DataFrame:
    """Per pickup day and passenger count: trips and share of the day."""
    return _share_of_day(fact, "passenger_count")


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``passenger_count_distribution_of`` over the distinct trips in ``folder``."""
    return passenger_count_distribution_of(trip_fact(spark, folder))


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
WITH {S.FACT_CTE}, c AS (SELECT date, passenger_count, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY date, passenger_count)
SELECT *, trips / sum(trips) OVER (PARTITION BY date) AS share FROM c
"""


def payment_type_tip_rates_of(fact: DataFrame) -> DataFrame:
    """Per payment type: trips, tipped trips and tips as a fraction of fares."""
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    return (
        fact.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped_trips"),
            F.sum(F.when(both, F.col("tip_amount"))).alias("_tips"),
            F.sum(F.when(both, F.col("fare_amount"))).alias("_fares"),
        )
        .withColumn("tip_rate", F.try_divide(F.col("_tips").cast("double"), F.col("_fares").cast("double")))
        .drop("_tips", "_fares")
    )


def payment_type_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """``payment_type_tip_rates_of`` over the distinct trips in ``folder``."""
    return payment_type_tip_rates_of(trip_fact(spark, folder))


PAYMENT_TYPE_TIP_RATES_SQL = f"""
WITH {S.FACT_CTE}
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE tip_amount > 0) AS BIGINT) AS tipped_trips,
  CAST(sum(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) AS DOUBLE)
    / nullif(CAST(sum(fare_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) AS DOUBLE), 0) AS tip_rate
FROM fact GROUP BY payment_type
"""


def rolling_7day_zone_trips_of(fact: DataFrame) -> DataFrame:
    """Per pickup id and day: trips that day and over that day and the six before it."""
    daily = fact.groupBy("pickup_location_id", "date").agg(F.count(F.lit(1)).alias("trips"))
    day = F.unix_date(F.to_date("date", "yyyyMMdd"))
    trailing = Window.partitionBy("pickup_location_id").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(trailing))


def rolling_7day_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    """``rolling_7day_zone_trips_of`` over the distinct trips in ``folder``."""
    return rolling_7day_zone_trips_of(trip_fact(spark, folder))


ROLLING_7DAY_ZONE_TRIPS_SQL = f"""
WITH {S.FACT_CTE},
d AS (SELECT pickup_location_id, date, CAST(count(*) AS BIGINT) AS trips,
  date_diff('day', DATE '1970-01-01', CAST(strptime(date, '%Y%m%d') AS DATE)) AS day FROM fact GROUP BY pickup_location_id, date)
SELECT pickup_location_id, date, trips,
  CAST(sum(trips) OVER (PARTITION BY pickup_location_id ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM d
"""

# ---------------------------------------------------- per zone and hour


def hourly_zone_earnings_of(fact: DataFrame) -> DataFrame:
    """Per pickup id and hour of day: trips, mean total and earnings per minute."""
    return (
        fact.groupBy("pickup_location_id", P.utc_hour("pickup_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.try_divide(F.sum("total_amount").cast("double"), F.count("total_amount").cast("double")).alias("avg_total"),
            F.sum(_earnings()).alias("_earnings"),
            F.sum(_seconds()).alias("_seconds"),
        )
        .withColumn("earnings_per_minute", F.try_divide(F.col("_earnings").cast("double"), F.col("_seconds") / F.lit(60.0)))
        .drop("_earnings", "_seconds")
    )


def hourly_zone_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """``hourly_zone_earnings_of`` over the distinct trips in ``folder``."""
    return hourly_zone_earnings_of(trip_fact(spark, folder))


HOURLY_ZONE_EARNINGS_SQL = f"""
WITH {S.FACT_CTE}
SELECT pickup_location_id, CAST(hour(pickup_timestamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_total,
  CAST(sum({S.EARNINGS}) AS DOUBLE) / (sum(epoch(dropoff_timestamp) - epoch(pickup_timestamp)) / 60.0) AS earnings_per_minute
FROM fact GROUP BY ALL
"""

MIN_TRIPS_FOR_SUGGESTION = 30


def best_pickups_by_hour(per_id: DataFrame, names: DataFrame, min_trips: int = MIN_TRIPS_FOR_SUGGESTION) -> DataFrame:
    """Per hour of day, the zoned pickup id with the most ``earnings_per_minute`` among those with ``min_trips``.

    ``per_id`` has one row per ``hour`` and ``pickup_location_id``; the smallest id wins a tie.
    """
    zoned = per_id.where(F.col("trips") >= min_trips).join(_role(names), "pickup_location_id", "inner")
    best = Window.partitionBy("hour").orderBy(F.desc("earnings_per_minute"), F.asc("pickup_location_id"))
    return zoned.withColumn("_pos", F.row_number().over(best)).where(F.col("_pos") == 1).drop("_pos")


def suggest_pickup_zone_by_hour_of(fact: DataFrame, names: DataFrame, min_trips: int = MIN_TRIPS_FOR_SUGGESTION) -> DataFrame:
    """Per hour of day, the zoned pickup id with the most earnings per driving minute."""
    per_id = (
        fact.groupBy(P.utc_hour("pickup_timestamp").alias("hour"), "pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(_earnings()).alias("_earnings"),
            F.sum(_seconds()).alias("_seconds"),
        )
        .withColumn("earnings_per_minute", F.col("_earnings").cast("double") / (F.col("_seconds") / F.lit(60.0)))
    )
    best = best_pickups_by_hour(per_id, names, min_trips)
    return best.select("hour", "pickup_location_id", "pickup_zone", "trips", "earnings_per_minute")


def suggest_pickup_zone_by_hour(spark: SparkSession, folder: str, min_trips: int = MIN_TRIPS_FOR_SUGGESTION) -> DataFrame:
    """``suggest_pickup_zone_by_hour_of`` over the distinct trips in ``folder``."""
    fact, names = _fact_and_names(spark, folder)
    return suggest_pickup_zone_by_hour_of(fact, names, min_trips)


SUGGEST_PICKUP_ZONE_BY_HOUR_SQL = f"""
WITH {S.FACT_CTE}, {S.LOOKUP_CTE},
h AS (SELECT CAST(hour(pickup_timestamp) AS INTEGER) AS hour, pickup_location_id, CAST(count(*) AS BIGINT) AS trips,
    CAST(sum({S.EARNINGS}) AS DOUBLE) / (sum(epoch(dropoff_timestamp) - epoch(pickup_timestamp)) / 60.0) AS earnings_per_minute
  FROM fact GROUP BY ALL HAVING count(*) >= {MIN_TRIPS_FOR_SUGGESTION}),
z AS (SELECT h.*, l.zone AS pickup_zone FROM h JOIN lookup l ON h.pickup_location_id = l.location_id)
SELECT hour, pickup_location_id, pickup_zone, trips, earnings_per_minute FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY earnings_per_minute DESC, pickup_location_id) AS pos FROM z)
WHERE pos = 1
"""


def pickup_zone_earnings_rank_of(fact: DataFrame, names: DataFrame) -> DataFrame:
    """Pickup ids ranked by total earnings (fare plus tip), ties sharing a rank."""
    per_id = (
        fact.groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_earnings()).cast(SUM_TYPE).alias("earnings"))
    )
    named = per_id.join(_role(names).drop("pickup_borough"), "pickup_location_id", "left")
    return named.select(
        "pickup_location_id",
        "pickup_zone",
        "trips",
        "earnings",
        F.rank().over(Window.orderBy(F.desc("earnings"))).alias("rank"),
    )


def pickup_zone_earnings_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``pickup_zone_earnings_rank_of`` over the distinct trips in ``folder``."""
    fact, names = _fact_and_names(spark, folder)
    return pickup_zone_earnings_rank_of(fact, names)


PICKUP_ZONE_EARNINGS_RANK_SQL = f"""
WITH {S.FACT_CTE}, {S.LOOKUP_CTE},
e AS (SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS trips, CAST(sum({S.EARNINGS}) AS DECIMAL(27,4)) AS earnings
  FROM fact GROUP BY pickup_location_id)
SELECT e.pickup_location_id, l.zone AS pickup_zone, trips, earnings,
  CAST(rank() OVER (ORDER BY earnings DESC) AS INTEGER) AS rank
FROM e LEFT JOIN lookup l ON e.pickup_location_id = l.location_id
"""

TOP_ZONES_PER_BOROUGH = 5


def top_pickup_zones_per_borough_of(fact: DataFrame, names: DataFrame, k: int = TOP_ZONES_PER_BOROUGH) -> DataFrame:
    """Within each borough, the ``k`` zoned pickup ids with the most trips."""
    per_id = fact.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    zoned = per_id.join(_role(names), "pickup_location_id", "inner")
    order = Window.partitionBy("pickup_borough").orderBy(F.desc("trips"), F.asc("pickup_location_id"))
    return (
        zoned.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("pickup_borough").alias("borough"), "rank", "pickup_location_id", "pickup_zone", "trips")
    )


def top_pickup_zones_per_borough(spark: SparkSession, folder: str, k: int = TOP_ZONES_PER_BOROUGH) -> DataFrame:
    """``top_pickup_zones_per_borough_of`` over the distinct trips in ``folder``."""
    fact, names = _fact_and_names(spark, folder)
    return top_pickup_zones_per_borough_of(fact, names, k)


TOP_PICKUP_ZONES_PER_BOROUGH_SQL = f"""
WITH {S.FACT_CTE}, {S.LOOKUP_CTE},
c AS (SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS trips FROM fact GROUP BY pickup_location_id),
z AS (SELECT l.borough, c.pickup_location_id, l.zone AS pickup_zone, c.trips,
  CAST(row_number() OVER (PARTITION BY l.borough ORDER BY c.trips DESC, c.pickup_location_id) AS INTEGER) AS rank
  FROM c JOIN lookup l ON c.pickup_location_id = l.location_id)
SELECT borough, rank, pickup_location_id, pickup_zone, trips FROM z WHERE rank <= {TOP_ZONES_PER_BOROUGH}
"""


def borough_flow_matrix_of(fact: DataFrame, names: DataFrame) -> DataFrame:
    """Trips and revenue for each (pickup borough, dropoff borough) pair."""
    per_route = (
        fact.groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total"))
    )
    named = per_route.join(_role(names, "pickup"), "pickup_location_id", "left").join(
        _role(names, "dropoff"), "dropoff_location_id", "left"
    )
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("total").cast(SUM_TYPE).alias("total")
    )


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """``borough_flow_matrix_of`` over the distinct trips in ``folder``."""
    fact, names = _fact_and_names(spark, folder)
    return borough_flow_matrix_of(fact, names)


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {S.FACT_CTE}, {S.LOOKUP_CTE}
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(total_amount) AS DECIMAL(27,4)) AS total
FROM fact t LEFT JOIN lookup p ON t.pickup_location_id = p.location_id
  LEFT JOIN lookup d ON t.dropoff_location_id = d.location_id
GROUP BY ALL
"""

TOP_ROUTES = 20


def top_routes_of(fact: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most frequent (pickup id, dropoff id) routes with mean distance and minutes.

    The top-k runs as a distributed take-ordered: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    routes = (
        fact.groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(distance).alias("avg_distance"),
            (F.avg(_seconds()) / F.lit(60.0)).alias("avg_minutes"),
        )
    )
    order = [F.desc("trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id")]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
        "avg_distance",
        "avg_minutes",
    )


def top_routes(spark: SparkSession, folder: str, k: int = TOP_ROUTES) -> DataFrame:
    """``top_routes_of`` over the distinct trips in ``folder``."""
    return top_routes_of(trip_fact(spark, folder), k)


TOP_ROUTES_SQL = f"""
WITH {S.FACT_CTE},
r AS (SELECT pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS trips,
    avg(CASE WHEN NOT isnan(trip_distance) THEN trip_distance END) AS avg_distance,
    avg(epoch(dropoff_timestamp) - epoch(pickup_timestamp)) / 60.0 AS avg_minutes
  FROM fact GROUP BY ALL)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) AS rank,
  pickup_location_id, dropoff_location_id, trips, avg_distance, avg_minutes FROM r) WHERE rank <= {TOP_ROUTES}
"""


def zone_revenue_cube_of(fact: DataFrame, names: DataFrame) -> DataFrame:
    """Trips and revenue for every subset of (pickup borough, payment type, month)."""
    pre = (
        fact.groupBy("pickup_location_id", "payment_type", F.substring("date", 1, 6).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total"))
    )
    named = pre.join(_role(names), "pickup_location_id", "left").withColumnRenamed("pickup_borough", "borough")
    return named.cube("borough", "payment_type", "pickup_month").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("total").cast(SUM_TYPE).alias("total"),
    )


def zone_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """``zone_revenue_cube_of`` over the distinct trips in ``folder``."""
    fact, names = _fact_and_names(spark, folder)
    return zone_revenue_cube_of(fact, names)


ZONE_REVENUE_CUBE_SQL = f"""
WITH {S.FACT_CTE}, {S.LOOKUP_CTE},
b AS (SELECT l.borough, t.payment_type, substr(t.date, 1, 6) AS pickup_month, t.total_amount
  FROM fact t LEFT JOIN lookup l ON t.pickup_location_id = l.location_id)
SELECT borough, payment_type, pickup_month, CAST(grouping(borough, payment_type, pickup_month) AS INTEGER) AS grouping_level,
  CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(27,4)) AS total
FROM b GROUP BY CUBE (borough, payment_type, pickup_month)
"""

BUCKET_MINUTES = 5
LAST_BUCKET = 120


def trip_duration_histogram_of(fact: DataFrame, names: DataFrame) -> DataFrame:
    """Trips per pickup borough and five-minute duration bucket (120 and over together)."""
    bucket = F.least(F.floor(_seconds() / (BUCKET_MINUTES * 60)) * BUCKET_MINUTES, F.lit(LAST_BUCKET)).cast("int")
    pre = (
        fact.groupBy("pickup_location_id", bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    named = pre.join(_role(names), "pickup_location_id", "left")
    return named.groupBy(F.col("pickup_borough").alias("borough"), "bucket_start").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )


def trip_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """``trip_duration_histogram_of`` over the distinct trips in ``folder``."""
    fact, names = _fact_and_names(spark, folder)
    return trip_duration_histogram_of(fact, names)


TRIP_DURATION_HISTOGRAM_SQL = f"""
WITH {S.FACT_CTE}, {S.LOOKUP_CTE}
SELECT l.borough, CAST(least(floor((epoch(dropoff_timestamp) - epoch(pickup_timestamp)) / {BUCKET_MINUTES * 60}) * {BUCKET_MINUTES}, {LAST_BUCKET}) AS INTEGER) AS bucket_start,
  CAST(count(*) AS BIGINT) AS trips
FROM fact t LEFT JOIN lookup l ON t.pickup_location_id = l.location_id GROUP BY ALL
"""
