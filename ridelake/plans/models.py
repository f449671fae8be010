"""Learned and forecast views of the distinct clean trips, trained with Spark ML.

Training and scoring are distributed Spark ML pipelines; the feature
preparation is plain DataFrame expressions. Trips picked up before
``SPLIT_DATE`` train the models and later trips test them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import parsing as P
from ridelake.operators import trips as T
from ridelake.operators import zones as Z
from ridelake.operators.enrich import maybe_broadcast
from ridelake.plans.enrich_jobs import trip_fact, zone_dimension
from ridelake.plans.ingest import with_detected_layout
from ridelake.sinks.workspace import cut_lineage
from ridelake.sources import tables

SPLIT_DATE = "20170501"
SEED = 7


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _trip_features(fact: DataFrame) -> DataFrame:
    """Numeric and categorical trip features that do not use any charge amount."""
    distance = F.col("trip_distance")
    return fact.select(
        "*",
        F.when(_finite(distance), distance).otherwise(F.lit(0.0)).alias("f_distance"),
        F.when(_finite(distance), F.lit(0.0)).otherwise(F.lit(1.0)).alias("f_bad_distance"),
        (P.duration_seconds("pickup_timestamp", "dropoff_timestamp") / 60.0).alias("f_minutes"),
        P.utc_hour("pickup_timestamp").cast("double").alias("f_hour"),
        F.dayofweek(P.utc_wall_clock("pickup_timestamp")).cast("double").alias("f_weekday"),
        F.coalesce(F.col("passenger_count"), F.lit(0)).cast("double").alias("f_passengers"),
        F.col("fare_amount").cast("double").alias("f_fare"),
    )


def training_table(features: DataFrame) -> DataFrame:
    """Write the feature rows once to the checkpoint folder and read them from there.

    Fitting the category indexes, fitting the model and scoring each read the
    features; without this each would clean and de-duplicate the raw trips
    again.
    """
    return cut_lineage(features)


def _indexers(columns: list[str]) -> list[StringIndexer]:
    return [
        StringIndexer(inputCol=c, outputCol=f"i_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in columns
    ]


def fare_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted metered fare for each test trip from distance, time and locations.

    Fares grow about linearly with distance, including the long trips that
    trees cannot extrapolate to, so this is a linear regression over the
    absolute distance, minutes and one-hot hour, weekday, rate code and both
    location ids (flat-rate codes and airport zones become offsets).
    """
    feats = training_table(_trip_features(trip_fact(spark, folder)).withColumn("f_abs_distance", F.abs("f_distance")))
    usable = F.col("fare_amount").isNotNull() & _finite(F.col("trip_distance"))
    train = feats.where((F.col("date") < SPLIT_DATE) & usable).withColumn("label", F.col("fare_amount").cast("double"))
    test = feats.where((F.col("date") >= SPLIT_DATE) & usable)
    cats = ["pickup_location_id", "dropoff_location_id", "ratecode_id"]
    coded = [f"i_{c}" for c in cats] + ["f_hour", "f_weekday"]
    stages = _indexers(cats) + [
        OneHotEncoder(inputCols=coded, outputCols=[f"o_{c}" for c in coded], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["f_abs_distance", "f_minutes"] + [f"o_{c}" for c in coded],
            outputCol="features",
        ),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "pickup_timestamp",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "fare_amount",
        F.col("prediction").alias("predicted_fare"),
    )


PRIOR_TRIPS = 20


def with_label_rates(rows: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``r_<column>``: the mean label of the training rows that share the value.

    Any number of distinct values will do. Rates of rare values are drawn
    towards the overall rate, which unseen values get.
    """
    overall = train.select(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    for c in columns:
        rate = (F.sum("label") + PRIOR_TRIPS * overall) / (F.count("*") + PRIOR_TRIPS)
        rates = train.groupBy(F.col(c).alias("_value")).agg(rate.alias("_rate"))
        rows = rows.join(maybe_broadcast(rates), F.col(c).eqNullSafe(F.col("_value")), "left")
        rows = rows.withColumn(f"r_{c}", F.coalesce("_rate", F.lit(overall))).drop("_value", "_rate")
    return rows


def tip_given_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each test trip's passenger leaves a tip."""
    feats = training_table(_trip_features(trip_fact(spark, folder)).where(F.col("tip_amount").isNotNull()))
    feats = feats.withColumn("tipped", F.col("tip_amount") > 0).withColumn("label", F.col("tipped").cast("double"))
    train = feats.where(F.col("date") < SPLIT_DATE)
    test = feats.where(F.col("date") >= SPLIT_DATE)
    cats = ["payment_type", "pickup_location_id", "dropoff_location_id", "vendor_id"]
    train, test = (with_label_rates(rows, train, cats) for rows in (train, test))
    stages = [
        VectorAssembler(
            inputCols=["f_distance", "f_bad_distance", "f_minutes", "f_hour", "f_passengers", "f_fare"]
            + [f"r_{c}" for c in cats],
            outputCol="features",
        ),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "pickup_timestamp",
        "pickup_location_id",
        "payment_type",
        "tipped",
        vector_to_array("probability")[1].alias("p_tip"),
    )


HALF_LIFE_WEEKS = 4
MIN_DAY_SHARE = 0.5
HORIZON_HOURS = 7 * 24


def _hour_start(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _hour_of_week(ts: Column) -> Column:
    """0 for Sunday 00:00 UTC up to 167 for Saturday 23:00 UTC."""
    return (F.dayofweek(P.utc_wall_clock(ts)) - 1) * 24 + P.utc_hour(ts)


def pickup_hours(spark: SparkSession, folder: str) -> DataFrame:
    """(pickup id, UTC hour start) of every distinct clean trip.

    Times are read in each file's detected layout (day or month first), so
    a month-first file does not put its trips in the wrong month.
    """
    raw = with_detected_layout(tables.trip_records(spark, folder))
    layout = F.col("time_layout")
    return T.distinct_clean_trips(raw, layout).select(
        "pickup_location_id", _hour_start(F.col("pickup_timestamp")).alias("hour_start")
    )


def history_end(hours: DataFrame) -> Column:
    """The last hour of the last day holding at least half the trips of a typical day.

    The typical day is that of the median trip, so stray far-off pickup times
    (mistyped dates) do not move it, on however many days they fall. The
    value is a scalar subquery over the per-day counts, which are
    checkpointed (one row per day) so the trips are counted only once.
    """
    daily = (
        hours.groupBy(F.to_date(P.utc_wall_clock("hour_start")).alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    daily = cut_lineage(daily)
    typical = daily.select(F.percentile("trips", 0.5, F.col("trips"))).scalar()
    last_day = daily.where(F.col("trips") >= typical * MIN_DAY_SHARE).select(F.max("day")).scalar()
    return F.to_utc_timestamp(F.date_add(last_day, 1).cast("timestamp_ntz"), "UTC") - F.make_interval(hours=F.lit(1))


def demand_forecast_of(hours: DataFrame, origin: Column, half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Expected trips per pickup id for each of the ``HORIZON_HOURS`` hours after ``origin``.

    The forecast for an hour is the weighted mean count of the same hour of
    the week over the whole history up to ``origin``, hours without trips
    counting as zero. A week weighs half as much as one ``half_life`` weeks
    later. Every id of the history gets a forecast. Each id's future hours are generated inside its row and joined
    to the rates on (id, hour of week).
    """
    decay = 0.5 ** (1 / half_life)
    age = F.floor((F.unix_seconds(origin) - F.unix_seconds("hour_start")) / (7 * 24 * 3600))
    past = hours.where(F.col("hour_start") <= origin)
    rates = past.groupBy("pickup_location_id", _hour_of_week(F.col("hour_start")).alias("hour_of_week")).agg(
        (F.sum(F.pow(F.lit(decay), age)) * (1 - decay)).alias("expected_trips")
    )
    future = F.sequence(
        origin + F.make_interval(hours=F.lit(1)),
        origin + F.make_interval(hours=F.lit(HORIZON_HOURS)),
        F.make_interval(hours=F.lit(1)),
    )
    grid = (
        hours.select("pickup_location_id")
        .distinct()
        .select("pickup_location_id", F.explode(future).alias("hour_start"))
        .withColumn("hour_of_week", _hour_of_week(F.col("hour_start")))
    )
    return grid.join(rates, ["pickup_location_id", "hour_of_week"], "left").select(
        "pickup_location_id", "hour_start", F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips")
    )


def pickup_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips per pickup zone for each hour of the week after the history ends."""
    hours = pickup_hours(spark, folder)
    forecast = demand_forecast_of(hours, history_end(hours))
    lookup = maybe_broadcast(
        Z.zone_lookup(zone_dimension(spark, folder)).select(
            F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone")
        )
    )
    return forecast.join(lookup, "pickup_location_id", "left").select(
        "pickup_location_id", "pickup_zone", "hour_start", "expected_trips"
    )


PROFILE_CLUSTERS = 4
PROFILE_PRIOR_TRIPS = 30


def zone_hourly_profile_clusters(spark: SparkSession, folder: str, k: int = PROFILE_CLUSTERS) -> DataFrame:
    """Cluster zoned pickup ids by the share of their trips in each UTC hour of day.

    Each id's 24 hourly shares form a profile vector, counted in one
    aggregation with one conditional count per hour; k-means groups the
    profiles. Each profile is smoothed as if ``PROFILE_PRIOR_TRIPS`` average
    trips had been added, so that an id with few trips has a profile near the
    overall one.
    """
    hours = list(range(24))
    hour = P.utc_hour("pickup_timestamp")
    profiles = (
        trip_fact(spark, folder)
        .groupBy("pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.array(*[F.count(F.when(hour == h, 1)) for h in hours]).alias("counts"),
        )
    )
    lookup = maybe_broadcast(
        Z.zone_lookup(zone_dimension(spark, folder)).select(
            F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone")
        )
    )
    zoned = training_table(profiles.join(lookup, "pickup_location_id", "inner"))
    totals = zoned.select(*[F.coalesce(F.sum(F.col("counts")[h]), F.lit(0)).alias(str(h)) for h in hours]).first()
    prior = F.array(*[F.lit(PROFILE_PRIOR_TRIPS * n / max(1, sum(totals))) for n in totals])
    smoothed = F.transform(F.arrays_zip(F.col("counts").alias("n"), prior.alias("p")), lambda x: (x["n"] + x["p"]) / (F.col("trips") + PROFILE_PRIOR_TRIPS))
    assembled = zoned.withColumn("features", array_to_vector(smoothed)).withColumnRenamed("counts", "shares")
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(assembled)
    peak = F.array_position("shares", F.array_max("shares")) - 1
    return model.transform(assembled).select(
        "pickup_location_id", "pickup_zone", "trips", F.col("cluster").cast("int"), peak.cast("int").alias("peak_hour")
    )
