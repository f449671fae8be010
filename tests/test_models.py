"""Learned models meet their accuracy bars on held-out trips."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridelake.plans import models
from ridelake.plans.enrich_jobs import trip_fact


def test_fare_model_halves_the_error_of_the_mean(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    train_mean = (
        trip_fact(spark, folder)
        .where((F.col("date") < models.SPLIT_DATE) & F.col("fare_amount").isNotNull())
        .select(F.avg(F.col("fare_amount").cast("double")))
        .first()[0]
    )
    scored = models.fare_prediction_model(spark, folder)
    fare = F.col("fare_amount").cast("double")
    r = scored.select(
        F.sqrt(F.avg((F.col("predicted_fare") - fare) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - fare) ** 2)).alias("mean"),
    ).first()
    assert r.model <= 0.5 * r.mean


def test_tip_classifier_auc(spark, data_dir):
    scored = models.tip_given_classifier(spark, f"{data_dir}/sf0.01")
    assert scored.where((F.col("p_tip") < 0) | (F.col("p_tip") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_tip", labelCol="label").evaluate(
        scored.withColumn("label", F.col("tipped").cast("double"))
    )
    assert auc >= 0.8


def test_forecast_covers_the_week_after_history(spark, data_dir):
    out = models.pickup_demand_forecast(spark, f"{data_dir}/sf0.01")
    r = out.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"), F.countDistinct("hour_start").alias("h")).first()
    assert r.h == models.HORIZON_HOURS
    assert (r.b - r.a).total_seconds() == (models.HORIZON_HOURS - 1) * 3600
    assert out.where(F.col("expected_trips") < 0).count() == 0


def test_profile_clusters(spark, data_dir):
    out = models.zone_hourly_profile_clusters(spark, f"{data_dir}/sf0.01")
    rows = out.collect()
    assert rows and all(0 <= r.cluster < models.PROFILE_CLUSTERS and 0 <= r.peak_hour < 24 for r in rows)
    assert min(r.trips for r in rows) < models.PROFILE_PRIOR_TRIPS


def test_forecast_beats_a_flat_rate_on_a_held_out_week(spark, data_dir):
    hours = models.pickup_hours(spark, f"{data_dir}/sf0.01")
    end = models.history_end(hours)
    origin = end - F.make_interval(days=F.lit(7))
    forecast = models.demand_forecast_of(hours, origin)
    held_out = (
        hours.where((F.col("hour_start") > origin) & (F.col("hour_start") <= end))
        .groupBy("pickup_location_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    # The flat baseline spreads each id's recent weekly trips evenly over the week's hours.
    flat = forecast.groupBy("pickup_location_id").agg(F.avg("expected_trips").alias("flat"))
    scored = (
        forecast.join(held_out, ["pickup_location_id", "hour_start"], "left")
        .join(flat, "pickup_location_id")
        .select(F.coalesce("actual", F.lit(0)).alias("actual"), "expected_trips", "flat")
    )
    r = scored.select(
        F.avg(F.abs(F.col("expected_trips") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
        F.sum("actual").alias("trips"),
    ).first()
    assert r.trips > 0
    assert r.model < r.flat


def test_profile_clusters_are_a_k_means_fixed_point(spark, data_dir):
    from ridelake.functions import parsing as P

    folder = f"{data_dir}/sf0.01"
    labels = {r.pickup_location_id: r.cluster for r in models.zone_hourly_profile_clusters(spark, folder).collect()}
    counts = {}
    per_hour = trip_fact(spark, folder).groupBy("pickup_location_id", P.utc_hour("pickup_timestamp").alias("h")).count()
    for r in per_hour.collect():
        if r.pickup_location_id in labels:
            counts.setdefault(r.pickup_location_id, [0] * 24)[r.h] = r["count"]
    overall = [sum(v[h] for v in counts.values()) for h in range(24)]
    prior = [models.PROFILE_PRIOR_TRIPS * n / sum(overall) for n in overall]
    profiles = {pid: [(c + p) / (sum(v) + sum(prior)) for c, p in zip(v, prior)] for pid, v in counts.items()}
    centers = {}
    for pid, vec in profiles.items():
        acc = centers.setdefault(labels[pid], [[0.0] * 24, 0])
        acc[0] = [a + b for a, b in zip(acc[0], vec)]
        acc[1] += 1
    means = {k: [x / n for x in total] for k, (total, n) in centers.items()}

    def nearest(vec):
        return min(means, key=lambda k: sum((a - b) ** 2 for a, b in zip(vec, means[k])))

    agree = sum(1 for pid, vec in profiles.items() if nearest(vec) == labels[pid])
    assert agree >= 0.95 * len(profiles)


def test_stray_days_do_not_move_the_end_of_history(spark):
    # Hours made up for the test: 30 busy days, then a stray trip on each of 250 later days.
    busy = spark.range(30 * 24 * 5).selectExpr("'a' pickup_location_id", "timestamp_seconds(1483228800 + 3600 * (id div 5)) hour_start")
    stray = spark.range(250).selectExpr("'b' pickup_location_id", "timestamp_seconds(2240524800 + 86400 * id) hour_start")
    hours = busy.union(stray)
    forecast = models.demand_forecast_of(hours, models.history_end(hours)).cache()
    assert str(forecast.agg(F.min("hour_start")).first()[0])[:10] in ("2017-01-31", "2017-01-30")
    assert {r.pickup_location_id for r in forecast.select("pickup_location_id").distinct().collect()} == {"a", "b"}


def test_label_rates_take_any_number_of_values(spark):
    rows = spark.range(4000).selectExpr("string(id % 2000) zone", "double(id % 2) label")
    rated = models.with_label_rates(rows.union(spark.createDataFrame([(None, 1.0)], rows.schema)), rows, ["zone"])
    assert rated.count() == 4001 and rated.where("r_zone BETWEEN 0.4 AND 0.6").count() == 4001
