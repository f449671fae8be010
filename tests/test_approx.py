"""Approximate summaries checked against exact, brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridelake.plans import approx
from ridelake.plans.enrich_jobs import trip_fact


def test_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.pickup_location_id: r for r in approx.approx_fare_quantiles_by_zone(spark, folder).collect()}
    fares = {}
    for r in trip_fact(spark, folder).select("pickup_location_id", "fare_amount").collect():
        if r.fare_amount is not None:
            fares.setdefault(r.pickup_location_id, []).append(float(r.fare_amount))
    assert set(got) == set(fares)
    for pid, values in fares.items():
        n = len(values)
        for q, v in ((0.5, got[pid].p50_fare), (0.9, got[pid].p90_fare)):
            rank = sum(1 for x in values if x <= v)
            lower = sum(1 for x in values if x < v)
            target = q * n
            # Some copy of v sits at a rank within 1% of n of the exact rank.
            assert lower - 0.01 * n - 1 <= target <= rank + 0.01 * n + 1, (pid, q, v, n)


def test_distinct_dropoffs_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.pickup_location_id: r for r in approx.approx_distinct_dropoffs_per_pickup(spark, folder).collect()}
    exact = trip_fact(spark, folder).groupBy("pickup_location_id").agg(
        F.countDistinct("dropoff_location_id").alias("d"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        assert got[r.pickup_location_id].trips == r.n
        assert abs(got[r.pickup_location_id].distinct_dropoffs - r.d) <= 0.05 * r.d


def test_heavy_hitters_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = {r.pickup_location_id: r["count"] for r in trip_fact(spark, folder).groupBy("pickup_location_id").count().collect()}
    n = sum(counts.values())
    got = {r.pickup_location_id: r.est_trips for r in approx.heavy_hitter_pickup_zones(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert counts[pid] <= est <= counts[pid] + 0.001 * n


def test_sample_is_a_bernoulli_subset(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = trip_fact(spark, folder)
    n = fact.count()
    sample = approx.sample_distinct_trips(spark, folder, seed=3)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(fact).count() == 0
    assert approx.sample_distinct_trips(spark, folder, seed=3).exceptAll(sample).count() == 0


def test_limit_trips_takes_whole_rows_before_cleaning(spark, small_tables):
    from ridelake.plans import trip_jobs
    from ridelake.sources import tables

    raw = tables.trip_records(spark, small_tables)
    n = raw.count()
    for k in (0, -1, 10, n + 5):
        got = trip_jobs.limit_trips(spark, small_tables, k)
        assert got.count() == (n if k <= 0 else min(k, n))
        assert got.exceptAll(raw).count() == 0


def test_sample_seed_changes_the_draw(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = approx.sample_distinct_trips(spark, folder, seed=3)
    b = approx.sample_distinct_trips(spark, folder, seed=4)
    assert a.exceptAll(b).count() > 0


def test_quantiles_on_known_fares(spark):
    import datetime as dt
    from decimal import Decimal

    from ridelake.schemas import TYPED_TRIP_SCHEMA

    start = dt.datetime(2017, 1, 1, 10)
    rows = [("20170101", "1", start + dt.timedelta(seconds=i), start + dt.timedelta(seconds=i + 600), 1, 1.0, "1", "N",
             "1", "2", "1", Decimal(i), Decimal(0), Decimal(0), Decimal(0), Decimal(0), Decimal(0), Decimal(i))
            for i in range(1, 101)]
    (r,) = approx.approx_fare_quantiles_by_zone_of(spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)).collect()
    assert r.trips == 100 and 49 <= r.p50_fare <= 51 and 89 <= r.p90_fare <= 91


def test_heavy_hitters_include_exactly_one_percent(spark):
    import datetime as dt
    from decimal import Decimal

    from ridelake.schemas import TYPED_TRIP_SCHEMA

    start = dt.datetime(2017, 1, 1, 10)
    ids = ["rare"] + ["common"] * 99
    rows = [("20170101", "1", start + dt.timedelta(seconds=i), start + dt.timedelta(seconds=i + 600), 1, 1.0, "1", "N",
             pid, "2", "1") + (Decimal(1),) * 7 for i, pid in enumerate(ids)]
    got = {r.pickup_location_id: r.est_trips for r in approx.heavy_hitter_pickup_zones_of(spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)).collect()}
    assert got == {"rare": 1, "common": 99}
