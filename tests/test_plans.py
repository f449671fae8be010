"""Physical plans have the intended shape: pushdown, pruning, broadcasts, no Python."""

from __future__ import annotations

from ridelake.plans import analytics, enrich_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_enrichment_plan(spark, small_tables):
    df = enrich_jobs.enrich_both(spark, small_tables)
    plan = _plan(df)
    text = _formatted(df)
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters") and "PULocationID" in line)
    for col in ("tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount", "total_amount"):
        assert f"IsNotNull({col})" in pushed
    read = next(line for line in text.splitlines() if line.startswith("ReadSchema") and "PULocationID" in line)
    assert "source_file" not in read and "congestion_surcharge" not in read
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    trip_shuffles = [l for l in plan.splitlines() if "Exchange hashpartitioning(pickup_location_id" in l]
    assert len(trip_shuffles) == 1
    assert "Python" not in plan and "ExistingRDD" not in plan


def test_reports_aggregate_before_joining_zones(spark, small_tables):
    plan = _plan(analytics.borough_flow_matrix(spark, small_tables))
    lines = plan.splitlines()
    join_at = next(i for i, l in enumerate(lines) if "BroadcastHashJoin" in l)
    below = "\n".join(lines[join_at:])
    assert "HashAggregate(keys=[pickup_location_id" in below
    assert "Python" not in plan


def test_unhinted_enrichment_leaves_the_strategy_to_spark(spark, small_tables):
    df = enrich_jobs.enrich_pickup_unhinted(spark, small_tables)
    logical = df._jdf.queryExecution().logical().toString()
    assert "broadcast" not in logical.lower()


def test_reports_over_the_stored_fact_table(spark, small_tables, tmp_path):
    from pyspark.sql import functions as F

    from ridelake.plans import approx, sink_jobs
    from ridelake.plans.enrich_jobs import trip_fact, zone_dimension

    path = sink_jobs.write_trip_fact(spark, small_tables, str(tmp_path))
    stored = sink_jobs.read_trip_fact(spark, path)
    names = analytics.zone_names(zone_dimension(spark, small_tables))
    fresh = trip_fact(spark, small_tables)
    for report in (analytics.borough_flow_matrix_of, analytics.zone_revenue_cube_of):
        assert report(stored, names).exceptAll(report(fresh, names)).count() == 0
        assert report(fresh, names).exceptAll(report(stored, names)).count() == 0
    assert approx.heavy_hitter_pickup_zones_of(stored).exceptAll(approx.heavy_hitter_pickup_zones_of(fresh)).count() == 0
    january = analytics.daily_trip_summary_of(stored.where(F.col("date").between("20170101", "20170131")))
    text = _formatted(january)
    assert "PartitionFilters: [isnotnull(date" in text and "20170101" in text
    assert "Python" not in _plan(january)


def test_zone_broadcast_is_built_once_for_both_roles(spark, small_tables):
    df = enrich_jobs.enrich_both(spark, small_tables)
    df.collect()
    final = _plan(df).split("+- == Initial Plan ==")[0]
    lines = final.splitlines()
    built = [l for l in lines if "BroadcastExchange" in l and "ReusedExchange" not in l]
    reused = [l for l in lines if "ReusedExchange" in l and "BroadcastExchange" in l]
    assert len(built) == 1 and len(reused) == 1


def test_broadcast_check_measures_rows_and_bytes(spark):
    from ridelake.operators.enrich import fits_broadcast

    df = spark.createDataFrame([("x" * 1000, 1.0)] * 50, "s string, d double")
    assert fits_broadcast(df)
    assert not fits_broadcast(df, max_rows=49)
    assert not fits_broadcast(df, max_bytes=40_000)
    assert fits_broadcast(df, max_bytes=60_000)


def test_quality_report_scans_the_trips_once(spark, small_tables):
    from ridelake.plans import trip_jobs

    plan = _plan(trip_jobs.trip_quality_report(spark, small_tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "Python" not in plan
    keys = [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert max(key.count("#") for key in keys) == 4  # file, reason and a digest of two numbers, not the trip's values


def test_appends_clean_the_trips_once(spark, small_tables, monkeypatch):
    from pyspark.sql import functions as F

    from ridelake.plans import sink_jobs

    fact, read = sink_jobs.trip_fact(spark, small_tables), spark.sparkContext.accumulator(0)

    def counted(date):
        read.add(1)
        return True

    seen = F.udf(counted, "boolean").asNondeterministic()
    monkeypatch.setattr(sink_jobs, "trip_fact", lambda *_: fact.where(seen("date")))
    assert sink_jobs.sink_parquet_append(spark, small_tables).count() >= 2 * fact.count()
    assert read.value == fact.count()
