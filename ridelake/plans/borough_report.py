"""A daily report of trips and revenue per pickup borough that is kept up to date by differences.

Two kinds of event change the report: a landed trip file adds its trips, and a published zone document can
move trips added earlier to another borough. ``update_borough_report`` applies the events that the
stored report lacks. It reads only the trip rows of new files; the trips before them are known by a digest
each and by their sums per day and location, which is all that a change of the zones needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators import trips as T
from ridelake.operators import zones as Z
from ridelake.operators.enrich import maybe_broadcast
from ridelake.plans.ingest import with_detected_layout
from ridelake.schemas import RAW_TRIP_COLUMNS, TYPED_TRIP_COLUMNS
from ridelake.sinks.workspace import cut_lineage, path_exists

EVENT = "event struct<at: timestamp, file: string>"
SUMS = "trips bigint, summed bigint, total decimal(27,4)"  # ``summed`` counts the trips whose amount is in ``total``
TABLES = {
    "events": f"{EVENT}, has_trips boolean",
    "trips": "date string, digest string",
    "locations": f"date string, pickup_location_id string, {SUMS}",
    "changes": f"{EVENT}, date string, pickup_borough string, trips bigint, total decimal(27,4)",
}


def _event(time: str) -> Column:
    return F.struct(F.col(time).alias("at"), F.col("file_name").alias("file"))


def _finished_updates(spark: SparkSession, folder: str) -> int:
    """How many updates of the report in ``folder`` are complete: their events are written last."""
    if not path_exists(spark, f"{folder}/events"):
        return 0
    return spark.read.schema("batch int").parquet(f"{folder}/events").agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]


def _stored(spark: SparkSession, folder: str, table: str, updates: int) -> DataFrame:
    """The rows of ``table`` from the first ``updates`` updates, with the number of each as ``batch``."""
    schema = f"{TABLES[table]}, batch int"
    if not updates:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{table}").where(F.col("batch") < updates)


def _store(rows: DataFrame, folder: str, table: str, update: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/{table}/batch={update}")


def _sums(trips: str | Column, summed: str | Column, total: str | Column) -> list[Column]:
    return [F.sum(trips).alias("trips"), F.sum(summed).alias("summed"), F.sum(total).cast("decimal(27,4)").alias("total")]


def _digest() -> Column:
    """A digest of a whole typed trip that is the same in every session."""
    times = ("pickup_timestamp", "dropoff_timestamp")
    fields = [F.unix_micros(c).alias(c) if c in times else F.col(c) for c in TYPED_TRIP_COLUMNS]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def _first_deliveries(records: DataFrame, files: DataFrame) -> DataFrame:
    """Each distinct clean trip of ``files`` with the first event that delivered it."""
    named = files.select(F.col("event.file").alias("source_file"), "event")
    raw = records.select(*RAW_TRIP_COLUMNS, "source_file").join(maybe_broadcast(named), "source_file")
    typed = T.typed_clean_trips(with_detected_layout(raw), F.col("time_layout"), carry=["event"])
    keys = ["date", "pickup_location_id", "total_amount", "digest"]
    return typed.withColumn("digest", _digest()).groupBy(*keys).agg(F.min("event").alias("event"))


def _borough_spans(documents: DataFrame) -> DataFrame:
    """The borough of each location in each document, with the events from and until which that was in force."""
    event = _event("published_at")
    spans = documents.select("doc_id", event.alias("since"), F.lead(event).over(Window.orderBy(event, "doc_id")).alias("until"))
    zones = Z.zones_of_documents(documents, ["doc_id"]).groupBy("doc_id", "location_id").agg(F.min("borough").alias("borough"))
    return zones.where("borough IS NOT NULL").join(spans, "doc_id")


def _movements(sums: DataFrame, spans: DataFrame) -> DataFrame:
    """What each event adds to and takes from the report, for ``sums`` per day and location added at ``event``.

    Trips come in without a borough. While a document gives their location one, they are counted there instead.
    """
    known = sums.join(
        maybe_broadcast(spans),
        (F.col("pickup_location_id") == F.col("location_id")) & (F.col("until").isNull() | (F.col("until") > F.col("event"))),
    )
    nowhere, taken = F.lit(None).cast("string"), F.greatest("event", "since")
    steps = [(taken, nowhere, -1), (taken, F.col("borough"), 1), (F.col("until"), F.col("borough"), -1), (F.col("until"), nowhere, 1)]
    step = F.array(*[F.struct(e.alias("event"), b.alias("pickup_borough"), F.lit(sign).alias("sign")) for e, b, sign in steps])
    moved = known.select("date", "trips", "summed", "total", F.inline(step)).where("event IS NOT NULL")
    arrived = sums.select("date", "trips", "summed", "total", "event", nowhere.alias("pickup_borough"), F.lit(1).alias("sign"))
    signed = [F.col(c) * F.col("sign") for c in ("trips", "summed", "total")]
    return arrived.unionByName(moved).groupBy("date", "pickup_borough", "event").agg(*_sums(*signed))


def _changes(movements: DataFrame) -> DataFrame:
    """The report's values after each event that changed them."""
    line = Window.partitionBy("date", "pickup_borough").orderBy("event")
    trips, summed, total = (F.sum(c).over(line) for c in ("trips", "summed", "total"))
    values = F.struct(trips.alias("trips"), F.when(summed > 0, total.cast("decimal(27,4)")).alias("total"))
    after = movements.select("event", "date", "pickup_borough", values.alias("after"))
    none = F.struct(F.lit(0).cast("bigint").alias("trips"), F.lit(None).cast("decimal(27,4)").alias("total"))
    before = F.coalesce(F.lag("after").over(line), none)
    return after.withColumn("before", before).where(~F.col("after").eqNullSafe(F.col("before"))).select("event", "date", "pickup_borough", "after.*")


def update_borough_report(spark: SparkSession, folder: str, records: DataFrame, manifest: DataFrame, documents: DataFrame) -> int:
    """Apply the trip files and zone documents that the report in ``folder`` has not seen; returns their number.

    Events follow one another by time, then file name. Each is applied once: an update counts only when its
    events are stored, which is its last step, so one that was stopped is simply run again. An event
    older than those applied cannot be put in between and is an error. Run one update at a time.

    ``records`` may hold all raw trip rows; where they are partitioned by ``source_file``, only new
    files are read. Rows of files that ``manifest`` lacks wait until it lists them.
    """
    updates = _finished_updates(spark, folder)
    applied = _stored(spark, folder, "events", updates)
    events = manifest.select(_event("landed_at").alias("event"), F.lit(True).alias("has_trips")).unionByName(
        documents.select(_event("published_at").alias("event"), F.lit(False).alias("has_trips"))
    )
    pending = cut_lineage(events.join(applied, ["event", "has_trips"], "left_anti"))
    count = pending.count()
    if not count:
        return 0
    last = applied.select(F.max("event")).scalar()
    late = pending.where(F.col("event") < last).select("event.file").first()
    if late:
        raise ValueError(f"{late.file} is older than events that the report already holds")

    delivered = cut_lineage(_first_deliveries(records, pending.where("has_trips")))
    dates = [r.date for r in delivered.select("date").distinct().collect()]  # at most one per day
    seen = _stored(spark, folder, "trips", updates).where(F.col("date").isin(dates))
    new = cut_lineage(delivered.join(seen, ["date", "digest"], "left_anti"))
    added = new.groupBy("date", "pickup_location_id", "event").agg(*_sums(F.lit(1), F.col("total_amount").isNotNull().cast("int"), "total_amount"))
    held = _stored(spark, folder, "locations", updates).where(F.col("batch") == updates - 1).drop("batch")
    sums = cut_lineage(added.unionByName(held.withColumn("event", last)))

    changes = _changes(_movements(sums, _borough_spans(documents))).join(maybe_broadcast(pending.select("event").distinct()), "event", "left_semi")
    # Sorted by date, so that the next update skips the digests of other days.
    _store(new.select("date", "digest").repartitionByRange("date", "digest").sortWithinPartitions("date"), folder, "trips", updates)
    _store(sums.groupBy("date", "pickup_location_id").agg(*_sums("trips", "summed", "total")), folder, "locations", updates)
    _store(changes, folder, "changes", updates)
    _store(pending.coalesce(1), folder, "events", updates)
    return count


def borough_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the report: the trips and revenue of a day and pickup borough after an event.

    The newest row of a day and borough is its present state; ``trips`` is 0 where none are left.
    """
    changes = _stored(spark, folder, "changes", _finished_updates(spark, folder))
    return changes.select(F.col("event.at").alias("event_at"), F.col("event.file").alias("event_file"), "date", "pickup_borough", "trips", "total")
