"""Jobs over the raw trip rows of a landing folder: cleaning, typing and checks.

Each job takes a Spark session and the folder holding the landing tables and
returns a DataFrame; nothing is collected. Next to each job is a DuckDB
statement (``*_SQL``) of the rows it must return, which the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.functions import parsing as P
from ridelake.operators import cleaning as C
from ridelake.operators import trips as T
from ridelake.operators.enrich import maybe_broadcast
from ridelake.plans import sql_text as S
from ridelake.schemas import MONEY_COLUMNS, RAW_TRIP_COLUMNS
from ridelake.sinks import parquet, workspace
from ridelake.sources import files, tables

# ---------------------------------------------------------------- filters


def drop_missing_essentials(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose five essential columns are all present."""
    return C.drop_missing_essentials(tables.trip_records(spark, folder)).select(*RAW_TRIP_COLUMNS)


DROP_MISSING_ESSENTIALS_SQL = (
    f"SELECT {S.RAW_COLUMNS} FROM trip_records WHERE {S.rules_sql()['missing_essential']}"
)


def filter_passenger_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose passenger count reads as a positive integer."""
    return C.filter_passenger_count(tables.trip_records(spark, folder)).select(*RAW_TRIP_COLUMNS)


FILTER_PASSENGER_COUNT_SQL = f"SELECT {S.RAW_COLUMNS} FROM trip_records WHERE {S.rules_sql()['passenger_count']}"


def filter_trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose distance reads as a non-zero double."""
    return C.filter_trip_distance(tables.trip_records(spark, folder)).select(*RAW_TRIP_COLUMNS)


FILTER_TRIP_DISTANCE_SQL = f"SELECT {S.RAW_COLUMNS} FROM trip_records WHERE {S.rules_sql()['trip_distance']}"


def filter_fare_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose fare, rounded to four places, is positive."""
    return C.filter_fare_amount(tables.trip_records(spark, folder)).select(*RAW_TRIP_COLUMNS)


FILTER_FARE_AMOUNT_SQL = f"SELECT {S.RAW_COLUMNS} FROM trip_records WHERE {S.rules_sql()['fare_amount']}"


def filter_min_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose trip lasts more than sixty seconds."""
    return C.filter_min_duration(tables.trip_records(spark, folder)).select(*RAW_TRIP_COLUMNS)


FILTER_MIN_DURATION_SQL = f"SELECT {S.RAW_COLUMNS} FROM trip_records WHERE {S.rules_sql()['duration']}"


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows passing all five validity rules, still as text."""
    return C.clean_trips(tables.trip_records(spark, folder)).select(*RAW_TRIP_COLUMNS)


CLEAN_TRIPS_SQL = f"SELECT {S.RAW_COLUMNS} FROM trip_records WHERE {S.clean_where()}"


QUARANTINE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_TRIP_COLUMNS + ["source_file", "reject_reason"]]
)


def write_quarantine(rejected: DataFrame, output_dir: str) -> str:
    """Append rejected rows to ``<output_dir>/quarantine``, one folder per reason; return its path."""
    path = f"{output_dir.rstrip('/')}/quarantine"
    rejected.hint("rebalance", "reject_reason").write.mode("append").partitionBy("reject_reason").parquet(path)
    return path


def quarantine_invalid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row cleaning drops, with the first rule it breaks, stored in a quarantine table.

    The rows are appended to a quarantine table in a new folder under the
    session's shared folder and returned as read back from it.
    """
    rejected = C.quarantine_invalid_trips(tables.trip_records(spark, folder))
    path = write_quarantine(rejected, workspace.run_folder(spark, "quarantine"))
    return parquet.read_partitioned(spark, path, QUARANTINE_SCHEMA)


QUARANTINE_INVALID_TRIPS_SQL = (
    f"SELECT * FROM (SELECT {S.RAW_COLUMNS}, source_file, {S.first_failed_sql()} AS reject_reason "
    "FROM trip_records) WHERE reject_reason IS NOT NULL"
)


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: raw rows, rows failing each rule first, kept and distinct kept rows.

    One scan: rows are first grouped by file, reason and (for kept rows only)
    a digest of the typed values, which collapses copies map-side and takes less
    memory than the values; a second, small aggregation folds those groups into
    one row per file.
    """
    raw = tables.trip_records(spark, folder)
    with_reason = C.with_parsed_times(raw).select("*", C.first_failed_rule(times=C.parsed()).alias("reason"))
    typed = with_reason.select("source_file", "reason", *T.typed_columns(times=C.parsed()))
    kept = [F.when(F.col("reason").isNull(), digest).alias(f"kept_{i}") for i, digest in enumerate(T.trip_digest())]
    grouped = (
        typed.select("source_file", "reason", *kept)
        .groupBy("source_file", "reason", "kept_0", "kept_1")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def rows_with(name: str):
        return F.sum(F.when(F.col("reason") == name, F.col("n")).otherwise(0)).cast("bigint")

    return grouped.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        rows_with("missing_essential").alias("missing_essential"),
        rows_with("passenger_count").alias("bad_passenger_count"),
        rows_with("trip_distance").alias("bad_trip_distance"),
        rows_with("fare_amount").alias("bad_fare_amount"),
        rows_with("duration").alias("bad_duration"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("kept_rows"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).cast("bigint").alias("distinct_kept"),
    )


TRIP_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT source_file, {S.first_failed_sql()} AS reason, * FROM trip_records),
k AS (SELECT source_file, count(*) AS distinct_kept FROM (
        SELECT DISTINCT source_file, {S.typed_select()} FROM trip_records WHERE {S.clean_where()}) GROUP BY source_file)
SELECT r.source_file, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE reason = 'missing_essential') AS BIGINT) AS missing_essential,
  CAST(count(*) FILTER (WHERE reason = 'passenger_count') AS BIGINT) AS bad_passenger_count,
  CAST(count(*) FILTER (WHERE reason = 'trip_distance') AS BIGINT) AS bad_trip_distance,
  CAST(count(*) FILTER (WHERE reason = 'fare_amount') AS BIGINT) AS bad_fare_amount,
  CAST(count(*) FILTER (WHERE reason = 'duration') AS BIGINT) AS bad_duration,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS kept_rows,
  CAST(coalesce(max(k.distinct_kept), 0) AS BIGINT) AS distinct_kept
FROM r LEFT JOIN k ON r.source_file = k.source_file
GROUP BY r.source_file
"""

# ---------------------------------------------------------- scalar steps


def parse_trip_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The raw pickup and dropoff texts with their strictly parsed UTC times."""
    return tables.trip_records(spark, folder).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        P.parse_trip_time("tpep_pickup_datetime").alias("pickup_timestamp"),
        P.parse_trip_time("tpep_dropoff_datetime").alias("dropoff_timestamp"),
    )


PARSE_TRIP_TIMESTAMPS_SQL = (
    "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, "
    f"{S.time_sql('tpep_pickup_datetime')} AS pickup_timestamp, "
    f"{S.time_sql('tpep_dropoff_datetime')} AS dropoff_timestamp FROM trip_records"
)


def derive_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """The yyyyMMdd pickup day of every raw row."""
    return tables.trip_records(spark, folder).select(
        "tpep_pickup_datetime", P.date_key_from_text("tpep_pickup_datetime").alias("date")
    )


DERIVE_DATE_KEY_SQL = (
    f"SELECT tpep_pickup_datetime, {S.date_key_sql('tpep_pickup_datetime')} AS date FROM trip_records"
)


def trip_duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Whole seconds from pickup to dropoff of every raw row."""
    return tables.trip_records(spark, folder).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        P.duration_seconds(
            P.parse_trip_time("tpep_pickup_datetime"), P.parse_trip_time("tpep_dropoff_datetime")
        ).alias("duration_seconds"),
    )


TRIP_DURATION_SECONDS_SQL = (
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {S.duration_sql()} AS duration_seconds FROM trip_records"
)


def cast_money_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The seven charge amounts of every raw row as decimal(17,4)."""
    return T.cast_money_amounts(tables.trip_records(spark, folder))


CAST_MONEY_AMOUNTS_SQL = "SELECT " + ", ".join(f"{S.money_sql(c)} AS {c}" for c in MONEY_COLUMNS) + " FROM trip_records"


def cast_trip_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and distance of every raw row cast; codes copied as text."""
    return T.cast_trip_measures(tables.trip_records(spark, folder))


CAST_TRIP_MEASURES_SQL = (
    f"SELECT VendorID AS vendor_id, {S.PASSENGERS} AS passenger_count, {S.DISTANCE} AS trip_distance, "
    "RatecodeID AS ratecode_id, store_and_fwd_flag, payment_type FROM trip_records"
)

# ---------------------------------------------------------------- typing


def type_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw rows in the fixed 18-column typed schema, repeats kept."""
    return T.typed_clean_trips(tables.trip_records(spark, folder))


TYPE_TRIPS_SQL = f"SELECT {S.typed_select()} FROM trip_records WHERE {S.clean_where()}"


def conform_trip_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows bound to the fixed schema, values unchanged."""
    return T.conform_trip_schema(T.typed_clean_trips(tables.trip_records(spark, folder)))


CONFORM_TRIP_SCHEMA_SQL = TYPE_TRIPS_SQL


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed trips: the trip fact table."""
    return T.distinct_clean_trips(tables.trip_records(spark, folder))


DEDUP_TRIPS_SQL = f"WITH {S.FACT_CTE} SELECT * FROM fact"


def duplicate_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips that occur more than once, with how often."""
    return T.duplicate_trip_report(T.typed_clean_trips(tables.trip_records(spark, folder)))


DUPLICATE_TRIP_REPORT_SQL = (
    f"WITH {S.TYPED_CTE} SELECT {S.TYPED_COLUMNS}, CAST(count(*) AS BIGINT) AS copies FROM typed "
    f"GROUP BY ALL HAVING count(*) >= 2"
)


def limit_trips(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """At most ``n`` raw rows, taken before cleaning, in no particular order."""
    return C.limit_trips(tables.trip_records(spark, folder), n)


# --------------------------------------------------------------- checks


def negative_amount_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips that pass cleaning with a negative or NaN distance, or a NULL or negative total."""
    fact = T.distinct_clean_trips(tables.trip_records(spark, folder))
    issue = (
        F.when(F.col("trip_distance") < 0, "negative_distance")
        .when(F.isnan("trip_distance"), "nan_distance")
        .when(F.col("total_amount").isNull(), "null_total")
        .when(F.col("total_amount") < 0, "negative_total")
    )
    return fact.select("*", issue.alias("issue")).where(F.col("issue").isNotNull())


NEGATIVE_AMOUNT_TRIPS_SQL = f"""
WITH {S.FACT_CTE}
SELECT * FROM (SELECT *, CASE WHEN trip_distance < 0 THEN 'negative_distance'
  WHEN isnan(trip_distance) THEN 'nan_distance' WHEN total_amount IS NULL THEN 'null_total'
  WHEN total_amount < 0 THEN 'negative_total' END AS issue FROM fact) WHERE issue IS NOT NULL
"""


MAX_PLAUSIBLE_MPH = 100.0


def implausible_speed_trips(spark: SparkSession, folder: str, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Distinct clean trips whose average speed, |distance| over duration, exceeds ``max_mph``."""
    return implausible_speed_trips_of(T.distinct_clean_trips(tables.trip_records(spark, folder)), max_mph)


def implausible_speed_trips_of(fact: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Trips of ``fact`` faster than ``max_mph`` on average, with their speed.

    Such speeds point at a wrong distance or at times read in the wrong
    layout; trips with a NaN or infinite distance are not judged.
    """
    hours = P.duration_seconds("pickup_timestamp", "dropoff_timestamp") / F.lit(3600.0)
    distance = F.col("trip_distance")
    finite = ~F.isnan(distance) & (F.abs(distance) != float("inf"))
    return (
        fact.where(finite)
        .select("*", (F.abs(distance) / hours).alias("speed_mph"))
        .where(F.col("speed_mph") > max_mph)
    )


IMPLAUSIBLE_SPEED_TRIPS_SQL = f"""
WITH {S.FACT_CTE}
SELECT * FROM (SELECT *, abs(trip_distance) / ((epoch(dropoff_timestamp) - epoch(pickup_timestamp)) / 3600.0) AS speed_mph
  FROM fact WHERE NOT isnan(trip_distance) AND NOT isinf(trip_distance))
WHERE speed_mph > {MAX_PLAUSIBLE_MPH}
"""


def fare_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows whose total differs from the exact sum of its charges.

    A missing or unreadable congestion surcharge counts as zero; rows with any other
    unreadable component are not judged.
    """
    raw = C.clean_trips(tables.trip_records(spark, folder))
    congestion = F.coalesce(P.cast_money("congestion_surcharge"), F.lit(0).cast("decimal(17,4)"))
    parts = [P.cast_money(c) for c in MONEY_COLUMNS if c != "total_amount"] + [congestion]
    parts_sum = parts[0]
    for p in parts[1:]:
        parts_sum = parts_sum + p
    total = P.cast_money("total_amount")
    return (
        raw.select(
            "source_file",
            "tpep_pickup_datetime",
            "PULocationID",
            total.alias("total_amount"),
            parts_sum.cast("decimal(20,4)").alias("parts_sum"),
        )
        .withColumn("difference", (F.col("total_amount") - F.col("parts_sum")).cast("decimal(20,4)"))
        .where(F.col("parts_sum").isNotNull() & (F.col("difference") != 0))
    )


FARE_TOTAL_MISMATCHES_SQL = f"""
SELECT * FROM (
  SELECT source_file, tpep_pickup_datetime, PULocationID, total_amount,
    parts_sum, CAST(total_amount - parts_sum AS DECIMAL(20,4)) AS difference
  FROM (SELECT source_file, tpep_pickup_datetime, PULocationID, {S.money_sql('total_amount')} AS total_amount,
      CAST({' + '.join(S.money_sql(c) for c in MONEY_COLUMNS if c != 'total_amount')}
        + CASE WHEN congestion_surcharge IS NULL THEN 0 ELSE {S.money_sql('congestion_surcharge')} END
        AS DECIMAL(20,4)) AS parts_sum
    FROM trip_records WHERE {S.clean_where()}))
WHERE parts_sum IS NOT NULL AND difference <> 0
"""


def detect_month_first_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, how its pickup texts parse day first and month first, and its layout."""
    return time_layouts(tables.trip_records(spark, folder))


def time_layouts(raw: DataFrame) -> DataFrame:
    """Per source file, how its pickup texts parse day first and month first, and the layout that follows."""
    text = F.col("tpep_pickup_datetime")
    day_ok = P.parse_trip_time(text, P.DAY_FIRST).isNotNull()
    month_ok = P.parse_trip_time(text, P.MONTH_FIRST).isNotNull()
    counts = (
        raw.where(text.isNotNull())
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.count(F.when(day_ok & ~month_ok, 1)).alias("day_first_only"),
            F.count(F.when(month_ok & ~day_ok, 1)).alias("month_first_only"),
            F.count(F.when(day_ok & month_ok, 1)).alias("both_layouts"),
            F.count(F.when(~day_ok & ~month_ok, 1)).alias("no_layout"),
        )
    )
    layout = (
        F.when((F.col("month_first_only") > 0) & (F.col("day_first_only") == 0), "month_first")
        .when((F.col("day_first_only") > 0) & (F.col("month_first_only") == 0), "day_first")
        .when((F.col("day_first_only") > 0) & (F.col("month_first_only") > 0), "mixed")
        .otherwise("unknown")
    )
    return counts.withColumn("layout", layout)


DETECT_MONTH_FIRST_FILES_SQL = f"""
SELECT *, CASE WHEN month_first_only > 0 AND day_first_only = 0 THEN 'month_first'
  WHEN day_first_only > 0 AND month_first_only = 0 THEN 'day_first'
  WHEN day_first_only > 0 AND month_first_only > 0 THEN 'mixed' ELSE 'unknown' END AS layout
FROM (SELECT source_file, CAST(count(*) AS BIGINT) AS times,
  CAST(count(*) FILTER (WHERE d AND NOT m) AS BIGINT) AS day_first_only,
  CAST(count(*) FILTER (WHERE m AND NOT d) AS BIGINT) AS month_first_only,
  CAST(count(*) FILTER (WHERE d AND m) AS BIGINT) AS both_layouts,
  CAST(count(*) FILTER (WHERE NOT d AND NOT m) AS BIGINT) AS no_layout
  FROM (SELECT source_file, {S.time_sql('tpep_pickup_datetime', 'day_first')} IS NOT NULL AS d,
      {S.time_sql('tpep_pickup_datetime', 'month_first')} IS NOT NULL AS m
    FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL)
  GROUP BY source_file)
"""

LATE_AFTER_DAYS = 35
_MICROS_PER_DAY = 86_400_000_000


def late_trip_arrivals(spark: SparkSession, folder: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per pickup day: typed rows, rows whose file landed over 35 days after pickup, largest delay."""
    typed = T.typed_clean_trips(tables.trip_records(spark, folder), carry=["source_file"])
    files = maybe_broadcast(tables.trip_files(spark, folder).select(F.col("file_name").alias("source_file"), "landed_at"))
    delay = F.unix_micros("landed_at") - F.unix_micros("pickup_timestamp")
    return (
        typed.join(files, "source_file", "left")
        .select("date", delay.alias("delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("trip_rows"),
            F.count(F.when(F.col("delay") > late_after_days * _MICROS_PER_DAY, 1)).alias("late_rows"),
            F.floor(F.max("delay") / F.lit(_MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"),
        )
    )


LATE_TRIP_ARRIVALS_SQL = f"""
WITH {S.TYPED_CTE.replace('typed AS (SELECT ', 'typed AS (SELECT source_file, ', 1)}
SELECT date, CAST(count(*) AS BIGINT) AS trip_rows,
  CAST(count(*) FILTER (WHERE delay > {LATE_AFTER_DAYS} * {_MICROS_PER_DAY}) AS BIGINT) AS late_rows,
  CAST(floor(max(delay) / {_MICROS_PER_DAY}.0) AS BIGINT) AS max_delay_days
FROM (SELECT t.date, epoch_us(f.landed_at) - epoch_us(t.pickup_timestamp) AS delay
  FROM typed t LEFT JOIN trip_files f ON t.source_file = f.file_name)
GROUP BY date
"""


def check_trip_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: required columns missing from its header, extra columns, and a status.

    ``reordered`` flags a file whose required columns are all present but not
    in the standard relative order, which a positional reader would misread.
    """
    return header_report(tables.trip_files(spark, folder))


def landed_file_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The header report for the ``*.csv`` files in a landing folder, read from the files.

    Only each file's first line is read, so a landing folder can be checked
    before it is ingested.
    """
    headers = files.read_header_lines(spark, files.list_csv_files(spark, landing_dir))
    rows = [(path.rsplit("/", 1)[-1], line) for path, line in headers.items()]
    return header_report(spark.createDataFrame(rows, "file_name string, header string"))


def header_report(manifest: DataFrame) -> DataFrame:
    """Per file of ``manifest`` (``file_name``, ``header``): missing and extra columns and a status."""
    required = F.array(*[F.lit(c) for c in RAW_TRIP_COLUMNS])
    names = files.header_names(F.col("header"))
    present_required = F.filter(names, lambda x: F.array_contains(required, x))
    out = manifest.select(
        "file_name",
        F.filter(required, lambda x: ~F.array_contains(names, x)).alias("missing"),
        F.filter(names, lambda x: ~F.array_contains(required, x)).alias("extra"),
        present_required.alias("_present"),
    )
    in_order = F.col("_present") == F.filter(required, lambda x: F.array_contains(F.col("_present"), x))
    status = (
        F.when(F.size("missing") > 0, "missing_columns").when(~in_order, "reordered").otherwise("ok")
    )
    return out.select("file_name", "missing", "extra", status.alias("status"))


CHECK_TRIP_FILE_HEADERS_SQL = f"""
WITH h AS (SELECT file_name, list_transform(string_split(header, ','), lambda x: trim(x, ' ')) AS names,
    {[c for c in RAW_TRIP_COLUMNS]} AS req FROM trip_files),
p AS (SELECT *, list_filter(names, lambda x: list_contains(req, x)) AS present FROM h)
SELECT file_name, list_filter(req, lambda x: NOT list_contains(names, x)) AS missing,
  list_filter(names, lambda x: NOT list_contains(req, x)) AS extra,
  CASE WHEN len(list_filter(req, lambda x: NOT list_contains(names, x))) > 0 THEN 'missing_columns'
    WHEN present <> list_filter(req, lambda x: list_contains(present, x)) THEN 'reordered' ELSE 'ok' END AS status
FROM p
"""

