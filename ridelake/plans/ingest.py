"""The ingestion job: trip CSV files and a zone GeoJSON document in, partitioned Parquet out.

    raw CSV rows -> [limit] -> clean -> type -> distinct -> + pickup zone -> + dropoff zone -> write

The plan has one scan per distinct CSV header, one shuffle to de-duplicate,
one broadcast of the small zone dimension used by both joins, and one shuffle
that groups rows by partition value before the write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.parsing import DAY_FIRST
from ridelake.operators import cleaning as C
from ridelake.operators import enrich as E
from ridelake.operators import trips as T
from ridelake.operators import zones as Z
from ridelake.plans.trip_jobs import time_layouts
from ridelake.sinks import parquet
from ridelake.sinks.workspace import cut_lineage
from ridelake.sources import files


@dataclass
class IngestOptions:
    """What to ingest and how to write it.

    Exactly one of ``trips_file`` (a file name under ``input_dir``),
    ``trips_paths`` (explicit file paths) or ``load_all`` (every ``*.csv``
    directly in ``input_dir``) selects the trip input. ``partition_by`` is a
    list or a comma-separated string; names are trimmed. ``limit`` of None or
    0 or less means no limit. ``regroup`` is passed to
    ``sinks.parquet.write_partitioned`` (``"repartition"`` for one file per
    folder).
    """

    input_dir: str
    output_dir: str
    zones_file: str
    trips_file: str | None = None
    trips_paths: list[str] | None = None
    load_all: bool = False
    partition_by: str | list[str] = field(default_factory=lambda: ["date"])
    overwrite: bool = False
    limit: int | None = None
    time_layout: str = DAY_FIRST
    detect_time_layout: bool = False
    regroup: str | None = "rebalance"


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def read_raw_trips(spark: SparkSession, opts: IngestOptions) -> DataFrame:
    """The raw trip rows the options select, read by each file's header."""
    chosen = sum([opts.trips_file is not None, opts.trips_paths is not None, bool(opts.load_all)])
    if chosen != 1:
        raise ValueError("give exactly one of trips_file, trips_paths or load_all")
    if opts.trips_file is not None:
        return files.read_trip_csv_files(spark, [_join(opts.input_dir, opts.trips_file)], strict=True)
    if opts.trips_paths is not None:
        return files.read_trip_csv_files(spark, opts.trips_paths)
    return files.read_trip_csv_folder(spark, opts.input_dir)


def read_zone_dimension(spark: SparkSession, opts: IngestOptions) -> DataFrame:
    """Distinct normalized zones of the zone document named in the options."""
    return Z.dedup_zones(files.scan_zones_geojson(spark, _join(opts.input_dir, opts.zones_file)))


def with_detected_layout(raw: DataFrame) -> DataFrame:
    """Add a ``time_layout`` column: month first for files detected as such, else day first.

    Detection aggregates the pickup texts per file (one row per file). That
    small table is checkpointed, so the size check and the join both read it
    instead of scanning the trip files again, and it is then broadcast back
    onto the rows.
    """
    per_file = time_layouts(raw).select(
        "source_file",
        F.when(F.col("layout") == "month_first", F.lit("month_first")).otherwise(F.lit(DAY_FIRST)).alias("time_layout"),
    )
    per_file = cut_lineage(per_file)
    return raw.join(E.maybe_broadcast(per_file), "source_file", "left").withColumn(
        "time_layout", F.coalesce("time_layout", F.lit(DAY_FIRST))
    )


def enriched_from_raw(raw: DataFrame, zones: DataFrame, layout: str | Column = DAY_FIRST) -> DataFrame:
    """Clean, type, de-duplicate and enrich raw trip rows."""
    fact = T.distinct_clean_trips(raw, layout)
    return E.enrich_both(fact, zones)


def build_fact(spark: SparkSession, opts: IngestOptions) -> DataFrame:
    """Raw rows (limited, layout-detected as asked) cleaned, typed and de-duplicated."""
    raw = read_raw_trips(spark, opts)
    layout: str | Column = opts.time_layout
    if opts.detect_time_layout:
        raw = with_detected_layout(raw)
        layout = F.col("time_layout")
    raw = C.limit_trips(raw, opts.limit)  # after the layout, which all rows of a file decide
    return T.distinct_clean_trips(raw, layout)


def build_enriched(spark: SparkSession, opts: IngestOptions) -> DataFrame:
    """The trips of ``build_fact`` with their zones."""
    return E.enrich_both(build_fact(spark, opts), read_zone_dimension(spark, opts))


def write_enriched(
    fact: DataFrame,
    zones: DataFrame,
    output_dir: str,
    partition_by: str | list[str] = ("date",),
    overwrite: bool = False,
    regroup: str | None = "rebalance",
) -> str:
    """Add the zones to the trips ``fact`` and write them as ``sinks.parquet.write_partitioned`` does.

    Where trip columns alone decide the folders, the trips are regrouped before they get their eight zone
    columns, so these are neither shuffled nor spilled. The join keeps the groups, as the zones are broadcast.
    """
    cols = parquet.parse_partition_columns(partition_by)
    if set(cols) <= set(fact.columns) and E.fits_broadcast(zones):
        fact, regroup = parquet.regrouped(fact, cols, regroup), None
    return parquet.write_partitioned(E.enrich_both(fact, zones), output_dir, cols, overwrite=overwrite, regroup=regroup)


def ingest_trips(spark: SparkSession, opts: IngestOptions) -> str:
    """Run the ingestion and return the path of the written dataset.

    Appends by default; ``overwrite`` replaces the whole dataset. Any error
    propagates, so a failing run fails its caller.
    """
    zones = read_zone_dimension(spark, opts)
    return write_enriched(build_fact(spark, opts), zones, opts.output_dir, opts.partition_by, opts.overwrite, opts.regroup)


def reprocess_date_range(
    spark: SparkSession, opts: IngestOptions, dataset: str, first_date: str, last_date: str
) -> None:
    """Recompute the trips of pickup dates ``first_date``..``last_date`` and replace only those partitions.

    The new rows come from the input selected by ``opts``; partitions outside
    the range are left as they are (dynamic partition overwrite), and those
    in the range without new rows become empty. The date filter is applied
    after de-duplication, so a trip is judged against all its copies in the
    input.
    """
    in_range = F.col("date").between(first_date, last_date)
    enriched = cut_lineage(build_enriched(spark, opts).where(in_range))
    held = parquet.read_partitioned(spark, dataset).where(in_range).select("date").distinct()
    stale = [r.date for r in held.join(enriched, "date", "left_anti").collect()]  # at most one per day
    parquet.replace_partitions(enriched, dataset, ["date"])
    for date in stale:
        enriched.where("false").drop("date").write.mode("overwrite").parquet(f"{dataset.rstrip('/')}/date={date}")


def parse_args(argv: list[str] | None = None) -> IngestOptions:
    """Command-line options of the ingestion job."""
    import argparse

    p = argparse.ArgumentParser(prog="ridelake", description="Ingest trip CSV files into partitioned Parquet.")
    p.add_argument("--input-dir", required=True, help="folder (any Hadoop URI) holding the CSV and GeoJSON files")
    p.add_argument("--output-dir", required=True, help="folder under which trips_by_<columns> is written")
    p.add_argument("--zones-file", required=True, help="zone GeoJSON file name inside --input-dir")
    which = p.add_mutually_exclusive_group(required=True)
    which.add_argument("--trips-file", help="one trip CSV file name inside --input-dir")
    which.add_argument("--load-all", action="store_true", help="read every *.csv directly in --input-dir")
    p.add_argument("--partition-by", default="date", help="comma-separated partition columns (default: date)")
    p.add_argument("--overwrite", action="store_true", help="replace the whole dataset instead of appending")
    p.add_argument("--limit", type=int, default=None, help="take at most this many raw rows (trial runs)")
    p.add_argument("--detect-time-layout", action="store_true", help="read month-first files as month first")
    p.add_argument("--one-file-per-folder", action="store_true", help="write each partition value from one task")
    a = p.parse_args(argv)
    return IngestOptions(
        input_dir=a.input_dir,
        output_dir=a.output_dir,
        zones_file=a.zones_file,
        trips_file=a.trips_file,
        load_all=a.load_all,
        partition_by=a.partition_by,
        overwrite=a.overwrite,
        limit=a.limit,
        detect_time_layout=a.detect_time_layout,
        regroup="repartition" if a.one_file_per_folder else "rebalance",
    )


def main(argv: list[str] | None = None) -> int:
    """Run the ingestion with the active (or a new) Spark session; errors propagate as a failed run."""
    opts = parse_args(argv)
    spark = SparkSession.builder.appName("ridelake-ingest").getOrCreate()
    path = ingest_trips(spark, opts)
    print(path)
    return 0
