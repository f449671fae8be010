"""Partitioned Parquet datasets of enriched trips.

A dataset lives under ``<output_dir>/trips_by_<col1>_<col2>...`` with one
``col=value`` folder level per partition column, in list order. Reading it
back uses the fixed enriched schema, so partition values keep their text form
(``date`` stays ``'20170403'``, ``'007'`` is not turned into 7), NULL values
come back NULL, and the column order is the written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.operators.enrich import maybe_broadcast
from ridelake.schemas import ENRICHED_TRIP_SCHEMA
from ridelake.sinks.workspace import cut_lineage, path_exists

# A task that writes few folders keeps a file open for each, instead of sorting (and perhaps spilling) its rows.
OPEN_FILES_SETTING, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 32


def parse_partition_columns(spec: str | list[str] | tuple[str, ...]) -> list[str]:
    """Split a comma-separated column list and trim each name."""
    names = spec.split(",") if isinstance(spec, str) else list(spec)
    names = [n.strip() for n in names]
    if not names or any(not n for n in names):
        raise ValueError(f"bad partition column list {spec!r}")
    return names


def dataset_path(output_dir: str, partition_by: list[str]) -> str:
    """``<output_dir>/trips_by_<names joined by _>``; URIs keep their ``//``."""
    return f"{output_dir.rstrip('/')}/trips_by_{'_'.join(partition_by)}"


def repartition_by_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash-partition rows on ``columns`` so each value sits in one task partition.

    A partitioned write then makes one file per value folder. With very
    skewed values (one date holding a large share of rows) that task is the
    bottleneck; ``write_partitioned(..., regroup="rebalance")`` trades the
    one-file guarantee for evenly sized tasks.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown partition columns {missing}")
    return df.repartition(*columns)


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """Whether a stream's file sink owns ``path``: readers then see only the files in its log."""
    return path_exists(spark, f"{path.rstrip('/')}/_spark_metadata")


def regrouped(df: DataFrame, cols: list[str], regroup: str | None) -> DataFrame:
    """``df`` with its rows regrouped for a write by ``cols``; ``write_partitioned`` describes the ways."""
    if regroup == "repartition":
        return repartition_by_columns(df, cols)
    return df.hint("rebalance", *cols) if regroup == "rebalance" else df


def write_partitioned(
    df: DataFrame,
    output_dir: str,
    partition_by: str | list[str] = ("date",),
    overwrite: bool = False,
    regroup: str | None = "rebalance",
) -> str:
    """Write ``df`` as a partitioned Parquet dataset and return its path.

    ``overwrite=False`` appends files and removes nothing. ``overwrite=True``
    replaces the whole dataset, every earlier partition included, even when
    ``df`` is empty.

    ``regroup`` says how rows meet their writer tasks before the write:
    ``"rebalance"`` (default) hashes on the partition columns and lets
    adaptive execution split a large value over several tasks of the
    advisory size and merge small ones, so a day holding a large share of
    the data does not land in one task; ``"repartition"`` keeps every value
    in exactly one task (one file per folder, however large); ``None``
    writes the rows where they are.
    """
    cols = parse_partition_columns(partition_by)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown partition columns {missing}")
    df = regrouped(df, cols, regroup)
    path = dataset_path(output_dir, cols)
    spark = df.sparkSession
    if not overwrite and written_by_stream(spark, path):
        raise ValueError(f"{path} is written by a stream, whose log hides appended files; choose another folder")
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        (
            df.write.mode("overwrite" if overwrite else "append")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*cols)
            .parquet(path)
        )
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partition folders that ``df`` has rows for.

    Other partitions of the dataset are left untouched (dynamic partition
    overwrite), so a date range can be recomputed in place.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType = ENRICHED_TRIP_SCHEMA) -> DataFrame:
    """Read a dataset back with a fixed schema and its column order.

    The explicit schema types the partition columns (no inference) and lets
    an existing but empty dataset read as zero rows.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def compact_partitioned(
    spark: SparkSession,
    path: str,
    partition_by: list[str],
    target_file_bytes: int = 256 * 1024 * 1024,
    schema: StructType = ENRICHED_TRIP_SCHEMA,
) -> str:
    """Rewrite a dataset into as few files per partition as ``target_file_bytes`` allows.

    The compacted copy is written to a new sibling folder whose path is returned, so readers of the old path never
    see a half-rewritten partition; ``show_dataset`` then switches the readers of a view over. A folder whose files
    hold n times the target is spread evenly over n tasks, each of which writes one file.
    """
    data = spark.read.schema(schema).parquet(path)
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(partition_by)]
    sizes = data.groupBy(*keys, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("_bytes"))
    names = [f"_key{i}" for i in range(len(partition_by))]
    folders = sizes.groupBy(*names).agg(F.ceil(F.sum("_bytes") / F.lit(target_file_bytes)).alias("_files"))
    # One row per folder: the number of its first file follows from the folders before it.
    earlier = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    folders = cut_lineage(folders.withColumn("_first", F.coalesce(F.sum("_files").over(earlier), F.lit(0))))
    files = folders.agg(F.sum("_files")).first()[0] or 1
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, names)]
    # Rows are dealt out by their position in the scan, so even identical rows can go to different files.
    number = F.col("_first") + F.pmod(F.monotonically_increasing_id(), F.col("_files"))
    target = f"{path.rstrip('/')}.compacted-{uuid.uuid4().hex[:12]}"
    (
        data.select(*schema.fieldNames())
        .join(maybe_broadcast(folders), cond, "left")
        .repartitionById(files, number.cast("int"))
        .select(*schema.fieldNames())
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .parquet(target)
    )
    return target


def show_dataset(
    spark: SparkSession, view: str, path: str, partition_by: list[str], schema: StructType = ENRICHED_TRIP_SCHEMA
) -> None:
    """Let the catalog view ``view`` read the dataset in ``path``, whatever it read before.

    Replacing the view is one step, so each reader sees the earlier dataset or this one as a whole. The earlier
    dataset and its catalog table stay for queries that still read them. A dataset that a stream writes has to be
    compacted first, as the catalog would also list files that the stream has not committed.
    """
    if written_by_stream(spark, path):
        raise ValueError(f"{path} is written by a stream; show a compacted copy")
    table = f"{view}_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    folders = ", ".join(f"`{c}`" for c in partition_by)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({folders}) LOCATION '{place}'")
    spark.catalog.recoverPartitions(table)
    names = ", ".join(f"`{c}`" for c in schema.fieldNames())
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {names} FROM {table}")
