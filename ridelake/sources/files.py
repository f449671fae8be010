"""Read trip CSV files and zone GeoJSON documents.

Trip CSVs are read as text, columns named by each file's own header, so a
file with swapped or extra columns is read correctly. An empty field is
NULL; a single space or the text ``NULL`` is a value. Paths are passed to
Spark as given, so any Hadoop file-system URI works.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.operators import zones as Z
from ridelake.schemas import GEOJSON_DOCUMENT_SCHEMA, RAW_TRIP_COLUMNS


def header_fields(line: str) -> list[str]:
    """The column names of a header line by the CSV rules, without quotes or surrounding spaces."""
    return [name.strip() for name in next(csv.reader([line], skipinitialspace=True), [])]


def header_names(line: Column) -> Column:
    """``header_fields`` as a column expression; a quoted name may not contain a comma."""
    return F.transform(F.split(line, ",", -1), lambda x: F.trim(F.regexp_replace(F.trim(x), '^"(.*)"$', "$1")))


def read_trip_csv(spark: SparkSession, path: str, columns: list[str] = RAW_TRIP_COLUMNS) -> DataFrame:
    """Read one headered trip CSV file by its header names, all text.

    Only ``columns`` are returned, in that order; a header lacking one of
    them is an error. No types are inferred.
    """
    df = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    df = df.toDF(*[c.strip().strip('"') for c in df.columns])
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks required columns {missing}")
    return df.select(*columns)


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder`` (subfolders are not searched)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(folder)
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(root)
        if s.isFile() and s.getPath().getName().endswith(".csv")
    )


def read_header_lines(spark: SparkSession, paths: list[str], parallelism: int = 32) -> dict[str, str]:
    """The first line of each file, read through the Hadoop file system.

    Only the first bytes of each file are touched; the data itself is read
    later by Spark tasks. Files are opened ``parallelism`` at a time, since
    on an object store each open is a round trip.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(path: str) -> str:
        p = jvm.org.apache.hadoop.fs.Path(path)
        stream = p.getFileSystem(conf).open(p)
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return (line or "").lstrip("\ufeff").rstrip("\r")

    if len(paths) <= 1:
        return {p: first_line(p) for p in paths}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(paths))) as pool:
        return dict(zip(paths, pool.map(first_line, paths)))


def read_trip_csv_files(
    spark: SparkSession,
    paths: list[str],
    columns: list[str] = RAW_TRIP_COLUMNS,
    extra: list[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read many trip CSV files as one table, each file bound by its own header.

    Files are grouped by header line and each group is read with the schema
    its header names, so the number of scans is the number of distinct
    headers, not of files. Columns a header lacks come back NULL. ``extra``
    names further columns to keep when present (for example
    ``congestion_surcharge``); ``source_file`` gives the file name. With
    ``strict`` a header lacking one of ``columns`` is an error instead.
    """
    want = list(columns) + [c for c in (extra or []) if c not in columns]
    groups: dict[str, list[str]] = {}
    for path, header in read_header_lines(spark, paths).items():
        groups.setdefault(header, []).append(path)
    parts = []
    for header, group in sorted(groups.items()):
        names = header_fields(header)
        lacking = [c for c in columns if c not in names]
        if strict and lacking:
            raise ValueError(f"{group[0]}: header lacks required columns {lacking}")
        schema = StructType([StructField(n, StringType()) for n in names])
        df = spark.read.schema(schema).option("header", True).csv(group)
        parts.append(
            df.select(
                *[F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in want],
                F.col("_metadata.file_name").alias("source_file"),
            )
        )
    if not parts:
        empty = StructType([StructField(c, StringType()) for c in want + ["source_file"]])
        return spark.createDataFrame([], empty)
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_trip_csv_folder(
    spark: SparkSession, folder: str, columns: list[str] = RAW_TRIP_COLUMNS, extra: list[str] | None = None
) -> DataFrame:
    """Every ``*.csv`` file directly in ``folder`` as one text table."""
    return read_trip_csv_files(spark, list_csv_files(spark, folder), columns, extra)


def read_zone_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a (multi-line) GeoJSON document with a fixed all-text property schema.

    A malformed document fails the read instead of giving an empty table.
    """
    return (
        spark.read.schema(GEOJSON_DOCUMENT_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
    )


def scan_zones_geojson(spark: SparkSession, path: str) -> DataFrame:
    """One normalized zone row per feature of a GeoJSON document, repeats kept."""
    return Z.normalize_zones(Z.flatten_zone_properties(Z.explode_features(read_zone_document(spark, path))))
