"""Read the landing tables kept as Parquet in one folder.

``trip_records`` holds raw trip rows as text, one per CSV data line, with the
name of the file that held it; ``trip_files`` is the manifest of delivered
files; ``zone_documents`` holds the zone GeoJSON documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``; URIs keep their ``//``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landing table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip rows as text, with the name of the file that held each."""
    return read_table(spark, folder, "trip_records")


def trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of delivered trip files: name, landing time and header line."""
    return read_table(spark, folder, "trip_files")


def zone_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Zone GeoJSON documents with their publication times."""
    return read_table(spark, folder, "zone_documents")
