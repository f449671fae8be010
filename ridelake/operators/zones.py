"""Zone dimension: from GeoJSON features to one normalized row per zone object."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.parsing import cast_double, trim_spaces
from ridelake.schemas import ZONE_COLUMNS, ZONE_SCHEMA

TEXT_PROPERTIES = ["borough", "location_id", "objectid", "zone"]
MEASURE_PROPERTIES = ["shape_area", "shape_leng"]


def latest_document(documents: DataFrame) -> DataFrame:
    """The zone document with the latest ``published_at`` (highest id on a tie)."""
    return documents.orderBy(F.desc("published_at"), F.desc("doc_id")).limit(1)


def explode_features(document: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``features``; an empty or NULL list gives no rows."""
    return document.select(*(keep or []), F.explode("features").alias("feature"))


def flatten_zone_properties(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lift the feature properties to columns, untouched, and drop the geometry."""
    return features.select(*(keep or []), *[F.col(f"feature.properties.{c}").alias(c) for c in ZONE_COLUMNS])


def trim_zone_strings(properties: DataFrame) -> DataFrame:
    """The four text properties with leading and trailing spaces removed."""
    return properties.select(*[trim_spaces(c).alias(c) for c in TEXT_PROPERTIES])


def normalize_zones(properties: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trim the text properties and read the two shape measures as double."""
    out = []
    for c in ZONE_COLUMNS:
        if c in MEASURE_PROPERTIES:
            out.append(cast_double(trim_spaces(c)).alias(c))
        else:
            out.append(trim_spaces(c).alias(c))
    return properties.select(*(keep or []), *out)


def conform_zone_schema(zones: DataFrame) -> DataFrame:
    """Bind normalized zones to the fixed zone schema by name, checking every type."""
    return zones.to(ZONE_SCHEMA)


def dedup_zones(zones: DataFrame) -> DataFrame:
    """One row per distinct combination of the six zone columns."""
    return zones.dropDuplicates()


def zones_of_documents(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalized zone rows of every document, repeats kept."""
    return normalize_zones(flatten_zone_properties(explode_features(documents, keep), keep), keep)


def build_zone_dimension(documents: DataFrame) -> DataFrame:
    """The enrichment dimension: distinct normalized zones of the latest document."""
    return dedup_zones(conform_zone_schema(zones_of_documents(latest_document(documents))))


def zone_dimension_versions(documents: DataFrame) -> DataFrame:
    """Distinct normalized zones of every document with its validity interval.

    A document is in force from its ``published_at`` until the next one is
    published (``valid_to`` NULL for the newest). Documents are few, so the
    ordering window over them is cheap.
    """
    order = Window.orderBy("published_at", "doc_id")
    spans = documents.select(
        "doc_id",
        "features",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(order).alias("valid_to"),
    )
    keep = ["doc_id", "valid_from", "valid_to"]
    return dedup_zones(zones_of_documents(spans, keep)).drop("doc_id")


def zone_lookup(dimension: DataFrame) -> DataFrame:
    """One row per exact ``location_id``: its smallest zone and borough text.

    Reports use this so that a location with several zone objects does not
    multiply trips.
    """
    return dimension.groupBy("location_id").agg(
        F.min("zone").alias("zone"), F.min("borough").alias("borough")
    )


def zone_fanout_report(dimension: DataFrame) -> DataFrame:
    """Location ids with several dimension rows, which multiply enriched trips."""
    return (
        dimension.groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("zone_rows"),
            F.array_sort(F.collect_list("objectid")).alias("objectids"),
        )
        .where(F.col("zone_rows") >= 2)
    )


def zone_version_diff(documents: DataFrame) -> DataFrame:
    """Locations added, removed or renamed between the two latest documents.

    Per version and location the row with the smallest objectid text stands
    for the location.
    """
    recency = F.row_number().over(Window.orderBy(F.desc("published_at"), F.desc("doc_id")))
    versions = (
        documents.withColumn("recency", recency)
        .where(F.col("recency") <= 2)
        .withColumn("version", F.when(F.col("recency") == 1, "new").otherwise("old"))
    )
    zones = dedup_zones(zones_of_documents(versions, ["version"]).select("version", *ZONE_COLUMNS))
    picked = (
        zones.groupBy("version", "location_id")
        .agg(F.min_by(F.struct("borough", "zone"), F.struct(F.col("objectid").isNull(), "objectid")).alias("z"))
    )
    old = picked.where(F.col("version") == "old").select(
        F.col("location_id").alias("old_id"),
        F.col("z.borough").alias("old_borough"),
        F.col("z.zone").alias("old_zone"),
        F.lit(True).alias("in_old"),
    )
    new = picked.where(F.col("version") == "new").select(
        F.col("location_id").alias("new_id"),
        F.col("z.borough").alias("new_borough"),
        F.col("z.zone").alias("new_zone"),
        F.lit(True).alias("in_new"),
    )
    joined = old.join(new, F.col("old_id").eqNullSafe(F.col("new_id")), "full_outer").select(
        F.coalesce("old_id", "new_id").alias("location_id"),
        "in_old", "in_new", "old_borough", "new_borough", "old_zone", "new_zone",
    )
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(
            ~F.col("old_borough").eqNullSafe(F.col("new_borough")) | ~F.col("old_zone").eqNullSafe(F.col("new_zone")),
            "changed",
        )
    )
    return joined.select(
        "location_id", change.alias("change_type"), "old_borough", "new_borough", "old_zone", "new_zone"
    ).where(F.col("change_type").isNotNull())

