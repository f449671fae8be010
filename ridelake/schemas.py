"""Column lists and fixed schemas of the ride tables.

Raw trips arrive as text columns named by the CSV header. Typed trips have a
fixed 18-column schema, zones a fixed 6-column schema, and enriched trips
append four zone attributes per location role.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw trip columns the ingestion needs, in the standard header order.
RAW_TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# A raw row is unusable when any of these is NULL.
ESSENTIAL_COLUMNS = [
    "tpep_pickup_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "total_amount",
]

# The seven charge amounts, raw name and typed name are the same.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

MONEY_TYPE = DecimalType(17, 4)

RAW_TRIP_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_TRIP_COLUMNS])

TYPED_TRIP_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("vendor_id", StringType()),
        StructField("pickup_timestamp", TimestampType()),
        StructField("dropoff_timestamp", TimestampType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecode_id", StringType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pickup_location_id", StringType()),
        StructField("dropoff_location_id", StringType()),
        StructField("payment_type", StringType()),
    ]
    + [StructField(c, MONEY_TYPE) for c in MONEY_COLUMNS]
)

TYPED_TRIP_COLUMNS = TYPED_TRIP_SCHEMA.fieldNames()

ZONE_SCHEMA = StructType(
    [
        StructField("borough", StringType()),
        StructField("location_id", StringType()),
        StructField("objectid", StringType()),
        StructField("shape_area", DoubleType()),
        StructField("shape_leng", DoubleType()),
        StructField("zone", StringType()),
    ]
)

ZONE_COLUMNS = ZONE_SCHEMA.fieldNames()

# Zone attributes copied onto a trip for each location role, with their types.
ZONE_ATTRIBUTES = [
    ("borough", StringType()),
    ("zone", StringType()),
    ("shape_area", DoubleType()),
    ("shape_leng", DoubleType()),
]

LOCATION_ROLES = ("pickup", "dropoff")


def role_attribute_fields(role: str) -> list[StructField]:
    return [StructField(f"{role}_{name}", dtype) for name, dtype in ZONE_ATTRIBUTES]


ENRICHED_TRIP_SCHEMA = StructType(
    list(TYPED_TRIP_SCHEMA.fields)
    + role_attribute_fields("pickup")
    + role_attribute_fields("dropoff")
)

ENRICHED_TRIP_COLUMNS = ENRICHED_TRIP_SCHEMA.fieldNames()

# GeoJSON zone document as read from a file: every property is text and the
# geometry is a MultiPolygon of [longitude, latitude] positions.
ZONE_PROPERTIES_TYPE = StructType(
    [StructField(c, StringType()) for c in ["borough", "location_id", "objectid", "shape_area", "shape_leng", "zone"]]
)

GEOMETRY_TYPE = StructType(
    [
        StructField("type", StringType()),
        StructField("coordinates", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
    ]
)

FEATURE_TYPE = StructType(
    [
        StructField("type", StringType()),
        StructField("properties", ZONE_PROPERTIES_TYPE),
        StructField("geometry", GEOMETRY_TYPE),
    ]
)

GEOJSON_DOCUMENT_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("features", ArrayType(FEATURE_TYPE)),
    ]
)
