"""Add zone attributes to trips by exact location id, per location role.

The zone dimension is one row per zone object of a single document, so its
size is bounded by the document, not by the trips. It is broadcast after its
rows and bytes are measured against ``MAX_BROADCAST_ROWS`` and
``MAX_BROADCAST_BYTES``; a larger dimension falls back to a shuffle join,
where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

from ridelake.schemas import ZONE_ATTRIBUTES

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


# Bytes per value of fixed-width types, by type name.
FIXED_WIDTHS = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "float": 4, "date": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16,
}


def _value_bytes(field: StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(FIXED_WIDTHS.get(field.dataType.typeName(), 16))


def _row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row: text and nested values by their encoded length, others by width."""
    return sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Both are measured in one small job over at most ``max_rows + 1`` rows,
    not taken from plan estimates.
    """
    stats = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return stats.rows <= max_rows and (stats.bytes or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when ``fits_broadcast`` says it is small enough."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def _role_zones(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"_{role}_zone_key"),
        *[F.col(name).alias(f"{role}_{name}") for name, _ in ZONE_ATTRIBUTES],
    )


def enrich(
    trips: DataFrame,
    zones: DataFrame,
    role: str,
    broadcast: bool | None = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``zones`` on ``<role>_location_id = location_id``.

    Keeps every trip column and appends ``<role>_borough``, ``<role>_zone``,
    ``<role>_shape_area`` and ``<role>_shape_leng``. A trip matching k zone
    rows yields k rows; an unmatched trip yields one row with NULLs. The trip
    side is compared as stored (no trimming, case-sensitive).

    ``broadcast=True`` broadcasts the zones when their counted size allows;
    ``False`` or ``None`` leaves the strategy to the optimizer.
    """
    side = _role_zones(zones, role)
    if broadcast:
        side = maybe_broadcast(side, max_broadcast_rows)
    key = f"_{role}_zone_key"
    joined = trips.join(side, trips[f"{role}_location_id"] == side[key], "left")
    return joined.drop(key)


def enrich_both(trips: DataFrame, zones: DataFrame, broadcast: bool | None = True) -> DataFrame:
    """Pickup attributes, then dropoff attributes, from one zone dimension.

    The size check runs once and both joins reuse the broadcast relation.
    """
    if broadcast and fits_broadcast(zones):
        zones = F.broadcast(zones)
        broadcast = False
    return enrich(enrich(trips, zones, "pickup", broadcast), zones, "dropoff", broadcast)


def enrich_pickup_unhinted(trips: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    """Pickup enrichment with no broadcast hint, keeping ``columns`` plus the four attributes."""
    out = enrich(trips, zones, "pickup", broadcast=False)
    return out.select(*columns, *[f"pickup_{name}" for name, _ in ZONE_ATTRIBUTES])


def enrich_as_of(
    trips: DataFrame,
    zones_by_version: DataFrame,
    role: str,
    event_time: Column | str,
) -> DataFrame:
    """Enrich each trip from the zone version in force at ``event_time``.

    ``zones_by_version`` holds zone rows with the half-open validity interval
    ``[valid_from, valid_to)`` of their document (``valid_to`` NULL for the
    newest). A trip joins the zone rows with its exact location id whose
    interval contains the event time, so it sees one version only; trips
    before every version, or with no zone in the version in force, get NULLs.

    This is an equi-join on the id with an interval condition: the zone side
    (documents times zones per document) is broadcast after a size check, so
    the trips are neither shuffled nor joined to themselves.
    """
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    key = f"_{role}_zone_key"
    side = maybe_broadcast(
        zones_by_version.select(
            F.col("valid_from").alias("_valid_from"),
            F.col("valid_to").alias("_valid_to"),
            F.col("location_id").alias(key),
            *[F.col(name).alias(f"{role}_{name}") for name, _ in ZONE_ATTRIBUTES],
        )
    )
    cond = (
        (trips[f"{role}_location_id"] == side[key])
        & (side["_valid_from"] <= ts)
        & (side["_valid_to"].isNull() | (ts < side["_valid_to"]))
    )
    return trips.join(side, cond, "left").drop(key, "_valid_from", "_valid_to")
