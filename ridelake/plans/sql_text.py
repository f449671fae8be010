"""Shared pieces of the DuckDB statements that state what each job returns.

The statements read the landing tables as views named ``trip_records``,
``trip_files`` and ``zone_documents``. They are written from the rules the
jobs implement, not from the Spark code, so a test comparing the two checks
both. Every ``*_SQL`` constant elsewhere in ``ridelake.plans`` is one
complete statement built from these pieces.
"""

from __future__ import annotations

from ridelake.schemas import ESSENTIAL_COLUMNS, MONEY_COLUMNS, RAW_TRIP_COLUMNS

RAW_COLUMNS = ", ".join(RAW_TRIP_COLUMNS)

TIME_SHAPE = "[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)"
STRPTIME_FORMATS = {"day_first": "%d/%m/%Y %I:%M:%S %p", "month_first": "%m/%d/%Y %I:%M:%S %p"}


def time_sql(col: str, layout: str = "day_first") -> str:
    """A raw time text read strictly in ``layout``; NULL when it does not parse."""
    fmt = STRPTIME_FORMATS[layout]
    return f"(CASE WHEN regexp_full_match({col}, '{TIME_SHAPE}') THEN try_strptime({col}, '{fmt}') END)"


def date_key_sql(col: str, layout: str = "day_first") -> str:
    """The yyyyMMdd day written in a raw time text that parses."""
    if layout == "day_first":
        digits = f"substr({col}, 7, 4) || substr({col}, 4, 2) || substr({col}, 1, 2)"
    else:
        digits = f"substr({col}, 7, 4) || substr({col}, 1, 2) || substr({col}, 4, 2)"
    return f"(CASE WHEN {time_sql(col, layout)} IS NOT NULL THEN {digits} END)"


PASSENGERS = r"try_cast(regexp_extract(passenger_count, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER)"
DOUBLE_SHAPE = r"(?i)\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*"
NUMBER_SHAPE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def double_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{DOUBLE_SHAPE}') THEN try_cast({expr} AS DOUBLE) END)"


DISTANCE = double_sql("trip_distance")


def money_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{NUMBER_SHAPE}') THEN try_cast({col} AS DECIMAL(17,4)) END)"


def duration_sql(layout: str = "day_first") -> str:
    """Whole seconds from the parsed pickup to the parsed dropoff."""
    return (
        f"CAST(epoch({time_sql('tpep_dropoff_datetime', layout)}) - "
        f"epoch({time_sql('tpep_pickup_datetime', layout)}) AS BIGINT)"
    )


def rules_sql(layout: str = "day_first") -> dict[str, str]:
    """The five validity rules by name, in checking order."""
    return {
        "missing_essential": "(" + " AND ".join(f"{c} IS NOT NULL" for c in ESSENTIAL_COLUMNS) + ")",
        "passenger_count": f"coalesce({PASSENGERS} > 0, false)",
        "trip_distance": f"coalesce({DISTANCE} <> 0, false)",
        "fare_amount": f"coalesce({money_sql('fare_amount')} > 0, false)",
        "duration": f"coalesce({duration_sql(layout)} > 60, false)",
    }


def clean_where(layout: str = "day_first") -> str:
    return " AND ".join(rules_sql(layout).values())


def first_failed_sql(layout: str = "day_first") -> str:
    """Name of the first rule a row breaks, NULL for a clean row."""
    arms = " ".join(f"WHEN NOT {ok} THEN '{name}'" for name, ok in rules_sql(layout).items())
    return f"(CASE {arms} END)"


def typed_select(layout: str = "day_first") -> str:
    """The 18 typed columns over the raw text columns."""
    cols = [
        f"{date_key_sql('tpep_pickup_datetime', layout)} AS date",
        "VendorID AS vendor_id",
        f"{time_sql('tpep_pickup_datetime', layout)} AS pickup_timestamp",
        f"{time_sql('tpep_dropoff_datetime', layout)} AS dropoff_timestamp",
        f"{PASSENGERS} AS passenger_count",
        f"{DISTANCE} AS trip_distance",
        "RatecodeID AS ratecode_id",
        "store_and_fwd_flag",
        "PULocationID AS pickup_location_id",
        "DOLocationID AS dropoff_location_id",
        "payment_type",
    ] + [f"{money_sql(c)} AS {c}" for c in MONEY_COLUMNS]
    return ", ".join(cols)


TYPED_COLUMNS = (
    "date, vendor_id, pickup_timestamp, dropoff_timestamp, passenger_count, trip_distance, ratecode_id, "
    "store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, "
    + ", ".join(MONEY_COLUMNS)
)

# CTEs: typed clean rows, distinct trips, zones of the latest document and the
# one-row-per-id lookup used by the reports.
TYPED_CTE = f"typed AS (SELECT {typed_select()} FROM trip_records WHERE {clean_where()})"
FACT_CTE = f"{TYPED_CTE}, fact AS (SELECT DISTINCT * FROM typed)"

LATEST_DOC = "(SELECT features FROM zone_documents ORDER BY published_at DESC, doc_id DESC LIMIT 1)"


_SHAPE_AREA = double_sql("trim(f.properties.shape_area, ' ')")
_SHAPE_LENG = double_sql("trim(f.properties.shape_leng, ' ')")


def zone_rows_sql(doc_query: str = LATEST_DOC, keep: str = "") -> str:
    """Normalized zone rows (repeats kept) of the documents selected by ``doc_query``."""
    return (
        f"SELECT {keep}trim(f.properties.borough, ' ') AS borough, trim(f.properties.location_id, ' ') AS location_id, "
        "trim(f.properties.objectid, ' ') AS objectid, "
        f"{_SHAPE_AREA} AS shape_area, "
        f"{_SHAPE_LENG} AS shape_leng, "
        "trim(f.properties.zone, ' ') AS zone "
        f"FROM (SELECT *, unnest(features) AS f FROM {doc_query})"
    )


DIM_CTE = f"dim AS (SELECT DISTINCT * FROM ({zone_rows_sql()}))"
LOOKUP_CTE = f"{DIM_CTE}, lookup AS (SELECT location_id, min(zone) AS zone, min(borough) AS borough FROM dim GROUP BY location_id)"


def enriched_sql(fact: str = "fact") -> str:
    """The fact rows with pickup then dropoff attributes of ``dim``."""
    return (
        f"SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone, p.shape_area AS pickup_shape_area, "
        "p.shape_leng AS pickup_shape_leng, d.borough AS dropoff_borough, d.zone AS dropoff_zone, "
        "d.shape_area AS dropoff_shape_area, d.shape_leng AS dropoff_shape_leng "
        f"FROM {fact} t LEFT JOIN dim p ON t.pickup_location_id = p.location_id "
        "LEFT JOIN dim d ON t.dropoff_location_id = d.location_id"
    )

EARNINGS = "(fare_amount + coalesce(tip_amount, 0))"

# Distinct trips with the times of each file read in the layout it was written in.
MONTH_FIRST_FILES = (
    "(SELECT source_file FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY source_file HAVING "
    + " AND ".join(
        f"count(*) FILTER (WHERE {time_sql('tpep_pickup_datetime', one)} IS NOT NULL "
        f"AND {time_sql('tpep_pickup_datetime', other)} IS NULL) {some}"
        for one, other, some in (("month_first", "day_first", "> 0"), ("day_first", "month_first", "= 0"))
    )
    + ")"
)
DETECTED_FACT_CTE = (
    f"typed AS (SELECT {typed_select('day_first')} FROM trip_records "
    f"WHERE source_file NOT IN {MONTH_FIRST_FILES} AND {clean_where('day_first')} UNION ALL "
    f"SELECT {typed_select('month_first')} FROM trip_records "
    f"WHERE source_file IN {MONTH_FIRST_FILES} AND {clean_where('month_first')}), fact AS (SELECT DISTINCT * FROM typed)"
)
