"""Laws of cleaning, de-duplication and enrichment on generated rows (made up for the tests)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.operators import cleaning as C
from ridelake.operators import enrich as E
from ridelake.operators import trips as T
from ridelake.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, ZONE_SCHEMA

TIMES = st.sampled_from(
    ["03/04/2017 01:00:00 PM", "03/04/2017 01:01:00 PM", "03/04/2017 01:01:01 PM", "03/04/2017 12:30:00 PM",
     "3/4/2017 1:00:00 PM", "31/02/2017 01:00:00 PM", " 03/04/2017 01:05:00 PM", None]
)
COUNTS = st.sampled_from(["1", "2", "0", "1.9", "abc", " 3 ", None])
DISTANCES = st.sampled_from(["2.5", "0.00", "-0.0", "-1.5", "NaN", "1.5d", None])
FARES = st.sampled_from(["10.5", "10.50", "0", "0.00004", "0.00005", "-5", "1,000.50", None])
IDS = st.sampled_from(["1", "2", "5", "007", " 5", None])

ROW = st.fixed_dictionaries(
    {
        "tpep_pickup_datetime": TIMES,
        "tpep_dropoff_datetime": TIMES,
        "passenger_count": COUNTS,
        "trip_distance": DISTANCES,
        "PULocationID": IDS,
        "DOLocationID": IDS,
        "fare_amount": FARES,
        "total_amount": FARES,
        "tip_amount": FARES,
    }
)

BASE = dict.fromkeys(RAW_TRIP_COLUMNS, "1")


def _frame(spark, rows):
    full = [tuple({**BASE, **r}[c] for c in RAW_TRIP_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_cleaning_and_dedup_laws(spark, rows):
    raw = _frame(spark, rows)
    clean = C.clean_trips(raw)
    assert _bag(C.clean_trips(clean)) == _bag(clean)
    rejected = C.quarantine_invalid_trips(raw, keep=RAW_TRIP_COLUMNS).drop("reject_reason")
    assert _bag(clean) + _bag(rejected) == _bag(raw)
    typed = T.typed_clean_trips(raw)
    assert _bag(typed) == _bag(T.type_trips(clean))
    distinct = T.dedup_trips(typed)
    assert _bag(T.dedup_trips(distinct)) == _bag(distinct)
    assert set(_bag(distinct)) == set(_bag(typed))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_enrichment_multiplies_by_matching_zone_rows(spark, rows):
    zones = spark.createDataFrame(
        [("A", "1", "1", 1.0, 1.0, "One"), ("B", "5", "2", 1.0, 1.0, "Five"), ("C", "5", "3", 1.0, 1.0, "Five b")],
        ZONE_SCHEMA,
    )
    matches = Counter({"1": 1, "5": 2})
    trips = T.dedup_trips(T.typed_clean_trips(_frame(spark, rows)))
    expected = sum(
        max(matches[r.pickup_location_id], 1) * max(matches[r.dropoff_location_id], 1) for r in trips.collect()
    )
    assert E.enrich_both(trips, zones).count() == expected
