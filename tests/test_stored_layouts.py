"""Stored summaries and clustered files of trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from ridelake.plans import clustered, summaries
from tests.made_up_trips import trip, trips


def share_of_files(rows):
    """The share of files that filters on each trip's own location, time and both must read."""
    places, times = defaultdict(list), defaultdict(list)
    for file, place, time in rows:
        places[file].append(place)
        times[file].append(time)
    spans = [(min(places[f]), max(places[f]), min(times[f]), max(times[f])) for f in places]
    hits = [0, 0, 0]
    for _, place, time in rows:
        near = [(a <= place <= b, c <= time <= d) for a, b, c, d in spans]
        hits = [hits[0] + sum(x for x, _ in near), hits[1] + sum(y for _, y in near), hits[2] + sum(x and y for x, y in near)]
    return [hit / len(rows) / len(spans) for hit in hits], Counter(f for f, _, _ in rows)


def test_a_busy_location_gets_more_files(spark, tmp_path):
    pick, start = random.Random(1), dt.datetime(2017, 1, 1)
    rows = [trip(start + dt.timedelta(minutes=pick.randint(0, 200_000)), 5, "87" if i % 3 else str(i % 40)) for i in range(3000)]
    clustered.write_clustered(trips(spark, rows), f"{tmp_path}/busy", files=20, bands=4)
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp_path}/busy").groupBy("_metadata.file_name").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 3 * 3000 / len(sizes)
    clustered.write_clustered(trips(spark, []), f"{tmp_path}/none")
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
