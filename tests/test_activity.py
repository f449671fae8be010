"""Busy moments and level changes against plain counts, on trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from ridelake.plans import activity
from tests.made_up_trips import trip, trips


def test_peaks_equal_a_count_of_every_minute(spark):
    pick = random.Random(4)
    start = dt.datetime(2017, 1, 30, 20)
    rows = [trip(start + dt.timedelta(minutes=pick.randint(0, 400)), pick.choice([2, 15, 70, 3000]), pick.choice("12")) for _ in range(60)]
    found = {r.pickup_location_id: (r.peak_trips, r.peak_start) for r in activity.peak_trips_in_progress_of(trips(spark, rows)).collect()}
    for place in "12":
        own = [row for row in rows if row[8] == place]
        minutes = [start + dt.timedelta(minutes=i) for i in range(401)]
        counts = [sum(row[2] <= minute < row[3] for row in own) for minute in minutes]
        assert found[place] == (max(counts), minutes[counts.index(max(counts))])


def test_trips_that_only_touch_do_not_overlap(spark):
    noon = dt.datetime(2017, 6, 30, 23, 50)
    rows = [trip(noon, 20, "1"), trip(noon + dt.timedelta(minutes=20), 5, "1")]
    assert [tuple(r) for r in activity.peak_trips_in_progress_of(trips(spark, rows)).collect()] == [("1", 1, noon)]


def split_cost(counts, breaks, price):
    parts = np.split(counts, breaks)
    return sum(((part - part.mean()) ** 2).sum() for part in parts) + price * len(breaks)


def test_segments_cost_the_least_of_all_splits():
    pick = np.random.default_rng(2)
    for _ in range(20):
        counts = np.concatenate([pick.poisson(level, 3) for level in pick.choice([1, 6, 30], 3)]).astype(float)
        price = 5 * (1 + (np.diff(counts) ** 2).mean())
        splits = (breaks for size in range(len(counts)) for breaks in itertools.combinations(range(1, len(counts)), size))
        least = min(split_cost(counts, breaks, price) for breaks in splits)
        segments = activity.level_segments(counts)
        assert [a for a, _ in segments[1:]] == [b + 1 for _, b in segments[:-1]] and segments[-1][1] == len(counts) - 1
        assert abs(split_cost(counts, [a for a, _ in segments[1:]], price) - least) < 1e-6


def test_a_lost_month_is_found(spark):
    start = dt.datetime(2017, 1, 1, 12)
    rows = [trip(start + dt.timedelta(days=day, minutes=i), 5, "1") for day in range(40) for i in range(4) if not 10 <= day < 20]
    rows.append(trip(dt.datetime(2016, 12, 31), 5, "2"))
    found = activity.daily_trip_level_breaks_of(trips(spark, rows), "20170101", "20170209").collect()
    assert [tuple(r) for r in found] == [("1", "20170101", "20170110", 4.0), ("1", "20170111", "20170120", 0.0), ("1", "20170121", "20170209", 4.0)]
