"""Plan how free drivers should spread over the zones that lack drivers, with the least driving."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import parsing as P
from ridelake.operators import zones as Z
from ridelake.operators.geometry import zone_geometry_stats
from ridelake.plans.dispatch import detected_trip_fact
from ridelake.sources import tables

_LEAST = 1e-12  # differences in cost below this are rounding


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many to move from each surplus to each shortage, as many in total as either side has, at the least cost.

    One cheapest path after another is filled, which may also take back earlier moves.
    """
    moved = np.zeros(cost.shape, np.int64)
    left, wanted = surplus.copy(), shortage.copy()
    rows, columns = np.arange(len(left)), np.arange(len(wanted))
    while left.any() and wanted.any():
        near, via = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
        far, source = np.full(len(wanted), np.inf), np.full(len(wanted), -1)
        while True:
            there = near[:, None] + cost
            best = there.argmin(axis=0)
            shorter = there[best, columns] < far - _LEAST
            far[shorter], source[shorter] = there[best, columns][shorter], best[shorter]
            back = np.where(moved > 0, far - cost, np.inf)
            best = back.argmin(axis=1)
            shorter = back[rows, best] < near - _LEAST
            if not shorter.any():
                break
            near[shorter], via[shorter] = back[rows, best][shorter], best[shorter]
        end = int(np.where(wanted > 0, far, np.inf).argmin())
        path, taken = [(int(source[end]), end)], []
        while via[path[-1][0]] >= 0:
            start, place = path[-1][0], int(via[path[-1][0]])
            taken.append((start, place))
            path.append((int(source[place]), place))
        n = min(left[path[-1][0]], wanted[end], *(moved[edge] for edge in taken))
        for edge in path:
            moved[edge] += n
        for edge in taken:
            moved[edge] -= n
        left[path[-1][0]] -= n
        wanted[end] -= n
    return moved


def reposition_free_drivers_of(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Per hour of day, how many drivers should go from locations with a surplus to those with a shortage.

    A location's surplus is the trips that end there in that hour less those that begin there. ``places`` has the
    ``location_id`` and the middle, ``x`` and ``y``, of each location. Trips are condensed to balances first, so each
    hour is a small problem, solved in a task of its own.
    """
    ends = [
        F.struct(P.utc_hour(f"{role}_timestamp").alias("hour"), F.col(f"{role}_location_id").alias("location_id"), F.lit(n).alias("n"))
        for role, n in (("dropoff", 1), ("pickup", -1))
    ]
    balances = fact.select(F.inline(F.array(*ends))).groupBy("hour", "location_id").agg(F.sum("n").alias("balance"))
    balances = balances.where("balance != 0").join(places, "location_id").select("hour", "location_id", "balance", "x", "y")

    def planned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("location_id")
        have, lack = rows[rows.balance > 0], rows[rows.balance < 0]
        distance = np.hypot(*(have[c].to_numpy()[:, None] - lack[c].to_numpy() for c in "xy"))
        moved = cheapest_moves(have.balance.to_numpy(), -lack.balance.to_numpy(), distance)
        a, b = np.nonzero(moved)
        names = {"from_location_id": have.location_id.to_numpy()[a], "to_location_id": lack.location_id.to_numpy()[b]}
        return pd.DataFrame({"hour": rows.hour.iloc[0], **names, "drivers": moved[a, b], "distance": distance[a, b]})

    schema = "hour int, from_location_id string, to_location_id string, drivers long, distance double"
    return balances.groupBy("hour").applyInPandas(planned, schema)


def reposition_free_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """``reposition_free_drivers_of`` over all trips and the middles of the latest zones' bounding boxes."""
    boxes = zone_geometry_stats(Z.explode_features(Z.latest_document(tables.zone_documents(spark, folder)))).where("min_lon IS NOT NULL")
    middle = [((F.min(f"min_{c}") + F.max(f"max_{c}")) / 2).alias(name) for c, name in (("lon", "x"), ("lat", "y"))]
    return reposition_free_drivers_of(detected_trip_fact(spark, folder), boxes.groupBy("location_id").agg(*middle))
