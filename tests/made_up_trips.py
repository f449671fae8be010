"""Trips made up for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import TYPED_TRIP_SCHEMA


def trip(start: dt.datetime, minutes: float, pickup: str, dropoff: str = "2", fare: str = "10", tip: str | None = "0") -> tuple:
    """One typed trip; amounts other than fare and tip are zero."""
    fare, tip, none = Decimal(fare), None if tip is None else Decimal(tip), Decimal(0)
    end = start + dt.timedelta(minutes=minutes)
    return (f"{start:%Y%m%d}", "1", start, end, 1, 1.0, "1", "N", pickup, dropoff, "1", fare, none, none, tip, none, none, fare + (tip or none))


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TYPED_TRIP_SCHEMA)
