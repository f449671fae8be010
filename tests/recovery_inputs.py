"""Small trip CSV files and a zone dimension for the recovery tests (made up for the tests)."""

from __future__ import annotations

import os

from ridelake.schemas import RAW_TRIP_COLUMNS, ZONE_SCHEMA

HEADER = ",".join(RAW_TRIP_COLUMNS)


def trip_line(day: int, pu: str, fare: str = "10.5") -> str:
    return (
        f"1,{day:02d}/02/2017 01:00:00 PM,{day:02d}/02/2017 01:10:00 PM,1,2.5,1,N,{pu},2,1,"
        f"{fare},0.5,0.5,2,0,0.3,13.8"
    )


def write_landing(folder) -> list[str]:
    """Three files landing in order; the second repeats a trip of the first and itself."""
    files = {
        "trips_a.csv": [trip_line(1, "1"), trip_line(2, "1"), trip_line(2, "1")],
        "trips_b.csv": [trip_line(2, "1"), trip_line(3, "5"), trip_line(3, "5", "10.50")],
        "trips_c.csv": [trip_line(4, "7"), trip_line(1, "5"), "1,bad,row,0,0,1,N,1,2,1,0,0,0,0,0,0,0"],
    }
    paths = []
    for n, (name, lines) in enumerate(files.items()):
        path = folder / name
        path.write_text("\n".join([HEADER] + lines) + "\n")
        os.utime(path, (1_500_000_000 + 60 * n, 1_500_000_000 + 60 * n))
        paths.append(str(path))
    return paths


def zones(spark):
    rows = [("North", "1", "1", 1.0, 2.0, "Harbor"), ("North", "5", "2", 1.0, 2.0, "Hill"), ("South", "5", "3", 1.0, 2.0, "Hill B")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)
