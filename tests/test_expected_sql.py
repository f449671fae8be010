"""Every job that has a DuckDB statement of its rows returns exactly those rows.

A job ``name`` in a ``ridelake.plans`` module is paired with the constant
``NAME_SQL`` in the same module. Results are compared as multisets after
normalizing numbers, timestamps and arrays.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from ridelake.testing.compare import diff, normalize_rows, spark_rows
from tests.conftest import duckdb_over

MODULES = ["trip_jobs", "zone_jobs", "enrich_jobs", "analytics", "approx", "sink_jobs", "dispatch", "activity"]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"ridelake.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{mod_name}.{name}"))
    return out


PAIRS = _pairs()


def test_jobs_have_expected_statements():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_expected_sql(spark, small_tables, job, sql):
    got = normalize_rows(spark_rows(job(spark, small_tables)))
    want = normalize_rows(duckdb_over(small_tables).execute(sql).fetchall())
    assert got == want, diff(got, want)


@pytest.mark.parametrize(
    "job, sql",
    [p for p in PAIRS if p.id.split(".")[1] in {"clean_trips", "trip_quality_report", "enrich_both", "zone_version_diff"}],
)
def test_job_matches_expected_sql_on_larger_tables(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    got = normalize_rows(spark_rows(job(spark, folder)))
    want = normalize_rows(duckdb_over(folder).execute(sql).fetchall())
    assert got == want, diff(got, want)
