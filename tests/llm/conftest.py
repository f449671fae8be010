from __future__ import annotations

import duckdb
import pytest

from ridelake.testing.compare import diff, normalize_rows, spark_rows


@pytest.fixture
def same_as_sql():
    """Check a DataFrame against a DuckDB statement over the document tables of a folder."""

    def check(df, sql: str, folder: str) -> None:
        con = duckdb.connect()
        for name in ("documents", "pages", "labels"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        expected = con.execute(sql)
        assert df.columns == [c[0] for c in expected.description]
        ours, theirs = normalize_rows(spark_rows(df)), normalize_rows(expected.fetchall())
        assert ours == theirs, diff(ours, theirs)

    return check
