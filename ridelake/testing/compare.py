"""Compare a Spark result with rows from another engine as multisets.

Values are normalized before comparison: decimals by value, floats to ten
significant digits (NaN equal to NaN), timestamps as naive UTC wall clocks,
arrays element-wise and structs by field name. Used by the test-suite to check each job against its
DuckDB statement of expected rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame, Row


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        if math.isinf(v):
            return ("num", "inf" if v > 0 else "-inf")
        return ("num", f"{v:.10g}")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Row):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    """A short description of how two normalized multisets differ."""
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (
        f"rows {sum(left.values())} vs {sum(right.values())}; "
        f"only in first: {only_left}; only in second: {only_right}"
    )
