"""Comparing a Spark job's rows with DuckDB running the job's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

from marktrail.schemas import TABLE_SCHEMAS
from marktrail.sources.tables import table_path


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every monitoring table registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')"
        )
    return con


def _norm(v, digits: int):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], [_norm(x, digits) for x in v["value"]]), key=repr))
        return tuple(sorted(((k, _norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _tolerant_equal(spark_rows, duck_rows, rel: float) -> bool:
    a = sorted((tuple(_norm(x, 17) for x in r) for r in spark_rows), key=lambda t: repr(tuple(_norm(v, 6) if isinstance(v, float) else v for v in t)))
    b = sorted((tuple(_norm(x, 17) for x in r) for r in duck_rows), key=lambda t: repr(tuple(_norm(v, 6) if isinstance(v, float) else v for v in t)))
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def compare(spark_rows, duck_rows, digits: int = 9, rel: float = 1e-9) -> str | None:
    """None when both sides hold the same rows (as multisets), else a short report.

    Floats compare within a relative ``rel``: both engines sum in their own
    order.
    """
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b or _tolerant_equal(spark_rows, duck_rows, rel):
        return None
    only_a, only_b = a - b, b - a
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
        f"only in spark {sum(only_a.values())}: {list(only_a)[:3]}; "
        f"only in sql {sum(only_b.values())}: {list(only_b)[:3]}"
    )
