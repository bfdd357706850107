"""Comparison helpers: run reference SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

VIEW_TABLES = (
    "bike_brands", "bike_stores", "bike_staffs", "bike_products", "bike_customers", "bike_orders",
    "bike_order_items", "bike_stocks", "landed_files", "dq_dataset_pages", "dq_check_pages", "run_log", "scan_results",
)


def duck(folder: str | Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(folder, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (int, float)):
                assert math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6), f"row {i}: {ra} != {re_}"
            else:
                assert x == y, f"row {i}: {ra} != {re_}"
