"""Drift of landed files against a plain computation, on lines and rows made up for the test."""

import datetime as dt
import random

import pytest

from shelfcheck.operators.running import with_running_total
from shelfcheck.plans.drift import landed_drop_drift
from shelfcheck.tables import RETAIL_SCHEMAS


def share(values, upto):
    return sum(v <= upto for v in values) / len(values)


def expected(file, table):
    missing = [sum(v is None for v in side) / len(side) if side else None for side in (file, table)]
    ours, theirs = ([v for v in side if v is not None] for side in (file, table))
    distance = max(abs(share(ours, v) - share(theirs, v)) for v in ours + theirs) if ours and theirs else None
    return (*missing, distance)


def test_drift_equals_a_plain_computation(spark):
    source = random.Random(3)
    text = lambda: source.choice([None, "a", "B", "é", "z,z", "\U0001f600", "￮", " a"])
    number = lambda low, high: source.choice([None, *range(low, high)])
    stocks = [(number(1, 9), number(-4, 30), number(-3, 12)) for _ in range(200)]
    brands = [(number(1, 40), text()) for _ in range(80)]
    files = {
        "landing/a/1/stocks.csv": [(number(3, 12), number(10, 50), None) for _ in range(40)],
        "landing/a/2/stocks.csv": [],
        "landing/a/1/brands.csv": [(number(1, 60), text()) for _ in range(30)],
        "landing/a/2/brands.csv": brands,
    }
    now = dt.datetime(2024, 1, 1)
    field = lambda v: "" if v is None else f'"{v}"' if isinstance(v, str) else str(v)
    lines = [(name, i + 1, line, now) for name, rows in files.items()
             for i, line in enumerate(["header", *(",".join(map(field, row)) for row in rows)])]
    lines += [("landing/a/3/stocks.csv", 1, "header", now), ("landing/a/3/stocks.csv", 2, "1,x,3", now), ("landing/a/3/other.csv", 1, "header", now)]
    landed = spark.createDataFrame(lines, "file_name string, line_no long, line string, landed_at timestamp")
    tables = {name: spark.createDataFrame({"bike_stocks": stocks, "bike_brands": brands}.get(name, []), schema) for name, schema in RETAIL_SCHEMAS.items()}

    found = {(r.file_name, r.column_name): r[2:] for r in landed_drop_drift(landed, tables).collect()}
    wanted = {}
    for name, rows in files.items():
        table, schema = (stocks, "bike_stocks") if "stocks" in name else (brands, "bike_brands")
        for i, column in enumerate(RETAIL_SCHEMAS[schema].fieldNames()):
            wanted[name, column] = expected([r[i] for r in rows], [r[i] for r in table])
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values), key
    assert all(found["landing/a/2/brands.csv", c][2] == 0 for c in ("brand_id", "brand_name"))


def test_running_total_over_many_ranges(spark, many_ranges):
    rows = [(g, i, (i * 7) % 5) for g in "ab" for i in range(2_000)]
    found = with_running_total(spark.createDataFrame(rows, "g string, i long, v long"), ["g"], ["i"], "v", "total").collect()
    assert {(r.g, r.i): r.total for r in found} == {(g, i): sum((k * 7) % 5 for k in range(i + 1)) for g, i, _ in rows}
