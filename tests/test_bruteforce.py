"""Landed-file jobs against plain-Python versions of the same rules, on the real tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shelfcheck import jobs
from shelfcheck.tables import RETAIL_SCHEMAS
from tests import bruteforce as B
from tests.helpers import assert_same_rows, spark_rows

CUSTOMER_COLS = RETAIL_SCHEMAS["bike_customers"].fieldNames()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def landed(folder):
    return B.read_landed(folder)


def _dataset(name: str) -> str:
    return name.rsplit("/", 1)[1][: -len(".csv")]


def _typed(lines, schema, text_rule, strict=None, width=None):
    """(rows, file_ok) for the data lines of one file."""
    strict = schema.fieldNames() if strict is None else strict
    width = len(schema.fields) if width is None else width
    rows, ok = [], True
    for line_no, line in lines:
        if line_no == 1:
            continue
        fields = B.tokenize(line)
        if len(fields) > width:
            ok = False
        values = []
        for i, f in enumerate(schema.fields):
            text = text_rule(fields[i]) if i < len(fields) else None
            value, good = B.CONVERT[f.dataType.simpleString()](text)
            if f.name in strict and not good:
                ok = False
            values.append(value)
        rows.append((line_no, values))
    return rows, ok


def expected_scan(landed):
    schema = RETAIL_SCHEMAS["bike_customers"]
    out = []
    for name, lines in landed.items():
        if not name.endswith("/customers.csv"):
            continue
        header = len(B.tokenize(lines[0][1])) if lines and lines[0][0] == 1 else len(schema.fields)
        rows, ok = _typed(lines, schema, B.scan_text, strict=["customer_id"], width=header)
        if ok:
            out += [(name, n, *v) for n, v in rows]
    return out


def test_csv_scan_inferred_matches_plain_reader(spark, folder, landed):
    assert_same_rows(spark_rows(jobs.csv_scan_inferred(spark, folder)), expected_scan(landed))


def test_csv_bulk_load_matches_plain_reader(spark, folder, landed):
    schema = RETAIL_SCHEMAS["bike_orders"]
    expected = []
    for name, lines in landed.items():
        if name.endswith("/orders.csv"):
            rows, ok = _typed(lines, schema, B.load_text)
            if ok:
                expected += [(name, n, *v) for n, v in rows]
    got = spark_rows(jobs.csv_bulk_load(spark, folder))
    from tests.helpers import _norm
    assert_same_rows(got, [tuple(_norm(x) for x in r) for r in expected])


def test_raw_csv_load_report_matches_plain_reader(spark, folder, landed):
    drops = defaultdict(list)
    verdict = {}
    for name, lines in landed.items():
        ds = _dataset(name)
        drops[name.rsplit("/", 1)[0]].append(name)
        table = f"bike_{ds}"
        if table not in RETAIL_SCHEMAS:
            verdict[name] = False
            continue
        _, verdict[name] = _typed(lines, RETAIL_SCHEMAS[table], B.load_text)
    expected = []
    for drop, names in drops.items():
        status = "loaded" if all(verdict[n] for n in names) else "rejected"
        for n in names:
            expected.append((n, _dataset(n), sum(1 for ln, _ in landed[n] if ln > 1), status))
    assert_same_rows(spark_rows(jobs.raw_csv_load(spark, folder)), expected)


def test_drop_scan_matches_plain_reader(spark, folder, landed):
    by_drop = defaultdict(dict)
    for name in landed:
        by_drop[name.rsplit("/", 1)[0] + "/"][_dataset(name)] = name
    expected = []
    for drop, files in by_drop.items():
        for check, ds, schema, id_col, fails in (
            ("customer phone present", "customers", RETAIL_SCHEMAS["bike_customers"], "customer_id",
             lambda v: v[3] is None),
            ("shipped ahead of required", "orders", RETAIL_SCHEMAS["bike_orders"], "order_id",
             lambda v: v[5] is not None and v[4] is not None and v[5] < v[4]),
        ):
            value = None
            if ds in files:
                lines = landed[files[ds]]
                header = len(B.tokenize(lines[0][1])) if lines and lines[0][0] == 1 else len(schema.fields)
                strict_schema = schema
                rows, ok = _typed(lines, strict_schema, B.scan_text, strict=[id_col], width=header)
                if ok:
                    value = sum(1 for _, v in rows if fails(v))
            outcome = "not_evaluated" if value is None else ("pass" if value == 0 else "fail")
            expected.append((drop, check, value, outcome))
    assert_same_rows(spark_rows(jobs.landed_drop_quality_scan(spark, folder)), expected)
