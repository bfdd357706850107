"""Metadata-page jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from shelfcheck import jobs
from shelfcheck.plans.reports import attribute_column_names
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def pages(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    first_fetch, seen, out = {}, set(), []
    for r in rows:
        first_fetch[r["export_id"]] = min(first_fetch.get(r["export_id"], r["fetched_at"]), r["fetched_at"])
        if (r["export_id"], r["page"]) in seen:
            continue
        seen.add((r["export_id"], r["page"]))
        out.append(r)
    return out, first_fetch


def records(folder, table):
    ps, first = pages(folder, table)
    recs = []
    for p in ps:
        for pos, rec in enumerate(p["content"] or []):
            recs.append({**rec, "_ws": p["workspace"], "_export": p["export_id"], "_fetched": p["fetched_at"],
                         "_page": p["page"], "_pos": pos})
    return recs, first


def cut(v, n=500):
    return None if v is None else v[:n]


def unwrap(raw):
    if raw is None:
        return None
    try:
        value = json.loads(raw)
    except ValueError:
        return raw
    if isinstance(value, dict):
        for key in ("value", "valueLabel"):
            if key in value:
                v = value[key]
                if v is None or isinstance(v, str):
                    return v
                return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return raw


def attrs_of(rec) -> dict:
    a = rec.get("attributes")
    return dict(a) if a else {}


def test_checks_report_matches_plain_flattening(spark, folder):
    recs, first = records(folder, "dq_check_pages")
    keys = sorted({k for r in recs for k in attrs_of(r)})
    columns = attribute_column_names(keys)
    expected = []
    for r in recs:
        ds = (r.get("datasets") or [None])[0] or {}
        owner = r.get("owner")
        a = attrs_of(r)
        cells = []
        for name, ks in columns.items():
            hit = next((k for k in ks if k in a), None)
            cells.append(cut(a[hit]) if hit is not None else None)
        expected.append(tuple(cut(v) for v in (
            first[r["_export"]].strftime("%Y-%m-%d %H:%M:%S"), r["id"], r["name"], r["evaluationStatus"],
            r["definition"], r["cloudUrl"], r["column"], r["group"], unwrap(r["lastCheckResultValue"]),
            r["lastCheckRunTime"], None if r["incidents"] is None else str(r["incidents"]), r["createdAt"],
            ds.get("id"), ds.get("name"), ds.get("cloudUrl"),
            "" if owner is None else f"{owner.get('firstName') or ''} {owner.get('lastName') or ''}",
            "" if owner is None else owner.get("email") or "")) + tuple(cells))
    got = jobs.checks_report(spark, folder)
    assert got.columns[17:] == list(columns)
    assert_same_rows(spark_rows(got), expected)


def test_stringify_matches_plain_json(spark, folder):
    recs, _ = records(folder, "dq_check_pages")

    def js(v):
        if v is None:
            return None
        if isinstance(v, dict):
            v = {k: x for k, x in v.items() if x is not None}
        elif isinstance(v, list) and v and isinstance(v[0], dict):
            v = [{k: x for k, x in e.items() if x is not None} for e in v]
        return cut(json.dumps(v, separators=(",", ":"), ensure_ascii=False))

    expected = [(r["_export"], r["id"], cut(r["definition"]), js(r["datasets"]), js(r["owner"]),
                 js(dict(r["attributes"])) if r["attributes"] is not None else None,
                 None if r["incidents"] is None else str(r["incidents"])) for r in recs]
    assert_same_rows(spark_rows(jobs.stringify_truncate(spark, folder)), expected)


def test_slugs_and_restore_match_plain_regex(spark, folder):
    recs, first = records(folder, "dq_check_pages")
    exports = defaultdict(dict)
    for r in recs:
        exports[r["_ws"]][r["_export"]] = first[r["_export"]]
    latest = {ws: max(e, key=lambda x: e[x]) for ws, e in exports.items()}
    expected = []
    for r in recs:
        if latest[r["_ws"]] != r["_export"]:
            continue
        ds = (r.get("datasets") or [None])[0]
        slug = None
        if r["name"] is not None and ds is not None and ds.get("name") is not None:
            slug = regex.sub(r"[^\p{L}\p{Nd}_]+", "_", f"quality_scan_{r['name']} for checks for {ds['name']}")
        expected.append((r["_ws"], r["id"], slug))
    assert_same_rows(spark_rows(jobs.check_name_slug(spark, folder)), expected)

    restored = []
    for slug in {s for _, _, s in expected if s is not None}:
        rest = slug[len("quality_scan_"):] if slug.startswith("quality_scan_") else slug
        tail = "_for_checks_for_"
        if tail in rest:
            head, table = rest[: rest.rindex(tail)], rest[rest.rindex(tail) + len(tail):]
        else:
            head, table = rest, None
        restored.append((slug, head.replace("_", " ").strip(" "), table))
    assert_same_rows(spark_rows(jobs.check_name_restore(spark, folder)), restored)


def test_url_lookup_matches_plain_map(spark, folder):
    recs, first = records(folder, "dq_dataset_pages")
    ws = "ws000-retail"
    mine = {r["_export"]: first[r["_export"]] for r in recs if r["_ws"] == ws}
    latest = max(mine, key=lambda e: mine[e]) if mine else None
    urls = {}
    for r in sorted((r for r in recs if r["_export"] == latest and r["name"] is not None),
                    key=lambda r: (r["_page"], r["_pos"])):
        urls[r["name"].lower()] = r["cloudUrl"]
    scan = jobs.quality_scan(spark, folder).select("dataset", "check_name").collect()
    expected = [(s.dataset, s.check_name, urls.get(s.dataset.lower())) for s in scan]
    assert_same_rows(spark_rows(jobs.check_url_lookup(spark, folder)), expected)


def test_schema_evolution_matches_plain_replay(spark, folder):
    recs, first = records(folder, "dq_check_pages")
    base = ["record_created", "check_id", "check_name", "check_status", "check_definition", "check_url",
            "check_column", "check_group", "lastCheckResultValue", "lastCheckRunTime", "incidents", "createdAt",
            "dataset_id", "dataset_name", "dataset_url", "check_owner", "owner_email"]
    keys = defaultdict(set)
    for r in recs:
        keys[r["_export"]] |= set(attrs_of(r))
    table, seen = [], {}
    for export in sorted(first, key=lambda e: (first[e], e)):
        snapshot = base + list(attribute_column_names(keys[export]))
        for c in snapshot:
            if c.lower() not in {t.lower() for t in table}:
                table.append(c)
                seen[c] = first[export].strftime("%Y-%m-%d %H:%M:%S")
    expected = [(c, i + 1, seen[c]) for i, c in enumerate(table)]
    assert_same_rows(spark_rows(jobs.report_schema_evolution(spark, folder)), expected)
    export_rows = spark_rows(jobs.report_export(spark, folder))
    counts = defaultdict(int)
    for r in recs:
        counts[r["_export"]] += 1
    got_checks = {r[1]: r for r in export_rows if r[0] == "checks_report"}
    assert {e: r[3] for e, r in got_checks.items()} == {e: counts.get(e, 0) for e in first}
    assert max(r[4] for r in got_checks.values()) == len(table)


def test_approx_customers_within_five_percent(spark, folder):
    exact = {r.store_id: r.customers for r in jobs.store_customer_reach(spark, folder).collect()}
    for r in jobs.approx_distinct_customers_by_store(spark, folder).collect():
        assert abs(r.approx_customers - exact[r.store_id]) <= 0.05 * exact[r.store_id]
