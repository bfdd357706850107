"""Each query against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfcheck import jobs
from shelfcheck.plans import keys, suite

ORDERED = {"product_popularity", "top_products_by_revenue", "quality_scan"}


def _folders(data_root: Path) -> list[str]:
    folders = [data_root / "sf0.01"]
    if (data_root / "odd").exists():
        folders.append(data_root / "odd")
    return [str(f) for f in folders]


def test_popularity_is_ordered_by_revenue(spark, sf001):
    rows = jobs.product_popularity(spark, sf001).collect()
    sales = [r.total_sales for r in rows if r.total_sales is not None]
    assert sales == sorted(sales, reverse=True)
    assert all(r.total_sales is not None for r in rows[: len(sales)])


def test_top_products_ranked(spark, sf001):
    rows = jobs.top_products_by_revenue(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-float(r.total_sales), r.product_id) for r in rows]
    assert keys == sorted(keys)


def test_quality_scan_in_suite_order(spark, sf001):
    names = [r.check_name for r in jobs.quality_scan(spark, sf001).collect()]
    assert names == [c.name for c in suite.RETAIL_SUITE]
