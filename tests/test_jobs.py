"""Jobs that write tables or samples, and jobs without a fixed result."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from shelfcheck import jobs
from shelfcheck.plans import marts, suite
from shelfcheck.tables import read_tables
from tests.helpers import assert_same_rows, spark_rows


def test_table_scan_returns_rows_unchanged(spark, sf001):
    got = jobs.table_scan(spark, sf001)
    want = spark.read.parquet(f"{sf001}/bike_orders.parquet")
    assert got.schema == want.schema
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert spark.table("bike_orders").count() == want.count()


def test_materialize_and_staging_match_marts(spark, sf001):
    t = read_tables(spark, sf001, "bike_orders", "bike_order_items", "bike_products")
    summary = marts.sales_summary(t["bike_orders"], t["bike_order_items"])
    assert_same_rows(spark_rows(jobs.materialize_table(spark, sf001)), spark_rows(summary))
    counts = {r.table_name: r.row_count for r in jobs.staging_marts_build(spark, sf001).collect()}
    assert counts == {"t_sales_summary": summary.count(),
                      "t_product_popularity": marts.product_popularity(t["bike_order_items"],
                                                                       t["bike_products"]).count()}


def test_gate_and_publish_on_given_tables(spark, sf001):
    gate = {r.asset: (r.passed, r.failed_checks) for r in jobs.staging_gate(spark, sf001).collect()}
    assert set(gate) == {"t_product_popularity", "t_sales_summary"}
    assert len(set(gate.values())) == 1
    passed = next(iter(gate.values()))[0]
    published = jobs.publish_marts(spark, sf001).collect()
    assert all(r.published == passed for r in published)
    if not passed:
        assert all(r.row_count is None for r in published)


def test_failed_row_samples_are_distinct_failing_rows(spark, sf001):
    sample = jobs.failed_row_samples(spark, sf001)
    customers = spark.read.parquet(f"{sf001}/bike_customers.parquet")
    failing = customers.where(F.col("phone").isNull()).count()
    assert sample.count() == min(100, failing)
    assert sample.where(F.col("phone").isNotNull()).count() == 0
    assert {r.failed_check for r in sample.select("failed_check").distinct().collect()} == {"customer phone present"}


def test_csv_sink_writes_failing_checks(spark, sf001):
    out = jobs.failed_rows_csv_sink(spark, sf001).collect()
    scan = jobs.quality_scan(spark, sf001).collect()
    failing = {r.check_name for r in scan if r.outcome == "fail"}
    sampled = {c.name for c in suite.sampled_checks() if c.name in failing}
    assert len(out) == len(sampled)
    shipped = next(r for r in out if r.dataset == "bike_orders")
    early = next(r for r in scan if r.check_name == "shipped ahead of required")
    assert shipped.rows_written == early.value and shipped.columns == 3
    assert all(r.rows_written <= 100 for r in out if r.dataset != "bike_orders")


def test_check_attributes_follow_suite(spark, sf001):
    rows = jobs.check_attributes(spark, sf001).collect()
    assert [(r.dataset, r.check_name, r.weight) for r in rows] == [
        (c.dataset, c.name, c.weight) for c in suite.RETAIL_SUITE]
    assert [r.data_quality_dimension[0] for r in rows][:5] == ["Completeness"] * 5


def test_value_anomalies_match_pandas(spark, sf001):
    got = jobs.check_value_anomalies(spark, sf001).toPandas()
    for _, hist in got.sort_values("record_created").groupby(["workspace", "check_id"]):
        values = hist["value"].tolist()
        for i, row in enumerate(hist.itertuples()):
            prior = pd.Series([v for v in values[:i] if v == v and v is not None], dtype=float)
            assert row.history_points == len(prior)
            if len(prior) >= 5 and row.value == row.value and prior.std() > 0:
                z = (row.value - prior.mean()) / prior.std()
                assert row.is_anomaly == (abs(z) > 3)
