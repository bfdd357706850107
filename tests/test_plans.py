"""Physical plans: one scan per table for fused checks, no Python evaluation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from shelfcheck import jobs
from shelfcheck.plans import suite
from shelfcheck.tables import RETAIL_TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    """The formatted plan, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_suite_scans_each_table_once(spark, sf001):
    frames = jobs._suite_tables(spark, sf001)
    plan = executed_plan(suite.run_checks(frames, suite.RETAIL_SUITE, dt.datetime(2024, 7, 1)))
    for table in suite.SUITE_DATASETS:
        assert plan.count(f"{table}.parquet]") == 1, table


def test_reference_report_scans_each_table_once(spark, sf001):
    plan = executed_plan(jobs.check_reference(spark, sf001))
    for table in RETAIL_TABLES:
        assert plan.count(f"{table}.parquet]") == 1, table


BATCH_JOBS = [
    "product_popularity", "sales_summary", "store_customer_reach", "check_missing_count", "check_reference",
    "check_duplicate_count", "checks_report", "datasets_report", "scan_outcomes_from_logs",
    "landed_drop_quality_scan", "csv_scan_inferred", "check_status_history", "attributes_to_columns",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = executed_plan(jobs.check_failed_rows_condition(spark, sf001))
    assert "PushedFilters: [IsNotNull(quantity), LessThanOrEqual(quantity,0)]" in plan
    scan = executed_plan(jobs.line_amount(spark, sf001))
    assert "discount" not in scan.split("ReadSchema:")[1].split("\n")[0]
