"""Stage the marts, audit them, and publish them only when the audit passes."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.dates import ntz_literal
from shelfcheck.operators import checks as C
from shelfcheck.operators.checks import Check
from shelfcheck.plans.marts import product_popularity, sales_summary
from shelfcheck.sources.catalog import PROD, QUALITY, STAGING, Warehouse
from shelfcheck.sources.commits import CommittedTables

STAGED = {"t_product_popularity": "product_id", "t_sales_summary": "store_id"}
PUBLISHED = {"t_product_popularity": "prod_product_popularity", "t_sales_summary": "prod_sales_summary"}
GATE_RESULTS = "mart_gate_results"


def staging_marts_build(wh: Warehouse, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild both marts in staging from the typed tables; returns rows written."""
    marts = {
        "t_product_popularity": product_popularity(frames["bike_order_items"], frames["bike_products"],
                                                   ordered=False),
        "t_sales_summary": sales_summary(frames["bike_orders"], frames["bike_order_items"]),
    }
    for name, df in marts.items():
        wh.replace(df, STAGING, name)
    rows = [(name, wh.table(STAGING, name).count()) for name in marts]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def mart_suite() -> list[Check]:
    """Each staged mart is non-empty and its key is present and unique."""
    checks = []
    for table, key in STAGED.items():
        checks += [
            Check(table, f"{table} has rows", C.ROW_COUNT, op=">", bound=0),
            Check(table, f"{table} {key} present", C.MISSING_COUNT, (key,)),
            Check(table, f"{table} {key} unique", C.DUPLICATE_COUNT, (key,)),
        ]
    return checks


def staging_gate(wh: Warehouse, as_of: dt.datetime) -> tuple[bool, int]:
    """Audit the staged marts; record results; return (passed, failed checks).

    Any error while auditing fails the gate. Only the 6 result rows reach the
    driver.
    """
    checks = mart_suite()
    try:
        staged = {t: wh.table(STAGING, t) for t in STAGED}
        audit = uuid.uuid4().hex
        results = C.evaluate(staged, checks).withColumn("scanned_at", ntz_literal(as_of)).withColumn("audit_id", F.lit(audit))
        wh.append(results.drop("position"), QUALITY, GATE_RESULTS)
        rows = wh.table(QUALITY, GATE_RESULTS).where(F.col("audit_id") == audit).select("outcome").collect()
        failed = sum(1 for r in rows if r.outcome != C.PASS) + max(0, len(checks) - len(rows))
    except Exception:
        failed = len(checks)
    return failed == 0, failed


def gate_rows(wh: Warehouse, passed: bool, failed: int) -> DataFrame:
    return wh.spark.createDataFrame(
        [(t, passed, failed) for t in STAGED], "asset string, passed boolean, failed_checks int")


def publish_marts(wh: Warehouse, frames: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Stage, audit, and on a pass copy the audited staged tables to production.

    Both copies are written in full first; one commit record then makes
    production show them instead of the ones before, so it never holds one new
    table without the other, wherever the job stops. Until the first record
    the production tables count as absent.
    """
    staging_marts_build(wh, frames)
    passed, _ = staging_gate(wh, as_of)
    production, commit = CommittedTables(wh, PROD, latest_only=True), uuid.uuid4().hex
    if passed:
        for staged, published in PUBLISHED.items():
            audited = wh.table(STAGING, staged)
            production.create(published, audited.schema)
            production.write(audited, published, commit)
        production.record(commit)
    present = production.count() > 0
    rows = [(published, passed, wh.table(PROD, published).count() if present else None) for published in PUBLISHED.values()]
    return wh.spark.createDataFrame(rows, "table_name string, published boolean, row_count bigint")
