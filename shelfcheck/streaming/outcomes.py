"""Per-run suite check outcomes maintained from the run log stream.

Each micro-batch reduces its log lines to facts per (run, check): whether a
line said FAILED and whether one said PASSED, plus the scan runs it saw.
Facts are appended; outcomes are the OR of all facts of a run and check.
OR is idempotent and order-free, so late lines, repeated events and
batches replayed after a failure all settle to the same outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.plans.runlog import SUITE_CHECK_NAMES, expected_checks, outcome_lines, outcome_of, settle_outcomes
from shelfcheck.plans.suite import SCAN_ASSET
from shelfcheck.sources.catalog import QUALITY, Warehouse

FACTS = "scan_outcome_facts"
RUNS = "scan_runs"


def fact_handler(wh: Warehouse, check_names=SUITE_CHECK_NAMES, asset: str = SCAN_ASSET):
    def handle(batch: DataFrame, _epoch: int) -> None:
        runs = batch.where(F.col("asset_key") == asset).select("run_id").distinct()
        facts = settle_outcomes(outcome_lines(batch, check_names, asset))
        wh.append(runs, QUALITY, RUNS)
        wh.append(facts, QUALITY, FACTS)
    return handle


def current_outcomes(wh: Warehouse, check_names=SUITE_CHECK_NAMES) -> DataFrame:
    """One row per (scan run, suite check) from the facts gathered so far."""
    runs = wh.table(QUALITY, RUNS).distinct()
    facts = wh.table(QUALITY, FACTS).groupBy("run_id", "name_key").agg(
        F.bool_or("any_failed").alias("any_failed"), F.bool_or("any_passed").alias("any_passed"))
    return (expected_checks(runs, check_names).join(facts, ["run_id", "name_key"], "left")
            .select("run_id", "check_name",
                    outcome_of(F.coalesce("any_failed", F.lit(False)),
                               F.coalesce("any_passed", F.lit(False))).alias("outcome")))
