"""Jobs over the orchestrator's run log: latest events and scan outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.operators.asof import with_latest_before
from shelfcheck.operators.running import in_ranges
from shelfcheck.plans.suite import RETAIL_SUITE, SCAN_ASSET
from shelfcheck.operators.checks import FAIL, NOT_EVALUATED, PASS

SUITE_CHECK_NAMES = tuple(c.name for c in RETAIL_SUITE)

# A scan log line: "<check name> [PASSED]", "[FAILED]" or "[NOT EVALUATED]",
# in any case, with surrounding white space.
OUTCOME_LINE = r"(?is)^\s*(.*?) \[(passed|failed|not evaluated)\]\s*\z"


def latest_asset_event(run_log: DataFrame, event_type: str = "ASSET_MATERIALIZATION") -> DataFrame:
    """Per asset, its event of ``event_type`` with the greatest storage_id.

    Storage order decides, not logged_at; repeated events share a storage_id.
    """
    events = run_log.where((F.col("event_type") == event_type) & F.col("asset_key").isNotNull())
    latest = F.max_by(F.struct("storage_id", "run_id", "logged_at"), "storage_id")
    return events.groupBy("asset_key").agg(latest.alias("e")).select(
        "asset_key", "e.storage_id", "e.run_id", "e.logged_at")


def outcome_lines(run_log: DataFrame, check_names: Sequence[str] = SUITE_CHECK_NAMES,
                  asset: str = SCAN_ASSET) -> DataFrame:
    """Scan log lines naming a suite check: run_id, check name key, verdict flags."""
    logs = run_log.where((F.col("event_type") == "LOG") & (F.col("asset_key") == asset))
    name = F.lower(F.regexp_extract("message", OUTCOME_LINE, 1))
    verdict = F.lower(F.regexp_extract("message", OUTCOME_LINE, 2))
    return (logs.select("run_id", name.alias("name_key"), verdict.alias("verdict"))
            .where(F.col("name_key").isin([n.lower() for n in check_names])))


def settle_outcomes(lines: DataFrame) -> DataFrame:
    """Per (run_id, name_key): whether any line said failed / passed."""
    return lines.groupBy("run_id", "name_key").agg(
        F.bool_or(F.col("verdict") == "failed").alias("any_failed"),
        F.bool_or(F.col("verdict") == "passed").alias("any_passed"))


def expected_checks(runs: DataFrame, check_names: Sequence[str] = SUITE_CHECK_NAMES) -> DataFrame:
    """Every (run, suite check) pair: each run row fans out to the fixed list."""
    names = F.array(*[F.lit(n) for n in check_names])
    return runs.select("run_id", F.explode(names).alias("check_name")).withColumn(
        "name_key", F.lower("check_name"))


def outcome_of(any_failed, any_passed):
    return (F.when(any_failed, F.lit(FAIL)).when(any_passed, F.lit(PASS))
            .otherwise(F.lit(NOT_EVALUATED)))


def scan_outcomes_from_logs(run_log: DataFrame, check_names: Sequence[str] = SUITE_CHECK_NAMES,
                            asset: str = SCAN_ASSET) -> DataFrame:
    """Outcome of every suite check in every scan run; a failure wins."""
    runs = run_log.where(F.col("asset_key") == asset).select("run_id").distinct()
    settled = settle_outcomes(outcome_lines(run_log, check_names, asset))
    return (expected_checks(runs, check_names).join(settled, ["run_id", "name_key"], "left")
            .select("run_id", "check_name",
                    outcome_of(F.coalesce("any_failed", F.lit(False)),
                               F.coalesce("any_passed", F.lit(False))).alias("outcome")))


def scan_results_history(results: DataFrame, asset: str = SCAN_ASSET) -> DataFrame:
    """Each check's recorded results in time order: the change since the last value, and for how many scans it has failed.

    Rows that share a result_id are copies and count once. Any outcome other
    than a failure, also one not evaluated, ends a run of failures. A long
    history is read in ranges of time; each passes on its last value and the
    failures it ends with.
    """
    check, time = ("dataset", "check_name"), ("scanned_at", "result_id")
    ranges = in_ranges(results.where(F.col("asset_key") == asset).dropDuplicates(["result_id"]), *check, *time)
    inside = Window.partitionBy("_range", *check).orderBy(*time)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failed = F.coalesce(F.col("outcome") == FAIL, F.lit(False))
    counted = (ranges.withColumn("last_value", F.last("value", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("failures", F.count_if(failed).over(so_far))
               .withColumn("settled", F.max(F.when(~failed, F.col("failures"))).over(so_far))
               .withColumn("streak", F.col("failures") - F.coalesce("settled", F.lit(0))))

    earlier = Window.partitionBy(*check).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = counted.groupBy("_range", *check).agg(
        F.max(F.when(F.col("value").isNotNull(), F.struct(*time, "value")))["value"].alias("value"),
        F.max(F.struct(*time, "streak", "settled")).alias("end"))
    # Up to the last range with a scan that did not fail, only the failures at that range's end still count.
    totals = ends.withColumn("before", F.coalesce(F.sum("end.streak").over(earlier), F.lit(0)))
    carried = totals.select(
        F.col("_range").alias("range"), *(F.col(c).alias(f"of_{c}") for c in check),
        F.last("value", ignorenulls=True).over(earlier).alias("carried_value"),
        (F.col("before") - F.coalesce(F.max(F.when(F.col("end.settled").isNotNull(), F.col("before"))).over(earlier), F.lit(0))).alias("carried_streak"))
    same = (F.col("_range") == F.col("range")) & F.col("dataset").eqNullSafe(F.col("of_dataset")) & F.col("check_name").eqNullSafe(F.col("of_check_name"))
    previous = F.coalesce("last_value", "carried_value")
    return counted.join(carried, same).select(
        "result_id", "run_id", *check, "scanned_at", "value", "outcome", previous.alias("previous_value"), (F.col("value") - previous).alias("change"),
        (F.col("streak") + F.when(F.col("settled").isNull(), F.col("carried_streak")).otherwise(0)).alias("failing_scans"))


def mart_gate_results(run_log: DataFrame, results: DataFrame, gate: str = "staging_gate") -> DataFrame:
    """The recorded results of every staging audit, and whether the audit held back its publish.

    An audit passes only with results that all pass. One without results was
    stopped by an error and gives one row that names just its run.
    """
    audits = run_log.where((F.col("asset_key") == gate) & F.col("run_id").isNotNull()).select("run_id").distinct()
    own = results.where(F.col("asset_key") == gate).dropDuplicates(["result_id"]).drop("asset_key")
    passed = F.bool_and(F.coalesce(F.col("outcome") == PASS, F.lit(False))).over(Window.partitionBy("run_id"))
    return audits.join(own, "run_id", "left").select(
        "run_id", "result_id", "dataset", "check_name", "value", "outcome", "scanned_at", (~passed).alias("publish_held"))


def production_provenance(run_log: DataFrame) -> DataFrame:
    """Per production build: the latest staging build stored before it, and whether that build's audit had passed by then.

    Storage order decides, not logged_at. ``gate`` is failed if the staging
    run's audit had failed, else passed if it had finished, else none.
    """
    built = run_log.where((F.col("event_type") == "ASSET_MATERIALIZATION") & F.col("asset_key").isin("staging_marts", "prod_marts"))
    builds = built.select("storage_id", "run_id", "asset_key", "logged_at").dropDuplicates(["storage_id"])
    staging = F.when(F.col("asset_key") == "staging_marts", F.struct("storage_id", "run_id"))
    production = with_latest_before(builds, "storage_id", staging, "staging").where(F.col("asset_key") == "prod_marts")
    audits = run_log.where(F.col("asset_key") == "staging_gate").groupBy(F.col("run_id").alias("staging_run_id")).agg(
        *[F.min(F.when(F.col("event_type") == event, F.col("storage_id"))).alias(name)
          for event, name in (("STEP_FAILURE", "failed"), ("ASSET_MATERIALIZATION", "passed"))])
    gate = (F.when(F.col("staging_storage_id").isNull(), F.lit(None)).when(F.col("failed") < F.col("storage_id"), F.lit("failed"))
            .when(F.col("passed") < F.col("storage_id"), F.lit("passed")).otherwise(F.lit("none")))
    return production.select(
        "storage_id", "run_id", F.col("logged_at").alias("published_at"), F.col("staging.storage_id").alias("staging_storage_id"),
        F.col("staging.run_id").alias("staging_run_id")).join(audits, "staging_run_id", "left").select(
        "storage_id", "run_id", "published_at", "staging_storage_id", "staging_run_id", gate.alias("gate"))


# Reference SQL (DuckDB dialect).

PRODUCTION_PROVENANCE_SQL = """
WITH log AS (SELECT DISTINCT ON (storage_id) * FROM run_log),
builds AS (SELECT * FROM log WHERE event_type = 'ASSET_MATERIALIZATION'),
matched AS (
    SELECT p.storage_id, p.run_id, p.logged_at, s.storage_id AS staging_storage_id, s.run_id AS staging_run_id
    FROM (SELECT * FROM builds WHERE asset_key = 'prod_marts') p
    ASOF LEFT JOIN (SELECT * FROM builds WHERE asset_key = 'staging_marts') s ON p.storage_id > s.storage_id
)
SELECT m.storage_id, m.run_id, m.logged_at AS published_at, m.staging_storage_id, m.staging_run_id,
       CASE WHEN m.staging_storage_id IS NULL THEN NULL
            WHEN bool_or(g.event_type = 'STEP_FAILURE') THEN 'failed'
            WHEN bool_or(g.event_type = 'ASSET_MATERIALIZATION') THEN 'passed' ELSE 'none' END AS gate
FROM matched m LEFT JOIN log g ON g.run_id = m.staging_run_id AND g.asset_key = 'staging_gate' AND g.storage_id < m.storage_id
GROUP BY m.storage_id, m.run_id, m.logged_at, m.staging_storage_id, m.staging_run_id
"""

SCAN_RESULTS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM scan_results WHERE asset_key = 'quality_scan'),
parts AS (
    SELECT *, count_if(outcome IS DISTINCT FROM 'fail') OVER w AS part,
           last_value(value IGNORE NULLS) OVER (
               PARTITION BY dataset, check_name ORDER BY scanned_at NULLS FIRST, result_id NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_value
    FROM r WINDOW w AS (PARTITION BY dataset, check_name ORDER BY scanned_at NULLS FIRST, result_id NULLS FIRST)
)
SELECT result_id, run_id, dataset, check_name, scanned_at, value, outcome, previous_value,
       value - previous_value AS change,
       count_if(outcome = 'fail') OVER (
           PARTITION BY dataset, check_name, part ORDER BY scanned_at NULLS FIRST, result_id NULLS FIRST) AS failing_scans
FROM parts
"""

MART_GATE_RESULTS_SQL = """
WITH audits AS (SELECT DISTINCT run_id FROM run_log WHERE asset_key = 'staging_gate' AND run_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM scan_results WHERE asset_key = 'staging_gate'),
passed AS (SELECT run_id FROM r GROUP BY run_id HAVING count(*) = count_if(outcome = 'pass'))
SELECT a.run_id, r.result_id, r.dataset, r.check_name, r.value, r.outcome, r.scanned_at,
       a.run_id NOT IN (SELECT run_id FROM passed WHERE run_id IS NOT NULL) AS publish_held
FROM audits a LEFT JOIN r ON r.run_id = a.run_id
"""

LATEST_ASSET_EVENT_SQL = """
SELECT asset_key, max(storage_id) AS storage_id,
       arg_max(run_id, storage_id) AS run_id, arg_max(logged_at, storage_id) AS logged_at
FROM run_log WHERE event_type = 'ASSET_MATERIALIZATION' AND asset_key IS NOT NULL
GROUP BY asset_key
"""

SCAN_OUTCOMES_FROM_LOGS_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM run_log WHERE asset_key = 'quality_scan'),
expected AS (
    SELECT run_id, unnest(['brands has rows', 'brand id present', 'brand name unique', 'stores has rows',
                           'store id present', 'store email valid', 'store phone valid', 'stock row count',
                           'stock store known', 'stock product known', 'stock never negative',
                           'product row count', 'customer phone present', 'shipped ahead of required']) AS check_name
    FROM runs
),
lines AS (
    SELECT run_id,
           lower(regexp_extract(message, '(?is)^\\s*(.*?) \\[(passed|failed|not evaluated)\\]\\s*$', 1)) AS name_key,
           lower(regexp_extract(message, '(?is)^\\s*(.*?) \\[(passed|failed|not evaluated)\\]\\s*$', 2)) AS verdict
    FROM run_log WHERE event_type = 'LOG' AND asset_key = 'quality_scan'
)
SELECT e.run_id, e.check_name,
       CASE WHEN bool_or(l.verdict = 'failed') THEN 'fail'
            WHEN bool_or(l.verdict = 'passed') THEN 'pass'
            ELSE 'not_evaluated' END AS outcome
FROM expected e
LEFT JOIN lines l ON l.run_id = e.run_id AND l.name_key = lower(e.check_name)
    AND l.verdict IN ('passed', 'failed', 'not evaluated')
GROUP BY e.run_id, e.check_name
"""
