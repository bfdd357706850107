"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

These are the entry points a scheduler (or the command line, see
``python -m shelfcheck``) calls. Each reads only the tables it needs from
``tables_dir`` and hands them to the library functions. Jobs that write
tables or files use an isolated warehouse below the cluster's shared
checkpoint folder, so repeated runs never see each other's output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.slugs import check_slug
from shelfcheck.operators.hierarchy import management_chain
from shelfcheck.plans import analysis as A
from shelfcheck.plans import drift as D
from shelfcheck.plans import export as X
from shelfcheck.plans import history as H
from shelfcheck.plans import keys as K
from shelfcheck.plans import loading as LD
from shelfcheck.plans import marts as M
from shelfcheck.plans import publish as PB
from shelfcheck.plans import quality as Q
from shelfcheck.plans import reports as R
from shelfcheck.plans import runlog as RL
from shelfcheck.plans import suite as S
from shelfcheck.sources import catalog as CAT
from shelfcheck.sources import landed as L
from shelfcheck.sources import pages as P
from shelfcheck.sources.sinks import failed_rows_csv_sink as write_samples
from shelfcheck.tables import RETAIL_TABLES, read_table, read_tables, table_path

# Scan time used when a job is run without one: the end of the order history.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1)


def _retail(spark: SparkSession, tables_dir: str, names=RETAIL_TABLES) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, *names)


# Marts and joins ------------------------------------------------------------

def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and revenue per catalogue product, highest revenue first."""
    t = _retail(spark, tables_dir, ("bike_order_items", "bike_products"))
    return M.product_popularity(t["bike_order_items"], t["bike_products"])


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean order value, and order and customer counts per store."""
    t = _retail(spark, tables_dir, ("bike_orders", "bike_order_items"))
    return M.sales_summary(t["bike_orders"], t["bike_order_items"])


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first order and later month: customers who came back, and their spending."""
    return A.customer_cohort_retention(*_retail(spark, tables_dir, ("bike_orders", "bike_order_items")).values())


def monthly_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, orders and customers by month, store, brand and category at every level of detail."""
    return A.monthly_sales_cube(*_retail(spark, tables_dir, ("bike_orders", "bike_order_items", "bike_products")).values())


def staff_team_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own and team sales of every staff member, to compare managers at any level."""
    return A.staff_team_sales(*_retail(spark, tables_dir, ("bike_staffs", "bike_orders", "bike_order_items")).values())


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that each store's stock of a product lasts at the rate of the last 90 days, to see what to reorder."""
    return A.stock_cover(*_retail(spark, tables_dir, ("bike_stocks", "bike_orders", "bike_order_items")).values(), DEFAULT_AS_OF.date())


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per store: forecasts for the next eight weeks, and for the last eight beside what was sold."""
    return A.sales_forecast(*_retail(spark, tables_dir, ("bike_orders", "bike_order_items")).values(), DEFAULT_AS_OF.date())


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, ranked 1..k."""
    return M.top_products_by_revenue(product_popularity(spark, tables_dir), k)


def store_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: exact distinct orders and customers, and revenue."""
    t = _retail(spark, tables_dir, ("bike_orders", "bike_order_items"))
    return M.store_customer_reach(t["bike_orders"], t["bike_order_items"])


def approx_distinct_customers_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: order rows and an estimate (1% standard error) of distinct customers."""
    return M.approx_distinct_customers_by_store(read_table(spark, tables_dir, "bike_orders"))


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with its amount, unit price times quantity."""
    return M.line_amounts(read_table(spark, tables_dir, "bike_order_items"))


def product_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their catalogue products."""
    t = _retail(spark, tables_dir, ("bike_order_items", "bike_products"))
    return M.product_sales_lines(t["bike_order_items"], t["bike_products"])


def orders_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to their lines, keeping orders without lines."""
    t = _retail(spark, tables_dir, ("bike_orders", "bike_order_items"))
    return M.orders_with_lines(t["bike_orders"], t["bike_order_items"])


# Checks -----------------------------------------------------------------------

def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per typed retail table; an empty table fails."""
    return Q.check_row_count(_retail(spark, tables_dir))


def check_missing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every column of every typed retail table."""
    return Q.check_missing_count(_retail(spark, tables_dir))


def check_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the key columns of each retail table."""
    return Q.check_duplicate_count(_retail(spark, tables_dir))


def check_invalid_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null emails off the suite's email format, per contact table."""
    return Q.check_invalid_email(_retail(spark, tables_dir, Q.CONTACT_TABLES))


def check_invalid_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null phone numbers off the suite's phone format, per contact table."""
    return Q.check_invalid_phone(_retail(spark, tables_dir, Q.CONTACT_TABLES))


def check_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum of quantity and price columns against a lower bound of zero."""
    return Q.check_min(_retail(spark, tables_dir, ("bike_stocks", "bike_order_items", "bike_products")))


def check_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose key is missing from the referenced table, per reference."""
    return Q.check_reference(_retail(spark, tables_dir))


def check_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count, missing-count and minimum metrics turned into outcomes."""
    return Q.check_thresholds(_retail(spark, tables_dir))


def check_row_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows split into those whose product is known and those whose is not."""
    return Q.check_row_split(_retail(spark, tables_dir, ("bike_stocks", "bike_products")))


def check_failed_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders returned by the failed-row queries, tagged with the check."""
    return Q.check_failed_rows_query(spark, _retail(spark, tables_dir, ("bike_orders",)))


def check_failed_rows_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with a quantity of zero or less."""
    return Q.check_failed_rows_condition(read_table(spark, tables_dir, "bike_order_items"))


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest order date and run-log time against one day."""
    frames = {"bike_orders": read_table(spark, tables_dir, "bike_orders"),
              "run_log": read_table(spark, tables_dir, "run_log")}
    return Q.check_freshness(frames)


def customers_metric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All counts and validity metrics of the customers table in one pass."""
    return Q.customers_metric_profile(read_table(spark, tables_dir, "bike_customers"))


def brand_name_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand names held by more than one row."""
    return Q.brand_name_frequency(read_table(spark, tables_dir, "bike_brands"))


def orders_shipped_after_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders shipped after their required date, with the delay."""
    return Q.orders_shipped_after_required(read_table(spark, tables_dir, "bike_orders"))


def customers_without_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with neither phone nor email."""
    return Q.customers_without_contact(read_table(spark, tables_dir, "bike_customers"))


def email_format_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer email flagged valid or not."""
    return Q.email_format_flags(read_table(spark, tables_dir, "bike_customers"))


def phone_format_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer phone number flagged valid or not."""
    return Q.phone_format_flags(read_table(spark, tables_dir, "bike_customers"))


def stock_orphan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows whose product is missing from the catalogue."""
    t = _retail(spark, tables_dir, ("bike_stocks", "bike_products"))
    return Q.stock_orphan_products(t["bike_stocks"], t["bike_products"])


def stock_known_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows whose store exists, each once."""
    t = _retail(spark, tables_dir, ("bike_stocks", "bike_stores"))
    return Q.stock_known_stores(t["bike_stocks"], t["bike_stores"])


def staff_management_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every staff member: levels to the top manager, the top, and broken chains."""
    return management_chain(read_table(spark, tables_dir, "bike_staffs"))


# The retail suite -------------------------------------------------------------

def _suite_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return _retail(spark, tables_dir, S.SUITE_DATASETS)


def run_quality_scan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     wh: CAT.Warehouse | None = None, sample_root: str | None = None) -> DataFrame:
    """Scan, record the results, and write samples of the failing checks.

    The scan's 14 result rows are written to ``quality.scan_results`` with a
    fresh ``scan_id``. The names of failing checks are observed during that
    write (they alone reach the driver) to pick which samples to write.
    Returns the recorded results of this scan.
    """
    wh = wh or CAT.Warehouse.isolated(spark, "quality_scan")
    frames = _suite_tables(spark, tables_dir)
    scan_id = uuid.uuid4().hex
    failed = Observation(f"failed_checks_{scan_id}")
    results = (S.run_checks(frames, S.RETAIL_SUITE, as_of).withColumn("scan_id", F.lit(scan_id))
               .observe(failed, F.collect_set(F.when(F.col("outcome") == "fail", F.col("check_name")))
                        .alias("names")))
    wh.append(results, CAT.QUALITY, "scan_results")
    scanned = wh.table(CAT.QUALITY, "scan_results").where(F.col("scan_id") == scan_id)
    failing = set(failed.get["names"])
    write_failed_samples(spark, frames, failing, as_of, sample_root or f"{wh.root}/samples")
    return scanned


def write_failed_samples(spark: SparkSession, frames, failing: set[str], as_of: dt.datetime, root: str) -> DataFrame:
    """Write the samples of the failing checks into folders named by check slug."""
    checks = [c for c in S.sampled_checks() if c.name in failing]
    if not checks:
        return spark.createDataFrame([], "dataset string, check_slug string, rows_written bigint, columns int")
    named = spark.createDataFrame([(c.dataset, c.name) for c in checks], "dataset string, name string")
    slugs = {(r.dataset, r.name): r.slug for r in named.select(
        "dataset", "name", check_slug(S.SCAN_ASSET, F.col("name"), F.col("dataset")).alias("slug")).collect()}
    samples = [(c.dataset, slugs[(c.dataset, c.name)], S.failed_row_sample(frames, c, as_of)) for c in checks]
    return write_samples(spark, root, samples)


def quality_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-check retail suite: one result row per check; failing checks' samples are written."""
    scanned = run_quality_scan(spark, tables_dir)
    return scanned.orderBy("position").select(*S.SCAN_RESULT_COLUMNS)


def check_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared attributes of each suite check."""
    scanned = S.run_checks(_suite_tables(spark, tables_dir), S.RETAIL_SUITE, DEFAULT_AS_OF)
    return (S.attach_attributes(scanned.select("position", "dataset", "check_name", "weight"))
            .orderBy("position")
            .select("dataset", "check_name", "pipeline_stage", "data_quality_dimension", "data_domain", "weight"))


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of the retail suite and whether every check passed."""
    return S.scan_summary(S.quality_scan(_suite_tables(spark, tables_dir), DEFAULT_AS_OF))


def failed_row_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 customers failing the phone check, stamped with check and time.

    All orders shipped ahead of their required date get the same stamps and go to ``quality.shipped_ahead_rows``.
    """
    frames = _suite_tables(spark, tables_dir)
    phone, ahead = (next(c for c in S.RETAIL_SUITE if c.name == name) for name in ("customer phone present", "shipped ahead of required"))
    wh = CAT.Warehouse.isolated(spark, "failed_row_samples")
    wh.replace(S.failed_row_sample(frames, ahead, DEFAULT_AS_OF), CAT.QUALITY, "shipped_ahead_rows")
    return S.failed_row_sample(frames, phone, DEFAULT_AS_OF)


def landed_drop_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and column: how far its values have drifted from the rows loaded so far."""
    return D.landed_drop_drift(read_table(spark, tables_dir, "landed_files"), _retail(spark, tables_dir))


def failed_rows_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write samples of all failing suite checks twice; the second run replaces the first."""
    wh = CAT.Warehouse.isolated(spark, "failed_rows_csv_sink")
    frames = _suite_tables(spark, tables_dir)
    results = S.quality_scan(frames, DEFAULT_AS_OF)
    failing = {r.check_name for r in results.where(F.col("outcome") == "fail").select("check_name").collect()}
    root = f"{wh.root}/samples"
    write_failed_samples(spark, frames, failing, DEFAULT_AS_OF, root)
    return write_failed_samples(spark, frames, failing, DEFAULT_AS_OF, root)


def check_url_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suite result with its dataset's URL from the latest metadata export."""
    results = S.quality_scan(_suite_tables(spark, tables_dir), DEFAULT_AS_OF)
    return R.check_url_lookup(results, read_table(spark, tables_dir, "dq_dataset_pages"))


# Catalog, staging and publishing ---------------------------------------------

def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the typed tables in ``raw`` (the default namespace) and read one."""
    wh = CAT.Warehouse(spark, spark.conf.get("spark.sql.warehouse.dir"))
    for name in RETAIL_TABLES:
        wh.register(CAT.RAW, name, table_path(tables_dir, name))
    spark.catalog.setCurrentDatabase(wh.database(CAT.RAW))
    return spark.table("raw.bike_orders")


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales summary rebuilt twice into staging; the table's contents afterwards."""
    wh = CAT.Warehouse.isolated(spark, "materialize_table")
    t = _retail(spark, tables_dir, ("bike_orders", "bike_order_items"))
    for _ in range(2):
        wh.replace(M.sales_summary(t["bike_orders"], t["bike_order_items"]), CAT.STAGING, "t_sales_summary")
    return wh.table(CAT.STAGING, "t_sales_summary")


def staging_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both marts rebuilt into staging; rows written per table."""
    wh = CAT.Warehouse.isolated(spark, "staging_marts_build")
    return PB.staging_marts_build(wh, _retail(spark, tables_dir))


def staging_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged marts audited; one shared verdict for both."""
    wh = CAT.Warehouse.isolated(spark, "staging_gate")
    PB.staging_marts_build(wh, _retail(spark, tables_dir))
    passed, failed = PB.staging_gate(wh, DEFAULT_AS_OF)
    return PB.gate_rows(wh, passed, failed)


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, audit, and publish both marts only on a pass; per production table."""
    wh = CAT.Warehouse.isolated(spark, "publish_marts")
    return PB.publish_marts(wh, _retail(spark, tables_dir), DEFAULT_AS_OF)


# Landed CSV drops ---------------------------------------------------------------

def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customers files read as the quality scan reads them; unreadable ones are named in ``landed_bad_files``."""
    rows, unreadable = L.csv_scan_inferred(read_table(spark, tables_dir, "landed_files"), LD.SCAN_CUSTOMERS_SCHEMA)
    LD.report_bad_files(CAT.Warehouse.isolated(spark, "csv_scan_inferred"), unreadable, "quality scan", uuid.uuid4().hex)
    return rows


def csv_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders files appended by position; rows of the files that converted."""
    wh = CAT.Warehouse.isolated(spark, "csv_bulk_load")
    rows, _ = LD.csv_bulk_load(wh, read_table(spark, tables_dir, "landed_files"))
    return rows


def raw_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed drop loaded into the typed tables, whole or not at all; per file."""
    wh = CAT.Warehouse.isolated(spark, "raw_csv_load")
    return LD.raw_csv_load(wh, read_table(spark, tables_dir, "landed_files"))


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed or announced file: whether its drop waits, was loaded or rejected, and which row or value was bad."""
    return LD.load_manifest(read_table(spark, tables_dir, "landed_files"), read_table(spark, tables_dir, "drop_announcements"))


def parse_date_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates of landed orders lines parsed from any accepted format."""
    from shelfcheck.functions.dates import parse_date_auto as parse
    lines = L.landed_lines(L.files_of(read_table(spark, tables_dir, "landed_files"), "orders"))
    fields = L.split_fields(F.col("text"))
    raw = F.get(fields, 3)
    return (lines.where((F.col("line_no") > 1) & (F.size(fields) >= 4))
            .select("file_name", "line_no", raw.alias("raw_text"), parse(raw).alias("order_date")))


def landed_drop_quality_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and order suite checks on each landed drop before loading."""
    return LD.landed_drop_quality_scan(read_table(spark, tables_dir, "landed_files"))


# Metadata pages and reports -----------------------------------------------------

def _check_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.records(read_table(spark, tables_dir, "dq_check_pages"))


def json_pages_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check record per metadata export."""
    return _check_records(spark, tables_dir)


def dataset_pages_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset record per metadata export."""
    return P.records(read_table(spark, tables_dir, "dq_dataset_pages"))


def dataset_source_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasource name and type of every dataset record."""
    return R.dataset_source_fields(read_table(spark, tables_dir, "dq_dataset_pages"))


def check_first_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, name and URL of each check record's first dataset."""
    return R.check_first_dataset(_check_records(spark, tables_dir))


def check_result_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check record's last result value unwrapped to text."""
    return R.check_result_value(_check_records(spark, tables_dir))


def check_owner_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner display name and email of each check record."""
    return R.check_owner_fields(_check_records(spark, tables_dir))


def attributes_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check record's attributes spread into one column per key."""
    return R.attributes_to_columns(_check_records(spark, tables_dir))


def stringify_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check record fields, nested ones included, as text cut to 500 characters."""
    return R.stringify_check_fields(_check_records(spark, tables_dir))


def datasets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset records of every export as an all-text report."""
    return R.datasets_report(read_table(spark, tables_dir, "dq_dataset_pages"))


def checks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check records of every export as an all-text report with attribute columns."""
    return R.checks_report(read_table(spark, tables_dir, "dq_check_pages"))


def export_snapshot_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot time and page count of every metadata export."""
    return R.export_snapshot_times(read_table(spark, tables_dir, "dq_dataset_pages"),
                                   read_table(spark, tables_dir, "dq_check_pages"))


def dataset_health_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export and dataset: checks counted by status."""
    return R.dataset_health_by_export(_check_records(spark, tables_dir))


def dataset_links_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of the retail datasets from each workspace's latest export."""
    return R.dataset_links_export(read_table(spark, tables_dir, "dq_dataset_pages"))


def check_name_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-folder identifiers of the checks of each workspace's latest export."""
    return R.check_name_slugs(read_table(spark, tables_dir, "dq_check_pages"))


def check_name_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check name and table recovered from each check identifier."""
    return R.check_name_restore(check_name_slug(spark, tables_dir))


def check_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each check's status changes across exports."""
    return H.check_status_history(read_table(spark, tables_dir, "dq_check_pages"))


def check_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check result values unusual against the check's own history."""
    return H.check_value_anomalies(read_table(spark, tables_dir, "dq_check_pages"))


def report_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset-report snapshots appended export by export; the table afterwards."""
    wh = CAT.Warehouse.isolated(spark, "report_append")
    X.export_datasets(wh, read_table(spark, tables_dir, "dq_dataset_pages"))
    return X.report_rows(wh, X.DATASETS_REPORT)


def report_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the checks report table as they grew, with first appearance."""
    wh = CAT.Warehouse.isolated(spark, "report_schema_evolution")
    _, growth = X.export_checks(wh, read_table(spark, tables_dir, "dq_check_pages"))
    return spark.createDataFrame(growth, "column_name string, ordinal int, first_record_created string")


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export appended to both report tables; one row per report and export."""
    wh = CAT.Warehouse.isolated(spark, "report_export")
    return X.report_export(wh, read_table(spark, tables_dir, "dq_dataset_pages"),
                           read_table(spark, tables_dir, "dq_check_pages"))


# Run log -------------------------------------------------------------------------

def latest_asset_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's latest materialization in storage order."""
    return RL.latest_asset_event(read_table(spark, tables_dir, "run_log"))


def scan_results_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of every suite check over all recorded scans: change in value, scans failed in a row."""
    return RL.scan_results_history(read_table(spark, tables_dir, "scan_results"))


def mart_gate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded results of each staging audit, to trace why a publish was held back."""
    return RL.mart_gate_results(read_table(spark, tables_dir, "run_log"), read_table(spark, tables_dir, "scan_results"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share orders, with how much more often than by chance."""
    return M.products_bought_together(read_table(spark, tables_dir, "bike_order_items"))


def scan_outcomes_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suite check's outcome per scan run, recovered from log lines."""
    return RL.scan_outcomes_from_logs(read_table(spark, tables_dir, "run_log"))



# Streams ------------------------------------------------------------------------

def _stream_of(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None):
    from shelfcheck.streaming.common import read_stream
    path = table_path(tables_dir, name)
    return read_stream(spark, path, spark.read.parquet(path).schema, max_files)


def staging_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One production run request per staging materialization, read as a stream."""
    from shelfcheck.streaming import sensor
    from shelfcheck.streaming.common import run_available
    wh = CAT.Warehouse.isolated(spark, "staging_sensor")
    events = sensor.staging_materializations(_stream_of(spark, tables_dir, "run_log"))
    run_available(events, sensor.request_handler(wh), f"{wh.root}/checkpoints/sensor")
    return wh.table(CAT.QUALITY, sensor.REQUESTS)


def check_outcome_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run suite check outcomes maintained from the run log read as a stream."""
    from shelfcheck.streaming import outcomes
    from shelfcheck.streaming.common import run_available
    wh = CAT.Warehouse.isolated(spark, "check_outcome_stream")
    run_available(_stream_of(spark, tables_dir, "run_log"), outcomes.fact_handler(wh),
                  f"{wh.root}/checkpoints/outcomes")
    return outcomes.current_outcomes(wh)


def product_popularity_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity mart upserted while order lines stream in."""
    from shelfcheck.streaming import incremental
    from shelfcheck.streaming.common import run_available
    wh = CAT.Warehouse.isolated(spark, "product_popularity_incremental")
    products = read_table(spark, tables_dir, "bike_products")
    mart = f"{wh.root}/{wh.database(CAT.PROD)}.db/product_popularity_live"
    handler = incremental.upsert_handler(spark, products, mart)
    run_available(_stream_of(spark, tables_dir, "bike_order_items"), handler, f"{wh.root}/checkpoints/popularity")
    return incremental.read_mart(spark, mart)


def landed_files_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced drops loaded into typed tables as their lines stream in; per landed file."""
    from shelfcheck.streaming import landing
    from shelfcheck.streaming.common import run_available
    wh = CAT.Warehouse.isolated(spark, "landed_files_stream_load")
    announcements = read_table(spark, tables_dir, "drop_announcements")
    run_available(_stream_of(spark, tables_dir, "landed_files"), landing.batch_handler(wh, announcements),
                  f"{wh.root}/checkpoints/landing")
    return landing.load_report(wh)


# Added operational reports -----------------------------------------------------

def landed_file_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its drop date, when it landed, and whether it was late."""
    return LD.landed_file_latency(read_table(spark, tables_dir, "landed_files"))


def orders_shipped_before_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose shipped date precedes their order date."""
    return Q.orders_shipped_before_ordered(read_table(spark, tables_dir, "bike_orders"))


def production_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production build: the staging build it followed and what its audit had said by then."""
    return RL.production_provenance(read_table(spark, tables_dir, "run_log"))


def enforce_table_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail tables rebuilt with unique keys; rows kept, removed and quarantined per table."""
    return K.enforce_table_keys(CAT.Warehouse.isolated(spark, "enforce_table_keys"), _retail(spark, tables_dir))


def mart_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the popularity mart and the sales summary report different revenue."""
    t = _retail(spark, tables_dir, ("bike_order_items", "bike_orders", "bike_products"))
    return M.mart_revenue_reconciliation(t["bike_order_items"], t["bike_orders"], t["bike_products"])


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted share of passed checks per export, data domain and quality dimension."""
    return H.quality_scorecard(_check_records(spark, tables_dir))


def customer_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated different customers of each store in every run of whole months, from stored daily summaries."""
    wh = CAT.Warehouse.isolated(spark, "customer_reach_by_period")
    wh.replace(M.customer_reach_by_day(read_table(spark, tables_dir, "bike_orders")), CAT.QUALITY, "customer_reach_by_day")
    months = "explode(sequence(date'2022-01-01', date'2024-06-01', interval 1 month))"
    ranges = (spark.range(1).selectExpr(f"{months} AS from_date").selectExpr("from_date", f"{months} AS last")
              .where("last >= from_date").selectExpr("from_date", "last_day(last) AS to_date"))
    return M.customer_reach_by_period(wh.table(CAT.QUALITY, "customer_reach_by_day"), ranges)
