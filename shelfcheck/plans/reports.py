"""Flattened, all-text report tables built from landed metadata exports.

Only attribute key *names* reach the driver (to name report columns); all
record data stays in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.dates import format_snapshot_time
from shelfcheck.functions.records import first_element_fields, json_value_or_label, owner_display, struct_field
from shelfcheck.functions.slugs import check_slug, restore_check_name
from shelfcheck.functions.text import REPORT_CELL_LENGTH, stringify_truncate
from shelfcheck.sources import pages as P

DATASETS_REPORT_COLUMNS = (
    "record_created", "id", "name", "label", "cloudUrl", "healthStatus", "checks", "incidents",
    "lastUpdated", "tags", "datasource_type",
)

CHECKS_REPORT_BASE_COLUMNS = (
    "record_created", "check_id", "check_name", "check_status", "check_definition", "check_url",
    "check_column", "check_group", "lastCheckResultValue", "lastCheckRunTime", "incidents", "createdAt",
    "dataset_id", "dataset_name", "dataset_url", "check_owner", "owner_email",
)

# Names an attribute column may not take (compared ignoring case): the fixed
# report columns and the record keys; such attributes get the prefix ATTR_.
RESERVED_ATTRIBUTE_NAMES = frozenset(n.lower() for n in CHECKS_REPORT_BASE_COLUMNS + ("export_id", "id"))
ATTRIBUTE_PREFIX = "ATTR_"


def with_record_created(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the export's snapshot time (earliest fetch, to whole seconds)."""
    snap = P.exports(pages).select(
        "export_id", format_snapshot_time(F.col("first_fetched")).alias("record_created"))
    return recs.join(snap, "export_id", "left")


def datasets_report(pages: DataFrame, n: int = REPORT_CELL_LENGTH) -> DataFrame:
    """Dataset records of every export as an all-text report (one row per record)."""
    recs = with_record_created(P.records(pages), pages)
    flat = recs.select(
        "record_created", "id", "name", "label", "cloudUrl", "healthStatus", "checks", "incidents",
        "lastUpdated", "tags", struct_field(F.col("datasource"), "type").alias("datasource_type"))
    return stringify_truncate(flat, n)


def dataset_source_fields(pages: DataFrame) -> DataFrame:
    return P.records(pages).select(
        "export_id", "id", "name",
        struct_field(F.col("datasource"), "name").alias("datasource_name"),
        struct_field(F.col("datasource"), "type").alias("datasource_type"))


def check_first_dataset(recs: DataFrame) -> DataFrame:
    ds_id, ds_name, ds_url = first_element_fields(F.col("datasets"), ("id", "name", "cloudUrl"))
    return recs.select("export_id", "id", ds_id.alias("dataset_id"), ds_name.alias("dataset_name"),
                       ds_url.alias("dataset_url"))


def check_result_value(recs: DataFrame) -> DataFrame:
    return recs.select("export_id", "id",
                       json_value_or_label(F.col("lastCheckResultValue")).alias("result_value"))


def check_owner_fields(recs: DataFrame) -> DataFrame:
    name, email = owner_display(F.col("owner"))
    return recs.select("export_id", "id", name.alias("check_owner"), email.alias("owner_email"))


def attribute_keys(recs: DataFrame) -> list[str]:
    """Distinct attribute key names over all records (a small set)."""
    rows = recs.select(F.explode(F.map_keys("attributes")).alias("k")).distinct().collect()
    return sorted(r.k for r in rows)


def attribute_column_names(keys: Iterable[str]) -> dict[str, list[str]]:
    """Column name -> keys it takes, greatest key (code-point order) first.

    A key's column is the key upper-cased; keys equal after upper-casing share
    a column; a name clashing (ignoring case) with a fixed column gets ATTR_.
    Columns come sorted by name.
    """
    columns: dict[str, list[str]] = {}
    for key in keys:
        name = key.upper()
        if name.lower() in RESERVED_ATTRIBUTE_NAMES:
            name = ATTRIBUTE_PREFIX + name
        columns.setdefault(name, []).append(key)
    return {name: sorted(columns[name], reverse=True) for name in sorted(columns)}


def attribute_cells(columns: dict[str, list[str]], attributes: Column | None = None) -> list[Column]:
    """One text column per attribute column; the greatest present key wins."""
    attributes = F.col("attributes") if attributes is None else attributes
    cells = []
    for name, keys in columns.items():
        cell = F.lit(None).cast("string")
        for key in reversed(keys):
            cell = F.when(F.map_contains_key(attributes, F.lit(key)), attributes.getItem(key)).otherwise(cell)
        cells.append(cell.alias(name))
    return cells


def attributes_to_columns(recs: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """export_id, id and one column per attribute key seen on any record."""
    columns = attribute_column_names(attribute_keys(recs) if keys is None else keys)
    return recs.select("export_id", "id", *attribute_cells(columns))


def flatten_checks(recs: DataFrame, columns: dict[str, list[str]], keep: Sequence[str] = ()) -> DataFrame:
    """Check records (with record_created) flattened to the checks-report columns.

    ``keep`` names record columns carried in front (such as export_id).
    """
    ds_id, ds_name, ds_url = first_element_fields(F.col("datasets"), ("id", "name", "cloudUrl"))
    owner_name, owner_email = owner_display(F.col("owner"))
    return recs.select(
        *keep,
        "record_created",
        F.col("id").alias("check_id"), F.col("name").alias("check_name"),
        F.col("evaluationStatus").alias("check_status"), F.col("definition").alias("check_definition"),
        F.col("cloudUrl").alias("check_url"), F.col("column").alias("check_column"),
        F.col("group").alias("check_group"),
        json_value_or_label(F.col("lastCheckResultValue")).alias("lastCheckResultValue"),
        "lastCheckRunTime", "incidents", "createdAt",
        ds_id.alias("dataset_id"), ds_name.alias("dataset_name"), ds_url.alias("dataset_url"),
        owner_name.alias("check_owner"), owner_email.alias("owner_email"),
        *attribute_cells(columns),
    )


def checks_report(pages: DataFrame, n: int = REPORT_CELL_LENGTH, keys: Sequence[str] | None = None) -> DataFrame:
    """Check records of every export as an all-text report with attributes spread."""
    recs = with_record_created(P.records(pages), pages)
    columns = attribute_column_names(attribute_keys(recs) if keys is None else keys)
    return stringify_truncate(flatten_checks(recs, columns), n)


def export_snapshot_times(dataset_pages: DataFrame, check_pages: DataFrame) -> DataFrame:
    """Per export of either kind: its snapshot time as text and its page count."""
    def one(pages: DataFrame, source: str) -> DataFrame:
        return P.exports(pages).select(
            "workspace", "export_id", F.lit(source).alias("source"),
            format_snapshot_time(F.col("first_fetched")).alias("record_created"), "pages")
    return one(dataset_pages, "datasets").unionAll(one(check_pages, "checks"))


def stringify_check_fields(recs: DataFrame, n: int = REPORT_CELL_LENGTH) -> DataFrame:
    """Selected check fields, nested ones included, as text cut to ``n`` characters."""
    return stringify_truncate(
        recs.select("export_id", "id", "definition", "datasets", "owner", "attributes", "incidents"), n)


def dataset_health_by_export(recs: DataFrame) -> DataFrame:
    """Per export and first linked dataset: checks counted by status."""
    ds_name = first_element_fields(F.col("datasets"), ("name",))[0]
    status = F.col("evaluationStatus")
    return recs.groupBy("export_id", ds_name.alias("dataset_name")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(status == "pass").alias("passed"),
        F.count_if(status == "fail").alias("failed"),
        F.count_if(status == "warn").alias("warned"),
        F.count_if(status == "notEvaluated").alias("not_evaluated"),
    )


# Datasets and datasources whose links are exported by default.
LINKED_DATASETS = (
    "bike_brands", "bike_categories", "bike_customers", "bike_order_items", "bike_orders",
    "bike_products", "bike_staffs", "bike_stocks", "bike_stores",
)
LINKED_SOURCES = ("retail_raw",)


def dataset_links_export(pages: DataFrame, names: Sequence[str] = LINKED_DATASETS,
                         sources: Sequence[str] = LINKED_SOURCES) -> DataFrame:
    """URLs of chosen datasets in chosen datasources, from each workspace's latest export."""
    recs = P.latest_records(pages)
    source = F.col("datasource").getField("name")
    return recs.where(F.col("name").isin(list(names)) & source.isin(list(sources))).select(
        "workspace", F.col("name").alias("table_name"), source.alias("datasource"),
        F.col("cloudUrl").alias("cloud_url"))


def dataset_url_map(pages: DataFrame, workspace: str) -> DataFrame:
    """Lower-cased dataset name -> URL of its last record in page order (latest export)."""
    recs = P.latest_records(pages.where(F.col("workspace") == workspace), with_position=True)
    return (recs.where(F.col("name").isNotNull())
            .groupBy(F.lower("name").alias("name_key"))
            .agg(F.max(F.struct("page", "position", "cloudUrl")).getField("cloudUrl").alias("dataset_url")))


def check_url_lookup(results: DataFrame, pages: DataFrame, workspace: str = "ws000-retail") -> DataFrame:
    """Scan results with their dataset's URL (null when none is known)."""
    urls = dataset_url_map(pages, workspace)
    return (results.select("dataset", "check_name", F.lower("dataset").alias("name_key"))
            .join(urls, "name_key", "left").select("dataset", "check_name", "dataset_url"))


def check_name_slugs(pages: DataFrame, asset: str = "quality_scan") -> DataFrame:
    """Sample-folder identifiers of the checks of each workspace's latest export."""
    recs = P.latest_records(pages)
    ds_name = first_element_fields(F.col("datasets"), ("name",))[0]
    return recs.select("workspace", F.col("id").alias("check_id"),
                       check_slug(asset, F.col("name"), ds_name).alias("check_slug"))


def check_name_restore(slugs: DataFrame, asset: str = "quality_scan") -> DataFrame:
    distinct = slugs.where(F.col("check_slug").isNotNull()).select("check_slug").distinct()
    name, table = restore_check_name(F.col("check_slug"), asset)
    return distinct.select("check_slug", name.alias("restored_name"), table.alias("table_name"))


# Reference SQL (DuckDB dialect) over the landed page tables.

_CHECK_RECORDS = """
WITH pages AS (
    SELECT * FROM dq_check_pages QUALIFY row_number() OVER (PARTITION BY export_id, page ORDER BY fetched_at) = 1
), recs AS (SELECT workspace, export_id, fetched_at, unnest(content) AS r FROM pages)
"""

_DATASET_RECORDS = """
WITH pages AS (
    SELECT * FROM dq_dataset_pages QUALIFY row_number() OVER (PARTITION BY export_id, page ORDER BY fetched_at) = 1
), recs AS (SELECT workspace, export_id, fetched_at, unnest(content) AS r FROM pages)
"""

DATASET_SOURCE_FIELDS_SQL = _DATASET_RECORDS + """
SELECT export_id, r.id AS id, r.name AS name, r.datasource.name AS datasource_name,
       r.datasource.type AS datasource_type FROM recs
"""

CHECK_FIRST_DATASET_SQL = _CHECK_RECORDS + """
SELECT export_id, r.id AS id, r.datasets[1].id AS dataset_id, r.datasets[1].name AS dataset_name,
       r.datasets[1].cloudUrl AS dataset_url FROM recs
"""

CHECK_OWNER_FIELDS_SQL = _CHECK_RECORDS + """
SELECT export_id, r.id AS id,
       CASE WHEN r.owner IS NULL THEN '' ELSE coalesce(r.owner.firstName, '') || ' ' || coalesce(r.owner.lastName, '') END
           AS check_owner,
       coalesce(r.owner.email, '') AS owner_email FROM recs
"""

CHECK_RESULT_VALUE_SQL = _CHECK_RECORDS + """
SELECT export_id, r.id AS id,
       CASE WHEN json_valid(r.lastCheckResultValue) AND json_type(r.lastCheckResultValue) = 'OBJECT'
                 AND list_contains(json_keys(r.lastCheckResultValue), 'value')
                THEN json_extract_string(r.lastCheckResultValue, '$.value')
            WHEN json_valid(r.lastCheckResultValue) AND json_type(r.lastCheckResultValue) = 'OBJECT'
                 AND list_contains(json_keys(r.lastCheckResultValue), 'valueLabel')
                THEN json_extract_string(r.lastCheckResultValue, '$.valueLabel')
            ELSE r.lastCheckResultValue END AS result_value
FROM recs
"""

EXPORT_SNAPSHOT_TIMES_SQL = """
SELECT workspace, export_id, 'datasets' AS source, strftime(min(fetched_at), '%Y-%m-%d %H:%M:%S') AS record_created,
       CAST(count(DISTINCT page) AS INTEGER) AS pages
FROM dq_dataset_pages GROUP BY workspace, export_id
UNION ALL
SELECT workspace, export_id, 'checks', strftime(min(fetched_at), '%Y-%m-%d %H:%M:%S'),
       CAST(count(DISTINCT page) AS INTEGER)
FROM dq_check_pages GROUP BY workspace, export_id
"""

DATASET_HEALTH_BY_EXPORT_SQL = _CHECK_RECORDS + """
SELECT export_id, r.datasets[1].name AS dataset_name, count(*) AS checks,
       count(*) FILTER (WHERE r.evaluationStatus = 'pass') AS passed,
       count(*) FILTER (WHERE r.evaluationStatus = 'fail') AS failed,
       count(*) FILTER (WHERE r.evaluationStatus = 'warn') AS warned,
       count(*) FILTER (WHERE r.evaluationStatus = 'notEvaluated') AS not_evaluated
FROM recs GROUP BY export_id, r.datasets[1].name
"""

DATASET_LINKS_EXPORT_SQL = """
WITH pages AS (
    SELECT * FROM dq_dataset_pages QUALIFY row_number() OVER (PARTITION BY export_id, page ORDER BY fetched_at) = 1
), exports AS (
    SELECT workspace, export_id, min(fetched_at) AS first_fetched FROM dq_dataset_pages GROUP BY workspace, export_id
), latest AS (
    SELECT workspace, arg_max(export_id, first_fetched) AS export_id FROM exports GROUP BY workspace
), recs AS (
    SELECT p.workspace, unnest(p.content) AS r FROM pages p JOIN latest l ON p.export_id = l.export_id
)
SELECT workspace, r.name AS table_name, r.datasource.name AS datasource, r.cloudUrl AS cloud_url
FROM recs
WHERE r.name IN ('bike_brands', 'bike_categories', 'bike_customers', 'bike_order_items', 'bike_orders',
                 'bike_products', 'bike_staffs', 'bike_stocks', 'bike_stores')
  AND r.datasource.name IN ('retail_raw')
"""

DATASETS_REPORT_SQL = _DATASET_RECORDS + """
, snap AS (
    SELECT export_id, strftime(min(fetched_at), '%Y-%m-%d %H:%M:%S') AS record_created
    FROM dq_dataset_pages GROUP BY export_id
)
SELECT left(s.record_created, 500) AS record_created, left(r.id, 500) AS id, left(r.name, 500) AS name,
       left(r.label, 500) AS label, left(r.cloudUrl, 500) AS cloudUrl,
       CAST(r.healthStatus AS VARCHAR) AS healthStatus, CAST(r.checks AS VARCHAR) AS checks,
       CAST(r.incidents AS VARCHAR) AS incidents, left(r.lastUpdated, 500) AS lastUpdated,
       left(CAST(to_json(r.tags) AS VARCHAR), 500) AS tags, left(r.datasource.type, 500) AS datasource_type
FROM recs JOIN snap s USING (export_id)
"""

CHECK_STATUS_HISTORY_SQL = _CHECK_RECORDS + """
, snap AS (SELECT export_id, min(fetched_at) AS first_fetched FROM dq_check_pages GROUP BY export_id)
, hist AS (
    SELECT workspace, r.id AS check_id, s.first_fetched, r.evaluationStatus AS status,
           lag(r.evaluationStatus) OVER w AS previous_status, row_number() OVER w AS n
    FROM recs JOIN snap s USING (export_id)
    WINDOW w AS (PARTITION BY workspace, r.id ORDER BY s.first_fetched, export_id)
)
SELECT workspace, check_id, strftime(first_fetched, '%Y-%m-%d %H:%M:%S') AS record_created, previous_status, status
FROM hist WHERE n = 1 OR status IS DISTINCT FROM previous_status
"""
