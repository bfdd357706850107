"""Loading landed CSV drops into the typed retail tables.

A drop is the set of files in one folder ``landing/<workspace>/<date>/``.
The full load commits a drop only when every file of it converts; the
orders bulk load rejects single files. A manifest table records the drops
decided on, in the same commit as their rows, so a rerun appends nothing twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.operators.checks import FAIL, NOT_EVALUATED, PASS
from shelfcheck.sources import landed as L
from shelfcheck.sources.catalog import RAW, Warehouse
from shelfcheck.sources.commits import CommittedTables
from shelfcheck.tables import RETAIL_SCHEMAS

LOAD_MANIFEST = "landed_load_manifest"
BAD_FILES = "landed_bad_files"
LOADED, REJECTED, WAITING = "loaded", "rejected", "waiting"


def table_of(dataset: str) -> str:
    return f"bike_{dataset}"


def file_report(lines: DataFrame, datasets: list[str]) -> DataFrame:
    """Per landed file: drop, dataset, lines, latest landed_at and its first fault, if any.

    ``lines`` are landed lines with their raw fields (``_f``). Each data line
    is checked against its own dataset's schema in one expression, so all
    files are judged in a single pass. A dataset without typed table has no
    columns, so any line of it is a fault.
    """
    width = max([len(RETAIL_SCHEMAS[table_of(d)].fields) for d in datasets] or [0])
    fault = L.row_fault(T.StructType([]))
    for d in datasets:
        fault = F.when(F.col("dataset") == d, L.row_fault(RETAIL_SCHEMAS[table_of(d)])).otherwise(fault)
    data = F.col("line_no") > 1
    judged = L.with_texts(lines, width, L.LOAD).select(
        "file_name", "drop_folder", "dataset", "line_no", "landed_at", F.when(data, fault).alias("fault"))
    first = F.min(F.when(F.col("fault").isNotNull(), F.struct(F.col("line_no").alias("bad_line"), "fault.*")))
    return judged.groupBy("file_name", "drop_folder", "dataset").agg(
        F.count("*").alias("lines"), F.count_if(data).alias("data_rows"), F.max("landed_at").alias("landed_at"), first.alias("fault"))


def drop_status(files: DataFrame) -> DataFrame:
    """Every file of a drop holding a bad file is rejected; others are loaded."""
    bad = F.bool_or((F.col("fault").isNotNull()) | ~F.col("dataset").isin(typed_datasets())).over(Window.partitionBy("drop_folder"))
    return files.withColumn("status", F.when(bad, F.lit(REJECTED)).otherwise(F.lit(LOADED)))


def typed_datasets() -> list[str]:
    return sorted(t[len("bike_"):] for t in RETAIL_SCHEMAS)


def announced_files(files: DataFrame, announcements: DataFrame) -> DataFrame:
    """Files landed or announced, each with whether its drop is complete and since when.

    A drop is complete when every file landed or announced in its folder is
    both, with as many lines as announced; ``decided_at`` is the latest time at
    which one of them landed or was announced, null until then. ``files`` has
    file_name, lines and landed_at; its other columns are null for files that
    have not landed.
    """
    told = announcements.select("file_name", "expected_lines", "announced_at")
    every = files.drop("drop_folder").join(told, "file_name", "full_outer").withColumn(
        "drop_folder", F.regexp_extract("file_name", L.DROP_FOLDER, 1))
    drop = Window.partitionBy("drop_folder")
    complete = F.bool_and(F.coalesce(F.col("lines") == F.col("expected_lines"), F.lit(False))).over(drop)
    latest = F.max(F.greatest("landed_at", "announced_at")).over(drop)
    return every.withColumn("complete", complete).withColumn("decided_at", F.when(complete, latest)).drop("expected_lines", "announced_at")


def load_manifest(landed: DataFrame, announcements: DataFrame) -> DataFrame:
    """Per file landed or announced: whether its drop waits, was loaded or rejected, since when, and what was wrong.

    The fault named is that of the file's first bad line.
    """
    files = file_report(L.with_fields(L.landed_lines(landed)), typed_datasets())
    judged = drop_status(announced_files(files, announcements))
    rejected = F.col("complete") & (F.col("status") == REJECTED)
    faults = [F.when(rejected, F.col(f"fault.{c}")).alias(c) for c in ("bad_line", "reason", "bad_column", "bad_value")]
    return judged.select("drop_folder", "file_name", F.when(F.col("complete"), F.col("status")).otherwise(F.lit(WAITING)).alias("status"),
                         "decided_at", *faults)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("drop_folder", T.StringType()), T.StructField("file_name", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("data_rows", T.LongType()), T.StructField("status", T.StringType()), T.StructField("bad_line", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("bad_column", T.StringType()), T.StructField("bad_value", T.StringType()),
    T.StructField("recorded_at", T.TimestampType())])


def manifest(wh: Warehouse) -> DataFrame:
    """The files of all drops that loads have decided on."""
    CommittedTables(wh, RAW).create(LOAD_MANIFEST, MANIFEST_SCHEMA)
    return wh.table(RAW, LOAD_MANIFEST)


def raw_csv_load(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Load every landed drop into typed tables; report each file.

    Typed tables are created first where absent. One pass judges every file
    (the report, one row per file, is written beside the staged lines). Data
    lines of drops to load are staged once, partitioned by dataset; each typed
    table then takes its own partition, and these writes run concurrently.
    One commit record shows the rows of all tables and the manifest at once: a
    load that stops anywhere before it has loaded nothing, and a rerun skips
    the drops that the manifest shows.
    """
    lines, datasets = L.with_fields(L.landed_lines(landed)), typed_datasets()
    wh.create_typed_tables([table_of(d) for d in datasets])
    staged = f"{wh.root}/_landed_staging/{uuid.uuid4().hex}"
    drop_status(file_report(lines, datasets)).write.parquet(f"{staged}/report")
    report = wh.spark.read.parquet(f"{staged}/report")
    pending = report.join(manifest(wh).select("drop_folder").distinct(), "drop_folder", "left_anti")
    to_load = pending.where(F.col("status") == LOADED)
    present = {r.dataset for r in to_load.select("dataset").distinct().collect()}
    to_stage = (lines.where(F.col("line_no") > 1).join(to_load.select("file_name"), "file_name", "left_semi")
                .select("file_name", "line_no", "_f", "dataset"))
    to_stage.write.partitionBy("dataset").parquet(f"{staged}/lines")
    tables, commit = CommittedTables(wh, RAW), uuid.uuid4().hex

    def write(d: str) -> None:
        schema = RETAIL_SCHEMAS[table_of(d)]
        values, _ = L.field_values(schema)
        part = wh.spark.read.schema(to_stage.schema).parquet(f"{staged}/lines").where(F.col("dataset") == d)
        tables.write(L.with_texts(part, len(schema.fields), L.LOAD).select(*values), table_of(d), commit)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, [d for d in datasets if d in present]))
    faults = [F.col(f"fault.{c}").alias(c) for c in ("bad_line", "reason", "bad_column", "bad_value")]
    tables.write(pending.select("drop_folder", "file_name", "dataset", "data_rows", "status", *faults,
                                F.current_timestamp().alias("recorded_at")), LOAD_MANIFEST, commit)
    tables.record(commit)
    return report.select("file_name", "dataset", "data_rows", "status")


def csv_bulk_load(wh: Warehouse, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append landed orders files by position; a bad file adds no rows and is written to ``landed_bad_files``.

    Returns (loaded rows with file_name and line_no, bad files).
    """
    schema = RETAIL_SCHEMAS["bike_orders"]
    wh.create_typed_tables(["bike_orders"])
    tables, commit = CommittedTables(wh, RAW), uuid.uuid4().hex
    good, verdicts = L.bulk_rows(landed, "orders", schema)
    good = good.select("file_name", "line_no", *schema.fieldNames()).checkpoint()
    tables.write(good.select(*schema.fieldNames()), "bike_orders", commit)
    bad = report_bad_files(wh, verdicts.where(~F.col("file_ok")).select("file_name"), "bulk load", commit)
    tables.record(commit)
    return good, bad


def report_bad_files(wh: Warehouse, files: DataFrame, reader: str, read_id: str) -> DataFrame:
    """Append the names of files that ``reader`` could not use to ``landed_bad_files``; returns them."""
    wh.append(files.select("file_name", F.lit(reader).alias("reader"), F.lit(read_id).alias("read_id")), RAW, BAD_FILES)
    return wh.table(RAW, BAD_FILES).where(F.col("read_id") == read_id).select("file_name")


SCAN_ORDERS_SCHEMA = RETAIL_SCHEMAS["bike_orders"]
SCAN_CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(f.name, T.StringType()) for f in RETAIL_SCHEMAS["bike_customers"].fields[1:]])

# The suite checks a drop can be scanned for before loading: check name,
# dataset, schema, id column, and the per-row failure condition.
DROP_CHECKS = (
    ("customer phone present", "customers", SCAN_CUSTOMERS_SCHEMA, "customer_id",
     lambda v: v["phone"].isNull()),
    ("shipped ahead of required", "orders", SCAN_ORDERS_SCHEMA, "order_id",
     lambda v: v["shipped_date"] < v["required_date"]),
)


def landed_drop_quality_scan(landed: DataFrame, checks=DROP_CHECKS) -> DataFrame:
    """Per drop and check: failing-row count and outcome, before loading.

    Files are read as the quality scan reads them. One pass over the landed
    lines aggregates, per file, the header width, the widest data row,
    whether a non-null id fails to convert, and each check's failing rows.
    A file is unreadable when a row is wider than its header or an id does
    not convert; a check whose file is absent or unreadable is not evaluated.
    """
    width = max(len(schema.fields) for _, _, schema, _, _ in checks)
    lines = L.with_texts(L.with_fields(L.landed_lines(landed)), width, L.SCAN)
    data = F.col("line_no") > 1
    aggs = [F.max(F.when(F.col("line_no") == 1, F.size("_f"))).alias("header_fields"),
            F.max(F.when(data, F.size("_f"))).alias("widest")]
    for k, (_, dataset, schema, id_col, condition) in enumerate(checks):
        values, _ = L.field_values(schema)
        by_name = dict(zip(schema.fieldNames(), values))
        _, id_ok = L.convert(F.col(f"_t{schema.fieldNames().index(id_col)}"), schema[id_col].dataType)
        mine = data & (F.col("dataset") == dataset)
        aggs += [F.count_if(mine & condition(by_name)).alias(f"failing_{k}"),
                 F.bool_or(mine & ~id_ok).alias(f"bad_id_{k}")]
    files = lines.groupBy("drop_folder", "dataset").agg(*aggs)
    # Every file row fans out to one row per check, carrying a value only for
    # its own dataset; grouping by drop and check then gives each drop every
    # check, with null where the drop has no readable file for it.
    per_check = []
    for k, (name, dataset, schema, _, _) in enumerate(checks):
        readable = (F.coalesce(F.col("widest") <= F.coalesce("header_fields", F.lit(len(schema.fields))), F.lit(True))
                    & ~F.coalesce(F.col(f"bad_id_{k}"), F.lit(False)))
        value = F.when((F.col("dataset") == dataset) & readable, F.col(f"failing_{k}")).cast("bigint")
        per_check.append(F.struct(F.lit(name).alias("check_name"), value.alias("value")))
    outcome = (F.when(F.col("value").isNull(), F.lit(NOT_EVALUATED))
               .when(F.col("value") == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))
    return (files.select("drop_folder", F.explode(F.array(*per_check)).alias("c"))
            .groupBy("drop_folder", "c.check_name").agg(F.max("c.value").alias("value"))
            .select("drop_folder", "check_name", "value", outcome.alias("outcome")))


def landed_file_latency(landed: DataFrame, allowed: int = 24) -> DataFrame:
    """Per landed file: its drop date, when it landed, and how late.

    ``hours_late`` is the time from the start of the drop folder's date to
    the file's first line landing, in whole hours (truncated); a file is
    late when that exceeds ``allowed`` hours. Files whose folder has no date
    get nulls.
    """
    lines = L.landed_lines(landed)
    per_file = lines.groupBy("file_name", "drop_folder", "dataset").agg(F.min("landed_at").alias("landed_at"))
    drop_date = F.try_to_date(F.regexp_extract("drop_folder", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/\z", 1), "yyyy-MM-dd")
    hours = F.timestamp_diff("HOUR", drop_date.cast("timestamp_ntz"), F.col("landed_at"))
    return per_file.select(
        "file_name", "dataset", drop_date.alias("drop_date"), "landed_at",
        hours.cast("bigint").alias("hours_late"), (hours > allowed).alias("late"))


# Reference SQL (DuckDB dialect) for the file latency report.
LANDED_FILE_LATENCY_SQL = """
WITH f AS (
    SELECT file_name, min(landed_at) AS landed_at FROM landed_files GROUP BY file_name
), d AS (
    SELECT file_name, regexp_extract(file_name, '([^/]+)\\.csv$', 1) AS dataset,
           try_strptime(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '%Y-%m-%d')::DATE AS drop_date,
           landed_at
    FROM f
)
SELECT file_name, dataset, drop_date, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(CAST(drop_date AS TIMESTAMP))) / 3600000000.0) AS BIGINT) AS hours_late,
       trunc((epoch_us(landed_at) - epoch_us(CAST(drop_date AS TIMESTAMP))) / 3600000000.0) > 24 AS late
FROM d
"""
