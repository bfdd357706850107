"""Streams split into many micro-batches, stopped and restarted, end where the batch jobs end."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfcheck.plans import marts, runlog
from shelfcheck.sources.catalog import QUALITY, Warehouse
from shelfcheck.streaming import incremental, outcomes, sensor
from shelfcheck.streaming.common import read_stream, run_available
from tests.helpers import assert_same_rows, spark_rows


def split_table(src: str, dest, parts: int) -> list:
    """Write a table as ``parts`` part files (in arrival order) and return their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), suffix=f"_t{abs(hash(str(tmp_path))) % 10**8}")


def _stage(files, folder, upto):
    folder.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = folder / f.name
        if not target.exists():
            target.write_bytes(f.read_bytes())


def test_sensor_requests_once_per_event_across_restart(spark, sf001, tmp_path, wh):
    files = split_table(f"{sf001}/run_log.parquet", tmp_path, 6)
    inbox = tmp_path / "inbox"
    schema = spark.read.parquet(f"{sf001}/run_log.parquet").schema
    checkpoint = str(tmp_path / "ck")
    for upto in (3, 6):
        _stage(files, inbox, upto)
        events = sensor.staging_materializations(read_stream(spark, str(inbox), schema, 1))
        run_available(events, sensor.request_handler(wh), checkpoint)
    got = wh.table(QUALITY, sensor.REQUESTS)
    expected = (sensor.staging_materializations(spark.read.parquet(f"{sf001}/run_log.parquet"))
                .dropDuplicates(["storage_id"]))
    assert_same_rows(spark_rows(got), spark_rows(expected.select(*sensor.REQUEST_COLUMNS)))


def test_outcome_stream_equals_batch(spark, sf001, tmp_path, wh):
    files = split_table(f"{sf001}/run_log.parquet", tmp_path, 5)
    inbox = tmp_path / "inbox"
    _stage(files, inbox, 5)
    schema = spark.read.parquet(f"{sf001}/run_log.parquet").schema
    handler = outcomes.fact_handler(wh)
    run_available(read_stream(spark, str(inbox), schema, 2), handler, str(tmp_path / "ck"))
    # Replaying a batch (as after a failure) must not change anything.
    handler(spark.read.parquet(str(files[0])), 0)
    expected = runlog.scan_outcomes_from_logs(spark.read.parquet(f"{sf001}/run_log.parquet"))
    assert_same_rows(spark_rows(outcomes.current_outcomes(wh)), spark_rows(expected))


def test_incremental_popularity_equals_batch_mart(spark, sf001, tmp_path, wh):
    files = split_table(f"{sf001}/bike_order_items.parquet", tmp_path, 4)
    inbox = tmp_path / "inbox"
    schema = spark.read.parquet(f"{sf001}/bike_order_items.parquet").schema
    products = spark.read.parquet(f"{sf001}/bike_products.parquet")
    mart = str(tmp_path / "mart")
    handler = incremental.upsert_handler(spark, products, mart, buckets=4)
    checkpoint = str(tmp_path / "ck")
    for upto in (2, 4):
        _stage(files, inbox, upto)
        run_available(read_stream(spark, str(inbox), schema, 1), handler, checkpoint)
    # Replaying an applied batch (as after a failure) must not count its lines again.
    handler(spark.read.parquet(str(files[3])), 3)
    got = incremental.read_mart(spark, mart)
    expected = marts.product_popularity(spark.read.parquet(f"{sf001}/bike_order_items.parquet"), products)
    assert got.count() == got.select("product_id").distinct().count()
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_outcome_stream_survives_restart(spark, sf001, tmp_path, wh):
    files = split_table(f"{sf001}/run_log.parquet", tmp_path, 6)
    inbox = tmp_path / "inbox"
    schema = spark.read.parquet(f"{sf001}/run_log.parquet").schema
    checkpoint = str(tmp_path / "ck")
    for upto in (2, 6):
        _stage(files, inbox, upto)
        run_available(read_stream(spark, str(inbox), schema, 1), outcomes.fact_handler(wh), checkpoint)
    expected = runlog.scan_outcomes_from_logs(spark.read.parquet(f"{sf001}/run_log.parquet"))
    assert_same_rows(spark_rows(outcomes.current_outcomes(wh)), spark_rows(expected))


def test_landed_stream_across_restart_loads_complete_drops_as_the_batch_load(spark, sf001, tmp_path, wh):
    from shelfcheck.plans.loading import load_manifest, raw_csv_load
    from shelfcheck.sources.catalog import RAW
    from shelfcheck.streaming import landing

    files = split_table(f"{sf001}/landed_files.parquet", tmp_path, 4)
    inbox = tmp_path / "inbox"
    schema = spark.read.parquet(f"{sf001}/landed_files.parquet").schema
    checkpoint = str(tmp_path / "ck")
    announcements = spark.read.parquet(f"{sf001}/drop_announcements.parquet")
    for upto in (2, 4):
        _stage(files, inbox, upto)
        run_available(read_stream(spark, str(inbox), schema, 1), landing.batch_handler(wh, announcements), checkpoint)
    batch_wh = Warehouse(spark, str(tmp_path / "batch"), suffix=wh.suffix + "b")
    landed = spark.read.parquet(f"{sf001}/landed_files.parquet")
    statuses = load_manifest(landed, announcements).select("file_name", "status").cache()
    complete = landed.join(statuses.where("status != 'waiting'"), "file_name", "left_semi")
    expected = raw_csv_load(batch_wh, complete)
    report = landing.load_report(wh)
    assert report.where("status = 'waiting'").count() > 0
    assert_same_rows(spark_rows(report.where("status != 'waiting'")), spark_rows(expected))
    assert_same_rows(spark_rows(report.select("file_name", "status")), spark_rows(statuses.join(landed, "file_name", "left_semi")))
    for table in ("bike_orders", "bike_customers", "bike_order_items"):
        assert_same_rows(spark_rows(wh.table(RAW, table)), spark_rows(batch_wh.table(RAW, table)))
