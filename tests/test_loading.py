"""Landed CSV lines: parsing, per-file rejection, drop commits and reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcheck.plans import loading
from shelfcheck.sources import landed as L
from shelfcheck.sources.catalog import RAW, Warehouse
from shelfcheck.streaming import landing
from shelfcheck.streaming.common import read_stream, run_available

T0 = dt.datetime(2024, 2, 6, 3, 0, 0)

# Made-up landed files for these tests; names and values are invented.
CUSTOMERS_OK = [
    "customer_id,first_name,last_name,phone,email,street,city,state,zip_code",
    '1,Ana,"Ruiz, Jr.",NULL,a@example.com,1 Main St,Springfield,OR,00501',
    '2,"x ""y"", z",,N/A,NA,"",Salem,OR',
    "3,Bo, padded ,555-0100,b@example.com,,Salem,OR,97301\r",
]
CUSTOMERS_BAD = [
    "\ufeffcustomer_id,first_name,last_name,phone,email,street,city,state,zip_code",
    "abc,Cy,Lee,,,,,,",
]
ORDERS_OK = [
    "order_id,customer_id,order_status,order_date,required_date,shipped_date,store_id,staff_id",
    "10,1,Completed,2024-02-01,02/10/2024,2024/02/05,1,2",
    "11,2,Pending,2024-02-02,2024-02-12,NULL,1",
]
ORDERS_EXTRA_FIELD = [
    "order_id,customer_id,order_status,order_date,required_date,shipped_date,store_id,staff_id",
    "12,1,Completed,2024-02-01,2024-02-10,2024-02-05,1,2,EXTRA",
]


def landed_frame(spark, files: dict[str, list[str]], minutes_apart: int = 1):
    rows = []
    for k, (name, lines) in enumerate(files.items()):
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, T0 + dt.timedelta(minutes=k * minutes_apart)))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at timestamp_ntz")


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), suffix=f"_l{abs(hash(str(tmp_path))) % 10**8}")


def test_scan_null_spellings_quotes_and_short_rows(spark):
    landed = landed_frame(spark, {"landing/ws/2024-02-06/customers.csv": CUSTOMERS_OK,
                                  "landing/ws/2024-02-07/customers.csv": CUSTOMERS_BAD})
    rows, unreadable = L.csv_scan_inferred(landed, loading.SCAN_CUSTOMERS_SCHEMA)
    got = {r.line_no: r for r in rows.collect()}
    assert [r.file_name for r in unreadable.collect()] == ["landing/ws/2024-02-07/customers.csv"]
    assert got[2].last_name == "Ruiz, Jr." and got[2].phone is None
    assert got[3].first_name == 'x "y", z'
    assert (got[3].last_name, got[3].phone, got[3].email, got[3].street, got[3].zip_code) == (
        None, None, None, None, None)
    assert got[4].last_name == " padded " and got[4].zip_code == "97301"


def test_bulk_load_rejects_only_the_bad_file(spark, wh):
    landed = landed_frame(spark, {"landing/ws/2024-02-06/orders.csv": ORDERS_OK,
                                  "landing/ws/2024-02-07/orders.csv": ORDERS_EXTRA_FIELD})
    rows, bad = loading.csv_bulk_load(wh, landed)
    got = {r.order_id: r for r in rows.collect()}
    assert set(got) == {10, 11}
    assert got[10].required_date == dt.date(2024, 2, 10) and got[10].shipped_date == dt.date(2024, 2, 5)
    assert got[11].shipped_date is None and got[11].staff_id is None
    assert [r.file_name for r in bad.collect()] == ["landing/ws/2024-02-07/orders.csv"]
    assert wh.table(RAW, "bike_orders").count() == 2


def test_raw_load_commits_whole_drops_and_reruns_append_nothing(spark, wh):
    landed = landed_frame(spark, {
        "landing/ws/2024-02-06/orders.csv": ORDERS_OK,
        "landing/ws/2024-02-06/customers.csv": CUSTOMERS_OK,
        "landing/ws/2024-02-07/orders.csv": ORDERS_EXTRA_FIELD,
        "landing/ws/2024-02-07/customers.csv": CUSTOMERS_OK,
    })
    report = {r.file_name: r for r in loading.raw_csv_load(wh, landed).collect()}
    assert report["landing/ws/2024-02-06/orders.csv"].status == "loaded"
    assert report["landing/ws/2024-02-07/customers.csv"].status == "rejected"
    assert report["landing/ws/2024-02-06/customers.csv"].data_rows == 3
    assert wh.table(RAW, "bike_orders").count() == 2
    assert wh.table(RAW, "bike_customers").count() == 3
    loading.raw_csv_load(wh, landed)
    assert wh.table(RAW, "bike_orders").count() == 2
    assert wh.table(RAW, "bike_customers").count() == 3


def test_drop_scan_marks_unreadable_and_absent_files(spark):
    landed = landed_frame(spark, {
        "landing/ws/2024-02-06/customers.csv": CUSTOMERS_OK,
        "landing/ws/2024-02-06/orders.csv": ORDERS_OK,
        "landing/ws/2024-02-07/customers.csv": CUSTOMERS_BAD,
    })
    got = {(r.drop_folder, r.check_name): (r.value, r.outcome)
           for r in loading.landed_drop_quality_scan(landed).collect()}
    assert got[("landing/ws/2024-02-06/", "customer phone present")] == (2, "fail")
    assert got[("landing/ws/2024-02-06/", "shipped ahead of required")] == (1, "fail")
    assert got[("landing/ws/2024-02-07/", "customer phone present")] == (None, "not_evaluated")
    assert got[("landing/ws/2024-02-07/", "shipped ahead of required")] == (None, "not_evaluated")


def test_parse_date_auto_formats(spark):
    from shelfcheck.functions.dates import parse_date_auto
    df = spark.createDataFrame([("2024-02-29",), ("02/03/2024",), ("2024/02/03",), ("2024-02-30",),
                                ("2024-1-01",), ("NULL",), ("",), (None,)], "t string")
    got = [r.d for r in df.select(parse_date_auto(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 3), dt.date(2024, 2, 3), None, None, None, None, None]


def announced(spark, files: dict[str, int]):
    rows = [(name, lines, T0 + dt.timedelta(hours=k)) for k, (name, lines) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_name string, expected_lines long, announced_at timestamp_ntz")


DROPS = {
    "landing/ws/2024-02-06/orders.csv": ORDERS_OK,
    "landing/ws/2024-02-06/customers.csv": CUSTOMERS_OK,
    "landing/ws/2024-02-07/orders.csv": ORDERS_EXTRA_FIELD,
    "landing/ws/2024-02-07/customers.csv": CUSTOMERS_OK,
    "landing/ws/2024-02-08/orders.csv": ORDERS_OK,
    "landing/ws/2024-02-09/orders.csv": ORDERS_OK,
    "landing/ws/2024-02-10/orders.csv": ORDERS_OK,
    "landing/ws/2024-02-11/customers.csv": CUSTOMERS_BAD,
}
# The third drop misses a file, the fourth a line, the fifth an announcement.
ANNOUNCED = {name: len(lines) for name, lines in DROPS.items() if "02-10" not in name} | {
    "landing/ws/2024-02-08/stocks.csv": 4, "landing/ws/2024-02-09/orders.csv": 4, "landing/ws/2024-02-12/orders.csv": 2}


def test_load_manifest_names_the_first_fault(spark):
    files = DROPS | {"landing/ws/2024-02-13/customers.csv": [CUSTOMERS_OK[0], '1,Ana', '"x,1",Bo', "abc,Cy"], "landing/ws/2024-02-13/odd.csv": ["a", "b"]}
    told = announced(spark, ANNOUNCED | {name: len(files[name]) for name in files if "02-13" in name})
    landed = landed_frame(spark, files)
    found = {r.file_name.removeprefix("landing/ws/2024-02-"): r for r in loading.load_manifest(landed, told).collect()}
    assert len(found) == len(set(ANNOUNCED) | set(files))
    faults = {name: (r.bad_line, r.reason, r.bad_column, r.bad_value) for name, r in found.items() if r.bad_line}
    assert faults == {"07/orders.csv": (2, "extra_field", None, None), "11/customers.csv": (2, "bad_value", "customer_id", "abc"),
                      "13/customers.csv": (3, "bad_value", "customer_id", "x,1"), "13/odd.csv": (2, "extra_field", None, None)}
    assert {name for name, r in found.items() if r.status == "waiting"} == {"08/orders.csv", "08/stocks.csv", "09/orders.csv", "10/orders.csv", "12/orders.csv"}
    assert {name for name, r in found.items() if r.status == "loaded"} == {"06/orders.csv", "06/customers.csv"}
    assert all((r.decided_at is None) == (r.status == "waiting") and r.drop_folder.endswith("/") for r in found.values())
    # The drop of the 7th was complete when the later of its announcements came.
    assert found["07/orders.csv"].decided_at == found["07/customers.csv"].decided_at == T0 + dt.timedelta(hours=3)


@pytest.mark.parametrize("order", [1, 2])
def test_stream_loads_complete_drops_in_any_order(spark, tmp_path, wh, order):
    import random

    inbox, landed = tmp_path / "inbox", landed_frame(spark, DROPS)
    rows = landed.collect()
    random.Random(order).shuffle(rows)
    for i in range(4):
        spark.createDataFrame(rows[i::4], landed.schema).coalesce(1).write.parquet(str(inbox / f"part{i}"))
        # Each run resumes from the checkpoint of the one before.
        stream = read_stream(spark, str(inbox / "*"), landed.schema, 1)
        run_available(stream, landing.batch_handler(wh, announced(spark, ANNOUNCED)), str(tmp_path / "ck"))
    landing.load_complete(wh, announced(spark, ANNOUNCED))
    report = {r.file_name[19:]: (r.data_rows, r.status) for r in landing.load_report(wh).collect()}
    assert report == {"06/orders.csv": (2, "loaded"), "06/customers.csv": (3, "loaded"), "07/orders.csv": (1, "rejected"),
                      "07/customers.csv": (3, "rejected"), "08/orders.csv": (2, "waiting"), "09/orders.csv": (2, "waiting"),
                      "10/orders.csv": (2, "waiting"), "11/customers.csv": (1, "rejected")}
    assert wh.table(RAW, "bike_orders").count() == 2
    assert wh.table(RAW, "bike_customers").count() == 3


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """A warehouse whose job ends before its write number ``writes_left``."""

    writes_left = 0

    def append(self, df, namespace, table):
        self.writes_left -= 1
        if self.writes_left < 0:
            raise Stopped
        super().append(df, namespace, table)


def test_a_load_stopped_at_any_write_leaves_nothing_and_reruns_once(spark, tmp_path):
    landed = landed_frame(spark, {n: lines for n, lines in DROPS.items() if "02-06" in n or "02-07" in n})
    for writes in range(5):
        wh = StoppingWarehouse(spark, str(tmp_path / f"wh{writes}"), suffix=f"_s{writes}_{abs(hash(str(tmp_path))) % 10**8}")
        wh.writes_left = writes
        if writes < 4:
            with pytest.raises(Stopped):
                loading.raw_csv_load(wh, landed)
            assert [wh.table(RAW, t).count() for t in ("bike_orders", "bike_customers")] == [0, 0]
            assert loading.manifest(wh).count() == 0
        wh.writes_left = 100
        for _ in range(2):
            loading.raw_csv_load(wh, landed)
        assert [wh.table(RAW, t).count() for t in ("bike_orders", "bike_customers")] == [2, 3]
        assert loading.manifest(wh).count() == 4


def test_a_quoted_field_of_a_megabyte_loads(spark, wh):
    long = 'x""' * 350_000
    lines = [CUSTOMERS_OK[0], f'7,"{long}",Lee,"a, b",,,,,']
    landed = landed_frame(spark, {"landing/ws/2024-02-06/customers.csv": lines})
    assert loading.raw_csv_load(wh, landed).first().status == "loaded"
    (row,) = wh.table(RAW, "bike_customers").collect()
    assert row.first_name == 'x"' * 350_000 and (row.last_name, row.phone) == ("Lee", "a, b")


def test_bad_files_are_reported(spark, wh):
    landed = landed_frame(spark, {"landing/ws/2024-02-07/orders.csv": ORDERS_EXTRA_FIELD, "landing/ws/2024-02-07/customers.csv": CUSTOMERS_BAD})
    loading.csv_bulk_load(wh, landed)
    _, unreadable = L.csv_scan_inferred(landed, loading.SCAN_CUSTOMERS_SCHEMA)
    loading.report_bad_files(wh, unreadable, "quality scan", "one")
    found = {(r.file_name, r.reader) for r in wh.table(RAW, loading.BAD_FILES).collect()}
    assert found == {("landing/ws/2024-02-07/orders.csv", "bulk load"), ("landing/ws/2024-02-07/customers.csv", "quality scan")}
