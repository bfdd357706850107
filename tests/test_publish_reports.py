"""Publishing behind the gate, table rebuilds, CSV samples and growing reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfcheck.plans import marts, publish, reports
from shelfcheck.sources import catalog as CAT
from shelfcheck.tables import RETAIL_SCHEMAS, read_tables

AS_OF = dt.datetime(2024, 2, 1)


@pytest.fixture()
def wh(spark, tmp_path):
    return CAT.Warehouse(spark, str(tmp_path / "wh"), suffix=f"_p{abs(hash(str(tmp_path))) % 10**8}")


def retail(spark, store_ids):
    orders = spark.createDataFrame(
        [(i, 1, "Completed", dt.date(2024, 1, 1), None, None, s, 1) for i, s in enumerate(store_ids, start=1)],
        RETAIL_SCHEMAS["bike_orders"])
    items = spark.createDataFrame([(1, i, 1, 1, Decimal("2.00"), Decimal("0")) for i in range(1, len(store_ids) + 1)],
                                  RETAIL_SCHEMAS["bike_order_items"])
    products = spark.createDataFrame([(1, "p", 1, 1, 2024, Decimal("2.00"))], RETAIL_SCHEMAS["bike_products"])
    return {"bike_orders": orders, "bike_order_items": items, "bike_products": products}


def test_publish_on_pass_and_untouched_on_fail(spark, wh):
    out = {r.table_name: r for r in publish.publish_marts(wh, retail(spark, [1, 2]), AS_OF).collect()}
    assert out["prod_sales_summary"].published and out["prod_sales_summary"].row_count == 2
    before = sorted(map(tuple, wh.table(CAT.PROD, "prod_sales_summary").collect()))
    # A null store_id gives the staged summary a missing key: the gate fails.
    out = {r.table_name: r for r in publish.publish_marts(wh, retail(spark, [1, None, 3]), AS_OF).collect()}
    assert not out["prod_sales_summary"].published and not out["prod_product_popularity"].published
    assert sorted(map(tuple, wh.table(CAT.PROD, "prod_sales_summary").collect())) == before
    assert wh.table(CAT.STAGING, "t_sales_summary").count() == 3


class Stopped(Exception):
    pass


class StoppingWarehouse(CAT.Warehouse):
    """A warehouse whose job ends before its write number ``writes_left``."""

    writes_left = 100

    def append(self, df, namespace, table):
        self.writes_left -= 1
        if self.writes_left < 0:
            raise Stopped
        super().append(df, namespace, table)


def test_publishing_stopped_at_any_write_shows_both_old_or_both_new_tables(spark, tmp_path):
    wh = StoppingWarehouse(spark, str(tmp_path / "wh"), suffix=f"_s{abs(hash(str(tmp_path))) % 10**8}")
    publish.publish_marts(wh, retail(spark, [1]), AS_OF)

    def shown():
        return [r.total_sales for t in publish.PUBLISHED.values() for r in wh.table(CAT.PROD, t).collect()]

    assert shown() == [Decimal("2.00")] * 2
    # The gate writes once, each table once, and the commit record last.
    for writes in range(1, 4):
        wh.writes_left = writes
        with pytest.raises(Stopped):
            publish.publish_marts(wh, retail(spark, [1, 1]), AS_OF)
        assert shown() == [Decimal("2.00")] * 2
    wh.writes_left = 4
    publish.publish_marts(wh, retail(spark, [1, 1]), AS_OF)
    assert shown() == [Decimal("4.00")] * 2


def test_a_passing_audit_passes_after_a_failed_one_of_the_same_time(spark, wh):
    published = [publish.publish_marts(wh, retail(spark, stores), AS_OF).first().published for stores in ([None], [1])]
    assert published == [False, True]


def test_failed_gate_leaves_production_absent(spark, wh):
    out = publish.publish_marts(wh, retail(spark, [None]), AS_OF).collect()
    assert [(r.published, r.row_count) for r in out] == [(False, None), (False, None)]


def test_materialize_replaces(spark, wh, sf001):
    t = read_tables(spark, sf001, "bike_orders", "bike_order_items")
    for _ in range(2):
        wh.replace(marts.sales_summary(t["bike_orders"], t["bike_order_items"]), CAT.STAGING, "t_sales_summary")
    assert wh.table(CAT.STAGING, "t_sales_summary").count() == \
        marts.sales_summary(t["bike_orders"], t["bike_order_items"]).count()


def test_view_reads_back_the_same_rows(spark, wh, sf001):
    wh.register(CAT.RAW, "bike_orders", f"{sf001}/bike_orders.parquet")
    wh.replace_view(f"SELECT * FROM {wh.name(CAT.RAW, 'bike_orders')} WHERE store_id = 1", CAT.STAGING, "v_store1")
    want = spark.read.parquet(f"{sf001}/bike_orders.parquet").where("store_id = 1")
    assert wh.table(CAT.STAGING, "v_store1").count() == want.count()


def test_failed_rows_value(spark, sf001):
    from shelfcheck.plans.quality import failed_rows_value
    items = spark.read.parquet(f"{sf001}/bike_order_items.parquet")
    row = failed_rows_value(items).first()
    assert row.value == items.where("quantity <= 0").count()
    assert row.outcome == ("pass" if row.value == 0 else "fail")


def test_typed_tables_are_created_once(spark, wh):
    wh.create_typed_tables()
    wh.create_typed_tables(["retail_country_codes"])
    assert wh.table(CAT.RAW, "bike_orders").columns[:2] == ["order_id", "customer_id"]
    assert wh.table(CAT.RAW, "retail_country_codes").count() == 0
    wh.create_typed_tables()
    assert wh.table(CAT.RAW, "bike_orders").count() == 0
