"""Hand-written rows for the cases the generated tables do not pin down."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfcheck.functions.slugs import check_slug, restore_check_name
from shelfcheck.operators import checks as C
from shelfcheck.operators.checks import Check
from shelfcheck.operators.hierarchy import management_chain
from shelfcheck.plans import marts, quality, reports, suite
from shelfcheck.tables import RETAIL_SCHEMAS

AS_OF = dt.datetime(2024, 2, 1)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, RETAIL_SCHEMAS[table])


@pytest.fixture()
def shop(spark):
    orders = frame(spark, "bike_orders", [
        (1, 7, "Completed", dt.date(2024, 1, 1), None, None, 1, None),
        (2, 7, "Completed", dt.date(2024, 1, 2), None, None, 1, None),
        (3, None, "Pending", dt.date(2024, 1, 3), None, None, 1, None),
        (4, 8, "Pending", dt.date(2024, 1, 4), None, None, 2, None),
    ])
    items = frame(spark, "bike_order_items", [
        (1, 1, 1, 2, Decimal("10.00"), Decimal("0.20")),
        (2, 1, 2, 1, Decimal("5.50"), Decimal("0")),
        (1, 2, 99, 1, Decimal("4.50"), Decimal("0")),
    ])
    products = frame(spark, "bike_products", [
        (1, "one", 1, 1, 2024, Decimal("10.00")),
        (2, "two", 1, 1, 2024, Decimal("5.50")),
        (3, "three", 1, 1, 2024, Decimal("1.00")),
    ])
    return orders, items, products


def test_sales_summary_edge_cases(shop):
    orders, items, _ = shop
    rows = {r.store_id: r for r in marts.sales_summary(orders, items).collect()}
    assert (rows[1].total_sales, rows[1].average_order_value, rows[1].total_orders, rows[1].total_customers) == (
        Decimal("30.00"), 15.0, 3, 2)
    assert (rows[2].total_sales, rows[2].average_order_value, rows[2].total_orders, rows[2].total_customers) == (
        None, None, 1, 1)


def test_sales_summary_repeated_order_row_meets_lines_twice(spark, shop):
    orders, items, _ = shop
    doubled = orders.unionAll(orders.where("order_id = 1"))
    rows = {r.store_id: r for r in marts.sales_summary(doubled, items).collect()}
    assert rows[1].total_sales == Decimal("55.50")
    assert rows[1].total_orders == 3


def test_product_popularity_edge_cases(shop):
    _, items, products = shop
    rows = marts.product_popularity(items, products).collect()
    assert [(r.product_id, r.total_quantity_sold, r.total_sales) for r in rows] == [
        (1, 2, Decimal("20.00")), (2, 1, Decimal("5.50"))]


def test_empty_table_row_count_and_min(spark):
    empty = frame(spark, "bike_stocks", [])
    checks = [Check("bike_stocks", "rows", C.ROW_COUNT, op=">", bound=0),
              Check("bike_stocks", "min", C.MIN, ("quantity",), op=">=", bound=0)]
    rows = C.evaluate({"bike_stocks": empty}, checks).orderBy("position").collect()
    assert (rows[0].value, rows[0].outcome) == (0.0, "fail")
    assert (rows[1].value, rows[1].outcome) == (None, "not_evaluated")


def test_missing_counts_only_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",)], "v string")
    check = Check("t", "m", C.MISSING_COUNT, ("v",))
    assert C.evaluate({"t": df}, [check]).first().value == 1


def test_duplicates_count_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    check = Check("t", "d", C.DUPLICATE_COUNT, ("v",))
    row = C.evaluate({"t": df}, [check]).first()
    assert (row.value, row.detail) == (1, 3)
    assert C.failing_rows({"t": df}, check).count() == 3


def test_email_and_phone_formats(spark):
    emails = spark.createDataFrame(
        [("a@example.com",), ("é@example.com",), ("a@example.museum",), ("plain",), (None,), (" a@example.com",)],
        "email string")
    check = Check("t", "e", C.INVALID_COUNT, ("email",), format="email")
    assert C.evaluate({"t": emails}, [check]).first().value == 3
    phones = spark.createDataFrame(
        [("(555) 555-0100",), ("+1 555.555.0100",), ("555-0100",), ("5555550100",), (None,),
         ("555-555-0100 ext. 12",)], "phone string")
    check = Check("t", "p", C.INVALID_COUNT, ("phone",), format="phone number")
    assert C.evaluate({"t": phones}, [check]).first().value == 2


def test_reference_counts_rows_not_keys(spark):
    src = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k long")
    tgt = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    check = Check("src", "r", C.REFERENCE, ("k",), references=("tgt", "k"))
    tables = {"src": src, "tgt": tgt}
    assert C.evaluate(tables, [check]).first().value == 2
    assert C.failing_rows(tables, check).count() == 2
    assert C.passing_rows(tables, check).count() == 1


def test_row_split_law(spark, sf001):
    stocks = spark.read.parquet(f"{sf001}/bike_stocks.parquet")
    products = spark.read.parquet(f"{sf001}/bike_products.parquet")
    split = quality.check_row_split({"bike_stocks": stocks, "bike_products": products})
    nulls = stocks.where(F.col("product_id").isNull()).count()
    assert split.count() + nulls == stocks.count()


def test_shipped_ahead_selects_only_early(spark):
    orders = frame(spark, "bike_orders", [
        (1, 1, "Completed", dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2024, 1, 5), 1, 1),
        (2, 1, "Completed", dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2024, 1, 10), 1, 1),
        (3, 1, "Completed", dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2024, 1, 12), 1, 1),
        (4, 1, "Pending", dt.date(2024, 1, 1), dt.date(2024, 1, 10), None, 1, 1),
    ])
    check = suite.RETAIL_SUITE[-1]
    sample = suite.failed_row_sample({"bike_orders": orders}, check, AS_OF).collect()
    assert [r.failed_orders for r in sample] == [1]
    assert sample[0].failed_check == "shipped ahead of required"


def test_samples_capped_except_failed_rows(spark):
    customers = frame(spark, "bike_customers", [(i, "a", "b", None, None, None, None, None, None) for i in range(150)])
    orders = frame(spark, "bike_orders", [
        (i, 1, "Completed", dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2024, 1, 5), 1, 1)
        for i in range(150)])
    tables = {"bike_customers": customers, "bike_orders": orders}
    phone = next(c for c in suite.RETAIL_SUITE if c.name == "customer phone present")
    assert suite.failed_row_sample(tables, phone, AS_OF).count() == 100
    assert suite.failed_row_sample(tables, suite.RETAIL_SUITE[-1], AS_OF).count() == 150
    sample = suite.failed_row_sample(tables, phone, AS_OF)
    assert sample.select("customer_id").distinct().count() == 100


def test_slug_round_trip(spark):
    df = spark.createDataFrame([("stock row count", "bike_stocks"), ("Größe prüfen", "bike_orders")], "n string, d string")
    slug = check_slug("quality_scan", F.col("n"), F.col("d"))
    rows = df.select(slug.alias("s")).collect()
    assert rows[0].s == "quality_scan_stock_row_count_for_checks_for_bike_stocks"
    back = spark.createDataFrame([(r.s,) for r in rows], "s string")
    name, table = restore_check_name(F.col("s"))
    assert [tuple(r) for r in back.select(name, table).collect()] == [
        ("stock row count", "bike_stocks"), ("Größe prüfen", "bike_orders")]


def test_attribute_columns_resolve_clashes():
    cols = reports.attribute_column_names(["team", "Team", "check_status", "weight", "id"])
    assert list(cols) == ["ATTR_CHECK_STATUS", "ATTR_ID", "TEAM", "WEIGHT"]
    assert cols["TEAM"] == ["team", "Team"]


def test_management_chain_cycles_and_breaks(spark):
    staffs = frame(spark, "bike_staffs", [
        (1, "h", "h", None, None, True, None, None),
        (2, "m", "m", None, None, True, 1, 1),
        (3, "s", "s", None, None, True, 1, 2),
        (4, "b", "b", None, None, True, 1, 77),
        (5, "c", "c", None, None, True, 1, 6),
        (6, "d", "d", None, None, True, 1, 5),
        (7, "e", "e", None, None, True, 1, 5),
    ])
    rows = {r.staff_id: (r.levels, r.top_id, r.broken) for r in management_chain(staffs).collect()}
    assert rows == {1: (0, 1, False), 2: (1, 1, False), 3: (2, 1, False), 4: (0, 4, True),
                    5: (None, None, True), 6: (None, None, True), 7: (None, None, True)}
