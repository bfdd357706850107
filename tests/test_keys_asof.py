"""As-of matching, unique keys and the revenue ledger on small made-up rows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcheck import jobs
from shelfcheck.operators.asof import with_latest_before
from shelfcheck.plans import keys, marts
from shelfcheck.sources.catalog import CLEAN, Warehouse
from shelfcheck.tables import RETAIL_TABLES, read_tables


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_latest_before_equals_a_plain_walk(spark, span):
    source = random.Random(span)
    orders = sorted(source.sample(range(-300, 3000), 200))
    rows = [(n, source.choice([None, None, f"v{n}"])) for n in orders]
    table = spark.createDataFrame(source.sample(rows, len(rows)), "n long, v string")
    value = F.when(F.col("v").isNotNull(), F.struct("n", "v"))
    found = {r.n: r.last and r.last.v for r in with_latest_before(table, "n", value, "last", span=span).collect()}
    latest, expected = None, {}
    for n, v in rows:
        expected[n] = latest
        latest = v or latest
    assert found == expected


def test_keys_are_kept_once_or_quarantined_whole(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), suffix=f"_k{abs(hash(str(tmp_path))) % 10**8}")
    rows = [(1, 1, None), (1, 1, None), (1, 2, "a"), (2, 1, "a"), (2, 1, "A"), (2, 1, "A"), (None, 1, "x"), (None, 1, None), (3, None, "y"), (3, None, "y")]
    table = spark.createDataFrame(rows, "a long, b long, c string")
    (found,) = keys.enforce_table_keys(wh, {"t": table}, {"t": ("a", "b")}).collect()
    assert tuple(found) == ("t", 10, 3, 2, 5)
    kept = wh.table(CLEAN, "t").collect()
    assert set(map(tuple, kept)) == {(1, 1, None), (1, 2, "a"), (3, None, "y")}
    assert sorted(map(tuple, wh.table(CLEAN, "t_quarantine").collect()), key=str) == sorted(rows[3:8], key=str)
    again = keys.enforce_table_keys(wh, {"t": spark.createDataFrame(kept, table.schema)}, {"t": ("a", "b")})
    assert tuple(again.first()) == ("t", 3, 3, 0, 0) and wh.table(CLEAN, "t_quarantine").count() == 0


def test_laws_of_unique_keys_on_given_tables(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), suffix=f"_g{abs(hash(str(tmp_path))) % 10**8}")
    tables = read_tables(spark, sf001, *RETAIL_TABLES)
    for r in keys.enforce_table_keys(wh, tables).collect():
        own = list(keys.TABLE_KEYS[r.dataset])
        clean, quarantined = wh.table(CLEAN, r.dataset), wh.table(CLEAN, f"{r.dataset}_quarantine")
        assert r.rows_in == r.rows_kept + r.repeats_removed + r.rows_quarantined == tables[r.dataset].count()
        assert r.rows_kept == clean.count() == clean.select(own).distinct().count()
        assert r.rows_quarantined == quarantined.count() and clean.select(own).intersect(quarantined.select(own)).count() == 0


def test_ledger_leads_from_one_mart_to_the_other(spark, sf001):
    steps = {r.step: r for r in jobs.mart_revenue_reconciliation(spark, sf001).collect()}
    t = read_tables(spark, sf001, "bike_orders", "bike_order_items", "bike_products")
    popularity = marts.product_popularity(t["bike_order_items"], t["bike_products"], ordered=False).agg(F.sum("total_sales")).first()[0]
    summary = marts.sales_summary(t["bike_orders"], t["bike_order_items"]).agg(F.sum("total_sales")).first()[0]
    assert steps[1].amount == popularity and steps[5].amount == summary
    assert steps[5].amount == sum(steps[i].amount for i in range(1, 5)) and steps[5].lines == sum(steps[i].lines for i in range(1, 5))


def test_ledger_of_odd_and_empty_tables(spark):
    items = spark.createDataFrame([(1, 1, 2, Decimal("3.00")), (None, None, 1, Decimal("5.00")), (2, 9, None, Decimal("1.00")), (7, 1, 1, Decimal("4.00"))],
                                  "order_id long, product_id long, quantity int, list_price decimal(18,2)")
    orders = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "order_id long")
    products = spark.createDataFrame([(1,)], "product_id long")
    found = [(r.lines, r.amount) for r in marts.mart_revenue_reconciliation(items, orders, products).orderBy("step").collect()]
    assert found == [(2, 10), (-1, -4), (1, 0), (2, 12), (4, 18)]
    assert [(r.lines, r.amount) for r in marts.mart_revenue_reconciliation(items.limit(0), orders, products).collect()] == [(0, 0)] * 5


def test_reach_of_any_period_is_near_the_exact_count(spark, sf001):
    orders = read_tables(spark, sf001, "bike_orders")["bike_orders"]
    ranges = spark.sql("SELECT * FROM VALUES (date'2022-03-05', date'2023-11-17'), (date'2023-11-17', date'2023-11-17'), "
                       "(date'2022-01-01', date'2024-06-30'), (date'2021-01-01', date'2021-12-31') AS r(from_date, to_date)")
    exact = orders.join(ranges, F.expr("order_date BETWEEN from_date AND to_date")).groupBy("store_id", "from_date", "to_date").agg(
        F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"))
    daily = marts.customer_reach_by_day(orders)
    found = {tuple(r)[:4]: r.customers for r in marts.customer_reach_by_period(daily, ranges).collect()}
    expected = {tuple(r)[:4]: r.customers for r in exact.collect()}
    assert found.keys() == expected.keys() and len(expected) > 60
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())
