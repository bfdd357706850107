"""Team sales with cycles, and forecasts against their promises."""

import datetime as dt
import re

from pyspark.sql import functions as F

from shelfcheck import jobs
from shelfcheck.operators import dealing
from shelfcheck.plans import analysis, marts
from tests.test_plans import executed_plan

AS_OF = dt.date(2024, 7, 1)


def test_teams_in_cycles_and_broken_chains(spark):
    # 1 leads 2 leads 3; 4 and 5 lead each other, and 6; 7 leads themselves; 8's manager is unknown.
    staffs = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 7), (8, 99)], "staff_id long, manager_id long")
    orders = spark.createDataFrame([(i, i) for i in range(1, 9)] + [(9, None), (10, 99), (3, 3)], "order_id long, staff_id long")
    items = spark.createDataFrame([(i, 10 ** (i % 8), 1) for i in range(1, 11)], "order_id long, list_price long, quantity int")
    items = items.withColumn("list_price", items.list_price.cast("decimal(18,2)"))
    found = {r.staff_id: (int(r.own_sales), r.team_size, int(r.team_sales)) for r in analysis.staff_team_sales(staffs, orders, items).collect()}
    assert found == {1: (10, 3, 2110), 2: (100, 2, 2100), 3: (2000, 1, 2000), 4: (10_000, 3, 1_110_000), 5: (100_000, 3, 1_110_000),
                     6: (1_000_000, 1, 1_000_000), 7: (10_000_000, 1, 10_000_000), 8: (1, 1, 1)}


def test_forecast_is_close_and_covers_every_week(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        rows = jobs.sales_forecast(spark, str(data_root / folder)).collect()
        stores = {r.store_id for r in rows}
        assert len(rows) == 16 * len(stores) and min(r.forecast for r in rows) >= 0
        known = [r for r in rows if r.units is not None]
        assert {r.week_start for r in known} == {AS_OF - dt.timedelta(weeks=n) for n in range(1, 9)}
        orders, items = (spark.read.parquet(str(data_root / folder / f"{name}.parquet")) for name in ("bike_orders", "bike_order_items"))
        first = AS_OF - dt.timedelta(weeks=16)
        recent = orders.where((orders.order_date >= first) & (orders.order_date < first + dt.timedelta(weeks=8))).join(items, "order_id")
        means = {r.store_id: (r["sum(quantity)"] or 0) / 8 for r in recent.groupBy("store_id").sum("quantity").collect()}
        plain = sum(abs(means.get(r.store_id, 0) - r.units) for r in known)
        assert sum(abs(r.forecast - r.units) for r in known) <= 1.1 * plain


def test_later_orders_change_no_forecast(spark):
    days = [(n, 1, AS_OF - dt.timedelta(days=3 * n)) for n in range(1, 150)]
    schema = "order_id long, store_id long, order_date date"
    items = spark.createDataFrame([(n, n % 5 if n % 7 else None) for n in range(1, 150)], "order_id long, quantity int")

    def proof(rows):
        found = analysis.sales_forecast(spark.createDataFrame(rows, schema), items, AS_OF).collect()
        return [r.forecast for r in sorted(found, key=lambda r: r.week_start)]

    early = [r for r in days if r[2] < AS_OF - dt.timedelta(weeks=8)]
    assert proof(days)[:8] == proof(early)[:8]
    assert proof([*days, (1, 1, AS_OF)]) == proof(days)


def test_cube_sends_no_customer_out_once_a_level(spark, sf001):
    plan = executed_plan(jobs.monthly_sales_cube(spark, sf001))
    assert "hashpartitioning(customer_id#" in plan
    assert not re.search(r"hashpartitioning\(customer_id#\d+L?, level#", plan)


def test_larger_tables_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    orders = spark.range(1000).selectExpr("id AS order_id", "id % 3 AS store_id", "id % 7 AS customer_id")
    items = spark.range(3000).selectExpr("id % 1000 AS order_id", "1 AS quantity", "CAST(2 AS DECIMAL(18,2)) AS list_price")
    found = marts.per_store_order(orders, items).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 1000 and max(r["count"] for r in found) < 100
