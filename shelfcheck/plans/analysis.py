"""Retail analysis on top of the marts: cohorts, the sales cube, team sales, stock cover and forecasts.

As in the sales summary, an order row that is present k times meets its order's
lines k times, and lines are summed up before they meet other tables wherever
the result allows it.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.functions.amounts import line_amount
from shelfcheck.operators.dealing import partitions_for
from shelfcheck.operators.hierarchy import managers_above
from shelfcheck.plans.marts import with_line_totals


def _month(date: str):
    return F.trunc(date, "month")


def customer_cohort_retention(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per cohort (customers by the month of their first order) and month: who came back, and what they spent.

    Orders without a customer or a date are left out.
    """
    heads = orders.where("customer_id is not null and order_date is not null").select("order_id", "customer_id", _month("order_date").alias("month"))
    monthly = with_line_totals(heads, order_items).groupBy("customer_id", "month").agg(
        F.sum("lines_total").alias("revenue"))
    # After the sum, a customer has one row a month, however many orders they placed.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"), "revenue")


CUBE = ("month", "store_id", "brand_id", "category_id")

# Sort orders that between them begin with each subset of the cube's columns, and the lengths at which they do.
ORDERS = (
    (("month", "store_id", "brand_id", "category_id"), (0, 1, 2, 3, 4)),
    (("store_id", "brand_id", "category_id"), (1, 2, 3)),
    (("brand_id", "category_id", "month"), (1, 2, 3)),
    (("category_id", "month", "store_id"), (1, 2, 3)),
    (("month", "brand_id"), (2,)),
    (("store_id", "category_id"), (2,)),
)


def _totalled(level: int):
    """Turns a struct of the cube's columns into one with its level, and null in the columns totalled over."""
    kept = [not level & (8 >> i) for i in range(len(CUBE))]
    return lambda cell: F.struct(F.lit(level).alias("level"), *(F.when(F.lit(keep), cell[c]).alias(c) for c, keep in zip(CUBE, kept)))


def _different_cells(bought: DataFrame) -> DataFrame:
    """Each customer's different cells at every level, from rows of customer_id and the finest cells.

    In a customer's rows, sorted, a cell is new where the columns it keeps
    change. So rows are sorted in place instead of being sent out once a level.
    """
    cells = []
    for i, (order, lengths) in enumerate(ORDERS):
        bought = bought.withColumn(f"before_{i}", F.lag(F.struct(*order)).over(Window.partitionBy("customer_id").orderBy(*order)))
        for length in lengths:
            before = F.col(f"before_{i}")
            new = reduce(operator.or_, (~before[c].eqNullSafe(F.col(c)) for c in order[:length]), before.isNull())
            level = sum(8 >> k for k, c in enumerate(CUBE) if c not in order[:length])
            cells.append(F.when(new, _totalled(level)(F.struct(*CUBE))))
    return bought.select(F.inline(F.array_compact(F.array(*cells))))


def monthly_sales_cube(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by month, store, brand and category, totalled over each subset of them (``level``, as ``grouping_id`` numbers it).

    Sums come from the finest level. Different orders are counted in one row
    per order, which holds the few combinations it took part in; customers, who
    may take part in very many, are counted off sorted rows.
    """
    heads = orders.select("order_id", "customer_id", "store_id", _month("order_date").alias("month"))
    lines = order_items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    catalogue = products.groupBy("product_id").agg(F.min("brand_id").alias("brand_id"), F.min("category_id").alias("category_id"))
    sold = heads.join(lines, "order_id").join(catalogue, "product_id", "left")
    levels = range(1 << len(CUBE))

    sums = sold.groupBy(*CUBE).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")).cube(*CUBE).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    per_order = sold.groupBy("order_id").agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
    ordered = per_order.select(F.inline(F.flatten(F.array(*(
        F.array_distinct(F.transform("cells", _totalled(level))) for level in levels)))))
    bought = sold.where("customer_id is not null").select("customer_id", *CUBE).distinct()
    bought = _different_cells(bought.repartition(partitions_for(order_items), "customer_id"))

    keys = ("level", *CUBE)
    counts = [rows.groupBy(*keys).agg(F.count("*").alias(name)) for rows, name in ((ordered, "orders"), (bought, "customers"))]
    parts = sums.unionByName(counts[0], allowMissingColumns=True).unionByName(counts[1], allowMissingColumns=True)
    return parts.groupBy(*keys).agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("orders").alias("orders"),
                                    F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"))


def staff_team_sales(staffs: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per staff member: their own sales, and the size and sales of the team of everyone below them and themselves."""
    sales = with_line_totals(orders.where("staff_id is not null").select("staff_id", "order_id"), order_items, "inner").groupBy(
        "staff_id").agg(F.sum("lines_total").alias("own_sales"))
    own = staffs.select("staff_id").join(sales, "staff_id", "left").select(
        "staff_id", F.coalesce("own_sales", F.lit(0)).cast("decimal(38,2)").alias("own_sales"))
    above = managers_above(staffs).where("staff_id != manager_id")
    below = above.join(own, "staff_id").groupBy(F.col("manager_id").alias("staff_id")).agg(
        F.count("*").alias("others"), F.sum("own_sales").alias("others_sales"))
    return own.join(below, "staff_id", "left").select(
        "staff_id", "own_sales", (F.coalesce("others", F.lit(0)) + 1).alias("team_size"),
        (F.col("own_sales") + F.coalesce("others_sales", F.lit(0))).cast("decimal(38,2)").alias("team_sales"))


def stock_cover(stocks: DataFrame, orders: DataFrame, order_items: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per store and product: stock on hand, units sold in the ``days`` before ``as_of``, and the days the stock lasts at that rate.

    Stock rows that disagree leave the stock unknown.
    """
    counted = stocks.groupBy("store_id", "product_id").agg(
        F.when(F.min("quantity") == F.max("quantity"), F.max("quantity")).alias("on_hand"))
    recent = orders.where(F.col("store_id").isNotNull() & (F.col("order_date") >= F.lit(as_of - dt.timedelta(days)))
                          & (F.col("order_date") < F.lit(as_of))).select("order_id", "store_id")
    sold = recent.join(order_items.select("order_id", "product_id", "quantity"), "order_id").groupBy("store_id", "product_id").agg(
        F.sum("quantity").alias("sold"))
    return counted.unionByName(sold, allowMissingColumns=True).groupBy("store_id", "product_id").agg(
        F.max("on_hand").alias("on_hand"), F.coalesce(F.sum("sold"), F.lit(0)).alias("sold")).withColumn(
        "days_left", F.when(F.col("sold") > 0, F.greatest("on_hand", F.when(F.col("on_hand").isNotNull(), 0)).cast("double") * days / F.col("sold")))


HORIZON = 8


def sales_forecast(orders: DataFrame, order_items: DataFrame, as_of: dt.date, spans: Sequence[int] = (4, 8, 13, 26, 52)) -> DataFrame:
    """Weekly units per store for the eight weeks from ``as_of``, a Monday, and for the eight before it as a proof.

    A forecast is the store's mean over its last weeks. How many weeks is
    settled by what would have been best, over all stores, for the eight weeks
    before the forecast's cut; so nothing after the cut has a say in it.
    """
    age = F.ceil(F.datediff(F.lit(as_of), "order_date") / 7).cast("int").alias("age")  # 1: the week before as_of
    heads = orders.where(F.col("store_id").isNotNull() & (F.col("order_date") < F.lit(as_of))).select("order_id", "store_id", age)
    units = order_items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    weekly = heads.join(units, "order_id", "left").groupBy("store_id", "age").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))

    def mean(cut: int, span: int):
        return F.greatest(F.coalesce(F.sum(F.when(F.col("age").between(cut + 1, cut + span), F.col("units"))), F.lit(0)) / span, F.lit(0.0))

    cuts = (0, HORIZON)
    stores = weekly.groupBy("store_id").agg(
        F.max("age").alias("oldest"),
        *(F.coalesce(F.sum(F.when(F.col("age") == week, F.col("units"))), F.lit(0)).alias(f"week_{week}") for week in range(1, 2 * HORIZON + 1)),
        *(mean(cut, span).alias(f"mean_{cut}_{span}") for cut in (*cuts, 2 * HORIZON) for span in spans)).where(F.col("oldest") > HORIZON)
    misses = stores.agg(*(F.sum(sum(F.abs(F.col(f"week_{cut + week}") - F.col(f"mean_{cut + HORIZON}_{span}")) for week in range(1, HORIZON + 1)))
                          .alias(f"miss_{cut}_{span}") for cut in cuts for span in spans)).first()
    best = {cut: min(spans, key=lambda span: misses[f"miss_{cut}_{span}"] or 0) for cut in cuts}

    def week(number: int):
        """The week that starts ``number`` weeks after ``as_of``."""
        cut = 0 if number >= 0 else HORIZON
        known = F.col(f"week_{-number}") if number < 0 else F.lit(None)
        return F.struct(F.lit(as_of + dt.timedelta(weeks=number)).alias("week_start"), known.cast("bigint").alias("units"),
                        F.col(f"mean_{cut}_{best[cut]}").alias("forecast"))

    return stores.select("store_id", F.inline(F.array(*(week(number) for number in range(-HORIZON, HORIZON)))))


# Reference SQL (DuckDB dialect).

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (
    SELECT order_id, customer_id, date_trunc('month', order_date)::DATE AS month,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM bike_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM o GROUP BY cohort_month)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(list_price * quantity) AS revenue
FROM o JOIN sizes USING (cohort_month) LEFT JOIN bike_order_items USING (order_id)
GROUP BY cohort_month, month, cohort_size
"""

MONTHLY_SALES_CUBE_SQL = """
WITH catalogue AS (SELECT product_id, min(brand_id) AS brand_id, min(category_id) AS category_id FROM bike_products GROUP BY product_id),
sold AS (
    SELECT date_trunc('month', o.order_date)::DATE AS month, o.store_id, p.brand_id, p.category_id, o.order_id, o.customer_id,
           i.quantity, i.list_price
    FROM bike_orders o JOIN bike_order_items i ON i.order_id = o.order_id LEFT JOIN catalogue p ON p.product_id = i.product_id
)
SELECT CAST(grouping_id(month, store_id, brand_id, category_id) AS INTEGER) AS level, month, store_id, brand_id, category_id,
       CAST(sum(quantity) AS BIGINT) AS units, sum(list_price * quantity) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sold GROUP BY CUBE (month, store_id, brand_id, category_id)
"""

STAFF_TEAM_SALES_SQL = """
WITH RECURSIVE team AS (
    SELECT staff_id AS head, staff_id FROM bike_staffs
    UNION SELECT t.head, s.staff_id FROM team t JOIN bike_staffs s ON s.manager_id = t.staff_id
),
own AS (
    SELECT s.staff_id, coalesce(sum(i.list_price * i.quantity), 0) AS own_sales
    FROM bike_staffs s LEFT JOIN bike_orders o ON o.staff_id = s.staff_id LEFT JOIN bike_order_items i ON i.order_id = o.order_id
    GROUP BY s.staff_id
)
SELECT t.head AS staff_id, any_value(h.own_sales) AS own_sales, count(*) AS team_size, sum(m.own_sales) AS team_sales
FROM team t JOIN own h ON h.staff_id = t.head JOIN own m ON m.staff_id = t.staff_id
GROUP BY t.head
"""

STOCK_COVER_SQL = """
WITH counted AS (
    SELECT store_id, product_id, CASE WHEN count(DISTINCT quantity) = 1 THEN max(quantity) END AS on_hand
    FROM bike_stocks GROUP BY store_id, product_id
),
sold AS (
    SELECT o.store_id, i.product_id, coalesce(sum(i.quantity), 0) AS sold
    FROM bike_orders o JOIN bike_order_items i ON i.order_id = o.order_id
    WHERE o.store_id IS NOT NULL AND o.order_date >= DATE '2024-07-01' - 90 AND o.order_date < DATE '2024-07-01'
    GROUP BY o.store_id, i.product_id
)
SELECT coalesce(c.store_id, s.store_id) AS store_id, coalesce(c.product_id, s.product_id) AS product_id, c.on_hand,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CASE WHEN s.sold > 0 AND c.on_hand IS NOT NULL THEN CAST(greatest(c.on_hand, 0) AS DOUBLE) * 90 / s.sold END AS days_left
FROM counted c FULL JOIN sold s ON c.store_id IS NOT DISTINCT FROM s.store_id AND c.product_id IS NOT DISTINCT FROM s.product_id
"""
