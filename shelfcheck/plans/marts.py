"""Retail marts: product popularity and store sales, and their building blocks.

Design notes for large inputs:

* Order lines are aggregated per order or per product *before* they meet
  another table. Products are partially aggregated map-side, and lines are
  dealt out by order, so a hot product or a busy store never sends all of its
  lines to one task.
* In the sales summary an order row present k times meets its lines k
  times, as a row-level left join would have it; joining raw order rows to
  per-order line totals reproduces that exactly (each row carries the total
  once), so no line-level join is needed.
* Joins are left to adaptive execution: a side is broadcast only when its
  measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.functions.amounts import line_amount
from shelfcheck.operators.dealing import dealt_by

PRODUCT_POPULARITY_COLUMNS = (
    "product_id", "product_name", "category_id", "brand_id", "total_quantity_sold", "total_sales",
)
SALES_SUMMARY_COLUMNS = (
    "store_id", "total_sales", "average_order_value", "total_orders", "total_customers",
)


def line_amounts(order_items: DataFrame) -> DataFrame:
    """Each order line with its amount, list_price x quantity (no discount)."""
    return order_items.select("order_id", "order_item_id", "quantity", "list_price",
                              line_amount().alias("line_amount"))


def product_sales_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines joined to their catalogue products (inner equi-join)."""
    lines = order_items.select("order_id", "order_item_id", "product_id", "quantity", "list_price")
    catalogue = products.select("product_id", "product_name", "brand_id", "category_id")
    return lines.join(catalogue, "product_id", "inner").select(
        "order_id", "order_item_id", "product_id", "quantity", "list_price",
        "product_name", "brand_id", "category_id")


def orders_with_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders left-joined to their lines; orders without lines keep one row."""
    heads = orders.select("order_id", "store_id", "customer_id")
    lines = order_items.select("order_id", "order_item_id", "product_id", "quantity", "list_price")
    return heads.join(lines, "order_id", "left").select(
        "order_id", "store_id", "customer_id", "order_item_id", "product_id", "quantity", "list_price")


def product_totals(order_items: DataFrame) -> DataFrame:
    """Units and revenue per product_id over all lines (nulls skipped)."""
    return order_items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum(line_amount()).alias("total_sales"),
    )


def product_popularity(order_items: DataFrame, products: DataFrame, ordered: bool = True) -> DataFrame:
    """Units sold and revenue per sold catalogue product, highest revenue first.

    Lines naming no catalogue product and products without lines are absent.
    """
    catalogue = products.select("product_id", "product_name", "category_id", "brand_id")
    result = catalogue.join(product_totals(order_items), "product_id", "inner").select(
        *PRODUCT_POPULARITY_COLUMNS)
    if ordered:
        result = result.orderBy(F.desc_nulls_last("total_sales"), F.asc("product_id"))
    return result


def top_products_by_revenue(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the greatest revenue, ties to the smaller id, ranked 1..k.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps
    only k rows, so no global sort of all products is needed.
    """
    top = (popularity.where(F.col("total_sales").isNotNull())
           .orderBy(F.desc("total_sales"), F.asc("product_id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_name", "total_sales")


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """Revenue per order_id over its lines (null when no line has an amount)."""
    return order_items.groupBy("order_id").agg(F.sum(line_amount()).alias("lines_total"))


def with_line_totals(heads: DataFrame, order_items: DataFrame, how: str = "left") -> DataFrame:
    """Order rows with ``lines_total``, their order's revenue; they stay dealt out by order_id, a bounded number to a task."""
    heads, lines = dealt_by(["order_id"], heads, order_items.select("order_id", "quantity", "list_price"))
    return heads.join(order_line_totals(lines), "order_id", how)


def per_store_order(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per (store_id, order_id): the order total and its distinct customers.

    Each order row carries its order's line total once, so an order row
    present k times contributes k times, as the row-level left join would.
    The grouping reuses the join's partitioning on order_id (no extra shuffle).
    """
    heads = orders.select("store_id", "order_id", "customer_id")
    return (with_line_totals(heads, order_items)
            .groupBy("store_id", "order_id")
            .agg(F.sum("lines_total").alias("order_total"),
                 F.count_distinct("customer_id").alias("order_customers")))


def sales_summary(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Revenue, mean order value, and order and customer counts per store.

    A null store_id is its own group; stores without orders are absent;
    ``total_customers`` sums per-order distinct customers, so a repeat
    customer counts once per order.
    """
    return (per_store_order(orders, order_items).groupBy("store_id").agg(
        F.sum("order_total").alias("total_sales"),
        F.try_divide(F.sum("order_total").cast("double"), F.count("order_total")).alias("average_order_value"),
        F.count("order_id").alias("total_orders"),
        F.sum("order_customers").cast("bigint").alias("total_customers"),
    ).select(*SALES_SUMMARY_COLUMNS))


def store_customer_reach(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per store: exact distinct orders, distinct customers, and revenue."""
    heads = orders.select("store_id", "order_id", "customer_id")
    return (with_line_totals(heads, order_items)
            .groupBy("store_id").agg(
                F.count_distinct("order_id").alias("orders"),
                F.count_distinct("customer_id").alias("customers"),
                F.sum("lines_total").alias("revenue")))


def approx_distinct_customers_by_store(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per store: exact order rows and a HyperLogLog++ estimate of distinct customers.

    One pass with mergeable sketches; with ``relative_sd`` 0.01 the standard
    error is 1%, so estimates stay well inside a 5% bound.
    """
    return orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers"),
    )


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance would have it (lift).

    An order holds each of its products once, whatever the lines. Lines
    without an order or a product make no pair.
    """
    held = order_items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    single = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    orders = order_items.select(F.count_distinct("order_id")).scalar()
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


# Reference SQL (DuckDB dialect) stating what each mart returns, used to
# test the DataFrame plans above on small tables.

PRODUCT_POPULARITY_SQL = """
SELECT p.product_id, p.product_name, p.category_id, p.brand_id,
       CAST(sum(oi.quantity) AS BIGINT) AS total_quantity_sold,
       sum(oi.list_price * oi.quantity) AS total_sales
FROM bike_order_items oi JOIN bike_products p ON oi.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category_id, p.brand_id
ORDER BY total_sales DESC NULLS LAST, product_id
"""

SALES_SUMMARY_SQL = """
WITH order_data AS (
    SELECT o.store_id, o.order_id,
           sum(oi.list_price * oi.quantity) AS order_total,
           count(DISTINCT o.customer_id) AS order_customers
    FROM bike_orders o LEFT JOIN bike_order_items oi ON o.order_id = oi.order_id
    GROUP BY o.store_id, o.order_id
)
SELECT store_id,
       sum(order_total) AS total_sales,
       CAST(sum(order_total) AS DOUBLE) / NULLIF(count(order_total), 0) AS average_order_value,
       count(order_id) AS total_orders,
       CAST(sum(order_customers) AS BIGINT) AS total_customers
FROM order_data
GROUP BY store_id
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH popularity AS (
    SELECT p.product_id, p.product_name, sum(oi.list_price * oi.quantity) AS total_sales
    FROM bike_order_items oi JOIN bike_products p ON oi.product_id = p.product_id
    GROUP BY p.product_id, p.product_name
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, total_sales
FROM popularity WHERE total_sales IS NOT NULL
ORDER BY rank LIMIT 10
"""

STORE_CUSTOMER_REACH_SQL = """
SELECT o.store_id,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.customer_id) AS customers,
       sum(oi.list_price * oi.quantity) AS revenue
FROM bike_orders o LEFT JOIN bike_order_items oi ON o.order_id = oi.order_id
GROUP BY o.store_id
"""

LINE_AMOUNT_SQL = """
SELECT order_id, order_item_id, quantity, list_price,
       CAST(list_price * quantity AS DECIMAL(29, 2)) AS line_amount
FROM bike_order_items
"""

PRODUCT_SALES_LINES_SQL = """
SELECT oi.order_id, oi.order_item_id, oi.product_id, oi.quantity, oi.list_price,
       p.product_name, p.brand_id, p.category_id
FROM bike_order_items oi JOIN bike_products p ON oi.product_id = p.product_id
"""

ORDERS_WITH_LINES_SQL = """
SELECT o.order_id, o.store_id, o.customer_id, oi.order_item_id, oi.product_id, oi.quantity, oi.list_price
FROM bike_orders o LEFT JOIN bike_order_items oi ON o.order_id = oi.order_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM bike_order_items),
single AS (SELECT product_id, count(order_id) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM bike_order_items)
           / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def mart_revenue_reconciliation(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Why the two marts report different revenue, in five steps from one total to the other.

    The popularity mart counts lines of catalogue products; the sales summary
    counts lines once per row of their order. Lines are first summed per order,
    apart for unknown products, and meet the number of order rows in the same
    aggregation, so no line is ever joined to an order.
    """
    lines = items.select("order_id", "product_id", F.coalesce(line_amount(), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    unknown = lines.select("product_id").distinct().join(products.select("product_id"), "product_id", "left_anti")
    strays = lines.alias("l").join(unknown.alias("u"), F.expr("l.product_id <=> u.product_id"), "left_semi")
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,2)")
    facts = (lines.select("order_id", F.lit(1).cast("bigint").alias("lines"), "amount", none.alias("stray_lines"), nothing.alias("stray_amount"), none.alias("k"))
             .union(strays.select("order_id", none, nothing, F.lit(1).cast("bigint"), "amount", none))
             .union(orders.where("order_id is not null").select("order_id", none, nothing, none, nothing, F.lit(1).cast("bigint"))))
    per_order = facts.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("lines", "amount", "stray_lines", "stray_amount", "k")])
    steps = (("popularity_total", "{all} - {stray}"), ("orders_unknown", "CASE WHEN k = 0 THEN {stray} - {all} END"),
             ("products_unknown", "CASE WHEN k >= 1 THEN {stray} END"), ("repeated_orders", "CASE WHEN k >= 2 THEN (k - 1) * {all} END"),
             ("summary_total", "k * {all}"))
    ledger = []
    for i, (component, rule) in enumerate(steps, start=1):
        total = [F.coalesce(F.sum(F.expr(rule.format(all=c, stray=f"stray_{c}")).cast(t)), F.lit(0)).cast(t).alias(c)
                 for c, t in (("lines", "bigint"), ("amount", "decimal(38,2)"))]
        ledger.append(F.struct(F.lit(i).alias("step"), F.lit(component).alias("component"), *total))
    return per_order.agg(F.array(*ledger).alias("ledger")).select(F.inline("ledger"))


MART_REVENUE_RECONCILIATION_SQL = """
WITH k AS (SELECT order_id, count(*) AS k FROM bike_orders GROUP BY order_id),
lines AS (
    SELECT coalesce(i.list_price * i.quantity, 0) AS amount, coalesce(k.k, 0) AS k,
           CASE WHEN i.product_id IN (SELECT product_id FROM bike_products) THEN 1 ELSE 0 END AS p
    FROM bike_order_items i LEFT JOIN k ON k.order_id = i.order_id
), counted AS (
    SELECT amount, unnest([
        {'step': 1, 'component': 'popularity_total', 'n': p},
        {'step': 2, 'component': 'orders_unknown', 'n': CASE WHEN k = 0 THEN -p ELSE 0 END},
        {'step': 3, 'component': 'products_unknown', 'n': CASE WHEN k >= 1 THEN 1 - p ELSE 0 END},
        {'step': 4, 'component': 'repeated_orders', 'n': CASE WHEN k >= 2 THEN k - 1 ELSE 0 END},
        {'step': 5, 'component': 'summary_total', 'n': k}]) AS s
    FROM lines
)
SELECT s.step, s.component, CAST(sum(s.n) AS BIGINT) AS lines, sum(s.n * amount) AS amount FROM counted GROUP BY ALL
"""


def customer_reach_by_day(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Per store and day: order rows, and a sketch of its customers that can be merged with others.

    A sketch of 2^14 cells estimates within 0.8 % (one standard deviation),
    whatever the number of customers and however many sketches are merged.
    """
    return orders.groupBy("store_id", F.col("order_date").alias("day")).agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_id", precision).alias("customers"))


def customer_reach_by_period(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per store and range of days (from_date, to_date): order rows and estimated different customers.

    Reads the daily summaries only. Days between two neighbouring bounds of any
    ranges are merged once; a range then merges a few such stretches instead of
    all its days. Ranges without orders give no row.
    """
    bounds = ranges.select(F.explode(F.array("from_date", F.date_add("to_date", 1))).alias("start")).distinct()
    starts = bounds.agg(F.sort_array(F.collect_list("start")).alias("starts"))
    # A stretch is named by the last bound that does not lie after its days.
    placed = daily.crossJoin(F.broadcast(starts)).withColumn("start", F.array_max(F.filter("starts", lambda s: s <= F.col("day"))))
    merged = [F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers")]
    stretches = placed.where("start is not null").groupBy("store_id", "start").agg(*merged)
    inside = ranges.distinct().join(bounds, F.col("start").between(F.col("from_date"), F.col("to_date")))
    return stretches.join(F.broadcast(inside), "start").groupBy("store_id", "from_date", "to_date").agg(*merged).withColumn(
        "customers", F.hll_sketch_estimate("customers").cast("double"))
