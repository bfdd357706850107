"""Standalone check reports over the typed retail tables.

Each report builds a list of :class:`Check` values and evaluates them with the
fused evaluator, so every table is scanned once however many columns or
references are checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.dates import ntz_literal
from shelfcheck.functions.formats import EMAIL_FORMAT, PHONE_FORMAT, email_valid, invalid_count, phone_valid
from shelfcheck.operators import checks as C
from shelfcheck.operators.checks import Check
from shelfcheck.tables import RETAIL_TABLES

# Duplicate-check targets: dataset and the column set whose values must be unique.
DUPLICATE_TARGETS = (
    ("bike_brands", ("brand_name",)),
    ("bike_products", ("product_name",)),
    ("bike_customers", ("customer_id",)),
    ("bike_orders", ("order_id",)),
    ("bike_order_items", ("order_id", "order_item_id")),
    ("bike_stocks", ("store_id", "product_id")),
)

# Numeric columns whose minimum must not fall below zero.
MIN_TARGETS = (
    ("bike_stocks", "quantity"),
    ("bike_order_items", "quantity"),
    ("bike_order_items", "list_price"),
    ("bike_order_items", "discount"),
    ("bike_products", "list_price"),
)

# Reference pairs: (source table, source column) -> (target table, target column).
REFERENCE_PAIRS = (
    (("bike_stocks", "store_id"), ("bike_stores", "store_id")),
    (("bike_stocks", "product_id"), ("bike_products", "product_id")),
    (("bike_orders", "store_id"), ("bike_stores", "store_id")),
    (("bike_orders", "customer_id"), ("bike_customers", "customer_id")),
    (("bike_orders", "staff_id"), ("bike_staffs", "staff_id")),
    (("bike_order_items", "order_id"), ("bike_orders", "order_id")),
    (("bike_order_items", "product_id"), ("bike_products", "product_id")),
    (("bike_products", "brand_id"), ("bike_brands", "brand_id")),
    (("bike_staffs", "manager_id"), ("bike_staffs", "staff_id")),
)

CONTACT_TABLES = ("bike_stores", "bike_staffs", "bike_customers")


def _outcome_of(value: Column, op: str = "=", bound: float = 0) -> Column:
    return C.threshold_outcome(value, op, bound)


def row_count_checks(tables: Sequence[str] = RETAIL_TABLES) -> list[Check]:
    return [Check(t, f"{t} row count", C.ROW_COUNT, op=">", bound=0) for t in tables]


def missing_count_checks(frames: Mapping[str, DataFrame], tables: Sequence[str] = RETAIL_TABLES) -> list[Check]:
    return [Check(t, f"{t}.{c} missing", C.MISSING_COUNT, (c,))
            for t in tables for c in frames[t].columns]


def min_checks(targets=MIN_TARGETS) -> list[Check]:
    return [Check(t, f"{t}.{c} min", C.MIN, (c,), op=">=", bound=0) for t, c in targets]


def check_row_count(frames: Mapping[str, DataFrame], tables: Sequence[str] = RETAIL_TABLES) -> DataFrame:
    """Rows per table and whether the table is non-empty."""
    res = C.evaluate(frames, row_count_checks(tables))
    return res.select(
        "dataset", F.col("value").cast("bigint").alias("row_count"),
        _outcome_of(F.col("value"), ">", 0).alias("outcome"))


def check_missing_count(frames: Mapping[str, DataFrame], tables: Sequence[str] = RETAIL_TABLES) -> DataFrame:
    """Null count of every column of every table; pass only at zero."""
    res = C.evaluate(frames, missing_count_checks(frames, tables))
    return res.select(
        "dataset", "column_name", F.col("value").cast("bigint").alias("missing"),
        _outcome_of(F.col("value")).alias("outcome"))


def check_duplicate_count(frames: Mapping[str, DataFrame], targets=DUPLICATE_TARGETS) -> DataFrame:
    """Value combinations (no null part) held by more than one row, and those rows."""
    checks = [Check(t, f"{t} {','.join(cols)} unique", C.DUPLICATE_COUNT, tuple(cols)) for t, cols in targets]
    res = C.evaluate(frames, checks)
    return res.select(
        "dataset", F.col("column_name").alias("columns"),
        F.col("value").cast("bigint").alias("duplicate_values"),
        F.col("detail").alias("duplicate_rows"),
        _outcome_of(F.col("value")).alias("outcome"))


def check_invalid_format(frames: Mapping[str, DataFrame], column: str, pattern: str,
                         tables: Sequence[str] = CONTACT_TABLES) -> DataFrame:
    """Non-null values of ``column`` off ``pattern``, per table (one pass each)."""
    parts = [
        frames[t].agg(invalid_count(F.col(column), pattern).alias("invalid"))
        .select(F.lit(t).alias("dataset"), F.lit(column).alias("column_name"), "invalid")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.withColumn("outcome", _outcome_of(F.col("invalid")))


def check_invalid_email(frames: Mapping[str, DataFrame]) -> DataFrame:
    return check_invalid_format(frames, "email", EMAIL_FORMAT)


def check_invalid_phone(frames: Mapping[str, DataFrame]) -> DataFrame:
    return check_invalid_format(frames, "phone", PHONE_FORMAT)


def check_min(frames: Mapping[str, DataFrame], targets=MIN_TARGETS) -> DataFrame:
    """Least non-null value of each target column; pass at or above zero."""
    res = C.evaluate(frames, min_checks(targets))
    return res.select(
        "dataset", "column_name", F.col("value").alias("min_value"), "outcome")


def check_reference(frames: Mapping[str, DataFrame], pairs=REFERENCE_PAIRS) -> DataFrame:
    """Rows whose non-null key equals no target value, per reference pair."""
    checks = [Check(s, f"{s}.{sc} -> {t}.{tc}", C.REFERENCE, (sc,), references=(t, tc))
              for (s, sc), (t, tc) in pairs]
    return C.evaluate(frames, checks).selectExpr(
        "concat_ws('.', dataset, column_name) AS source", "target",
        "CAST(value AS BIGINT) AS missing_refs", "outcome")


def check_thresholds(frames: Mapping[str, DataFrame], tables: Sequence[str] = RETAIL_TABLES,
                     min_targets=MIN_TARGETS) -> DataFrame:
    """Row-count, missing-count and minimum metrics turned into outcomes."""
    checks = row_count_checks(tables) + missing_count_checks(frames, tables) + min_checks(min_targets)
    res = C.evaluate(frames, checks)
    return res.select(
        "check_type", "dataset",
        F.when(F.col("check_type") == C.ROW_COUNT, F.lit(None)).otherwise(F.col("column_name"))
        .cast("string").alias("column_name"),
        "value", "rule", "outcome")


def stock_product_check() -> Check:
    return Check("bike_stocks", "stock product known", C.REFERENCE, ("product_id",),
                 references=("bike_products", "product_id"))


def check_row_split(frames: Mapping[str, DataFrame], check: Check | None = None) -> DataFrame:
    """Failing and passing rows of a reference check; null keys are in neither."""
    check = check or stock_product_check()
    failing = C.failing_rows(frames, check).withColumn("split", F.lit("failing"))
    passing = C.passing_rows(frames, check).withColumn("split", F.lit("passing"))
    return failing.unionByName(passing)


def stock_orphan_products(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows whose non-null product_id is missing from the catalogue."""
    return C.failing_rows({"bike_stocks": stocks, "bike_products": products}, stock_product_check())


def stock_known_stores(stocks: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock rows whose store exists, each once however often the store repeats."""
    check = Check("bike_stocks", "stock store known", C.REFERENCE, ("store_id",),
                  references=("bike_stores", "store_id"))
    return C.passing_rows({"bike_stocks": stocks, "bike_stores": stores}, check)


# User-written failed-rows queries over the orders: every returned row is a
# failure. Datasets are referenced as {name} and bound when the query runs.
FAILED_ROWS_QUERIES = (
    ("shipped ahead of required",
     "SELECT order_id AS failed_orders FROM {bike_orders} WHERE shipped_date < required_date"),
    ("shipped late",
     "SELECT order_id AS failed_orders FROM {bike_orders} WHERE shipped_date > required_date"),
)


def check_failed_rows_query(spark: SparkSession, frames: Mapping[str, DataFrame],
                            queries=FAILED_ROWS_QUERIES) -> DataFrame:
    """Run each query over the datasets (as views) and tag its rows with the check."""
    parts = [
        _run_query(spark, frames, sql).select(
            F.lit(name).alias("check_name"), F.col("failed_orders").cast("bigint"))
        for name, sql in queries
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def _run_query(spark: SparkSession, frames: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Run user SQL with each ``{dataset}`` bound to its DataFrame (no views are left behind)."""
    return spark.sql(sql, **frames)


def check_failed_rows_condition(df: DataFrame, condition: str = "quantity <= 0") -> DataFrame:
    """Rows for which the condition is true (unknown does not fail)."""
    return df.where(F.expr(condition))


def failed_rows_value(df: DataFrame, condition: str = "quantity <= 0") -> DataFrame:
    """The failing-row count of a condition and its outcome (pass only at 0)."""
    return df.agg(F.count_if(F.expr(condition)).alias("value")).withColumn(
        "outcome", _outcome_of(F.col("value")))


# Freshness targets: dataset and its time column.
FRESHNESS_TARGETS = (("bike_orders", "order_date"), ("run_log", "logged_at"))


def check_freshness(frames: Mapping[str, DataFrame], as_of: dt.datetime = dt.datetime(2024, 7, 1),
                    max_age: dt.timedelta = dt.timedelta(days=1), targets=FRESHNESS_TARGETS) -> DataFrame:
    """Age of the newest value of each time column against a maximum age."""
    limit = int(max_age.total_seconds())
    now = ntz_literal(as_of)
    parts = []
    for dataset, column in targets:
        newest = frames[dataset].agg(F.max(F.col(column)).cast("timestamp_ntz").alias("newest"))
        parts.append(newest.select(
            F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "newest",
            F.timestamp_diff("SECOND", F.col("newest"), now).cast("bigint").alias("age_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.withColumn("outcome", F.when(F.col("age_seconds").isNull(), F.lit(C.NOT_EVALUATED))
                          .when(F.col("age_seconds") < limit, F.lit(C.PASS)).otherwise(F.lit(C.FAIL)))


def customers_metric_profile(customers: DataFrame) -> DataFrame:
    """All counts and validity metrics of the customers table in one pass."""
    cols = ("customer_id", "first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code")
    return customers.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in cols],
        invalid_count(F.col("email"), EMAIL_FORMAT).alias("invalid_email"),
        invalid_count(F.col("phone"), PHONE_FORMAT).alias("invalid_phone"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
    )


def brand_name_frequency(brands: DataFrame) -> DataFrame:
    """Brand names held by more than one row, with their frequency (exact compare)."""
    return (brands.where(F.col("brand_name").isNotNull()).groupBy("brand_name")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def orders_shipped_after_required(orders: DataFrame) -> DataFrame:
    """Orders shipped after their required date, with the delay in days."""
    return orders.where(F.col("shipped_date") > F.col("required_date")).withColumn(
        "days_late", F.datediff("shipped_date", "required_date").cast("int"))


def customers_without_contact(customers: DataFrame) -> DataFrame:
    """Customers with neither phone nor email (an empty string is a value)."""
    return customers.where(F.col("phone").isNull() & F.col("email").isNull())


def email_format_flags(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "email", email_valid(F.col("email")).alias("email_valid"))


def phone_format_flags(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "phone", phone_valid(F.col("phone")).alias("phone_valid"))


# Reference SQL (DuckDB dialect) stating what each check report returns.

CHECK_ROW_COUNT_SQL = """
SELECT dataset, row_count, CASE WHEN row_count > 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
    SELECT 'bike_brands' AS dataset, count(*) AS row_count FROM bike_brands
    UNION ALL SELECT 'bike_stores', count(*) FROM bike_stores
    UNION ALL SELECT 'bike_staffs', count(*) FROM bike_staffs
    UNION ALL SELECT 'bike_products', count(*) FROM bike_products
    UNION ALL SELECT 'bike_customers', count(*) FROM bike_customers
    UNION ALL SELECT 'bike_orders', count(*) FROM bike_orders
    UNION ALL SELECT 'bike_order_items', count(*) FROM bike_order_items
    UNION ALL SELECT 'bike_stocks', count(*) FROM bike_stocks
)
"""

CHECK_MISSING_COUNT_SQL = """
WITH m AS (
    SELECT 'bike_brands' AS dataset, name AS column_name, missing FROM (
        SELECT count(*) - count(brand_id) AS brand_id, count(*) - count(brand_name) AS brand_name
        FROM bike_brands) UNPIVOT (missing FOR name IN (brand_id, brand_name))
    UNION ALL SELECT 'bike_stores', name, missing FROM (
        SELECT count(*) - count(store_id) AS store_id, count(*) - count(store_name) AS store_name,
               count(*) - count(phone) AS phone, count(*) - count(email) AS email,
               count(*) - count(street) AS street, count(*) - count(city) AS city,
               count(*) - count(state) AS state, count(*) - count(zip_code) AS zip_code
        FROM bike_stores) UNPIVOT (missing FOR name IN (store_id, store_name, phone, email, street, city, state, zip_code))
    UNION ALL SELECT 'bike_staffs', name, missing FROM (
        SELECT count(*) - count(staff_id) AS staff_id, count(*) - count(first_name) AS first_name,
               count(*) - count(last_name) AS last_name, count(*) - count(email) AS email,
               count(*) - count(phone) AS phone, count(*) - count(active) AS active,
               count(*) - count(store_id) AS store_id, count(*) - count(manager_id) AS manager_id
        FROM bike_staffs) UNPIVOT (missing FOR name IN (staff_id, first_name, last_name, email, phone, active, store_id, manager_id))
    UNION ALL SELECT 'bike_products', name, missing FROM (
        SELECT count(*) - count(product_id) AS product_id, count(*) - count(product_name) AS product_name,
               count(*) - count(brand_id) AS brand_id, count(*) - count(category_id) AS category_id,
               count(*) - count(model_year) AS model_year, count(*) - count(list_price) AS list_price
        FROM bike_products) UNPIVOT (missing FOR name IN (product_id, product_name, brand_id, category_id, model_year, list_price))
    UNION ALL SELECT 'bike_customers', name, missing FROM (
        SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(first_name) AS first_name,
               count(*) - count(last_name) AS last_name, count(*) - count(phone) AS phone,
               count(*) - count(email) AS email, count(*) - count(street) AS street,
               count(*) - count(city) AS city, count(*) - count(state) AS state,
               count(*) - count(zip_code) AS zip_code
        FROM bike_customers) UNPIVOT (missing FOR name IN (customer_id, first_name, last_name, phone, email, street, city, state, zip_code))
    UNION ALL SELECT 'bike_orders', name, missing FROM (
        SELECT count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
               count(*) - count(order_status) AS order_status, count(*) - count(order_date) AS order_date,
               count(*) - count(required_date) AS required_date, count(*) - count(shipped_date) AS shipped_date,
               count(*) - count(store_id) AS store_id, count(*) - count(staff_id) AS staff_id
        FROM bike_orders) UNPIVOT (missing FOR name IN (order_id, customer_id, order_status, order_date, required_date, shipped_date, store_id, staff_id))
    UNION ALL SELECT 'bike_order_items', name, missing FROM (
        SELECT count(*) - count(order_item_id) AS order_item_id, count(*) - count(order_id) AS order_id,
               count(*) - count(product_id) AS product_id, count(*) - count(quantity) AS quantity,
               count(*) - count(list_price) AS list_price, count(*) - count(discount) AS discount
        FROM bike_order_items) UNPIVOT (missing FOR name IN (order_item_id, order_id, product_id, quantity, list_price, discount))
    UNION ALL SELECT 'bike_stocks', name, missing FROM (
        SELECT count(*) - count(store_id) AS store_id, count(*) - count(product_id) AS product_id,
               count(*) - count(quantity) AS quantity
        FROM bike_stocks) UNPIVOT (missing FOR name IN (store_id, product_id, quantity))
)
SELECT dataset, column_name, CAST(missing AS BIGINT) AS missing,
       CASE WHEN missing = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM m
"""

CHECK_DUPLICATE_COUNT_SQL = """
WITH groups AS (
    SELECT 'bike_brands' AS dataset, 'brand_name' AS columns, count(*) AS n
    FROM bike_brands WHERE brand_name IS NOT NULL GROUP BY brand_name
    UNION ALL SELECT 'bike_products', 'product_name', count(*)
    FROM bike_products WHERE product_name IS NOT NULL GROUP BY product_name
    UNION ALL SELECT 'bike_customers', 'customer_id', count(*)
    FROM bike_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'bike_orders', 'order_id', count(*)
    FROM bike_orders WHERE order_id IS NOT NULL GROUP BY order_id
    UNION ALL SELECT 'bike_order_items', 'order_id,order_item_id', count(*)
    FROM bike_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id
    UNION ALL SELECT 'bike_stocks', 'store_id,product_id', count(*)
    FROM bike_stocks WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id
)
SELECT dataset, columns,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM groups GROUP BY dataset, columns
"""

_EMAIL_BODY = "[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\\-_%+]+@[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\\-_%]+\\.[A-Za-z]{2,4}"
_PHONE_BODY = "((\\+[0-9]{1,2}\\s)?\\(?[0-9]{3}\\)?[\\s.-])?[0-9]{3}[\\s.-][0-9]{4}"

CHECK_INVALID_EMAIL_SQL = f"""
SELECT dataset, 'email' AS column_name, CAST(invalid AS BIGINT) AS invalid,
       CASE WHEN invalid = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
    SELECT 'bike_stores' AS dataset,
           count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL_BODY}')) AS invalid
    FROM bike_stores
    UNION ALL SELECT 'bike_staffs',
           count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL_BODY}'))
    FROM bike_staffs
    UNION ALL SELECT 'bike_customers',
           count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL_BODY}'))
    FROM bike_customers
)
"""

CHECK_INVALID_PHONE_SQL = f"""
SELECT dataset, 'phone' AS column_name, CAST(invalid AS BIGINT) AS invalid,
       CASE WHEN invalid = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
    SELECT 'bike_stores' AS dataset,
           count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '{_PHONE_BODY}')) AS invalid
    FROM bike_stores
    UNION ALL SELECT 'bike_staffs',
           count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '{_PHONE_BODY}'))
    FROM bike_staffs
    UNION ALL SELECT 'bike_customers',
           count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '{_PHONE_BODY}'))
    FROM bike_customers
)
"""

EMAIL_FORMAT_FLAGS_SQL = f"""
SELECT customer_id, email, regexp_full_match(email, '{_EMAIL_BODY}') AS email_valid FROM bike_customers
"""

PHONE_FORMAT_FLAGS_SQL = f"""
SELECT customer_id, phone, regexp_full_match(phone, '{_PHONE_BODY}') AS phone_valid FROM bike_customers
"""

CHECK_MIN_SQL = """
SELECT dataset, column_name, min_value,
       CASE WHEN min_value IS NULL THEN 'not_evaluated' WHEN min_value >= 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM (
    SELECT 'bike_stocks' AS dataset, 'quantity' AS column_name, CAST(min(quantity) AS DOUBLE) AS min_value FROM bike_stocks
    UNION ALL SELECT 'bike_order_items', 'quantity', CAST(min(quantity) AS DOUBLE) FROM bike_order_items
    UNION ALL SELECT 'bike_order_items', 'list_price', CAST(min(list_price) AS DOUBLE) FROM bike_order_items
    UNION ALL SELECT 'bike_order_items', 'discount', CAST(min(discount) AS DOUBLE) FROM bike_order_items
    UNION ALL SELECT 'bike_products', 'list_price', CAST(min(list_price) AS DOUBLE) FROM bike_products
)
"""

CHECK_REFERENCE_SQL = """
WITH r AS (
    SELECT 'bike_stocks.store_id' AS source, 'bike_stores.store_id' AS target, count(*) AS missing_refs
    FROM bike_stocks s WHERE s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM bike_stores WHERE store_id IS NOT NULL)
    UNION ALL SELECT 'bike_stocks.product_id', 'bike_products.product_id', count(*)
    FROM bike_stocks s WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM bike_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'bike_orders.store_id', 'bike_stores.store_id', count(*)
    FROM bike_orders o WHERE o.store_id IS NOT NULL AND o.store_id NOT IN (SELECT store_id FROM bike_stores WHERE store_id IS NOT NULL)
    UNION ALL SELECT 'bike_orders.customer_id', 'bike_customers.customer_id', count(*)
    FROM bike_orders o WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM bike_customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'bike_orders.staff_id', 'bike_staffs.staff_id', count(*)
    FROM bike_orders o WHERE o.staff_id IS NOT NULL AND o.staff_id NOT IN (SELECT staff_id FROM bike_staffs WHERE staff_id IS NOT NULL)
    UNION ALL SELECT 'bike_order_items.order_id', 'bike_orders.order_id', count(*)
    FROM bike_order_items i WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM bike_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'bike_order_items.product_id', 'bike_products.product_id', count(*)
    FROM bike_order_items i WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM bike_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'bike_products.brand_id', 'bike_brands.brand_id', count(*)
    FROM bike_products p WHERE p.brand_id IS NOT NULL AND p.brand_id NOT IN (SELECT brand_id FROM bike_brands WHERE brand_id IS NOT NULL)
    UNION ALL SELECT 'bike_staffs.manager_id', 'bike_staffs.staff_id', count(*)
    FROM bike_staffs s WHERE s.manager_id IS NOT NULL AND s.manager_id NOT IN (SELECT staff_id FROM bike_staffs WHERE staff_id IS NOT NULL)
)
SELECT source, target, CAST(missing_refs AS BIGINT) AS missing_refs,
       CASE WHEN missing_refs = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM r
"""

CHECK_FAILED_ROWS_QUERY_SQL = """
SELECT 'shipped ahead of required' AS check_name, order_id AS failed_orders
FROM bike_orders WHERE shipped_date < required_date
UNION ALL
SELECT 'shipped late', order_id FROM bike_orders WHERE shipped_date > required_date
"""

CHECK_FAILED_ROWS_CONDITION_SQL = """
SELECT * FROM bike_order_items WHERE quantity <= 0
"""

CHECK_ROW_SPLIT_SQL = """
SELECT store_id, product_id, quantity, 'failing' AS split FROM bike_stocks s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_products p WHERE p.product_id = s.product_id)
UNION ALL
SELECT store_id, product_id, quantity, 'passing' FROM bike_stocks s
WHERE EXISTS (SELECT 1 FROM bike_products p WHERE p.product_id = s.product_id)
"""

STOCK_ORPHAN_PRODUCTS_SQL = """
SELECT * FROM bike_stocks s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_products p WHERE p.product_id = s.product_id)
"""

STOCK_KNOWN_STORES_SQL = """
SELECT * FROM bike_stocks s WHERE EXISTS (SELECT 1 FROM bike_stores t WHERE t.store_id = s.store_id)
"""

CHECK_FRESHNESS_SQL = """
WITH n AS (
    SELECT 'bike_orders' AS dataset, 'order_date' AS column_name, CAST(max(order_date) AS TIMESTAMP) AS newest FROM bike_orders
    UNION ALL SELECT 'run_log', 'logged_at', max(logged_at) FROM run_log
)
SELECT dataset, column_name, newest, age_seconds,
       CASE WHEN newest IS NULL THEN 'not_evaluated' WHEN age_seconds < 86400 THEN 'pass' ELSE 'fail' END AS outcome
FROM (
    SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest)) / 1000000.0) AS BIGINT)
              AS age_seconds
    FROM n
)
"""

CUSTOMERS_METRIC_PROFILE_SQL = f"""
SELECT count(*) AS row_count,
       count(*) - count(customer_id) AS missing_customer_id,
       count(*) - count(first_name) AS missing_first_name,
       count(*) - count(last_name) AS missing_last_name,
       count(*) - count(phone) AS missing_phone,
       count(*) - count(email) AS missing_email,
       count(*) - count(street) AS missing_street,
       count(*) - count(city) AS missing_city,
       count(*) - count(state) AS missing_state,
       count(*) - count(zip_code) AS missing_zip_code,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL_BODY}')) AS invalid_email,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '{_PHONE_BODY}')) AS invalid_phone,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM bike_customers
"""

BRAND_NAME_FREQUENCY_SQL = """
SELECT brand_name, count(*) AS occurrences FROM bike_brands
WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) > 1
"""

ORDERS_SHIPPED_AFTER_REQUIRED_SQL = """
SELECT *, CAST(shipped_date - required_date AS INTEGER) AS days_late
FROM bike_orders WHERE shipped_date > required_date
"""

CUSTOMERS_WITHOUT_CONTACT_SQL = """
SELECT * FROM bike_customers WHERE phone IS NULL AND email IS NULL
"""


def orders_shipped_before_ordered(orders: DataFrame) -> DataFrame:
    """Orders whose shipped_date precedes their order_date, with the gap in days.

    A consistency check on order dates: such rows cannot be right, and a
    null on either side drops the row.
    """
    return orders.where(F.col("shipped_date") < F.col("order_date")).withColumn(
        "days_early", F.datediff("order_date", "shipped_date").cast("int"))


ORDERS_SHIPPED_BEFORE_ORDERED_SQL = """
SELECT *, CAST(order_date - shipped_date AS INTEGER) AS days_early
FROM bike_orders WHERE shipped_date < order_date
"""
