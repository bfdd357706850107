"""The 14-check retail suite: scan, attributes, summary and failed-row samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.functions.dates import ntz_literal
from shelfcheck.operators import checks as C
from shelfcheck.operators.checks import Check

SCAN_ASSET = "quality_scan"

# The retail suite, in order: dataset, name, metric, threshold, weight,
# quality dimension and data domain of each check.
RETAIL_SUITE: tuple[Check, ...] = (
    Check("bike_brands", "brands has rows", C.ROW_COUNT, op=">", bound=0, weight=3,
          dimension="Completeness", domain="Product"),
    Check("bike_brands", "brand id present", C.MISSING_COUNT, ("brand_id",), weight=1,
          dimension="Completeness", domain="Product"),
    Check("bike_brands", "brand name unique", C.DUPLICATE_COUNT, ("brand_name",), weight=1,
          dimension="Completeness", domain="Product"),
    Check("bike_stores", "stores has rows", C.ROW_COUNT, op=">", bound=0, weight=3,
          dimension="Completeness", domain="Location"),
    Check("bike_stores", "store id present", C.MISSING_COUNT, ("store_id",), weight=2,
          dimension="Completeness", domain="Location"),
    Check("bike_stores", "store email valid", C.INVALID_COUNT, ("email",), format="email", weight=1,
          dimension="Validity", domain="Location"),
    Check("bike_stores", "store phone valid", C.INVALID_COUNT, ("phone",), format="phone number",
          weight=1, dimension="Validity", domain="Location"),
    Check("bike_stocks", "stock row count", C.ROW_COUNT, op=">", bound=0, weight=3,
          dimension="Completeness", domain="Product"),
    Check("bike_stocks", "stock store known", C.REFERENCE, ("store_id",),
          references=("bike_stores", "store_id"), weight=2, dimension="Consistency", domain="Product"),
    Check("bike_stocks", "stock product known", C.REFERENCE, ("product_id",),
          references=("bike_products", "product_id"), weight=2, dimension="Consistency", domain="Product"),
    Check("bike_stocks", "stock never negative", C.MIN, ("quantity",), op=">=", bound=0, weight=2,
          dimension="Validity", domain="Product"),
    Check("bike_products", "product row count", C.ROW_COUNT, op=">", bound=0, weight=3,
          dimension="Completeness", domain="Product"),
    Check("bike_customers", "customer phone present", C.MISSING_COUNT, ("phone",), weight=1,
          dimension="Completeness", domain="Product"),
    Check("bike_orders", "shipped ahead of required", C.FAILED_ROWS,
          condition="shipped_date < required_date", select=("order_id AS failed_orders",), weight=3,
          dimension="Timeliness", domain="Transaction"),
)

SUITE_DATASETS = tuple(dict.fromkeys(c.dataset for c in RETAIL_SUITE))

# Sample size for failing checks; failed-rows checks keep every row.
SAMPLE_LIMIT = 100

SCAN_RESULT_COLUMNS = ("dataset", "check_name", "value", "outcome", "weight", "scanned_at")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check], as_of: dt.datetime) -> DataFrame:
    """All checks evaluated together: one row per check, in suite order.

    Columns: position, dataset, check_name, check_type, column_name, value,
    detail, rule, weight, target, outcome, scanned_at.
    """
    return C.evaluate(tables, checks).withColumn("scanned_at", ntz_literal(as_of))


def quality_scan(tables: Mapping[str, DataFrame], as_of: dt.datetime,
                 checks: Sequence[Check] = RETAIL_SUITE) -> DataFrame:
    """One result row per suite check: value, outcome, weight and scan time."""
    return run_checks(tables, checks, as_of).orderBy("position").select(*SCAN_RESULT_COLUMNS)


def check_attributes(spark: SparkSession, checks: Sequence[Check] = RETAIL_SUITE) -> DataFrame:
    """The declared attributes of each suite check, as a small table."""
    schema = T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("pipeline_stage", T.StringType()),
        T.StructField("data_quality_dimension", T.ArrayType(T.StringType())),
        T.StructField("data_domain", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ])
    rows = [(c.dataset, c.name, c.stage, [c.dimension], c.domain, c.weight) for c in checks]
    return spark.createDataFrame(rows, schema)


def attach_attributes(results: DataFrame, checks: Sequence[Check] = RETAIL_SUITE) -> DataFrame:
    """Scan results with the declared attributes of their checks."""
    attrs = check_attributes(results.sparkSession, checks).drop("weight")
    return results.join(attrs, ["dataset", "check_name"], "left")


def scan_summary(results: DataFrame) -> DataFrame:
    """Outcome counts of a scan and whether every check passed."""
    return results.agg(
        F.count(F.lit(1)).cast("int").alias("checks"),
        F.count_if(F.col("outcome") == C.PASS).cast("int").alias("passed"),
        F.count_if(F.col("outcome") == C.FAIL).cast("int").alias("failed"),
        F.count_if(F.col("outcome") == C.NOT_EVALUATED).cast("int").alias("not_evaluated"),
    ).withColumn("all_passed", (F.col("checks") > 0) & (F.col("passed") == F.col("checks")))


def stamp(rows: DataFrame, check_name: str, as_of: dt.datetime) -> DataFrame:
    """Failed rows followed by ``failed_check`` and ``created_at``."""
    return rows.select("*", F.lit(check_name).alias("failed_check"),
                       ntz_literal(as_of).alias("created_at"))


def failed_row_sample(tables: Mapping[str, DataFrame], check: Check, as_of: dt.datetime,
                      limit: int = SAMPLE_LIMIT) -> DataFrame:
    """Stamped failing rows of one check; capped unless it is a failed-rows check.

    The cap keeps the first rows in scan order, so no sort of the failing
    rows is needed.
    """
    rows = C.failing_rows(tables, check)
    if check.kind == C.FAILED_ROWS:
        if check.select:
            rows = rows.selectExpr(*check.select)
    else:
        rows = rows.limit(limit)
    return stamp(rows, check.name, as_of)


def sampled_checks(checks: Sequence[Check] = RETAIL_SUITE) -> list[Check]:
    """Checks that have failing rows to sample (not row counts or minima)."""
    return [c for c in checks if c.kind not in (C.ROW_COUNT, C.MIN)]


# Reference SQL (DuckDB dialect): the suite's 14 results at scan time
# 2024-07-01 00:00:00, in suite order.
QUALITY_SCAN_SQL = """
WITH v AS (
    SELECT 1 AS pos, 'bike_brands' AS dataset, 'brands has rows' AS check_name, CAST(count(*) AS DOUBLE) AS value, '>' AS op, 3 AS weight FROM bike_brands
    UNION ALL SELECT 2, 'bike_brands', 'brand id present', count(*) - count(brand_id), '=', 1 FROM bike_brands
    UNION ALL SELECT 3, 'bike_brands', 'brand name unique', count(*), '=', 1 FROM (
        SELECT brand_name FROM bike_brands WHERE brand_name IS NOT NULL GROUP BY brand_name HAVING count(*) > 1)
    UNION ALL SELECT 4, 'bike_stores', 'stores has rows', count(*), '>', 3 FROM bike_stores
    UNION ALL SELECT 5, 'bike_stores', 'store id present', count(*) - count(store_id), '=', 2 FROM bike_stores
    UNION ALL SELECT 6, 'bike_stores', 'store email valid',
        count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email,
            '[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\\-_%+]+@[a-zA-ZÀ-ÿĀ-ſƀ-ȳ0-9.\\-_%]+\\.[A-Za-z]{2,4}')), '=', 1 FROM bike_stores
    UNION ALL SELECT 7, 'bike_stores', 'store phone valid',
        count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone,
            '((\\+[0-9]{1,2}\\s)?\\(?[0-9]{3}\\)?[\\s.-])?[0-9]{3}[\\s.-][0-9]{4}')), '=', 1 FROM bike_stores
    UNION ALL SELECT 8, 'bike_stocks', 'stock row count', count(*), '>', 3 FROM bike_stocks
    UNION ALL SELECT 9, 'bike_stocks', 'stock store known', count(*), '=', 2 FROM bike_stocks s
        WHERE s.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_stores t WHERE t.store_id = s.store_id)
    UNION ALL SELECT 10, 'bike_stocks', 'stock product known', count(*), '=', 2 FROM bike_stocks s
        WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bike_products p WHERE p.product_id = s.product_id)
    UNION ALL SELECT 11, 'bike_stocks', 'stock never negative', min(quantity), '>=', 2 FROM bike_stocks
    UNION ALL SELECT 12, 'bike_products', 'product row count', count(*), '>', 3 FROM bike_products
    UNION ALL SELECT 13, 'bike_customers', 'customer phone present', count(*) - count(phone), '=', 1 FROM bike_customers
    UNION ALL SELECT 14, 'bike_orders', 'shipped ahead of required', count(*), '=', 3 FROM bike_orders
        WHERE shipped_date < required_date
)
SELECT dataset, check_name, value,
       CASE WHEN value IS NULL THEN 'not_evaluated'
            WHEN op = '>' AND value > 0 THEN 'pass'
            WHEN op = '>=' AND value >= 0 THEN 'pass'
            WHEN op = '=' AND value = 0 THEN 'pass'
            ELSE 'fail' END AS outcome,
       CAST(weight AS INTEGER) AS weight,
       TIMESTAMP '2024-07-01 00:00:00' AS scanned_at
FROM v ORDER BY pos
"""

SCAN_SUMMARY_SQL = f"""
WITH scan AS ({QUALITY_SCAN_SQL})
SELECT CAST(count(*) AS INTEGER) AS checks,
       CAST(count(*) FILTER (WHERE outcome = 'pass') AS INTEGER) AS passed,
       CAST(count(*) FILTER (WHERE outcome = 'fail') AS INTEGER) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'not_evaluated') AS INTEGER) AS not_evaluated,
       count(*) > 0 AND count(*) FILTER (WHERE outcome = 'pass') = count(*) AS all_passed
FROM scan
"""
