"""Schemas of the retail tables and readers for a folder of tables.

A folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RETAIL_SCHEMAS: dict[str, T.StructType] = {
    "bike_brands": T.StructType([
        T.StructField("brand_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
    ]),
    "bike_categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "bike_customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]),
    "bike_order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("list_price", MONEY),
        T.StructField("discount", MONEY),
    ]),
    "bike_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("required_date", T.DateType()),
        T.StructField("shipped_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
    ]),
    "bike_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("list_price", MONEY),
    ]),
    "bike_staffs": T.StructType([
        T.StructField("staff_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("manager_id", T.LongType()),
    ]),
    "bike_stocks": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "bike_stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]),
}

# Lookup tables the warehouse can hold beside the retail tables; no landed
# drop fills them.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "retail_country_codes": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("iso", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nicename", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("numcode", T.IntegerType()),
        T.StructField("phonecode", T.IntegerType()),
    ]),
}

# The eight typed tables that the warehouse holds after loading.
RETAIL_TABLES = (
    "bike_brands", "bike_stores", "bike_staffs", "bike_products",
    "bike_customers", "bike_orders", "bike_order_items", "bike_stocks",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
