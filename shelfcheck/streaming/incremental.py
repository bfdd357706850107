"""The product popularity mart kept current while order lines stream in.

The mart is stored partitioned into hash buckets of product_id. Each
micro-batch is reduced to per-product deltas (units, revenue), joined to the
static catalogue, and merged into the buckets it touches only: those
buckets are read, updated (new products inserted), and written back with
dynamic partition overwrite, so a batch costs in proportion to the products
it touches, not to the whole mart.

Every rewritten row carries the id of the batch that wrote it. A batch
replayed after a failure skips buckets already stamped with its id (or a
later one), so no line is counted twice, including after a stop in the
middle of a commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.amounts import line_amount
from shelfcheck.plans.marts import PRODUCT_POPULARITY_COLUMNS
from shelfcheck.session import shared_root

DEFAULT_BUCKETS = 64
MART_SCHEMA = (
    "product_id bigint, product_name string, category_id bigint, brand_id bigint, "
    "total_quantity_sold bigint, total_sales decimal(38,2), applied_batch bigint, bucket int"
)


def _add(a, b):
    """Sum of two partial sums where null means "no value yet"."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def bucket_of(product_id, buckets: int):
    return F.pmod(F.xxhash64(product_id), F.lit(buckets)).cast("int")


def batch_deltas(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product touched by the batch: its units and revenue."""
    totals = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("d_quantity"),
        F.sum(line_amount()).cast("decimal(38,2)").alias("d_sales"))
    return products.select("product_id", "product_name", "category_id", "brand_id").join(
        totals, "product_id", "inner")


def merge(current: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Upsert deltas into current mart rows by product_id."""
    if current is None:
        return deltas.select("product_id", "product_name", "category_id", "brand_id",
                             F.col("d_quantity").alias("total_quantity_sold"),
                             F.col("d_sales").alias("total_sales"))
    c, d = current.alias("c"), deltas.alias("d")
    joined = c.join(d, F.col("c.product_id") == F.col("d.product_id"), "full_outer")

    def pick(name: str):
        return F.coalesce(F.col(f"d.{name}"), F.col(f"c.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("d.product_id"), F.col("c.product_id")).alias("product_id"),
        pick("product_name"), pick("category_id"), pick("brand_id"),
        _add(F.col("c.total_quantity_sold"), F.col("d.d_quantity")).cast("bigint").alias("total_quantity_sold"),
        _add(F.col("c.total_sales"), F.col("d.d_sales")).cast("decimal(38,2)").alias("total_sales"),
    )


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The mart's current rows (one per product)."""
    return spark.read.schema(MART_SCHEMA).parquet(mart_path).select(*PRODUCT_POPULARITY_COLUMNS)


def upsert_handler(spark: SparkSession, products: DataFrame, mart_path: str, buckets: int = DEFAULT_BUCKETS):
    """foreachBatch handler upserting each batch into the bucketed mart."""
    shared_root(spark)
    spark.createDataFrame([], MART_SCHEMA).write.mode("ignore").partitionBy("bucket").parquet(mart_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        deltas = batch_deltas(batch, products).withColumn("bucket", bucket_of(F.col("product_id"), buckets))
        touched = sorted(r.bucket for r in deltas.select("bucket").distinct().collect())
        if not touched:
            return
        stored = session.read.schema(MART_SCHEMA).parquet(mart_path).where(F.col("bucket").isin(touched))
        done = {r.bucket for r in stored.where(F.col("applied_batch") >= epoch).select("bucket").distinct().collect()}
        touched = [b for b in touched if b not in done]
        if not touched:
            return
        current = stored.where(F.col("bucket").isin(touched)).drop("applied_batch", "bucket")
        merged = (merge(current, deltas.where(F.col("bucket").isin(touched)).drop("bucket"))
                  .withColumn("applied_batch", F.lit(epoch).cast("bigint"))
                  .withColumn("bucket", bucket_of(F.col("product_id"), buckets))
                  .checkpoint())
        (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(mart_path))
    return handle
