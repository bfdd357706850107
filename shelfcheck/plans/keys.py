"""Unique keys for tables that loads only append to."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.sources.catalog import CLEAN, Warehouse
from shelfcheck.sources.commits import CommittedTables

TABLE_KEYS = {
    "bike_brands": ("brand_id",), "bike_stores": ("store_id",), "bike_staffs": ("staff_id",), "bike_products": ("product_id",),
    "bike_customers": ("customer_id",), "bike_orders": ("order_id",), "bike_order_items": ("order_id", "order_item_id"),
    "bike_stocks": ("store_id", "product_id"),
}
COPIES, AGREES = "_copies", "_agrees"


def judged_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each different row once, with its number of copies and whether it is the only one of its key.

    Rows are equal when all columns are, null equalling null. Exact repeats are
    combined before anything is shuffled; then only the keys that are left with
    several rows, usually few, meet the rows again.
    """
    different = table.groupBy(*table.columns).agg(F.count("*").alias(COPIES))
    disputed = different.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    marked = disputed.withColumn("_disputed", F.lit(True))
    return different.join(marked, same_key, "left").select(*different.columns, F.col("_disputed").isNull().alias(AGREES))


def enforce_table_keys(wh: Warehouse, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = TABLE_KEYS) -> DataFrame:
    """Write each table's rows with undisputed keys to ``clean.<table>``, all others to ``clean.<table>_quarantine``.

    Of rows that agree, one is kept. Rows of a key that disagree are all set
    aside, repeats included. The tables given stay as they are; a rerun
    replaces the result of the last one, for all tables at once. Returns per
    table the rows read, kept, removed as repeats and quarantined.
    """
    committed, commit = CommittedTables(wh, CLEAN, latest_only=True), uuid.uuid4().hex
    for name in tables:
        committed.create(name, tables[name].schema)
        committed.create(f"{name}_quarantine", tables[name].schema)

    def split(name: str) -> DataFrame:
        path = f"{wh.root}/_judged_rows/{commit}/{name}"
        judged = judged_rows(tables[name], keys[name])
        judged.write.parquet(path)
        judged = wh.spark.read.schema(judged.schema).parquet(path)
        columns = tables[name].columns
        committed.write(judged.where(AGREES).select(*columns), name, commit)
        again = judged.where(~F.col(AGREES)).select(*columns, F.explode(F.sequence(F.lit(1), F.col(COPIES))))
        committed.write(again.select(*columns), f"{name}_quarantine", commit)
        count = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
        return judged.agg(
            F.lit(name).alias("dataset"), count(COPIES).alias("rows_in"), F.count_if(AGREES).alias("rows_kept"),
            count(F.when(F.col(AGREES), F.col(COPIES) - 1)).alias("repeats_removed"),
            count(F.when(~F.col(AGREES), F.col(COPIES))).alias("rows_quarantined"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(split, tables))
    committed.record(commit)
    return reduce(DataFrame.union, counts)


def _key_counts_sql(table: str, keys: Sequence[str]) -> str:
    return f"""
SELECT '{table}' AS dataset, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_in, count_if(variants = 1) AS rows_kept,
       CAST(coalesce(sum(CASE WHEN variants = 1 THEN n - 1 END), 0) AS BIGINT) AS repeats_removed,
       CAST(coalesce(sum(CASE WHEN variants > 1 THEN n END), 0) AS BIGINT) AS rows_quarantined
FROM (SELECT count(*) AS n, count(DISTINCT t) AS variants FROM {table} t GROUP BY {", ".join("t." + k for k in keys)})"""


# Reference SQL (DuckDB dialect): one row a table.
ENFORCE_TABLE_KEYS_SQL = " UNION ALL ".join(_key_counts_sql(table, keys) for table, keys in TABLE_KEYS.items())
