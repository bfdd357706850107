"""How far the values of landed files have drifted from the rows loaded so far."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.operators.running import with_running_total
from shelfcheck.plans.loading import file_report, table_of, typed_datasets
from shelfcheck.session import shared_root
from shelfcheck.sources import landed as L
from shelfcheck.tables import RETAIL_SCHEMAS

VALUE = ("number", "text")


def _cell(name: str, value: Column, dtype: T.DataType) -> Column:
    """A column's value in a form that orders as it does: text by code point, all else as a number."""
    if isinstance(dtype, T.DateType):
        value = F.unix_date(value)
    elif isinstance(dtype, T.BooleanType):
        value = value.cast("int")
    is_text = isinstance(dtype, T.StringType)
    return F.struct(F.lit(name).alias("column_name"), (F.lit(None) if is_text else value).cast("decimal(38,2)").alias("number"),
                    (value if is_text else F.lit(None)).cast("string").alias("text"))


def landed_cells(lines: DataFrame, datasets: list[str]) -> DataFrame:
    """file_name, dataset, column_name and value (``number`` or ``text``) of every field of the data lines."""
    cells = F.lit(None)
    for d in datasets:
        schema = RETAIL_SCHEMAS[table_of(d)]
        values, _ = L.field_values(schema)
        cells = F.when(F.col("dataset") == d, F.array(*(_cell(f.name, v, f.dataType) for f, v in zip(schema.fields, values)))).otherwise(cells)
    width = max(len(RETAIL_SCHEMAS[table_of(d)].fields) for d in datasets)
    return L.with_texts(lines.where("line_no > 1"), width, L.LOAD).select("file_name", "dataset", F.inline(cells))


def loaded_cells(tables: Mapping[str, DataFrame], datasets: list[str]) -> DataFrame:
    """dataset, column_name and value of every field of the typed tables."""
    return reduce(DataFrame.unionByName, (tables[table_of(d)].select(F.lit(d).alias("dataset"), F.inline(F.array(
        *(_cell(f.name, F.col(f.name), f.dataType) for f in RETAIL_SCHEMAS[table_of(d)].fields)))) for d in datasets))


def landed_drop_drift(landed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per good landed file and column: shares of missing values in the file and in its table, and the distance of their values.

    The distance is the greatest difference between the shares of values up to
    any one value (Kolmogorov-Smirnov). It is always reached at a value of the
    file or just below one, so the table's shares are looked up there only.
    Files whose own values do not convert are left out.
    """
    datasets = [d for d in typed_datasets() if table_of(d) in tables]
    lines = L.with_fields(L.landed_lines(landed))
    files = file_report(lines, typed_datasets()).where(F.col("fault").isNull() & F.col("dataset").isin(datasets)).select("file_name", "dataset")
    is_null = F.col("number").isNull() & F.col("text").isNull()
    key, file_key = ("dataset", "column_name"), ("file_name", "dataset", "column_name")
    # Counted once: both sides are read again below, and parsing lines is the dearest step.
    shared_root(landed.sparkSession)
    files = files.checkpoint()
    ours = landed_cells(lines, datasets).join(files.select("file_name"), "file_name", "left_semi").groupBy(
        *file_key, *VALUE).agg(F.count("*").alias("n")).checkpoint()
    # The file's values take part in the table's order with a count of nothing.
    probes = ours.where(~is_null).select(*key, *VALUE, F.lit(0).alias("n"), F.lit(True).alias("asked"))
    order = loaded_cells(tables, datasets).select("*", F.lit(1).alias("n"), F.lit(False).alias("asked")).unionByName(probes).groupBy(
        *key, *VALUE).agg(F.sum("n").alias("loaded_n"), F.bool_or("asked").alias("asked")).checkpoint()
    theirs = order.where("loaded_n > 0").withColumnRenamed("loaded_n", "n")

    column = F.lit(None)
    for d in datasets:
        column = F.when(F.col("dataset") == d, F.array(*map(F.lit, RETAIL_SCHEMAS[table_of(d)].fieldNames()))).otherwise(column)
    asked = files.select("file_name", "dataset", F.explode(column).alias("column_name"))

    def totals(counts: DataFrame, keys, side: str) -> DataFrame:
        known = F.coalesce(F.sum(F.when(~is_null, F.col("n"))), F.lit(0))
        return counts.groupBy(*keys).agg(known.alias(f"{side}_known"), (1 - known / F.sum("n")).alias(f"{side}_missing"))

    sizes = asked.join(totals(ours, file_key, "landed"), list(file_key), "left").join(totals(theirs, key, "loaded"), list(key), "left")

    ranked = with_running_total(order.where(~is_null), key, VALUE, "loaded_n", "loaded_upto").where("asked").drop("asked")
    so_far = Window.partitionBy(*file_key).orderBy(*VALUE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of number and text one is null; both are made comparable for the join.
    match = [F.coalesce(F.col("number").cast("string"), F.concat(F.lit("="), "text")).alias("value")]
    placed = ours.where(~is_null).select(*file_key, "n", F.sum("n").over(so_far).alias("upto"), *match).join(
        ranked.select(*key, "loaded_n", "loaded_upto", *match), [*key, "value"])

    def gap(upto: Column, loaded_upto: Column) -> Column:
        return F.abs(F.try_divide(upto, "landed_known") - F.try_divide(loaded_upto, "loaded_known"))

    distance = F.greatest(gap(F.col("upto"), F.col("loaded_upto")), gap(F.col("upto") - F.col("n"), F.col("loaded_upto") - F.col("loaded_n")))
    distances = placed.join(sizes, list(file_key)).groupBy("file_name", "column_name").agg(F.max(distance).alias("distance"))
    return sizes.join(distances, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", "landed_missing", "loaded_missing", "distance")
