"""Running totals over groups of any size, without putting a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.session import shared_root


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` dealt out by ranges of ``order``, with ``_range``, the number of a row's range in that order.

    The ranges are written to the checkpoint folder, so that all steps see the same ones.
    """
    shared_root(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()


def with_running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to this one.

    ``group`` columns hold no nulls, and rows differ in ``group`` and ``order``
    together. Rows are dealt out by ranges of both; each range adds up its own
    rows, and only the sums of whole ranges pass between them.
    """
    ranges = in_ranges(rows, *group, *order)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range", *group).agg(F.sum(value).alias("_sum")).select(
        "_range", *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.withColumn("_inside", F.sum(value).over(so_far)).join(before, ["_range", *group]).select(
        *rows.columns, (F.col("_before") + F.col("_inside")).alias(name))
