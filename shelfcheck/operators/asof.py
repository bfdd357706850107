"""As-of matching along one global order, without putting all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 40


def with_latest_before(rows: DataFrame, order: str, value: Column, name: str, span: int = 1_000_000) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` among rows with a lower ``order``.

    With a struct that begins with the order column, that is the latest one.
    ``order`` is a whole number without repeats. Rows are handled in blocks of
    ``span`` numbers. What a block must know of all blocks before it is put
    together from maxima over stretches of 1, 2, 4, ... blocks, one for each
    binary digit of its number, so that no task sees more than its own rows.
    """
    # The shift keeps the block numbers of negative orders positive.
    numbered = rows.withColumn("_value", value).withColumn("_block", F.floor(F.col(order) / span) + F.lit(1 << (LEVELS - 1)))
    latest = numbered.groupBy("_block").agg(F.max("_value").alias("latest"))
    level = F.explode(F.expr(f"sequence(0, {LEVELS - 1})")).alias("level")
    stretches = latest.select("_block", "latest", level).groupBy("level", F.expr("shiftright(_block, level)").alias("stretch")).agg(
        F.max("latest").alias("latest"))
    needed = latest.select("_block", level).where("shiftright(_block, level) % 2 = 1").withColumn(
        "stretch", F.expr("shiftright(_block, level) - 1"))
    before = needed.join(stretches, ["level", "stretch"]).groupBy("_block").agg(F.max("latest").alias("_before"))
    inside = F.max("_value").over(Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return numbered.withColumn("_inside", inside).join(before, "_block", "left").select(
        *rows.columns, F.coalesce("_inside", "_before").alias(name))
