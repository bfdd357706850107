"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.session import new_run_folder

LAST_ID = 2**63 - 1


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running,
    not the steps before.
    """
    path = f"{new_run_folder(df.sparkSession, label)}/{label}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * limit / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ordinal(column: str = "doc_id"):
    """The id that orders documents; a null id comes last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimiser moves plain projections into the expressions that use them;
    inside a lambda they would be computed again for every element. What a
    generator returns stays as it is.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
