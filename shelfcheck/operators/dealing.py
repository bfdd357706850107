"""Partition counts that follow the number of rows, for steps that keep an entry per id in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def partitions_for(*tables: DataFrame) -> int:
    """How many partitions hold about :data:`ROWS_PER_TASK` rows each of all ``tables`` together."""
    return sum(table.count() for table in tables) // ROWS_PER_TASK + 1


def dealt_by(keys: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """``tables`` dealt out alike by ``keys``, a bounded number of rows to a partition.

    Adaptive execution merges partitions by their compressed bytes. Ids
    compress so well that millions of them would meet in one task, more with
    every larger table; a count that is given is left as it is.
    """
    parts = partitions_for(*tables)
    return [table.repartition(parts, *keys) for table in tables]
