"""Tables that change together: writes to several of them appear at once or never.

Every write goes to a partition of its own, named by a commit id. The names
that readers use are views, which show only partitions whose id has a record
in the namespace's commit table. A record is one row in one new file, so it
switches all tables in one step. A job that stops before it leaves partitions
that nobody sees; its rerun writes under a new id. One job at a time may write
to a namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "commits"
COMMIT_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("commit_id", T.StringType())])


class CommittedTables:
    """Tables of one namespace of a warehouse.

    Each commit adds rows; with ``latest_only`` it replaces those of earlier
    commits, which stay on disk and can be read by their id.
    """

    def __init__(self, warehouse, namespace: str, latest_only: bool = False):
        self.warehouse, self.namespace, self.latest_only = warehouse, namespace, latest_only

    def create(self, table: str, schema: T.StructType) -> None:
        """Create a table without rows unless it exists."""
        wh, parts = self.warehouse, f"{table}_parts"
        if wh.exists(self.namespace, table):
            return
        wh.create(self.namespace, COMMITS, COMMIT_SCHEMA)
        wh.create(self.namespace, parts, T.StructType([*schema.fields, T.StructField("commit_id", T.StringType())]), partition="commit_id")
        commits = wh.name(self.namespace, COMMITS)
        shown = (f"= (SELECT max_by(commit_id, number) FROM {commits})" if self.latest_only else f"IN (SELECT commit_id FROM {commits})")
        columns = ", ".join(f"`{f.name}`" for f in schema.fields)
        wh.replace_view(f"SELECT {columns} FROM {wh.name(self.namespace, parts)} WHERE commit_id {shown}", self.namespace, table)

    def write(self, rows: DataFrame, table: str, commit_id: str) -> None:
        """Write rows that stay hidden until ``commit_id`` is recorded."""
        self.warehouse.append(rows.withColumn("commit_id", F.lit(commit_id)), self.namespace, f"{table}_parts")

    def count(self) -> int:
        """Commits recorded so far."""
        if not self.warehouse.exists(self.namespace, COMMITS):
            return 0
        return self.warehouse.table(self.namespace, COMMITS).agg(F.max("number")).first()[0] or 0

    def record(self, commit_id: str) -> None:
        """Show everything written under ``commit_id``."""
        row = self.warehouse.spark.createDataFrame([(self.count() + 1, commit_id)], COMMIT_SCHEMA)
        self.warehouse.append(row.coalesce(1), self.namespace, COMMITS)
