"""Catalog tables in namespaces: create, register, replace, append and read.

A :class:`Warehouse` keeps its namespaces (``raw`` for the typed tables,
``clean`` for those with unique keys,
``staging`` and ``prod`` for marts, ``quality`` for scan results, ``report``
for report tables) as databases located below one shared root folder, so
every executor can reach them. A warehouse made with a ``suffix`` keeps its
databases apart from others in the same session (``staging_<suffix>``),
which is how isolated runs avoid touching each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.session import new_run_folder
from shelfcheck.sources.commits import CommittedTables
from shelfcheck.tables import LOOKUP_SCHEMAS, RETAIL_SCHEMAS

RAW, CLEAN, STAGING, PROD, QUALITY, REPORT = "raw", "clean", "staging", "prod", "quality", "report"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    @classmethod
    def isolated(cls, spark: SparkSession, label: str) -> Warehouse:
        """A warehouse of its own below the shared root, with its own databases."""
        return cls(spark, new_run_folder(spark, label), suffix="_" + uuid.uuid4().hex[:8])

    def database(self, namespace: str) -> str:
        return f"{namespace}{self.suffix}"

    def ensure(self, namespace: str) -> str:
        db = self.database(namespace)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{self.root}/{db}.db'")
        return db

    def name(self, namespace: str, table: str) -> str:
        return f"{_quote(self.database(namespace))}.{_quote(table)}"

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{_quote(self.database(namespace))}.{_quote(table)}")

    def _written(self, df: DataFrame, namespace: str, table: str) -> None:
        """Drop cached file listings of a table just written.

        A write issued from another session (such as a streaming batch's)
        leaves this session's listing stale, so both are refreshed.
        """
        target = self.name(namespace, table)
        for session in {id(self.spark): self.spark, id(df.sparkSession): df.sparkSession}.values():
            session.catalog.refreshTable(target)

    def table(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(self.name(namespace, table))

    def columns(self, namespace: str, table: str) -> list[str]:
        return self.table(namespace, table).columns

    def create(self, namespace: str, table: str, schema: T.StructType, partition: str | None = None) -> None:
        """Create an empty Parquet table unless it exists."""
        self.ensure(namespace)
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(namespace, table)} ({cols}) USING parquet"
                       + (f" PARTITIONED BY ({_quote(partition)})" if partition else ""))

    def create_typed_tables(self, names=None) -> list[str]:
        """Typed tables in ``raw``, created where absent; loads commit to the retail ones together."""
        names = list(RETAIL_SCHEMAS) if names is None else list(names)
        committed = CommittedTables(self, RAW)
        for t in names:
            if t in RETAIL_SCHEMAS:
                committed.create(t, RETAIL_SCHEMAS[t])
            else:
                self.create(RAW, t, LOOKUP_SCHEMAS[t])
        return names

    def register(self, namespace: str, table: str, path: str) -> None:
        """Name an existing Parquet dataset as an external table (data untouched)."""
        self.ensure(namespace)
        full = self.name(namespace, table)
        if self.exists(namespace, table) and self._is_external(namespace, table):
            self.spark.sql(f"DROP TABLE {full}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet OPTIONS (path '{path}')")

    def _is_external(self, namespace: str, table: str) -> bool:
        tables = self.spark.catalog.listTables(self.database(namespace))
        return any(t.name == table and t.tableType == "EXTERNAL" for t in tables)

    def replace(self, df: DataFrame, namespace: str, table: str) -> None:
        """Fully rebuild a table from a query result (reruns replace, never append)."""
        self.ensure(namespace)
        df.write.mode("overwrite").format("parquet").saveAsTable(self.name(namespace, table))
        self._written(df, namespace, table)

    def replace_view(self, df_sql: str, namespace: str, view: str) -> None:
        """A view over a query; it reads the current tables each time."""
        self.ensure(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(namespace, view)} AS {df_sql}")

    def append(self, df: DataFrame, namespace: str, table: str) -> None:
        """Append rows by column name; the table must hold every column of ``df``."""
        self.ensure(namespace)
        target = self.name(namespace, table)
        if not self.exists(namespace, table):
            df.write.format("parquet").saveAsTable(target)
            self._written(df, namespace, table)
            return
        by_lower = {c.lower(): c for c in df.columns}
        aligned = df.select(*[
            F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) if f.name.lower() in by_lower
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in self.table(namespace, table).schema.fields
        ])
        aligned.write.insertInto(target)
        self._written(df, namespace, table)

    def overwrite_partitions(self, df: DataFrame, namespace: str, table: str, partition: str) -> None:
        """Write ``df`` into a table partitioned by ``partition``, replacing only its partitions.

        Rewriting the same partitions again (a retried or restarted write)
        leaves the table as one write would; other partitions are untouched.
        Columns are matched by name, ignoring case; missing ones are null.
        """
        self.ensure(namespace)
        target = self.name(namespace, table)
        if not self.exists(namespace, table):
            df.write.format("parquet").partitionBy(partition).saveAsTable(target)
            self._written(df, namespace, table)
            return
        by_lower = {c.lower(): c for c in df.columns}
        aligned = df.select(*[
            F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) if f.name.lower() in by_lower
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in self.table(namespace, table).schema.fields
        ])
        conf = aligned.sparkSession.conf
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = conf.get(key, "static")
        conf.set(key, "dynamic")
        try:
            aligned.write.insertInto(target, overwrite=True)
        finally:
            conf.set(key, previous)
        self._written(df, namespace, table)

    def add_columns(self, namespace: str, table: str, names: list[str], dtype: str = "string") -> None:
        if names:
            cols = ", ".join(f"{_quote(n)} {dtype}" for n in names)
            self.spark.sql(f"ALTER TABLE {self.name(namespace, table)} ADD COLUMNS ({cols})")

