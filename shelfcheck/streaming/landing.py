"""Loading landed CSV lines into the typed tables as they arrive.

Each micro-batch of lines is written to a landing buffer, partitioned by drop,
and the number of lines it brings to each file to a small progress table. Both
are partitioned by batch id too, so a replayed batch overwrites its own
partitions and nothing is buffered twice. A drop is loaded once it is complete:
every file landed or announced for it is both, with as many lines as announced.
Deciding this reads the progress table only; loading reads the buffered lines
of the complete drops only. The batch loader commits them together with its
manifest, which skips drops already loaded, so a restart appends nothing twice.
An incomplete drop holds back no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.plans.loading import WAITING, announced_files, manifest, raw_csv_load
from shelfcheck.sources.catalog import RAW, Warehouse
from shelfcheck.sources.landed import DROP_FOLDER, landed_lines

BUFFER = "landed_line_buffer"
PROGRESS = "landed_file_progress"
BUFFER_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp_ntz, epoch bigint, drop string"
PROGRESS_SCHEMA = ("file_name string, drop_folder string, dataset string, lines bigint, data_rows bigint, landed_at timestamp_ntz, "
                   "epoch bigint")


def _path(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/{wh.database(RAW)}.db/{name}"


def _write_epoch(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch", *partitions).format("parquet").save(path))


def _drop(folder: str):
    """A drop's folder as a partition value, which may not be empty."""
    return F.concat(F.lit("/"), folder)


def batch_handler(wh: Warehouse, announcements: DataFrame):
    """Handler that buffers a batch and loads the drops it completes."""
    def handle(batch: DataFrame, epoch: int) -> None:
        wh.ensure(RAW)
        tag = F.lit(epoch).cast("bigint").alias("epoch")
        lines = landed_lines(batch)
        raw = batch.withColumn("drop_folder", F.regexp_extract("file_name", DROP_FOLDER, 1))
        # Rebalancing gives a drop few files, and a large one several.
        _write_epoch(raw.select("file_name", "line_no", "line", "landed_at", tag, _drop("drop_folder").alias("drop")).hint("rebalance", "drop"),
                     _path(wh, BUFFER), "drop")
        progress = lines.groupBy("file_name", "drop_folder", "dataset").agg(
            F.count("*").alias("lines"), F.count_if(F.col("line_no") > 1).alias("data_rows"), F.max("landed_at").alias("landed_at"))
        _write_epoch(progress.select("*", tag), _path(wh, PROGRESS))
        load_complete(wh, announcements)
    return handle


def landed_so_far(wh: Warehouse) -> DataFrame:
    """Per file: the lines that have landed, and when the latest did."""
    return (wh.spark.read.schema(PROGRESS_SCHEMA).parquet(_path(wh, PROGRESS)).groupBy("file_name", "drop_folder", "dataset")
            .agg(F.sum("lines").alias("lines"), F.sum("data_rows").alias("data_rows"), F.max("landed_at").alias("landed_at")))


def load_complete(wh: Warehouse, announcements: DataFrame) -> None:
    """Load the buffered drops that are complete and not yet decided on; call it when announcements arrive after their files."""
    complete = announced_files(landed_so_far(wh), announcements).where("complete").select("drop_folder").distinct()
    ready = complete.join(manifest(wh).select("drop_folder"), "drop_folder", "left_anti").select(_drop("drop_folder").alias("drop"))
    if not ready.isEmpty():
        buffered = wh.spark.read.schema(BUFFER_SCHEMA).parquet(_path(wh, BUFFER))
        raw_csv_load(wh, buffered.join(ready, "drop", "left_semi").select("file_name", "line_no", "line", "landed_at"))


def load_report(wh: Warehouse) -> DataFrame:
    """Per landed file: dataset, data rows and status; files of drops that are not decided on are waiting."""
    columns = ["file_name", "dataset", "data_rows"]
    waiting = landed_so_far(wh).join(manifest(wh).select("drop_folder").distinct(), "drop_folder", "left_anti")
    return manifest(wh).select(*columns, "status").union(waiting.select(*columns, F.lit(WAITING)))
