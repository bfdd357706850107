"""Reading tables as streams, and running a stream to the end of its input."""

from __future__ import annotations

import os
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _local_file(path: str) -> bool:
    parsed = urlparse(path)
    return parsed.scheme in ("", "file") and os.path.isfile(parsed.path or path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of part files, or one file) read as a stream.

    New part files landing in the folder become new micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _local_file(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input has been handled, so a restart
    resumes after the last completed batch; handlers must tolerate a batch
    being handled again after a failure.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
