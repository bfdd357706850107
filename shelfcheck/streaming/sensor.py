"""Production run requests from staging materializations in the run log stream.

The stream's checkpoint is the durable cursor of handled events. Each
micro-batch appends requests only for storage ids not yet requested, so a
batch replayed after a failure, or an event shipped twice, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.sources.catalog import QUALITY, Warehouse

REQUESTS = "production_run_requests"
REQUEST_COLUMNS = ("storage_id", "run_id", "materialized_at", "request_key")


def staging_materializations(events: DataFrame, asset: str = "staging_marts") -> DataFrame:
    """Materialization events of the staging asset, as run requests."""
    return (events.where((F.col("event_type") == "ASSET_MATERIALIZATION") & (F.col("asset_key") == asset))
            .select("storage_id", "run_id", F.col("logged_at").alias("materialized_at"),
                    F.concat(F.lit("prod-"), F.col("storage_id").cast("string")).alias("request_key")))


def request_handler(wh: Warehouse):
    """foreachBatch handler: append requests for storage ids not seen before."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        fresh = batch.dropDuplicates(["storage_id"])
        if wh.exists(QUALITY, REQUESTS):
            fresh = fresh.join(wh.table(QUALITY, REQUESTS).select("storage_id"), "storage_id", "left_anti")
        wh.append(fresh.select(*REQUEST_COLUMNS), QUALITY, REQUESTS)
    return handle
