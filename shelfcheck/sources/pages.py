"""Landed metadata pages: one row per record per export.

A quality service exports its dataset and check metadata as numbered pages
(``{workspace, export_id, fetched_at, page, total_pages, content}``). Pages
may be stored twice; an export's snapshot time is the earliest fetch of any
of its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ("workspace", "export_id", "fetched_at")


def unique_pages(pages: DataFrame) -> DataFrame:
    """Each (export_id, page) once; copies of a page are identical."""
    return pages.dropDuplicates(["export_id", "page"])


def records(pages: DataFrame, with_position: bool = False) -> DataFrame:
    """Every record of every page, carrying its page's workspace, export and fetch time.

    Record fields keep their names and nested types. ``with_position`` adds
    ``page`` and ``position`` (index within the page) for page-order rules.
    """
    exploded = unique_pages(pages).select(
        *PAGE_COLUMNS, "page", F.posexplode("content").alias("position", "record"))
    extra = ("page", "position") if with_position else ()
    return exploded.select(*PAGE_COLUMNS, *extra, "record.*")


def exports(pages: DataFrame) -> DataFrame:
    """One row per export: workspace, export_id, first_fetched and page count."""
    return pages.groupBy("workspace", "export_id").agg(
        F.min("fetched_at").alias("first_fetched"),
        F.count_distinct("page").cast("int").alias("pages"),
    )


def latest_exports(pages: DataFrame) -> DataFrame:
    """Each workspace's latest export (greatest earliest fetch time)."""
    return exports(pages).groupBy("workspace").agg(
        F.max_by("export_id", "first_fetched").alias("export_id"))


def latest_records(pages: DataFrame, with_position: bool = False) -> DataFrame:
    """Records of each workspace's latest export only."""
    latest = latest_exports(pages).select("export_id")
    return records(pages.join(latest, "export_id", "left_semi"), with_position)
