"""Finds documents with equal texts by progressive refinement.

Texts are first grouped by length, then by a hash of their first characters;
only rows whose length and prefix both repeat are grouped by the full hash
that decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import computed, ordinal, staged

#: Characters that the prefix hash reads.
PREFIX = 256


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Label every row of ``docs`` with the row that stays for its text.

    Texts are equal when identical after each run of white space
    (``[\\x20\\x09-\\x0D]+``) becomes one space; a null text equals an empty
    one. Returns doc_id, keep_id (the smallest doc_id of the group),
    group_size, kept and text_sha256. A null doc_id counts as the largest id;
    of rows that repeat both id and text, one stays. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    # The result holds every text's full hash, so one reading of the texts gives all three keys and only keys are shuffled.
    keys = computed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), ordinal().alias("doc"), "text"), plain=text).select(
        "doc_id", "doc", F.monotonically_increasing_id().alias("row"), F.octet_length("plain").alias("size"),
        F.xxhash64(F.substring("plain", 1, PREFIX)).alias("prefix"), F.sha2("plain", 256).alias("text_sha256"))
    digests = staged(keys, "digests")

    # Counts come before the joins, so that many copies of one text never meet in one task.
    prefixes = digests.groupBy("size", "prefix").count()
    lengths = prefixes.groupBy("size").agg(F.sum("count").alias("rows")).where("rows > 1").select("size")
    repeated = prefixes.join(lengths, "size", "left_semi").where("count > 1").select("size", "prefix")
    groups = (digests.join(repeated, ["size", "prefix"], "left_semi").groupBy("text_sha256")
              .agg(F.min(F.struct("doc", "row", "doc_id")).alias("first"), F.count("*").alias("members"))
              .where("members > 1"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256")
