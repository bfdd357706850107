"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
it kept. Its result is written to the shared folder and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm import decontaminate, language, lines, packing, simhash
from shelfcheck.llm.common import staged
from shelfcheck.llm.jobs import vocabulary
from shelfcheck.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each document's language into its lang column; drop those in none, whose text is null or has no letter."""
    return language.keep_identified(docs, language.fit(docs.select("text", "lang")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of two lines or more, and lines of 50 words or more, that an earlier document holds; documents of which nothing is left go."""
    left = lines.remove_repeated_lines(docs, min_lines=2, min_words=50).where("n_removed < n_lines or n_lines = 0")
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return left.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_firsts(docs, width=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.label_leaks(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("items") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary(), capacity=1024, end_id=2)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
