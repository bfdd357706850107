"""One ``(spark, tables_dir)`` function per corpus job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm import counts, decontaminate, exact, language, lines, packing, repeats, simhash, toxicity, urls, webpages
from shelfcheck.tables import read_table


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 50 words that an earlier document holds are removed."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: 3-word shingles, 3 differing bits at most."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, max_bits=3)
    return found.select("doc_id", "fingerprint", "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), vocabulary(), capacity=1024, end_id=2)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, and the size of its group."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 512 tokens."""
    return counts.token_counts(read_table(spark, tables_dir, "documents"), vocabulary(), limit=512)


def _share(parts: int):
    """The part of its corpus that a document's id falls in, of ``parts``; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the four fifths that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    network = language.fit(docs.where(_share(5) != 0).select("text", "lang"))
    return language.identify(docs, network).select("doc_id", (_share(5) == 0).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    drawn = toxicity.draw(read_table(spark, tables_dir, "labels").where(_share(3) != 1), sample=3000)
    field = toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), sample=3000)
    return toxicity.score_toxicity(docs, field).select(
        "doc_id", (_share(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return webpages.main_text(read_table(spark, tables_dir, "pages"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each document without runs of lines, or lines of 50 words, that an earlier document holds."""
    found = lines.remove_repeated_lines(read_table(spark, tables_dir, "documents"), min_lines=2, min_words=50)
    return found.select("row.doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose passages each document holds."""
    found = decontaminate.label_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), columns="doc_id")
    return found.select("row.doc_id", (F.size("items") > 0).alias("contaminated"), "items")


URL_RULES = [urls.Rule(urls.BLOCK, "net"), urls.Rule(urls.ALLOW, "example.net", "/en/"),
             urls.Rule(urls.BLOCK, "example.com", "/de/"), urls.Rule(urls.ALLOW, "org", "/fr/")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by language model."""
    found = urls.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score")
