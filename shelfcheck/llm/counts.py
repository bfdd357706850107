"""Counts the tokens of whole texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import slices
from shelfcheck.llm.tokens import encoder


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Tokens of every text under the vocabulary file ``tokenizer``.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens) for each row. A null text counts as empty: no bytes, no
    tokens. Long texts are encoded in overlapping chunks. Other columns are
    ignored, and repeated rows are each counted.
    """
    def counted(batches):
        encode = encoder(tokenizer).encode
        for batch in slices(batches, "text"):
            n = [len(encode(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
