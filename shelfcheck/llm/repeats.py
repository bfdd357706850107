"""Removes passages that an earlier document already holds.

A passage is a window of consecutive words. The search indexes fixed,
non-overlapping blocks of half a window: any window has at least one such
block of the other document inside it, so probing the index with every rolling
run of that length finds all repeats. Each hit is then extended to the windows
around it, and a window counts as repeated when the same words start in a
document with a smaller id.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import ordinal, slices, staged
from shelfcheck.llm.rolling import window_hashes, word_hashes

#: The bitmaps that pre-select windows get 16 bits for each indexed block, and 2**FILTER_BITS bits (64 MB) at most.
#: Beyond some 30 million blocks they fill up: more windows are shuffled, and the result stays the same.
FILTER_BITS = 29


def _bit_numbers(h: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    keep = np.uint64(64 - bits)
    return h >> keep, (h << np.uint64(bits)) >> keep


def _bitmap(hashes: DataFrame, bits: int) -> Broadcast:
    """A bitmap of 2**bits bits for the hashes in column ``h``, two bits each; Spark gathers it word by word."""
    first = F.shiftrightunsigned("h", 64 - bits)
    second = F.shiftrightunsigned(F.shiftleft("h", bits), 64 - bits)
    words = (hashes.select(F.explode(F.array(first, second)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
             .toArrow())
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _contains(bitmap: np.ndarray, h: np.ndarray) -> np.ndarray:
    first, second = _bit_numbers(h, len(bitmap).bit_length() + 5)
    one = np.uint64(1)
    hit = (bitmap[first >> np.uint64(6)] >> (first & np.uint64(63))) & one != 0
    places = np.flatnonzero(hit)
    second = second[places]
    hit[places] = (bitmap[second >> np.uint64(6)] >> (second & np.uint64(63))) & one != 0
    return hit


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in slices(batches, "text"):
        yield from zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist())


def _table(names: str, columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c).astype(np.int64, copy=False) if c else np.zeros(0, np.int64)) for c in columns],
        names=names.split())


def _emit(names: str, found: Iterator[tuple[np.ndarray, ...]], rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Collect equally long arrays into record batches of bounded size."""
    columns, n = [[] for _ in names.split()], 0
    for arrays in found:
        for column, values in zip(columns, arrays):
            column.append(values)
        n += len(arrays[0])
        if n >= rows:
            yield _table(names, columns)
            columns, n = [[] for _ in columns], 0
    if n:
        yield _table(names, columns)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows whose words also start in a document with a smaller id.

    ``docs`` has the columns doc (not null) and text. Returns doc, tag (CRC-32
    of the text) and starts (word offsets of the repeated windows, unordered),
    one row per document that has any.
    """
    block = window // 2

    def anchors(batches):
        def found():
            for doc, text in _texts(batches):
                words = word_hashes(text)
                if len(words) >= window:
                    h = window_hashes(words, block)[::block].view(np.int64)
                    yield h, np.full(len(h), doc)
        yield from _emit("h doc", found())

    index = staged(docs.mapInArrow(anchors, "h long, doc long").groupBy("h").agg(F.min("doc").alias("first")), "anchors")
    bits = min(FILTER_BITS, max(16, (16 * index.count()).bit_length()))
    seen = _bitmap(index, bits)

    def probes(batches):
        def found():
            for doc, text in _texts(batches):
                words = word_hashes(text)
                if len(words) >= window:
                    h = window_hashes(words, block)
                    h = np.unique(h[_contains(seen.value, h)]).view(np.int64)
                    yield h, np.full(len(h), doc)
        yield from _emit("h doc", found())

    shared = (docs.mapInArrow(probes, "h long, doc long").groupBy("h").agg(F.max("doc").alias("last"))
              .join(index, "h").where("first < last").select("h"))
    hits = _bitmap(shared, bits)

    def extended(batches):
        def found():
            for doc, text in _texts(batches):
                words = word_hashes(text)
                n = len(words) - window + 1
                if n <= 0:
                    continue
                hit = _contains(hits.value, window_hashes(words, block))
                reach = np.concatenate(([0], np.cumsum(hit)))
                starts = np.arange(n)
                starts = starts[reach[starts + window - block + 1] > reach[starts]]
                if len(starts):
                    h = window_hashes(words, window)[starts].view(np.int64)
                    yield h, np.full(len(h), doc), (zlib.crc32(text) << 31) + starts
        yield from _emit("h doc place", found())

    windows = docs.mapInArrow(extended, "h long, doc long, place long")  # read twice: cheaper than keeping it
    firsts = (windows.groupBy("h").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first < last").select("h", "first"))
    return (windows.join(firsts, "h").where("first < doc")
            .groupBy("doc", F.shiftright("place", 31).alias("tag"))
            .agg(F.collect_list(F.col("place").bitwiseAND(2**31 - 1).cast("int")).alias("starts")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word that a repeated window covers.

    Returns doc_id, n_words, n_removed, text (the kept words joined by one
    space) and kept_sha256 (of that text) for each row of ``docs``. Windows are
    judged on the input, so what one removal leaves never matters to another.
    A null or empty text has no words. A null doc_id counts as the largest id;
    rows that share an id are one document and do not repeat each other.
    Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ordinal().alias("doc"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
    found = repeated_windows(rows.select("doc", "text"), window)
    joined = (rows.withColumn("tag", F.crc32("text")).join(found, ["doc", "tag"], "left")
              .select("doc_id", "text", "starts"))

    def cut(batches):
        for batch in slices(batches, "text"):
            out = []
            for doc, text, starts in zip(batch.column("doc_id").to_pylist(),
                                         batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts")):
                words = text.split()
                kept = words
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int32)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                left = b" ".join(kept)
                out.append((doc, len(words), len(words) - len(kept), left.decode(), hashlib.sha256(left).hexdigest()))
            doc, n, removed, left, digest = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.string()), pa.array(digest, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
