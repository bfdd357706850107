"""Packs tokenised documents into sequences of a fixed length, best fit decreasing.

Only lengths decide where a piece goes, and there are no more lengths than
tokens in a sequence. So the plan is made from the number of pieces of each
length: bins in the same state are handled together, and a segment tree over
remaining capacities finds the tightest open bin. Spark then numbers the pieces
of each length and reads their places off the plan.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.common import slices, staged
from shelfcheck.llm.tokens import encoder

#: Pieces of one length are numbered in so many shares, so that a common length is not one task's work.
SHARES = 1024


class Capacities:
    """A segment tree over remaining capacities that holds which have open bins."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, capacity: int, is_open: bool) -> None:
        at = capacity + self.size
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        at = length + self.size
        while not self.open[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each in the tightest bin that holds it.

    Returns steps (length, first piece, first bin, pieces per bin, offset):
    from that piece on, pieces of that length fill consecutive bins, so many
    in each, beginning at the offset.
    """
    steps, bins = [], 0
    groups: dict[int, list[tuple[int, int]]] = {}  # by remaining capacity: (first bin, number of bins)
    tree = Capacities(capacity)
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, n = capacity, -(-left // (capacity // length))
                first, bins = bins, bins + n
            else:
                first, n = groups[room].pop()
            each = min(room // length, left)
            used = min(n, left // each)
            steps.append((length, placed, first, each, capacity - room))
            placed, left = placed + used * each, left - used * each
            for remaining, start, size in ((room, first + used, n - used), (room - each * length, first, used)):
                if size and remaining:
                    groups.setdefault(remaining, []).append((start, size))
                    tree.set(remaining, True)
            if not groups.get(room):
                tree.set(room, False)
    return steps


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every document."""
    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in slices(batches, "text"):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                bounds = [*range(len(ids), 0, -capacity), 0][::-1]
                out += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``. One longer than a sequence is
    cut from its end into full pieces, and its first piece may be shorter.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of the
    little-endian 32-bit ids), sequence_id and offset. A null or empty text is
    just the end token; repeated rows are each packed. Other columns are ignored.
    """
    pieces = staged(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARES)).cast("int"))

    shares = staged(pieces.groupBy("length", "share").count(), "shares")
    totals = shares.groupBy("length").agg(F.sum("count").alias("n")).collect()  # at most `capacity` rows
    steps = np.array(best_fit({row["length"]: row["n"] for row in totals}, capacity), dtype=np.int64).reshape(-1, 5)
    plan = docs.sparkSession.sparkContext.broadcast(steps[np.lexsort((steps[:, 1], steps[:, 0]))])

    def placed(batches):
        steps = plan.value
        bounds = np.searchsorted(steps[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            step = np.empty(len(number), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                a, b = bounds[n], bounds[n + 1]
                step[own] = a + np.searchsorted(steps[a:b, 1], number[own], side="right") - 1
            _, first, start, each, offset = steps[step].T
            number = number - first
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(start + number // each), pa.array(offset + number % each * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "share"])
    return numbered.withColumn("number", F.col("before") + F.col("number")).mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
