"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits link when few bits differ. Fingerprints are looked up
in an inverted index on their bytes by position: k differing bits leave at
least 8 - k of the 8 positional bytes equal. Postings are keyed by several
positional bytes at once, chosen so that every set of 8 - k equal positions
holds one of the keys; lists stay short without missing a pair. Within a list,
the shared bytes of each pair are tallied, pairs below the guaranteed minimum
are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import ordinal, slices, staged
from shelfcheck.llm.components import components

HASH_SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text's word shingles; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - width + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    ends = ends[-n:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with fp, the fingerprint as a signed long, in place of text."""
    others = [c for c in rows.columns if c != "text"]

    def computed(batches):
        for batch in slices(batches, "text"):
            fps = [fingerprint(t, width) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(np.array(fps, dtype=np.uint64).view(np.int64))], names=[*others, "fp"])

    return rows.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(computed, ", ".join(f"{c} long" for c in [*others, "fp"]))


def posting_masks(max_bits: int) -> list[int]:
    """Byte masks such that any two fingerprints within ``max_bits`` agree on one of them."""
    equal = 8 - max_bits
    size = max(1, equal - 1)
    keys = [frozenset(c) for c in combinations(range(8), size)]
    open_sets = [frozenset(c) for c in combinations(range(8), equal)]
    masks = []
    while open_sets:
        best = max(keys, key=lambda k: sum(k <= s for s in open_sets))
        open_sets = [s for s in open_sets if not best <= s]
        masks.append(sum(0xFF << (8 * i) for i in best))
    return masks


def _tree(left: np.ndarray, max_bits: int):
    """Links that connect what is connected in one posting list, one per fingerprint at most."""
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            differing = left ^ at
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            for other in left[near]:
                yield at, other
            queue.extend(left[near])
            left = left[~near]


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints that differ in ``max_bits`` bits or fewer.

    ``fps`` has one row per fingerprint, fp. Each posting list gives a spanning
    forest of its links, never all pairs.
    """
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(m - 2**64 if m >> 63 else m))
            for i, m in enumerate(posting_masks(max_bits))]
    postings = fps.select(F.explode(F.array(*keys)).alias("key"), "fp")

    def linked(batches):
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("key", "fp")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            if not rows.shape[1]:
                continue
            cuts = np.flatnonzero(np.diff(rows[0])) + 1
            rest = rows[:, cuts[-1]:] if len(cuts) else rows
            yield found(rows, np.concatenate(([0], cuts)))
        if rest is not None:
            yield found(rest, np.array([0, rest.shape[1]]))

    def found(rows, cuts):
        links = [link for i in np.flatnonzero(np.diff(cuts) > 1)
                 for link in _tree(rows[1, cuts[i]:cuts[i + 1]].view(np.uint64), max_bits)]
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(np.array(c, dtype=np.uint64).view(np.int64)) for c in (a, b)], names=["a", "b"])

    return postings.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def grouped(rows: DataFrame, width: int, max_bits: int) -> DataFrame:
    """``rows`` (doc, text and other longs) with fp in place of text, root (the same in all of a group) and component_id."""
    every = staged(fingerprints(rows, width), "fingerprints")
    distinct = staged(every.groupBy("fp").agg(F.min("doc").alias("first")), "distinct")
    roots = components(near_links(distinct.select("fp"), max_bits))
    linked = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fp", "root", "component_id")
    return every.join(groups, "fp")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in ``max_bits`` bits or fewer, directly or through others.

    Words are runs without white space, A-Z in lower case; shingles have
    ``width`` words (a shorter text is one shingle). Returns doc_id, doc (the
    id, or the largest long for a null id), fingerprint (16 hexadecimal digits)
    and component_id, the smallest id reachable. Null, empty and blank texts
    have fingerprint zero and link like any other. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ordinal().alias("doc"), "text")
    return grouped(rows, width, max_bits).select(
        "doc_id", "doc", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_firsts(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the first.

    Groups are those of ``near_duplicates``. Rows are told apart by id and
    text, so those without an id, or with the same one, stay or go by
    themselves. Of a group's rows with the smallest id, the one with the
    smallest text hash stays; of rows that repeat both id and text, any one.
    """
    key = ordinal().alias("doc"), F.xxhash64("text").alias("hash")
    rows = staged(grouped(docs.select(*key, "text"), width, max_bits)
                  .groupBy("doc", "hash", "root", "component_id").agg(F.count("*").alias("n")), "members")
    heads = rows.where("doc = component_id")
    heads = heads.join(heads.groupBy("root").agg(F.min("hash").alias("least")), "root")
    repeated = heads.where("hash = least and n > 1").select("doc", "hash")
    later = rows.where("doc != component_id").select("doc", "hash").union(heads.where("hash > least").select("doc", "hash"))

    own = docs.select(F.struct("*").alias("row"), *key)
    kept = own.join(later.union(repeated), ["doc", "hash"], "left_anti")
    return kept.unionByName(own.join(repeated, ["doc", "hash"], "left_semi").dropDuplicates(["doc", "hash"])).select("row.*")
