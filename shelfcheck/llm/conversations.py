"""Prefix trie over conversations: which openings are shared, by how many, and what sharing them would save."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import staged
from shelfcheck.session import new_run_folder

WORD = "[^\\x20\\x09-\\x0D]+"
IDS_PER_BLOCK = 512


def signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, an array with a 128-bit hash and the word count of each turn.

    Turns follow the number in ``turn``, null first; equal numbers follow role,
    then the hash. A null role or text counts as empty. Texts are hashed before
    the shuffle. Rows without conv_id make up one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").alias("place"), role.alias("role"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.a, t.b, t.words)).alias("turns"))


ENDS = pa.schema([
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string()),
    ("path", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("words", pa.int64())])))])


def _path(turns: list[dict]) -> list[dict]:
    """Per turn, a 128-bit name of all turns up to it, and their words together."""
    name, words, path = b"", 0, []
    for turn in turns:
        name = hashlib.blake2b(name + struct.pack("<qq", turn["a"], turn["b"]), digest_size=16).digest()
        words += turn["words"]
        path.append(dict(zip("ab", struct.unpack("<qq", name)), words=words))
    return path


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows of equal key; hash their ids as one text without holding it."""
    key, row, digest = None, None, None
    for batch in batches:
        closed = []
        for i, (a, b, ids, n) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids", "n")])):
            if (a, b) == key:
                digest.update(b"," + ids.encode())
                row["n_convs"] += n
                continue
            if key:
                closed.append(row | {"ends_sha256": digest.hexdigest()})
            key, digest = (a, b), hashlib.sha256(ids.encode())
            row = {"conv_id": batch.column("conv_id")[i].as_py(), "n_convs": n, "path": _path(batch.column("turns")[i].as_py())}
        yield pa.RecordBatch.from_pylist(closed, schema=ENDS)
    if key:
        yield pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest()}], schema=ENDS)


def _ends(conversations: DataFrame) -> DataFrame:
    """Per different conversation: its smallest conv_id, its copies, a hash of their ids, and its path.

    A hash needs its text in order, so the ids of one text pass through one
    task, as a stream of short blocks that were sorted and joined elsewhere.
    """
    blocks = conversations.groupBy("turns", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    keyed = blocks.select(F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"), "turns", "conv_id", "n", "ids", "block")
    return keyed.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(
        _digest, "conv_id long, n_convs long, ends_sha256 string, path array<struct<a:long,b:long,words:long>>")


def _with_depth(ends: DataFrame) -> DataFrame:
    """Add ``depth``, from which on a conversation shares its turns with no different one; its length if it always does."""
    leaf = F.get("path", F.size("path") - 1)
    prefixes = ends.select(leaf.a.alias("end_a"), leaf.b.alias("end_b"), F.posexplode("path").alias("place", "turn"))
    alone = prefixes.groupBy("turn.a", "turn.b").agg(
        F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("end_a", "end_b", "place")]).where("n = 1")
    first = alone.groupBy("end_a", "end_b").agg((F.min("place") + 1).alias("alone"))
    keyed = ends.withColumn("end_a", leaf.a).withColumn("end_b", leaf.b)
    return keyed.join(first, ["end_a", "end_b"], "left").select(*ends.columns, F.coalesce("alone", F.size("path")).alias("depth"))


def _words(depth: Column) -> Column:
    """Words of a path's first ``depth`` turns."""
    return F.coalesce(F.get("path", depth - 1).words, F.lit(0))


def _name(back: int, part: str) -> Column:
    """Part of the name of a path's last turn but ``back - 1``; 0 above the first."""
    return F.coalesce(F.get("path", F.size("path") - back)[part], F.lit(0))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the trie over conversations (conv_id, turns as from :func:`signatures`).

    A node is a sequence of first turns, the root the empty one; conversations
    that start with it are its members. Built from the deepest nodes up: the
    nodes of one depth, cut by their last turn, meet the conversations that end
    above and are grouped into the nodes of that depth. The turns that a
    conversation shares with no other are cut at once, so there is one short
    job for each turn of the longest shared opening, however long single
    conversations are. Each depth is written to the shared folder. Counts are
    aggregated before the shuffle, so a very common opening is no burden.

    Returns per node conv_id (its smallest member), depth, parent_conv_id (the
    parent's conv_id; null for the root), n_convs, n_children, n_leaves,
    saved_tokens (words that need no second pass if each node of its subtree is
    read once for all members) and ends_sha256 (hash of the ids of members that
    end there). An empty table has no nodes.
    """
    spark = conversations.sparkSession
    one, nothing = F.lit(1).cast("long"), F.lit(hashlib.sha256().hexdigest())
    ends = staged(_with_depth(staged(_ends(conversations), "ends")), "tails")
    length, copies = F.size("path"), F.col("n_convs") - 1
    deeper = ends.where("depth < size(path)").select("*", F.explode(F.sequence(F.col("depth") + 1, length)).alias("at"))
    tails = deeper.select(
        "conv_id", F.col("at").cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), "n_convs",
        (F.col("at") < length).cast("long").alias("n_children"), one.alias("n_leaves"),
        (copies * (_words(length) - _words(F.col("at") - 1))).alias("saved_tokens"),
        F.when(F.col("at") == length, F.col("ends_sha256")).otherwise(nothing).alias("ends_sha256"))

    goes_on = (F.col("depth") < length).cast("long")
    new = ends.select("depth", F.slice("path", F.lit(1), F.col("depth")).alias("path"), "conv_id", "n_convs", goes_on.alias("children"),
                      goes_on.alias("leaves"), (copies * (_words(length) - _words(F.col("depth")))).alias("saved"),
                      F.when(F.col("depth") == length, F.col("ends_sha256")).alias("sha256"))
    deepest = ends.agg(F.max("depth")).first()[0]
    if deepest is None:
        return tails
    folder, below = new_run_folder(spark, "nodes"), None
    for depth in range(deepest, -1, -1):
        rows = new.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            rows = rows.union(below.select(F.slice("path", 1, depth), "conv_id", "n_convs", one, "n_leaves", "saved_tokens", F.lit(None).cast("string")))
        nodes = rows.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("children").alias("n_children"),
            F.greatest(F.sum("leaves"), one).alias("n_leaves"), F.sum("saved").alias("saved"), F.max("sha256").alias("sha256"))
        last = _words(F.lit(depth)) - _words(F.lit(depth - 1))
        nodes = nodes.select("path", "conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") + copies * last).alias("saved_tokens"),
                             F.coalesce("sha256", nothing).alias("ends_sha256"))
        nodes.write.parquet(f"{folder}/{depth}")
        below = spark.read.schema(nodes.schema).parquet(f"{folder}/{depth}")
    nodes = spark.read.schema(below.schema).parquet(f"{folder}/*")
    parents = nodes.select(*[_name(1, c).alias(c) for c in "ab"], F.size("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    keyed = nodes.select("*", *[_name(2, c).alias(c) for c in "ab"], (length - 1).alias("above"))
    return keyed.join(parents, ["a", "b", "above"], "left").select(
        "conv_id", length.cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256").union(tails)
