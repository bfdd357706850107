"""Finds benchmark passages in documents, even with some words replaced.

Fixed masks pick some of the words in a short span and ignore the others, so a
replaced word spoils only the masks that look at it. Hashes of the picked words
are joined between documents and benchmark. Around each hit, the words of both
texts are compared place by place. Passages too short for the masks are looked
up by runs of words that replacements cannot all spoil.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import computed, ordinal

#: Places that each mask looks at; the last is the span's length less one.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 2, 3, 5, 6, 7), (0, 1, 2, 5, 6, 7), (0, 1, 2, 4, 6, 7))
#: In passages of this many words or more, one of the masks misses any two replaced words.
MASKED_WORDS = 12
#: Benchmark hashes up to this number (some 50 MB in memory) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    """Hashes of a text's words: letters and digits, in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks_for(size: int, share: float) -> tuple[tuple[int, ...], ...]:
    """Masks of which one fits every passage of ``size`` words with a ``share`` of them in place."""
    replaced = size - math.ceil(size * share)
    if size >= MASKED_WORDS and replaced <= 2:
        return MASKS
    return (tuple(range(max(1, math.ceil((size - replaced) / (replaced + 1))))),)


def _seeds(words: str, mask: tuple[int, ...]) -> Column:
    span = mask[-1] + 1
    return F.when(F.size(words) >= span, F.transform(
        F.sequence(F.lit(0), F.size(words) - span),
        lambda i: F.xxhash64(F.lit(sum(1 << place for place in mask)), *(F.get(words, i + place) for place in mask))))


def _spots(rows: DataFrame, masks: tuple[tuple[int, ...], ...], *keys: str) -> DataFrame:
    """One row per span and mask: the keys, seed and place."""
    seeds = F.explode(F.array(*(_seeds("words", mask) for mask in masks))).alias("seeds")
    return rows.select(*keys, seeds).select(*keys, F.posexplode("seeds").alias("place", "seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = 13, share: float = 0.8) -> DataFrame:
    """Benchmark items of which a document holds a passage.

    A passage is ``overlap`` consecutive words of an item (all of a shorter
    one) of which a ``share`` stands in the same places in the document.
    Returns doc, tag (see ``label_leaks``) and items, the sorted item ids.
    Items of a few words count wherever these stand; null texts and those
    without a letter or digit are ignored.
    """
    items = computed(benchmark.select(F.col("item_id").alias("item"), "text").where(F.col("text").rlike(r"[\p{L}\p{N}]")),
                     words=_words("text")).select("item", "words")
    size = F.least(F.size("words"), F.lit(overlap))
    sizes = {}
    for row in items.select(size.alias("size")).distinct().collect():
        sizes.setdefault(masks_for(row["size"], share), []).append(row["size"])
    sizes = sizes or {MASKS: [overlap]}
    sized = items.select("*", F.size("words").alias("n"))
    spots = reduce(DataFrame.union, (_spots(sized.where(size.isin(own)), masks, "item", "n") for masks, own in sizes.items()))
    seeds = spots.groupBy("seed", "item", "n", "place").agg(F.lit(1)).select("seed", "item", "n", F.col("place").alias("item_place"))
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    texts = docs.select(ordinal().alias("doc"), F.crc32("text").alias("tag"), "text").where("text is not null")
    hits = (_spots(computed(texts, words=_words("text")), tuple({mask for masks in sizes for mask in masks}), "doc", "tag").join(seeds, "seed")
            .select("doc", "tag", "item", "n", (F.col("place") - F.col("item_place")).alias("shift")).distinct())

    # Around each hit, only as many of the document's words as the item has go on to be compared.
    found = computed(hits.groupBy("doc", "tag").agg(F.collect_list(F.struct("item", "n", "shift")).alias("hits"))
                     .join(texts, ["doc", "tag"]), words=_words("text"))
    first = F.greatest("hit.shift", F.lit(0))
    around = found.select("doc", "tag", "words", F.explode("hits").alias("hit")).select(
        "doc", "tag", "hit.item", (first - F.col("hit.shift")).alias("skipped"),
        F.slice("words", first + 1, F.col("hit.n") - first + F.col("hit.shift")).alias("there"))
    compared = around.join(items, "item").select("doc", "tag", "item", F.transform("words", lambda w, i: F.when(
        (i >= F.col("skipped")) & (F.get("there", F.greatest(i - F.col("skipped"), F.lit(0))) == w), 1).otherwise(0)).alias("same"))
    size = F.least(F.size("same"), F.lit(overlap))
    passage = F.exists(F.sequence(F.lit(1), F.size("same") - size + 1), lambda at: F.aggregate(
        F.slice("same", at, size), F.lit(0), lambda total, x: total + x) >= F.ceil(size * share))
    return compared.where(passage).groupBy("doc", "tag").agg(F.sort_array(F.collect_set("item")).alias("items"))


def label_leaks(docs: DataFrame, benchmark: DataFrame, columns: str = "*", **limits) -> DataFrame:
    """The rows of ``docs`` as ``row``, with the benchmark items found in them (``items``, empty if none).

    ``columns`` names what ``row`` carries; leave out the text if it isn't needed.

    See ``find_leaks`` for what counts. Rows are matched by id and text, so
    null or repeated ids do no harm; a null text holds no item.
    """
    rows = docs.select(F.struct(columns).alias("row"), ordinal().alias("doc"), F.crc32("text").alias("tag"))
    leaks = find_leaks(docs, benchmark, **limits)
    none = F.array().cast(leaks.schema["items"].dataType)
    return rows.join(leaks, ["doc", "tag"], "left").select("row", F.coalesce("items", none).alias("items"))
