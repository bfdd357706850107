"""Deletes runs of lines, and long lines, that an earlier document, or an earlier place, already holds.

All suffixes of all documents' line sequences form one suffix array, in which
suffixes that begin with the same lines are neighbours. Such an interval of
common prefixes stands for a repeated run. Its members carry the same name,
made by prefix doubling: the rank of 2n lines is made of two ranks of n lines.

Only intervals whose members follow different lines are kept: the runs of any
other begin further left. Each is then narrowed by ever smaller powers of two
until every member has its longest common prefix. An interval keeps its first
member; the others are later copies. A long line is a run by itself: a passage
often repeats as one line between lines that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.common import computed, ordinal, staged


def suffix_ranks(docs: DataFrame, min_lines: int) -> DataFrame:
    """Turn the line ids in ``ranks`` into ranks of the first ``min_lines`` lines of each suffix that has as many."""
    length = 1
    while length < min_lines:
        apart = min(length, min_lines - length)
        length += apart
        left = F.greatest(F.size("shorter") - apart, F.lit(0))
        docs = computed(docs.withColumnRenamed("ranks", "shorter"), ranks=F.zip_with(
            F.slice("shorter", 1, left), F.slice("shorter", 1 + apart, left), lambda a, b: F.xxhash64(a, b))).drop("shorter")
    return docs


def _place():
    return F.struct("doc", "tag", "at")


def _shared_prefixes(sequences: DataFrame, min_lines: int) -> DataFrame:
    """Suffixes in intervals of ``min_lines`` common lines that follow different lines, or none.

    Columns: doc, tag, at, length (common lines so far), name (of these lines),
    members (at most so many suffixes share them) and room (lines after them).
    """
    ranked = suffix_ranks(sequences.withColumn("ranks", F.col("lines")), min_lines)
    suffixes = ranked.select("doc", "tag", F.inline(F.transform("ranks", lambda name, at: F.struct(
        at.alias("at"), name.alias("name"), F.get("lines", at - 1).alias("before"), (F.size("lines") - at - min_lines).alias("room")))))
    intervals = (suffixes.groupBy("name").agg(F.count("*").alias("members"), F.count("before").alias("inside"),
                                              F.min("before").alias("least"), F.max("before").alias("most"))
                 .where("members > 1 and (inside < members or least < most)").select("name", "members"))
    return suffixes.join(intervals, "name").select("doc", "tag", "at", F.lit(min_lines).alias("length"), "name", "members", "room")


def _narrowed(suffixes: DataFrame, sequences: DataFrame, step: int) -> DataFrame:
    """Lengthen the common prefixes by ``step`` lines where another suffix of the interval agrees.

    The first of those that agree also stays behind, to stand for them among
    the suffixes that only share the shorter prefix.
    """
    state = ("at", "length", "name", "members", "room")
    asked = suffixes.where(F.col("room") >= step).groupBy("doc", "tag").agg(F.collect_list(F.struct(*state)).alias("asked"))
    ranked = suffix_ranks(sequences.select("doc", "tag", F.col("lines").alias("ranks")).join(asked, ["doc", "tag"]), step)
    tested = ranked.select("doc", "tag", F.inline(F.transform("asked", lambda s: s.withField(
        "longer", F.xxhash64(s["name"], F.get("ranks", s["at"] + s["length"]))))))
    agreeing = tested.groupBy("longer").agg(F.count("*").alias("agree"), F.min(_place()).alias("first")).where("agree > 1")
    grown = F.struct("at", (F.col("length") + step).alias("length"), F.col("longer").alias("name"),
                     F.col("agree").alias("members"), (F.col("room") - step).alias("room"))
    stays = F.col("agree").isNull() | ((_place() == F.col("first")) & (F.col("agree") < F.col("members")))
    settled = tested.join(agreeing, "longer", "left").select("doc", "tag", F.inline(F.filter(
        F.array(F.when(F.col("agree").isNotNull(), grown), F.when(stays, F.struct(*state))), lambda s: s.isNotNull())))
    return settled.unionByName(suffixes.where(F.col("room") < step))


def _later_copies(members: DataFrame) -> DataFrame:
    """doc, tag, at and length of all members of each interval (rows of one name and length) but its first."""
    firsts = (members.groupBy("name", "length").agg(F.min(_place()).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("name", "length", "first"))
    return members.join(firsts, ["name", "length"]).where(_place() != F.col("first")).select("doc", "tag", "at", "length", "first")


def repeated_runs(sequences: DataFrame, min_lines: int) -> DataFrame:
    """Maximal runs of ``min_lines`` lines or more that an earlier place holds.

    ``sequences`` has one row per document: doc, tag and lines (line ids).
    Returns doc, tag, at (the run's first line), length and first (doc, tag and
    at of its first copy). Runs may overlap.
    """
    suffixes = staged(_shared_prefixes(sequences, min_lines), "shared-prefixes")
    room = suffixes.agg(F.max("room")).first()[0] or 0
    for power in reversed(range(room.bit_length())):
        suffixes = staged(_narrowed(suffixes, sequences, 1 << power), "shared-prefixes")
    return _later_copies(suffixes)


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """Delete later copies of runs of ``min_lines`` lines or more, and of single lines of ``min_words`` words or more.

    Words are runs without white space. Copies are ordered by doc_id, then by place. Blank lines are passed over:
    they neither make nor break a run, and stay. Returns row (the whole input
    row), text (what is left), n_lines and n_removed. A null text stays null. A
    null doc_id counts as the largest id; rows that repeat both id and text are
    one document and keep the same lines.
    """
    rows = docs.select(F.struct("*").alias("row"), ordinal().alias("doc"), F.col("text"),
                       F.coalesce(F.crc32("text"), F.lit(-1)).alias("tag"))
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    is_written = lambda line: F.length(F.trim(line)) > 0
    # Words are only counted in lines that have room for them.
    is_long = lambda line: F.when(F.length(line) >= 2 * min_words - 1, F.regexp_count(line, F.lit(r"\S+")) >= min_words)

    sequences = computed(rows.select("doc", "tag", split.alias("lines")), written=F.filter("lines", is_written))
    sequences = staged(sequences.select(
        "doc", "tag", F.transform("written", lambda line: F.xxhash64(line)).alias("lines"),
        F.filter(F.transform("written", lambda line, at: F.when(is_long(line), at)), lambda at: at.isNotNull()).alias("long"),
    ).dropDuplicates(["doc", "tag"]), "line-ids")
    long_lines = sequences.select("doc", "tag", "lines", F.explode("long").alias("at")).select(
        "doc", "tag", "at", F.get("lines", F.col("at")).alias("name"), F.lit(1).alias("length"))
    copies = repeated_runs(sequences, min_lines).unionByName(_later_copies(long_lines))

    # Of overlapping runs, each gives only the lines that those before it leave.
    before = Window.partitionBy("doc", "tag").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    parts = (copies.select("doc", "tag", "at", end.alias("end"), F.greatest("at", F.max(end).over(before)).alias("start"))
             .where("start < end").groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("parts")))

    # Places are kept apart from lines: sets of numbers are told apart by hash, however long the document is.
    joined = computed(rows.join(parts, ["doc", "tag"], "left"), lines=split)
    joined = computed(joined, written=F.filter(F.transform("lines", lambda line, at: F.when(is_written(line), at)), lambda at: at.isNotNull()))
    joined = computed(joined, removed=F.flatten(F.transform(
        "parts", lambda part: F.slice("written", part["start"] + 1, part["end"] - part["start"]))))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    left = F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n")
    return joined.select(
        "row", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.size("written").alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
