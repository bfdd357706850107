"""URL filter: rules for known hosts, and two character language models for all others.

One model counts the urls that rules allow, the other those they block. Each
is a Markov model of variable order: a character is predicted from the longest
run before it that was seen, smoothed by all shorter ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import staged

ALLOW, BLOCK = "allow", "block"
START, END = "\u0002", "\u0003"
ORDER = 6  # characters in a gram: the predicted one and up to five before it
COMMON = 1 / 20_000  # grams above this share of all grams number 20,000 at most and are joined by broadcast


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def with_parts(pages: DataFrame) -> DataFrame:
    """Add the url's host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path")]
    return pages.select(*kept, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))


def matched(rules: list[Rule], answer) -> Column:
    """``answer(rule)`` of the longest rule that fits: its host or a subdomain, and a path that starts with the rule's."""
    host, found = F.col("host"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(answer(rule))).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """All runs of ORDER characters, so that each character of the text and its end is predicted once."""
    padded = F.concat(F.lit(START * (ORDER - 1)), text, F.lit(END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER}}}))"), F.lit(1))


def _evidence(grams: DataFrame) -> DataFrame:
    """Per gram, how much likelier (natural logarithm) its last character is in an allowed url than in a blocked one.

    ``grams`` has a row per gram with its counts. Shorter grams are summed from
    longer ones; then each order refines the one below (Witten-Bell smoothing).
    Every join meets at most one row per character on either side.
    """
    levels = [grams]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(*[F.sum(v).alias(v) for v in (ALLOW, BLOCK)]))
    below = None
    for level in reversed(levels):
        context = F.expr("left(gram, length(gram) - 1)")
        totals = level.groupBy(context.alias("context")).agg(
            *[F.struct(F.sum(v).alias("n"), F.count_if(F.col(v) > 0).alias("kinds")).alias(f"{v}_seen") for v in (ALLOW, BLOCK)])
        level = level.withColumn("context", context).join(totals, "context").withColumn("shorter", F.expr("substring(gram, 2)"))
        if below is None:
            level = level.select("*", *[F.lit(1 / 65536).alias(f"{v}_p") for v in (ALLOW, BLOCK)])
        else:
            level = level.join(below, "shorter")
        smoothed = [
            F.when(F.col(f"{v}_seen.n") == 0, F.col(f"{v}_p")).otherwise(
                (F.col(v) + F.col(f"{v}_seen.kinds") * F.col(f"{v}_p")) / (F.col(f"{v}_seen.n") + F.col(f"{v}_seen.kinds"))).alias(f"{v}_p")
            for v in (ALLOW, BLOCK)]
        below = level.select(F.col("gram").alias("shorter"), *smoothed)
    return below.select(F.col("shorter").alias("gram"), F.ln(F.col(f"{ALLOW}_p") / F.col(f"{BLOCK}_p")).alias("evidence"))


def _scores(texts: DataFrame) -> DataFrame:
    """Mean evidence per character of each different text, from the texts labelled allow or block and not ``held``."""
    teaches = ~F.col("held")
    occurring = texts.select("text", "label", "held", F.explode(_grams(F.col("text"))).alias("gram"))
    grams = staged(occurring.groupBy("gram").agg(
        F.count("*").alias("n"), *[F.count_if(teaches & (F.col("label") == v)).alias(v) for v in (ALLOW, BLOCK)]), "grams")
    evidence = staged(_evidence(grams.drop("n")).join(grams.select("gram", "n"), "gram"), "evidence")
    total = evidence.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > total * COMMON
    known = occurring.select("text", "gram").join(F.broadcast(evidence.where(frequent).select("gram", "evidence")), "gram", "left")
    rare = known.where("evidence is null").groupBy("text", "gram").agg(F.count("*").alias("times")).join(
        evidence.where(~frequent).select("gram", "evidence"), "gram").select("text", (F.col("evidence") * F.col("times")).alias("evidence"))
    summed = known.where("evidence is not null").select("text", "evidence").union(rare).groupBy("text").agg(F.sum("evidence").alias("evidence"))
    return summed.select("text", (F.col("evidence") / (F.length("text") + 1)).alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that parts held-out allowed and blocked urls with the least mean of both error rates.

    It lies midway between the scores on its two sides.
    Scores are counted in steps of 0.01, so the driver reads a few thousand
    rows at most. Without examples of both kinds the threshold is 0.
    """
    steps = (scored.where("held and label is not null").groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(*[F.count_if(F.col("label") == v).alias(v) for v in (ALLOW, BLOCK)]).orderBy("step").collect())
    allowed, blocked = sum(s[ALLOW] for s in steps), sum(s[BLOCK] for s in steps)
    if not allowed or not blocked:
        return 0.0
    best, threshold, lost, caught, before = 1.0, 0.0, 0, 0, steps[0].step
    for s in steps:
        error = (lost / allowed + 1 - caught / blocked) / 2
        if error < best:
            best, threshold = error, (before + 1 + s.step) / 200
        lost, caught, before = lost + s[ALLOW], caught + s[BLOCK], s.step
    return threshold


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge each row's ``url``: by the longest rule that fits, else by the language models.

    Adds host, path, rule (null without one), score and verdict; columns of
    those names are replaced. The models read every different host and path
    that a rule judges, but for a fifth that calibrates the threshold. A null or
    odd url has an empty host and path, which the models judge like any other.
    If rules allow or block nothing, the models know no difference and allow.
    """
    parts = with_parts(pages)
    kept = [c for c in parts.columns if c.lower() not in ("rule", "verdict", "score")]
    text = F.concat("host", "path")
    judged = parts.select(*[F.col(f"`{c}`") for c in kept], matched(rules, lambda r: r.host + r.path).alias("rule"),
                          matched(rules, lambda r: r.verdict).alias("verdict"), F.struct(text.alias("text")).alias("_key"))
    texts = judged.select("_key.text", F.col("verdict").alias("label"), (F.pmod(F.xxhash64("_key.text"), F.lit(5)) == 0).alias("held"))
    texts = staged(texts.groupBy("text", "held").agg(F.min("label").alias("label")), "urls")
    scored = staged(_scores(texts).join(texts, "text"), "scores")
    verdict = F.when(F.col("score") >= _threshold(scored), F.lit(ALLOW)).otherwise(F.lit(BLOCK))
    answers = scored.select(F.struct("text").alias("_key"), "score", verdict.alias("_verdict"))
    return judged.join(answers, "_key").select(
        *[F.col(f"`{c}`") for c in kept], "rule", "score", F.coalesce("verdict", "_verdict").alias("verdict"))
