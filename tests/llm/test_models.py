"""Learned operators: whole chains, whole pages and whole words, on small made-up rows."""

from __future__ import annotations

from itertools import product

import numpy as np

from shelfcheck.llm import language, toxicity, webpages
from tests.llm.test_operators import words


def brute_force_marginals(evidence: np.ndarray, transitions: np.ndarray) -> list[float]:
    """Message passing over one chain in plain logarithms, token by token."""
    def step(message, weights):
        return [np.logaddexp(message[0] + weights[0][s], message[1] + weights[1][s]) for s in (0, 1)]

    left, right = [[0.0, evidence[0]]], [[0.0, 0.0]]
    for e in evidence[1:]:
        clean, toxic = step(left[-1], transitions)
        left.append([clean, toxic + e])
    for e in evidence[:0:-1]:
        right.append(step([right[-1][0], right[-1][1] + e], transitions.T))
    joint = [(a[0] + b[0], a[1] + b[1]) for a, b in zip(left, reversed(right))]
    return [1 / (1 + np.exp(clean - toxic)) for clean, toxic in joint]


def test_marginals_cover_whole_chains():
    source = np.random.default_rng(2)
    evidence = np.zeros(toxicity.BUCKETS, np.float32)
    evidence[:500] = source.normal(0, 0.3, 500)
    for transitions in (np.array([[3.0, -3.0], [-3.0, 3.0]]), np.array([[0.2, -1.0], [0.5, 0.4]])):
        field = toxicity.Field(evidence, transitions, (0.0, 1.0))
        documents = [source.integers(0, 500, (n, 4)) for n in (200, 0, 1, 64, 65, 63, 128, 1000)]
        found = field.marginals(documents)
        assert [len(m) for m in found] == [len(d) for d in documents]
        for features, marginals in zip(documents, found):
            if len(features):
                assert np.allclose(marginals, brute_force_marginals(evidence[features].sum(axis=1), transitions), atol=1e-7)


def test_short_chains_equal_enumeration():
    evidence, transitions = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [0.1, 0.9]])
    weights = {s: np.exp(sum(e * y for e, y in zip(evidence, s)) + sum(transitions[a, b] for a, b in zip(s, s[1:]))) for s in product((0, 1), repeat=3)}
    expected = [sum(w for s, w in weights.items() if s[i]) / sum(weights.values()) for i in range(3)]
    assert np.allclose(toxicity.chances(np.exp(evidence)[None, :], transitions)[0][0], expected)
    assert np.allclose(brute_force_marginals(evidence, transitions), expected)


def texts_of(html: str) -> list[str]:
    return [b.text for b in webpages.blocks_of(html)]


def test_pages_lose_no_text_to_unclosed_heads_or_drawings():
    assert texts_of("<html><head><title>t</title><meta charset=x><body><p>one</p>") == ["one"]
    assert texts_of("<head><title>t</title><p>one") == texts_of("<head><script>x</script>one") == texts_of("<head><b>one</b>") == ["one"]
    assert texts_of("<head> <style>p</style> </head><p>one") == ["one"]
    assert texts_of('<p>one</p><svg/><p>two</p><svg class="a" /><p>three') == ["one", "two", "three"]
    assert texts_of("<p>one</p><svg><g/><svg/><text>no</text></svg><p>two") == ["one", "two"]


def test_all_words_of_a_block_are_read():
    long = webpages.Block(words(5, 500), ("p",))
    assert len(webpages.describe([[long]])[2]) == 500


def test_long_paragraphs_are_part_of_the_article(spark):
    page = f"<html><head><title>t</title><body><article><h1>Title</h1><p>{words(9, 900)}<p>{words(10, 40)}</article>"
    (found,) = webpages.main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).collect()
    assert found.text == f"Title\n\n{words(9, 900)}\n\n{words(10, 40)}"


def test_numerals_are_no_letters():
    assert not any(map(language.has_letter, ["½", "²", "Ⅷ", "_1 !", ""])) and all(map(language.has_letter, ["1é", "中", "ª"]))


def test_kept_rows_carry_the_language_that_the_network_finds(spark):
    rows = [("abcde abcde " * 9 + str(i), "aa") for i in range(30)] + [("vwxyz vwxyz " * 9 + str(i), "zz") for i in range(30)]
    network = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(1, "edcba abcde abcde", None), (2, "zyxwv vwxyz vwxyz", "??"), (3, "½ 12", "aa")], "lang2 int, text string, lang string")
    assert {r.lang2: r.lang for r in language.keep_identified(asked, network).collect()} == {1: "aa", 2: "zz"}
