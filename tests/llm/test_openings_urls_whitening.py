"""Conversation tries, url verdicts and whitened embeddings against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfcheck.llm import conversations, urls, whitening

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def brute_force_trie(chats: dict) -> dict:
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    nodes = {}
    for path, convs in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(path))
        nodes[(min(convs), len(path))] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in subtree),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in subtree) for p in subtree),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in subtree if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def test_trie_equals_brute_force(spark):
    source = random.Random(5)
    chats = {c: [(source.choice(["user", "bot"]), source.choice(["", "hi there", "a b  c"])) for _ in range(source.randint(1, 5))]
             for c in source.sample(range(5000), 90)}
    chats |= {c: [("user", "same opening words"), ("bot", "same")] for c in range(6000, 7500)}
    rows = [(c, t, role, text or None, "clash") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    source.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS)
    found = conversations.prefix_trie(conversations.signatures(table)).collect()
    expected = brute_force_trie(chats)
    assert len(found) == len(expected)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == expected


def test_trie_of_turnless_and_no_conversations(spark):
    table = spark.createDataFrame([(3, None, None, None, None), (3, 0, "user", "x", None), (None, 1, "user", "y", None)], TURNS)
    signed = conversations.signatures(table)
    assert conversations.prefix_trie(signed.limit(0)).count() == 0
    turnless = signed.selectExpr("conv_id", "slice(turns, 1, 0) turns")
    (root,) = conversations.prefix_trie(turnless).collect()
    assert (root.depth, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (0, 2, 0, 1, 0)
    assert {r.depth: r.n_convs for r in conversations.prefix_trie(signed).collect() if r.conv_id == 3} == {0: 2, 1: 1, 2: 1}


def test_whitening_equals_a_full_decomposition(spark):
    source = np.random.default_rng(3)
    x = np.floor(source.standard_normal((400, 40)) @ np.diag(np.linspace(9, 3, 40)) * 8).astype(np.int64) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(1000 + i, x[0].tolist(), None) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, whitened string")
    model = whitening.fit(table, "x", components=6)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert model.n == len(distinct) and model.sums == distinct.sum(0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.values, values[::-1][:6], rtol=1e-12) and math.isclose(model.total, values.sum(), rel_tol=1e-12)
    axes = axes[:, ::-1][:, :6]
    axes = axes * np.sign((axes * model.axes).sum(0))
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, "x", model).collect()}
    assert len(found) == 600
    expected = (x - distinct.mean(0)) @ axes / np.sqrt(values[::-1][:6])
    assert np.allclose([found[i] for i in range(400)], expected, atol=1e-8)


def test_whitening_of_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [None, 1.0]), (2, None), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [3.0, 2.0]), (6, [3.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    kept = table.where(whitening.usable("v"))
    assert sorted(r.vec_id for r in kept.collect()) == [0, 5, 6]
    model = whitening.fit(kept, "v")
    assert (model.n, len(model.values)) == (2, 1)
    assert sorted(round(abs(r.whitened[0]), 9) for r in whitening.whiten(kept, "v", model).collect()) == [1, 1, 1]
    assert whitening.fit(kept.limit(0), "v") is None
    with pytest.raises(ValueError):
        whitening.fit(kept.union(spark.createDataFrame([(7, [1.0])], table.schema)), "v")


RULES = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("allow", "org", "/fr/")]


def test_rules_and_url_parts(spark):
    cases = {
        "HTTP://A.Example.NET/en/X?q=/de/": ("a.example.net", "/en/X", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net": ("example.net", "", None, None),
        "x://net/?a": ("net", "/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://Ä.org#/fr/": ("Ä.org", "", None, None),
        "http://b.org/fr/\nz#t": ("b.org", "/fr/\nz", "org/fr/", "allow"),
        "example.org/fr/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    table = spark.createDataFrame([(u, 1) for u in cases], "url string, score int")
    found = {r.url: r for r in urls.judge_urls(table, RULES).collect()}
    assert len(found) == len(cases)
    for url, (host, path, rule, verdict) in cases.items():
        r = found[url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.judge_urls(table.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge_urls(table, []).collect()} == {"allow"}


def brute_force_score(text: str, allowed: list, blocked: list) -> float:
    """Mean log ratio of two Witten-Bell models that are read off plain counters."""
    def probabilities(examples):
        counts = Counter()
        for example in examples:
            padded = "\2" * 5 + example + "\3"
            for end in range(6, len(padded) + 1):
                for length in range(1, 7):
                    counts[(length, padded[end - length:end])] += 1

        def p(gram):
            below = p(gram[1:]) if len(gram) > 1 else 1 / 65536
            after = [n for (length, g), n in counts.items() if length == len(gram) and g[:-1] == gram[:-1]]
            return (counts[(len(gram), gram)] + len(after) * below) / (sum(after) + len(after)) if after else below
        return p

    good, bad = probabilities(allowed), probabilities(blocked)
    padded = "\2" * 5 + text + "\3"
    grams = [padded[i:i + 6] for i in range(len(padded) - 5)]
    return sum(math.log(good(g) / bad(g)) for g in grams) / len(grams)


def test_language_models_equal_plain_counters(spark):
    texts = [("aab.org/x", "allow", False), ("aac.org/x\U0001F600y", "allow", False), ("zz.net/q", "block", False), ("zzz.net/qq", "block", False),
             ("aad.org/", None, False), ("", None, False), ("zzq.net/", "block", True)]
    found = {r.text: r.score for r in urls._scores(spark.createDataFrame(texts, "text string, label string, held boolean")).collect()}
    allowed, blocked = [t for t, label, held in texts if label == "allow"], [t for t, label, held in texts if label == "block" and not held]
    assert len(found) == len(texts)
    for text, score in found.items():
        assert math.isclose(score, brute_force_score(text, allowed, blocked), rel_tol=1e-9, abs_tol=1e-12), text


def test_language_models_tell_unjudged_hosts_apart(spark):
    source = random.Random(1)
    name = lambda letters: "".join(source.choices(letters, k=12))
    rows = [(f"http://{name('abcd')}.org/fr/{i}",) for i in range(150)] + [(f"http://{name('wxyz')}.net/{i}",) for i in range(150)]
    rows += [(f"http://{name('abcd')}.com/{i}",) for i in range(30)] + [(f"http://{name('wxyz')}.com/{i}",) for i in range(30)] + rows[:1] * 400
    found = urls.judge_urls(spark.createDataFrame(rows, "url string"), RULES).collect()
    assert len(found) == len(rows)
    unjudged = [(r.host[0] in "abcd", r.verdict == "allow") for r in found if r.rule is None]
    assert len(unjudged) == 60 and sum(a == b for a, b in unjudged) >= 57


def test_a_very_long_conversation_needs_no_job_per_turn(spark):
    rows = [(c, t, "user", f"turn {t if t < 2 else (c, t)}", None) for c in (1, 2) for t in range(3000)]
    found = conversations.prefix_trie(conversations.signatures(spark.createDataFrame(rows, TURNS)))
    assert found.groupBy("n_convs").count().orderBy("n_convs").collect() == [(1, 5996), (2, 3)]
