"""Corpus operators against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from itertools import combinations

import numpy as np
import pytest

from shelfcheck.llm import counts, decontaminate, exact, language, lines, packing, repeats, simhash, toxicity, webpages
from shelfcheck.llm.tokens import Encoder, spliced

SCHEMA = "doc_id long, text string, score string, n int"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def words(seed: int, n: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefgh", k=source.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage = words(1, 70)
    texts = [words(2, 90) + " " + passage, passage + "\n" + words(3, 20), words(4, 30), words(4, 30), "", None, " \t", "x" * 3000,
             words(4, 30).replace(" ", "  "), "l one\nl two\n\nl three", "start\nl one\nl two\nl three\nend"]
    return [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None), (2, words(4, 30), "clash", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bits", [repeats.FILTER_BITS, 7])
def test_repeated_passages(docs, rows, bits, monkeypatch):
    monkeypatch.setattr(repeats, "FILTER_BITS", bits)  # with 7, the bitmaps are all but full
    first, expected = {}, {}
    split = [(2**63 - 1 if i is None else i, (t or "").split()) for i, t, *_ in rows]
    for i, w in sorted(split):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, w in split:
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeats.remove_repeats(docs).collect()
    assert len(found) == len(rows) and expected[1][1] == 70
    for r in found:
        assert (r.n_words, r.n_removed, r.kept_sha256) == expected[2**63 - 1 if r.doc_id is None else r.doc_id]


def test_exact_duplicates(docs, rows):
    found = exact.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found if r.doc_id in (2, 3, 4, 5, 8)} == {
        (2, 2, 4), (3, 2, 4), (8, 2, 4), (4, 4, 2), (5, 4, 2)}
    assert sum(r.kept for r in found if r.keep_id == 2) == 1


def test_repeated_lines(docs):
    found = {r.row.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert found[9].text == "l one\nl two\n\nl three" and found[9].n_removed == 0
    assert found[10].text == "start\nend" and found[10].n_removed == 3
    assert found[5].text is None and found[10].row.score == "clash"


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_repeated_lines_equal_brute_force(spark, min_lines):
    source = random.Random(min_lines)
    texts = ["\n".join(source.choices(["a", "b", "c", "d", "", "  "], k=source.randint(0, 12))) for _ in range(60)]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        every = text.split("\n")
        written = [i for i, line in enumerate(every) if line.strip()]
        gone = set()
        for k in range(len(written) - min_lines + 1):
            run = tuple(every[i] for i in written[k:k + min_lines])
            gone |= set(written[k:k + min_lines]) if run in seen else set()
            seen.add(run)
        expected[doc] = ("\n".join(line for i, line in enumerate(every) if i not in gone), len(gone))
    found = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_lines)
    assert {r.row.doc_id: (r.text, r.n_removed) for r in found.collect()} == expected


def test_a_long_line_counts_as_a_run(spark):
    long, short = words(11, 50), words(12, 49)
    texts = [f"a\n{long}\nb\n{short}\nc", f"d\n{long}\ne\n{short}\nf", long, short, f"{long}\n{long}"]
    found = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.row.doc_id: (r.text, r.n_removed) for r in found.collect()} == {
        0: (texts[0], 0), 1: (f"d\ne\n{short}\nf", 1), 2: ("", 1), 3: (short, 0), 4: ("", 2)}


def test_runs_have_their_full_length(spark):
    """Every run is as long as the longest match with an earlier place, and begins where that match does."""
    source = random.Random(5)
    texts = [source.choices(range(3), k=source.randint(0, 40)) for _ in range(25)]
    texts += [list(range(100, 137)), [7, *range(100, 137), 8], [9, *range(103, 120)]]
    places = [(doc, at) for doc, text in enumerate(texts) for at in range(len(text))]

    def match(a, b):
        return next((n for n, (x, y) in enumerate(zip(texts[a[0]][a[1]:], texts[b[0]][b[1]:])) if x != y),
                    min(len(texts[a[0]]) - a[1], len(texts[b[0]]) - b[1]))

    longest = {p: max((match(p, q) for q in places[:i]), default=0) for i, p in enumerate(places)}
    rows = [(doc, 0, text) for doc, text in enumerate(texts)]
    found = {}
    for r in lines.repeated_runs(spark.createDataFrame(rows, "doc long, tag long, lines array<long>"), 2).collect():
        assert match((r.doc, r.at), (r["first"].doc, r["first"].at)) >= r.length
        found[r.doc, r.at] = max(r.length, found.get((r.doc, r.at), 0))
    assert all(longest[p] == n for p, n in found.items())
    starts = {p for p in places if longest[p] > 1 and longest.get((p[0], p[1] - 1), 0) <= longest[p]}
    assert starts <= set(found) and found[26, 1] == 37 and found[27, 1] == 17


def test_one_line_repeated_through_a_long_document(spark):
    found = lines.remove_repeated_lines(spark.createDataFrame([(1, "\n".join(["same"] * 5_000))], "doc_id long, text string"))
    assert [(r.text, r.n_removed) for r in found.collect()] == [("same", 4_999)]


def test_repeated_lines_of_a_very_long_document(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    found = lines.remove_repeated_lines(spark.createDataFrame([(1, text), (2, text + "\nown")], "doc_id long, text string"))
    assert {(r.row.doc_id, r.n_removed) for r in found.collect()} == {(1, 0), (2, 60_000)}


def test_near_duplicates(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[3] == groups[8] == 2 and groups[4] == groups[5] == groups[6] == 4
    assert {r.fingerprint for r in found if r.doc_id == 4} == {"0" * 16}


def test_firsts_of_rows_without_or_with_the_same_id(spark):
    text = [words(300 + i, 40) for i in range(6)]
    rows = [(1, text[0]), (None, text[0].upper()), (None, text[1]), (7, text[2]), (7, text[0]), (None, text[3]), (None, text[3].upper()),
            (None, text[4]), (None, text[4]), (8, text[5]), (8, text[5])]
    found = simhash.keep_firsts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in found) == sorted(
        [(1, text[0]), (0, text[1]), (7, text[2]), (0, text[3]), (0, text[4]), (8, text[5])])


def test_posting_masks_meet_every_near_pair():
    masks, source = simhash.posting_masks(3), random.Random(3)
    for _ in range(2000):
        flips = sum(1 << b for b in source.sample(range(64), 3))
        assert any(not flips & m for m in masks)


def test_benchmark_leaks(spark, docs):
    item = words(5, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    more = spark.createDataFrame([(100, words(6, 40) + " " + " ".join(changed) + " " + words(7, 9), None, None)], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontaminate.label_leaks(docs.union(more), benchmark).collect()
    assert {r.row.doc_id: r["items"] for r in found if r["items"]} == {100: [7]} and len(found) == docs.count() + 1


def test_benchmark_leaks_equal_brute_force_where_texts_start_or_end_inside_an_item(spark):
    items = {n: words(300 + n, n).split() for n in (2, 9, 13, 20, 40)}
    texts = {}
    for item in items.values():
        for start in range(0, len(item), 3):
            for end in range(start + 1, len(item) + 1, 4):
                texts[len(texts)] = item[start:end] + ["after"] * (start % 2)

    def holds(text, item):
        size = min(13, len(item))
        return any(sum(a == b for a, b in zip(text[i:i + size], item[k:k + size])) >= math.ceil(size * 0.8)
                   for k in range(len(item) - size + 1) for i in range(len(text))) or any(
            sum(0 <= i + shift < len(text) and text[i + shift] == item[i] for i in range(k, k + size)) >= math.ceil(size * 0.8)
            for k in range(len(item) - size + 1) for shift in range(-len(item), 0))

    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in texts.items()], "doc_id long, text string")
    found = decontaminate.label_leaks(docs, benchmark, columns="doc_id").collect()
    assert {r.row.doc_id: r["items"] for r in found} == {d: [n for n, item in items.items() if holds(t, item)] for d, t in texts.items()}


def test_masks_meet_every_accepted_passage():
    for size in range(1, 14):
        replaced = size - math.ceil(size * 0.8)
        spans = [{at + place for place in mask} for mask in decontaminate.masks_for(size, 0.8) for at in range(size - mask[-1])]
        for gone in combinations(range(size), replaced):
            assert any(span.isdisjoint(gone) for span in spans), (size, gone)


def test_benchmark_leaks_of_short_items(spark):
    items = {size: words(200 + size, size).split() for size in (3, 5, 8, 10, 12, 13)}
    texts, expected = [], {}
    for size, item in items.items():
        replaced = size - math.ceil(size * 0.8)
        for more in (0, 1):
            for gone in combinations(range(size), replaced + more):
                expected[len(texts)] = [] if more else [size]
                texts.append((len(texts), " ".join(["before", *("other" if i in gone else w for i, w in enumerate(item)), "after"])))
    benchmark = spark.createDataFrame([*((size, " ".join(item)) for size, item in items.items()), (99, " -- ")], "item_id long, text string")
    found = decontaminate.label_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {r.row.doc_id: r["items"] for r in found} == expected


def test_best_fit_fills_every_bin_without_overlap():
    counts_ = {int(k): int(v) for k, v in zip(*np.unique(np.random.default_rng(1).integers(1, 65, 3000), return_counts=True))}
    bins: dict[int, list] = {}
    steps = packing.best_fit(counts_, 64)
    for length in counts_:
        own = sorted(s for s in steps if s[0] == length)
        for (_, start, first, each, offset), end in zip(own, [s[1] for s in own[1:]] + [counts_[length]]):
            for j in range(end - start):
                bins.setdefault(first + j // each, []).append((offset + j % each * length, length))
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= 1.02 * sum(k * v for k, v in counts_.items()) / 64 + 1


@needs_vocabulary
def test_tokens_match_the_library(docs, rows):
    encoder = Encoder(VOCABULARY)
    odd = ["a  b", "a   b ", " x\n  y", "it's <|endoftext|> it", "é ß  \n\n z", words(8, 400), "tail  ", "\n \n a"]
    for text in odd:
        assert encoder.encode(text).tolist() == encoder.library.encode(text).tolist()
        assert spliced(encoder.library.offsets, text, 50, 8).tolist() == encoder.library.encode(text).tolist()
    found = counts.token_counts(docs, VOCABULARY).collect()
    assert sorted(r.n_tokens for r in found) == sorted(len(encoder.library.encode(t or "")) for _, t, *_ in rows)
    packed = packing.pack(docs, VOCABULARY).collect()
    assert sum(r.length for r in packed) == sum(r.n_tokens + 1 for r in found)


def test_languages_and_toxicity_learn_from_labels(spark):
    # Made-up languages; the slur "grumfk" is made up as well.
    source = random.Random(1)
    text = lambda letters, extra="": " ".join(["".join(source.choices(letters, k=5)) for _ in range(60)] + [extra] * 3)
    labelled = spark.createDataFrame([(text("abcde"), "aa") for _ in range(40)] + [(text("vwxyz"), "zz") for _ in range(40)], "text string, lang string")
    asked = spark.createDataFrame([(1, text("abcde")), (2, text("vwxyz")), (3, None), (4, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(asked, language.fit(labelled)).collect()}
    assert found == {1: "aa", 2: "zz", 3: "und", 4: "und"}
    assert language.identify(asked, language.fit(labelled.limit(0))).where("lang_pred != 'und'").count() == 0

    marked = spark.createDataFrame([(text("abcdefgh", "grumfk" * (i % 2)), i % 2) for i in range(120)], "text string, toxic int")
    asked = spark.createDataFrame([(1, text("abcdefgh")), (2, "ab " + text("abcdefgh", "grumfk")), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in toxicity.score_toxicity(asked, toxicity.fit(marked)).collect()}
    assert scores[2].score >= 0.7 > max(scores[1].score, scores[3].score) and scores[2].spans


def test_texts_with_letters_stay_without_known_languages(spark):
    asked = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    assert language.fit(asked) is None
    assert [r.doc_id for r in language.keep_identified(asked, None).collect()] == [1]


def test_copies_leave_the_language_sample_whole(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language, "train", lambda texts, labels: drawn.extend(texts))
    rows = [(words(400 + i, 5), "aa") for i in range(40)] + [("copied text", "aa")] * 20_000
    language.fit(spark.createDataFrame(rows, "text string, lang string"), sample=30)
    assert len(drawn) == len(set(drawn)) == 30


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">Blog</a></li></ul></nav>'
            f'<article><h1>Fish &amp; chips</h1><p>{words(9, 40)}<br>more<p>{words(10, 30)}</article>'
            '<div class="comments"><p>Nice post</p></div><footer>&copy; us</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in webpages.main_text(pages).collect()}
    assert found == {1: f"Fish & chips\n\n{words(9, 40)} more\n\n{words(10, 30)}", 2: "", 3: ""}


@needs_vocabulary
def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([(7, words(5, 30))], "item_id long, text string")
    results = [
        repeats.remove_repeats(none), exact.exact_duplicates(none), lines.remove_repeated_lines(none),
        simhash.near_duplicates(none), simhash.keep_firsts(none), decontaminate.label_leaks(none, benchmark),
        counts.token_counts(none, VOCABULARY), packing.pack(none, VOCABULARY), language.identify(none, None),
        toxicity.score_toxicity(none, None), webpages.main_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_an_empty_benchmark_marks_nothing(spark, docs):
    found = decontaminate.label_leaks(docs, spark.createDataFrame([], "item_id long, text string"))
    assert found.count() == docs.count() == found.where("size(items) = 0").count()


def test_near_duplicate_fingerprints_equal_brute_force(spark):
    import xxhash

    base = words(70, 120).split()
    texts = [" ".join(base), " ".join(base[:119]), " ".join(base).upper(), " ".join(base[:60] + base[61:]), "One", "one", "a b", "", None, "\t"]
    texts += [words(700 + i, 3) for i in range(40)]
    prints = []
    for text in texts:
        own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table, width=3, max_bits=3).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_exact_duplicates_equal_brute_force(docs, rows):
    import re

    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, *_ in rows]
    order = lambda i: 2**63 - 1 if i is None else i
    expected = sorted(((order(i), min((j for j, u in plain if u == t), key=order), sum(u == t for _, u in plain), hashlib.sha256(t.encode()).hexdigest())
                       for i, t in plain), key=str)
    found = sorted(((order(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in exact.exact_duplicates(docs).collect()), key=str)
    assert found == expected


@needs_vocabulary
def test_packed_pieces_hold_the_library_ids(docs, rows):
    import zlib

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows if i not in (None, 2)}
    packed = packing.pack(docs, VOCABULARY, capacity=64, end_id=2).collect()
    for doc, own in ids.items():
        pieces = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and sum(r.length for r in pieces) == len(own)
        assert len(pieces) == -(-len(own) // 64) and all(r.length == 64 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(own[r.start:r.start + r.length], "<u4").tobytes())
    for sequence in {r.sequence_id for r in packed}:
        own = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 64
