"""Extracts the main text of web pages with a recurrent block labeller.

A page is read as a sequence of text blocks. Each block is described by hashed
vectors of its tag path (tags, classes, ids) and of its words, and by a few
measures. A bidirectional LSTM reads the whole sequence and tells for each
block whether it belongs to the article.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import slices
from shelfcheck.llm.layouts import labelled_pages

#: Tags that stay inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never shown as text.
HIDDEN = frozenset("head noscript script style template title textarea select option button svg iframe object".split())
#: Tags whose content is text up to their end tag.
RAW = frozenset("script style textarea title".split())
#: Tags that may stand in a head; any other, like any text, ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Tags that end an open tag of the same group.
CLOSES = {t: frozenset(g) for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th")) for t in g}

PATHS, WORDS, WIDTH, HIDDEN_UNITS = 4096, 1024, 16, 16
#: A comment, a declaration, or a tag with its name and attributes; an unfinished one runs to the end.
_MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAMES = re.compile(r"[a-z]+")
#: An attribute value without quotes at the end of a tag; a slash there is part of it.
_BARE_VALUE = re.compile(r"""=\s*[^\s"'>]+\Z""")


@lru_cache(maxsize=100_000)
def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    links: int = 0


class Blocks:
    """Collects the text blocks of a page in order, each with the names on its tag path."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.links = self.hidden = self.in_link = 0

    def read(self, html: str) -> None:
        at = 0
        while match := _MARKUP.search(html, at):
            if match.start() > at:
                self.text(html[at:match.start()])
            at = match.end()
            end, tag, attributes = match.group(1, 2, 3)
            if tag is None:
                continue
            tag = tag.lower()
            if end:
                self.close(tag)
            else:
                self.open(tag, attributes)
                if tag in RAW:
                    closing = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                    at = closing.start() if closing else len(html)
        self.text(html[at:])
        self.flush()

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, tuple(n for _, names in self.stack for n in names), self.links))
            self.parts, self.links = [], 0

    def end_head(self) -> None:
        """Leave a head that has no end tag."""
        if self.stack and self.stack[-1][0] == "head":
            self.cut(len(self.stack) - 1)

    def open(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        drawn = attributes.endswith("/") and (tag == "svg" or any(t == "svg" for t, _ in self.stack))
        if drawn and not _BARE_VALUE.search(attributes):
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            return
        if tag == "br":
            self.parts.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        if self.stack and (self.stack[-1][0] == "p" or self.stack[-1][0] in CLOSES.get(tag, ())):
            self.cut(len(self.stack) - 1)
        names = [tag]
        if attributes:
            names += ["." + n for value in _NAMED.findall(attributes) for n in _NAMES.findall(value.lower())]
        self.stack.append((tag, tuple(names)))
        self.hidden += tag in HIDDEN

    def cut(self, keep: int) -> None:
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.stack[keep:])
        del self.stack[keep:]

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in INLINE or tag in VOID:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self.flush()
                self.cut(i)
                return

    def text(self, data: str) -> None:
        if self.hidden and data.strip():
            self.end_head()
        if data and not self.hidden:
            self.parts.append(unescape(data) if "&" in data else data)
            if self.in_link:
                self.links += len(data)


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page; an unfinished page is read as far as it goes."""
    reader = Blocks()
    reader.read(html)
    return reader.blocks


def _measures(block: Block) -> list[float]:
    n = len(block.text)
    return [np.log1p(n) / 6, block.links / n, sum(map(block.text.count, ".,;:!?")) / n * 10, 1.0]


def describe(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flat slots of path names and of words with their block numbers, and each block's measures."""
    blocks = [b for page in pages for b in page]
    paths = [[_slot(n, PATHS) for n in b.path] for b in blocks]
    words = [[hash_word % WORDS for hash_word in map(zlib.crc32, b.text.lower().encode().split())] for b in blocks]
    number = np.arange(len(blocks))
    return (np.array([s for p in paths for s in p], dtype=np.int64), np.repeat(number, [len(p) for p in paths]),
            np.array([s for w in words for s in w], dtype=np.int64), np.repeat(number, [len(w) for w in words]),
            np.array([_measures(b) for b in blocks], dtype=np.float32).reshape(-1, 4))


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


@dataclass
class Labeller:
    """A bidirectional LSTM over hashed block vectors."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, rng: np.random.Generator) -> Labeller:
        size, h = 2 * WIDTH + 4, HIDDEN_UNITS
        shapes = {"paths": (PATHS, WIDTH), "words": (WORDS, WIDTH), "out": (2 * h, 1), "bias": (1,)}
        for way in "fb":
            shapes |= {way + "x": (size, 4 * h), way + "h": (h, 4 * h), way + "c": (4 * h,)}
        return cls({k: (rng.normal(0, 0.3, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()})

    def inputs(self, described) -> np.ndarray:
        path, path_block, word, word_block, measures = described
        x = np.zeros((len(measures), 2 * WIDTH + 4), dtype=np.float32)
        x[:, 2 * WIDTH:] = measures
        for slots, numbers, table, at in ((path, path_block, "paths", 0), (word, word_block, "words", WIDTH)):
            if len(slots):
                starts = np.flatnonzero(np.diff(numbers, prepend=-1))
                sums = np.add.reduceat(self.weights[table][slots], starts)
                x[numbers[starts], at:at + WIDTH] = sums / np.diff(np.append(starts, len(numbers)))[:, None]
        return x

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """One direction over x (time, pages, size); steps keep what training needs."""
        w, h = self.weights, HIDDEN_UNITS
        gates = x @ w[way + "x"] + w[way + "c"]
        state = cell = np.zeros((x.shape[1], h), dtype=np.float32)
        states, steps = np.empty((*x.shape[:2], h), dtype=np.float32), []
        for t in range(len(x)):
            z = gates[t] + state @ w[way + "h"]
            i, f, o, g = _sigmoid(z[:, :h]), _sigmoid(z[:, h:2 * h] + 1), _sigmoid(z[:, 2 * h:3 * h]), np.tanh(z[:, 3 * h:])
            before, cell = cell, f * cell + i * g
            steps.append((i, f, o, g, before, cell, state))
            state = states[t] = o * np.tanh(cell)
        return states, steps

    @staticmethod
    def reversal(lengths: np.ndarray, longest: int) -> np.ndarray:
        """For each page, its blocks' positions in reverse order; padding stays at the end."""
        t = np.arange(longest)[:, None]
        return np.where(t < lengths, lengths - 1 - t, t)

    def chances(self, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        back = self.reversal(lengths, len(x))
        pages = np.arange(x.shape[1])
        forward, steps = self._run(x, "f")
        behind, steps_back = self._run(x[back, pages], "b")
        states = np.concatenate([forward, behind[back, pages]], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])[:, :, 0], (states, steps, steps_back, back, pages)

    def _back(self, x, way, steps, error) -> tuple[np.ndarray, dict]:
        """Gradients of one direction, from the last step to the first."""
        w, h = self.weights, HIDDEN_UNITS
        dz = np.zeros((*x.shape[:2], 4 * h), dtype=np.float32)
        later = cell_error = np.zeros((x.shape[1], h), dtype=np.float32)
        grads = {way + "h": np.zeros_like(w[way + "h"])}
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, cell, state = steps[t]
            d, squashed = error[t] + later, np.tanh(cell)
            c = cell_error + d * o * (1 - squashed ** 2)
            dz[t] = np.concatenate([c * g * i * (1 - i), c * before * f * (1 - f), d * squashed * o * (1 - o), c * i * (1 - g ** 2)], axis=1)
            later, cell_error = dz[t] @ w[way + "h"].T, c * f
            grads[way + "h"] += state.T @ dz[t]
        flat = dz.reshape(-1, 4 * h)
        grads |= {way + "x": x.reshape(-1, x.shape[2]).T @ flat, way + "c": flat.sum(axis=0)}
        return dz @ w[way + "x"].T, grads

    def gradients(self, described, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the cross-entropy over the blocks of a few pages."""
        flat = self.inputs(described)
        x, t, page = padded(flat, lengths)
        chance, (states, steps, steps_back, back, pages) = self.chances(x, lengths)
        error = np.zeros_like(chance)
        error[t, page] = (chance[t, page] - labels) / len(labels)
        d = error[:, :, None] * self.weights["out"][:, 0]
        grads = {"out": np.einsum("tph,tp->h", states, error)[:, None], "bias": error.sum(keepdims=True)[0]}
        dx, more = self._back(x, "f", steps, d[:, :, :HIDDEN_UNITS])
        grads |= more
        dx_back, more = self._back(x[back, pages], "b", steps_back, d[back, pages][:, :, HIDDEN_UNITS:])
        grads |= more
        dx = (dx + dx_back[back, pages])[t, page]
        path, path_block, word, word_block, _ = described
        for slots, numbers, table, at in ((path, path_block, "paths", 0), (word, word_block, "words", WIDTH)):
            grads[table] = np.zeros_like(self.weights[table])
            scale = np.bincount(numbers, minlength=len(dx))[numbers]
            np.add.at(grads[table], slots, dx[numbers, at:at + WIDTH] / scale[:, None])
        return grads

    def label(self, pages: list[list[Block]], most: int = 4096) -> list[np.ndarray]:
        """Whether each block belongs to the article; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            n = max(1, most // len(pages[order[-1]]))
            own, order = order[-n:], order[:-n]
            lengths = np.array([len(pages[i]) for i in own])
            x, t, page = padded(self.inputs(describe([pages[i] for i in own])), lengths)
            chosen = self.chances(x, lengths)[0][t, page] >= 0.5
            for i, part in zip(own, np.split(chosen, np.cumsum(lengths)[:-1])):
                out[i] = part
        return out


def padded(flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block vectors as (time, page, size), and each block's time and page."""
    page = np.repeat(np.arange(len(lengths)), lengths)
    t = np.arange(len(page)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x = np.zeros((int(lengths.max()), len(lengths), flat.shape[1]), dtype=np.float32)
    x[t, page] = flat
    return x, t, page


@lru_cache(maxsize=1)
def trained(pages: int = 600, epochs: int = 8, batch: int = 20, rate: float = 0.01) -> Labeller:
    """The labeller, fitted with Adam on pages in common layouts whose blocks are labelled."""
    rng = np.random.default_rng(5)
    model = Labeller.new(rng)
    examples = []
    for html, article in labelled_pages(pages, seed=5):
        blocks = blocks_of(html)
        examples.append((blocks, np.array([b.text in article for b in blocks], dtype=np.float32)))
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for _ in range(epochs):
        for own in np.array_split(rng.permutation(len(examples)), len(examples) // batch):
            step += 1
            part = [examples[i] for i in own]
            grads = model.gradients(describe([b for b, _ in part]), np.array([len(b) for b, _ in part]),
                                    np.concatenate([y for _, y in part]))
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                model.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars. Text is that of the blocks labelled
    as article, in page order and joined by an empty line; character references
    are decoded and white space inside a block is one space. A page that is
    null, empty or without article has an empty text. Other columns are
    ignored; repeated rows are each read.
    """
    model = trained()

    def extracted(batches):
        for batch in slices(batches, "html", 1 << 20):
            found = [blocks_of(h) for h in batch.column("html").to_pylist()]
            texts = ["\n\n".join(b.text for b, is_article in zip(blocks, own) if is_article)
                     for blocks, own in zip(found, model.label(found))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
