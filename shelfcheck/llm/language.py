"""Identifies languages with a small convolutional network over bytes.

The network slides filters of several widths over a window of bytes, keeps each
filter's largest response and feeds a softmax. A filter's first layer is a sum
of one weight per position and byte, so responses are read from tables of byte
pairs instead of being multiplied out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import slices

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class Network:
    """Filter weights (one array of width x 256 x filters each) and the softmax layer."""

    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray
    languages: list[str]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Responses by byte pair: every filter's first two positions, then what widths 3 and 4 add."""
        pairs = [(f[0][:, None, :] + f[1][None, :, :]).reshape(65536, -1) for f in self.filters]
        last = (self.filters[2][2][:, None, :] + self.filters[2][3][None, :, :]).reshape(65536, -1)
        return np.concatenate(pairs, axis=1), self.filters[1][2], last

    def classify(self, windows: np.ndarray, tables) -> np.ndarray:
        """Probabilities of the languages for each row of bytes."""
        first, third, last = tables
        pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        response = first[pairs[:, :-2]]
        response[:, :, FILTERS:2 * FILTERS] += third[windows[:, 2:-1]]
        response[:, :, 2 * FILTERS:] += last[pairs[:, 2:]]
        return _softmax(np.maximum(response.max(axis=1) + self.bias, 0) @ self.dense + self.offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def as_windows(text: str) -> np.ndarray:
    """The whole text, lower-cased, as rows of WINDOW bytes; the last row ends where the text does."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    if len(data) <= WINDOW:
        return np.pad(data, (0, WINDOW - len(data)), constant_values=32)[None, :]
    whole = len(data) // WINDOW * WINDOW
    rows = data[:whole].reshape(-1, WINDOW)
    return rows if whole == len(data) else np.concatenate([rows, data[None, -WINDOW:]])


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.05) -> Network:
    """Fit the network on labelled texts with AdaGrad; classes weigh the same, whatever their size."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    rows, classes = [], []
    for text, label in zip(texts, labels):
        own = as_windows(text)
        rows.append(own)
        classes += [languages.index(label)] * len(own)
    x, y = np.concatenate(rows), np.array(classes)
    weight = (len(y) / len(languages) / np.maximum(1, np.bincount(y, minlength=len(languages)))).astype(np.float32)
    net = Network([rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(len(WIDTHS) * FILTERS, np.float32),
                  rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32), languages)
    parameters = [*net.filters, net.bias, net.dense, net.offset]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            own = order[at:at + batch]
            data, n = x[own], np.arange(len(own))
            pooled, places = [], []
            for w, f in zip(WIDTHS, net.filters):
                response = sum(f[j][data[:, j:WINDOW - w + 1 + j]] for j in range(w))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None, :], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1) + net.bias, 0)
            error = _softmax(hidden @ net.dense + net.offset)
            error[n, y[own]] -= 1
            error *= weight[y[own]][:, None] / len(own)
            back = (error @ net.dense.T) * (hidden > 0)
            gradients = []
            for k, (w, f) in enumerate(zip(WIDTHS, net.filters)):
                gradient, part = np.zeros_like(f), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(w):
                    np.add.at(gradient[j], (data[n[:, None], places[k] + j], np.arange(FILTERS)[None, :]), part)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for p, s, g in zip(parameters, squares, gradients):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return net


def fit(labelled: DataFrame, sample: int = 6000, longest: int = 1024) -> Network | None:
    """Fit the network on at most ``sample`` rows of ``labelled`` (text, lang).

    Rows are drawn by hash, equal ones once; of each, one stretch of at most
    ``longest`` characters from anywhere in the text is read. The number of
    different rows sets how low a hash must be to take part, so that all tasks together
    return about twice the sample, however many there are. Rows without text or
    language are left out; without any row there is no network.
    """
    labelled = labelled.where("text is not null and lang is not null")
    draw = F.xxhash64("text", "lang")
    share = min(1.0, 2 * sample / max(1, labelled.select(F.approx_count_distinct(draw)).first()[0]))
    start = F.pmod(draw, F.greatest(F.length("text") - longest, F.lit(0)) + 1) + 1
    rows = (labelled.where(draw <= min(2**63 - 1, int(share * 2**64) - 2**63)).select(
        draw.alias("draw"), F.col("text").substr(start.cast("int"), F.lit(longest)).alias("text"), "lang")
        .distinct().orderBy("draw", "text", "lang").limit(sample).collect())
    rows = [r for r in rows if has_letter(r.text)]
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def predict(texts: list[str | None], network: Network | None, tables) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 without a letter or a network."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    told = [i for i, t in enumerate(texts) if network and t and has_letter(t)]
    if told:
        windows = [as_windows(texts[i]) for i in told]
        starts = np.cumsum([0, *map(len, windows)])
        rows = np.concatenate(windows)
        chances = np.concatenate([network.classify(rows[a:a + 256], tables) for a in range(0, len(rows), 256)])
        means = np.add.reduceat(chances, starts[:-1]) / np.diff(starts)[:, None]
        for i, mean in zip(told, means):
            names[i], scores[i] = network.languages[mean.argmax()], min(1.0, float(mean.max()))
    return names, scores


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Predict the language of every whole text of ``docs``.

    Returns doc_id, lang_pred and score, the mean probability of that language
    over the text's windows. A text that is null or has no letter is ``und``
    with score 0, as is every text if there is no network. Other columns are
    ignored; repeated rows are each labelled.
    """
    def predicted(batches):
        tables = network.tables() if network else None
        for batch in slices(batches, "text", 1 << 18):
            names, scores = predict(batch.column("text").to_pylist(), network, tables)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: Network | None) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with that language in their column lang; those that are ``und`` go.

    All other columns stay as they are. Without a network, every text with a
    letter is in some language, and lang stays too.
    """
    place = docs.columns.index("lang")

    def kept(batches):
        tables = network.tables() if network else None
        for batch in slices(batches, "text", 1 << 18):
            texts = batch.column("text").to_pylist()
            if network:
                names = predict(texts, network, tables)[0]
                told = [n != UNKNOWN for n in names]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(names))
            else:
                told = [bool(t and has_letter(t)) for t in texts]
            yield batch.filter(pa.array(told, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
