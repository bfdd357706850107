"""Tags toxic spans with a linear-chain conditional random field.

Tokens are clean or toxic. A token's evidence is the sum of learned weights of
its word and of its first bytes; transition weights tie neighbours together.
Forward-backward gives each token's marginal probability, and a document's
score follows from its likely toxic tokens.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.common import slices
from shelfcheck.llm.rolling import byte_runs

#: Word beginnings, in bytes, whose hashes are features beside the whole word.
BEGINNINGS = (4, 5, 7)
BUCKETS = 1 << 20
#: Tokens in a row of the tables that chains are laid out in. Training reads each row as a chain of its own.
CHAIN = 64

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def tokenize(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of a text's words, and a row of feature numbers for each."""
    data = np.frombuffer(text, dtype=np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 32
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _LETTERS[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    cuts = [ends, *(np.minimum(ends, starts + n) for n in BEGINNINGS)]
    hashes = byte_runs(data, starts, cuts)
    return starts, ends, np.stack([(h + np.uint64(i * 0x9E3779B9)) % np.uint64(BUCKETS) for i, h in enumerate(hashes)],
                                  axis=1).astype(np.int32)


@dataclass
class Field:
    """Evidence by feature, transition weights [from, to], and the scale that turns toxic tokens into a score."""

    evidence: np.ndarray
    transitions: np.ndarray
    scale: tuple[float, float]

    def marginals(self, documents: list[np.ndarray]) -> list[np.ndarray]:
        """Each token's probability of being toxic, in chains over whole documents.

        Chains are laid out in rows that are run side by side. A row starts from
        the message its neighbour ended with, until no message changes.
        """
        lengths = np.array([len(d) for d in documents], dtype=np.int64)
        rows = -(-lengths // CHAIN)
        if not rows.sum():
            return [np.zeros(0) for _ in documents]
        starts = np.cumsum(rows) - rows
        own = np.concatenate([np.arange(a * CHAIN, a * CHAIN + n) for a, n in zip(starts, lengths)])
        odds, filled = np.ones((rows.sum(), CHAIN)), np.zeros((rows.sum(), CHAIN), dtype=bool)
        features = np.concatenate([d for d in documents if len(d)])
        odds.reshape(-1)[own] = np.exp(np.clip(self.evidence[features].sum(axis=1), -30, 30))
        filled.reshape(-1)[own] = True
        follows = np.ones(len(odds), dtype=bool)
        follows[starts[rows > 0]] = False
        entry, leave = np.ones(len(odds)), np.ones(len(odds))
        while True:
            chance, left, right = chances(odds, self.transitions, entry, leave, filled)
            before, after = entry, leave
            entry = np.where(follows, rightward(np.roll(left[:, -1], 1), self.transitions), 1)
            leave = np.where(np.roll(follows, -1), leftward(np.roll(odds[:, 0] * right[:, 0], -1), self.transitions), 1)
            if np.allclose(entry, before, rtol=1e-9, atol=0) and np.allclose(leave, after, rtol=1e-9, atol=0):
                return np.split(chance.reshape(-1)[own], np.cumsum(lengths)[:-1])

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * weight_of(marginals), -40, 40))))


def weight_of(marginals: np.ndarray) -> float:
    """A document's evidence: its likely toxic tokens and its likeliest one, on a log scale."""
    return float(np.log(1e-3 + marginals[marginals >= 0.5].sum() + marginals.max(initial=0)))


def rightward(odds, transitions: np.ndarray):
    """What a token's odds, seen from the left, tell of the next token."""
    t = np.exp(transitions)
    return (t[0, 1] + odds * t[1, 1]) / (t[0, 0] + odds * t[1, 0])


def leftward(odds, transitions: np.ndarray):
    """What a token's odds, seen from the right, tell of the token before."""
    t = np.exp(transitions)
    return (t[1, 0] + odds * t[1, 1]) / (t[0, 0] + odds * t[0, 1])


def chances(odds: np.ndarray, transitions: np.ndarray, entry=1.0, leave=1.0, filled: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over rows of toxic-to-clean odds; also the odds from the left and from the right.

    ``entry`` and ``leave`` are the messages into a row's ends; cells that are not ``filled`` send none.
    """
    left, right = np.empty_like(odds), np.ones_like(odds)
    left[:, 0] = odds[:, 0] * entry
    for i in range(1, odds.shape[1]):
        left[:, i] = odds[:, i] * rightward(left[:, i - 1], transitions)
    right[:, -1] = leave
    for i in range(odds.shape[1] - 2, -1, -1):
        right[:, i] = leftward(odds[:, i + 1] * right[:, i + 1], transitions)
        if filled is not None:
            right[~filled[:, i + 1], i] = 1
    both = left * right
    return both / (1 + both), left, right


def without_copies(documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[int]:
    """Numbers of the documents that are no near copy of an earlier one.

    Copies would make any of their rare words look typical. They are told by
    the smallest hashes of their long words, three at a time.
    """
    seen, kept = set(), []
    factors = np.arange(1, 24, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i, (starts, ends, features) in enumerate(documents):
        long = np.unique(features[ends - starts >= 8, 0]).astype(np.uint64) + np.uint64(1)
        if len(long):
            least = (long[:, None] * factors).min(axis=0)
            bands = {(j, *least[j:j + 3].tolist()) for j in range(0, len(least), 3)}
            if bands & seen:
                continue
            seen |= bands
        kept.append(i)
    return kept


def label_tokens(documents: list[np.ndarray], toxic: np.ndarray, support: float = 0.01, odds: float = 20, least: int = 6) -> list[np.ndarray]:
    """Mark the tokens of toxic documents that hardly occur in clean ones.

    A feature marks a token if it is in a share of ``support`` of the toxic
    documents (``least`` at least), ``odds`` times its share of the clean ones.
    """
    seen = (Counter(), Counter())
    for features, bad in zip(documents, toxic):
        for column in range(features.shape[1]):
            seen[int(bad)].update((np.unique(features[:, column]).astype(np.int64) * 8 + column).tolist())
    clean, bad = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    marks = np.zeros(BUCKETS * 8, dtype=bool)
    marks[[f for f, n in seen[1].items() if n >= max(least, support * bad) and n / bad >= odds * (seen[0][f] + 0.5) / clean]] = True
    return [marks[features.astype(np.int64) * 8 + np.arange(features.shape[1])].any(axis=1) & is_toxic
            for features, is_toxic in zip(documents, toxic)]


def train(texts: list[bytes], toxic: np.ndarray, epochs: int = 8, batch: int = 256, rate: float = 0.3) -> Field:
    """Fit the field on documents marked toxic or not, by AdaGrad on the likelihood of the labelled tokens."""
    tokenized = [tokenize(t) for t in texts]
    own = without_copies(tokenized)
    documents, toxic = [tokenized[i][2] for i in own], toxic[own]
    labels = label_tokens(documents, toxic)
    chains, marks = [], []
    for features, own in zip(documents, labels):
        for at in range(0, len(features), CHAIN):
            part = features[at:at + CHAIN]  # a shorter one is repeated to full length
            chains.append(np.resize(part, (CHAIN, part.shape[1])))
            marks.append(np.resize(own[at:at + CHAIN], CHAIN))
    field = Field(np.zeros(BUCKETS, np.float32), np.zeros((2, 2)), (0.0, 1.0))
    rng, squares, moved = np.random.default_rng(11), np.full(BUCKETS, 1e-4), np.full((2, 2), 1e-4)
    if chains:
        x, y = np.stack(chains), np.stack(marks)
        told = np.flatnonzero(y.any(axis=1))
        rest = rng.permutation(np.flatnonzero(~y.any(axis=1)))[:max(2000, 2 * len(told))]
        own = np.concatenate([told, rest])
        for _ in range(epochs):
            order = rng.permutation(own)
            for at in range(0, len(order), batch):
                data, mark = x[order[at:at + batch]], y[order[at:at + batch]]
                odds = np.exp(np.clip(field.evidence[data].sum(axis=2), -30, 30))
                marginal, left, right = chances(odds, field.transitions)
                error = marginal - mark
                gradient = np.bincount(data.reshape(-1), weights=np.repeat(error.reshape(-1), data.shape[2]),
                                       minlength=BUCKETS) / len(data) + 1e-5 * field.evidence
                squares += gradient ** 2
                field.evidence -= (rate * gradient / np.sqrt(squares)).astype(np.float32)
                step = (_pairs(odds, left, right, field.transitions)
                        - np.array([[(a * b).sum() for b in (~mark[:, 1:], mark[:, 1:])] for a in (~mark[:, :-1], mark[:, :-1])])
                        ) / len(data)
                moved += step ** 2
                field.transitions -= rate * step / np.sqrt(moved)
    field.scale = _calibrate(np.array([weight_of(m) for m in field.marginals(documents)]), toxic)
    return field


def _pairs(odds, left, right, transitions) -> np.ndarray:
    """Expected number of each transition."""
    t = np.exp(transitions)
    before, after = left[:, :-1], odds[:, 1:] * right[:, 1:]
    cells = np.stack([np.full_like(before, t[0, 0]), t[0, 1] * after, t[1, 0] * before, t[1, 1] * before * after])
    return (cells / cells.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


def _calibrate(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of a document's label on its evidence, classes weighing the same."""
    a, b = 0.0, 1.0
    if toxic.all() or not toxic.any():
        return (4.0 if toxic.any() else -4.0), 0.0
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (~toxic).mean()) / len(x)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -40, 40)))
        error, curve = weight * (p - toxic), weight * p * (1 - p)
        hessian = np.array([[curve.sum(), (curve * x).sum()], [(curve * x).sum(), (curve * x * x).sum()]]) + 1e-3 * np.eye(2)
        a, b = np.array([a, b]) - np.linalg.solve(hessian, [error.sum() + 1e-3 * a, (error * x).sum() + 1e-3 * b])
    return float(a), float(b)


def draw(labels: DataFrame, sample: int = 3000) -> DataFrame:
    """Ids of at most ``sample`` toxic and as many clean rows of ``labels`` (doc_id, toxic), by hash."""
    rows = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct().withColumn("draw", F.xxhash64("doc_id"))
    parts = [rows.where(kind).orderBy("draw", "doc_id").limit(sample) for kind in ("toxic > 0", "toxic <= 0")]
    return parts[0].union(parts[1]).drop("draw")


def fit(labelled: DataFrame, sample: int = 3000, longest: int = 20_000) -> Field | None:
    """Fit the field on at most ``sample`` toxic and as many clean rows of ``labelled`` (text, toxic).

    Rows are drawn by hash among texts of at most ``longest`` characters, equal
    texts once. Rows without text or label are left out; without any row there is no field.
    """
    rows = labelled.where((F.length("text") <= longest) & F.col("toxic").isNotNull()).select(
        F.col("text").alias("text"), (F.col("toxic") > 0).alias("toxic"), F.xxhash64("text").alias("draw"))
    drawn = [r for kind in (True, False) for r in rows.where(F.col("toxic") == kind).orderBy("draw").limit(sample).collect()]
    drawn = [r for r, last in zip(drawn, [None, *drawn]) if r != last]
    return train([r.text.encode() for r in drawn], np.array([r.toxic for r in drawn])) if drawn else None


def score_toxicity(docs: DataFrame, field: Field | None, span_chance: float = 0.5) -> DataFrame:
    """Score every whole text of ``docs``.

    Returns doc_id, score (0 to 1) and spans, the character offsets (start,
    end) of runs of words whose marginal is at least ``span_chance``. A null or
    empty text has no toxic words and scores accordingly low; without a field
    every score is 0. Other columns are ignored; repeated rows are each scored.
    """
    def scored(batches):
        for batch in slices(batches, "text"):
            scores, spans = [], []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            tokenized = [tokenize(text) for text in texts]
            chance = field.marginals([t[2] for t in tokenized]) if field else [np.zeros(len(t[2])) for t in tokenized]
            for text, (starts, ends, _), marginals in zip(texts, tokenized, chance):
                scores.append(field.score(marginals) if field else 0.0)
                found = np.flatnonzero(np.diff(np.concatenate(([False], marginals >= span_chance, [False])).astype(np.int8)))
                if len(found):
                    data = np.frombuffer(text, dtype=np.uint8)
                    place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                    spans.append([{"start": int(place[starts[a]]), "end": int(place[ends[b - 1]])}
                                  for a, b in zip(found[::2], found[1::2])])
                else:
                    spans.append([])
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(spans, span)],
                                             names=["doc_id", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, spans array<struct<start: int, end: int>>")
