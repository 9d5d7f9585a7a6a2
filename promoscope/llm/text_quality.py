"""Text quality by positive-unlabelled learning.

Trusted good texts are rare; the rest of a crawl is unlabelled and mostly, but
not only, good as well.  The classifier minimises the non-negative unbiased
risk: the risk of calling unlabelled texts good, less the part that good texts
among them explain (their share is the class prior), never lets the remainder
fall below zero, and adds the risk of calling trusted texts bad.

A text is described by how its bytes follow each other, in a few classes of
characters, and by how much its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.sampling import hashed_sample
from promoscope.llm.words import split_words, text_bytes

_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?",
            "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"]
_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)        # control characters
_CLASS[128:] = len(_CLASSES) + 1                            # letters outside ASCII, byte by byte
for _i, _members in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _i
_N = len(_CLASSES) + 2
FEATURES = _N * _N + 5


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers from 0 to 1 for each text."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    steps = _CLASS[data]
    steps = steps[:-1] * _N + steps[1:]
    for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                         words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b - a > 1:
            out[i, :_N * _N] = np.sqrt(np.bincount(steps[a:b - 1], minlength=_N * _N) / (b - a - 1))
        own = words.hashes[c:d]
        if len(own) > 2:
            out[i, -5] = np.mean(own[1:] == own[:-1])
            out[i, -4] = np.mean(own[2:] == own[:-2])
            out[i, -3] = 1 - len(np.unique(own)) / len(own)
        out[i, -2] = min((b - a) / max(d - c, 1) / 50, 1)
        out[i, -1] = 1 / (1 + d - c)
    return out


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float | None

    def score(self, features: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        z = np.maximum((features - self.mean) / self.scale @ w + b, 0) @ v + c
        return 1 / (1 + np.exp(-np.clip(z[:, 0], -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, seed: int = 7) -> float:
    """The share of good texts among the unlabelled ones, from both kinds alone.

    A classifier learns to tell trusted from unlabelled texts on one half of each.
    On the other half, unlabelled texts score above a threshold at least as often
    as their good part does, and that part scores like the trusted texts.  So the
    ratio of the two rates is an upper bound at every threshold; the lowest ratio,
    with a margin for chance, comes closest."""
    halves = np.random.default_rng(seed)
    p, u = halves.permutation(positive), halves.permutation(unlabelled)
    if min(len(p), len(u)) < 4:
        return 0.5
    model = train(p[::2], u[::2], None)
    p, u = np.sort(model.score(p[1::2])), np.sort(model.score(u[1::2]))
    above_p, above_u = 1 - np.searchsorted(p, p) / len(p), 1 - np.searchsorted(u, p) / len(u)
    margin = np.sqrt(np.log(20) / (2 * len(p))) + np.sqrt(np.log(20) / (2 * len(u)))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.02, 0.98))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 1500, batch: int = 512,
          hidden: int = 24, rate: float = 0.003, decay: float = 1e-3, seed: int = 5) -> QualityModel:
    """Minimise prior * R(positive, good) + max(0, R(unlabelled, bad) - prior * R(positive, bad)).

    Without a prior, learn to tell the two kinds apart."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    model = QualityModel(both.mean(0), both.std(0) + 0.02, [
        rng.normal(0, 0.1, (FEATURES, hidden)), np.zeros(hidden), rng.normal(0, 0.3, (hidden, 1)), np.zeros(1)], prior)
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), batch)]
        u = unlabelled[rng.integers(0, len(unlabelled), batch)]
        x = (np.concatenate([p, u]) - model.mean) / model.scale
        w, b, v, c = model.weights
        h = np.maximum(x @ w + b, 0)
        z = (h @ v + c)[:, 0]
        s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        bad = np.logaddexp(0, z)                        # logistic loss of calling a text bad
        if prior is None:
            d = np.concatenate([s[:batch] - 1, s[batch:]]) / batch
        elif bad[batch:].mean() >= prior * bad[:batch].mean():
            d = np.concatenate([prior * (s[:batch] - 1) - prior * s[:batch], s[batch:]]) / batch
        else:                                           # the rest can't be negative: it counts as zero
            d = np.concatenate([prior * (s[:batch] - 1), np.zeros(batch)]) / batch
        dh = d[:, None] * v.T * (h > 0)
        grads = [x.T @ dh + decay * w, dh.sum(0), h.T @ d[:, None] + decay * v, np.array([d.sum()])]
        for weight, g, m, q in zip(model.weights, grads, first, second):
            m += 0.1 * (g - m)
            q += 0.001 * (g * g - q)
            weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows = describe(batch.column("text").slice(at, 512))
            yield pa.RecordBatch.from_pydict({"features": pa.array([r.tobytes() for r in rows], pa.binary())})


def _sample(docs: DataFrame, size: int) -> np.ndarray:
    found = hashed_sample(docs, "doc_id", size).select("text").mapInArrow(_features, "features binary").toArrow()
    rows = [np.frombuffer(x.as_buffer(), np.float32) for x in found.column("features")]
    return np.stack(rows) if rows else np.zeros((0, FEATURES), np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel | None:
    """Learn from (doc_id, text) and labels (doc_id, quality 0 or 1).

    Texts with label 1 are the trusted ones; all of ``docs`` count as
    unlabelled.  Up to about ``sample`` texts of either kind are used.  The
    share of good texts among the unlabelled ones is estimated from the same
    texts; other labels play no part.  Without a trusted text there is no model."""
    good = labels.filter("quality = 1").select("doc_id").distinct()
    positive = _sample(docs.join(good, "doc_id", "left_semi"), sample)
    unlabelled = _sample(docs, sample)
    if not len(positive) or not len(unlabelled):
        return None
    return train(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(docs: DataFrame, model: QualityModel | None, keep: bool = False) -> DataFrame:
    """Add ``score`` to every text: the probability from 0 to 1 that it is good.

    Returns doc_id and score, or with ``keep`` all columns of ``docs``, where an
    input column named score is replaced.  Null texts are scored as empty ones.
    Without a model every score is 1."""
    columns = [c for c in docs.columns if c.lower() != "score"] if keep else ["doc_id"]
    rows = docs.select(*(F.col(f"`{c}`") for c in columns), *([] if "text" in columns else ["text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = np.ones(part.num_rows) if model is None else model.score(describe(part.column("text")))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(scores, pa.float64())],
                                                 [*columns, "score"])

    schema = rows.select(*(F.col(f"`{c}`") for c in columns), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema)
