"""Language identification with a convolutional network over bytes.

Bytes are embedded, filters of several widths run over them, each filter keeps
its maximum over a window, and a softmax layer gives one probability for each
language.  A text is cut into windows of a fixed length that together cover all
of it; its prediction is the mean over its windows.  The network is trained
with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.sampling import hashed_sample
from promoscope.llm.words import text_bytes

WINDOW, EMBEDDED, WIDTHS, FILTERS = 256, 8, (2, 3, 4, 5), 12
_WIDEST = max(WIDTHS)
_PAD = 256      # stands after the end of a text
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the network and its language names."""

    languages: list[str]
    embed: np.ndarray       # 257 x EMBEDDED
    filters: np.ndarray     # _WIDEST * EMBEDDED x filters; narrow filters end in zeros
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def activate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded patches, every filter's maximum over the window and where it is."""
        seen = self.embed[windows]
        patches = np.lib.stride_tricks.sliding_window_view(
            seen.reshape(len(seen), -1), _WIDEST * EMBEDDED, axis=1)[:, ::EMBEDDED]
        found = patches.reshape(-1, _WIDEST * EMBEDDED) @ self.filters
        found = found.reshape(len(seen), -1, found.shape[1])
        return patches, found, np.maximum(found.max(axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.activate(windows)[2] @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fixed windows that cover every byte of every text, and the text of each.

    A window starts early enough to hold each byte sequence that the one before it cuts."""
    stride = WINDOW - _WIDEST + 1
    lengths = np.diff(offsets)
    counts = np.maximum(-(-(lengths - _WIDEST + 1) // stride), np.minimum(lengths, 1))
    owner = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * stride
    at = start[:, None] + np.arange(WINDOW)
    inside = at < lengths[owner][:, None]
    at = np.minimum(at + offsets[:-1][owner][:, None], max(len(data) - 1, 0))
    return np.where(inside, data[at] if len(data) else 0, _PAD).astype(np.int16), owner


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 64,
          rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam; short texts are learned from windows cut at random lengths."""
    rng = np.random.default_rng(seed)
    n = FILTERS * len(WIDTHS)
    mask = np.concatenate([np.repeat(np.arange(_WIDEST) < w, EMBEDDED)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1)
    net = ByteNetwork(languages, rng.normal(0, 0.5, (257, EMBEDDED)).astype(np.float32),
                      (rng.normal(0, 0.2, mask.shape) * mask).astype(np.float32), np.zeros(n, np.float32),
                      rng.normal(0, 0.2, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    net.embed[_PAD] = 0
    weights = [net.embed, net.filters, net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(by_language[i]) for i in rng.integers(0, len(languages), batch)])
        x = windows[pick].copy()
        cut = rng.integers(8, WINDOW, batch) * (rng.random(batch) < 0.5)
        x[(np.arange(WINDOW) >= cut[:, None]) & (cut > 0)[:, None]] = _PAD
        patches, found, top = net.activate(x)
        scores = top @ net.out + net.out_bias
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(batch), labels[pick]] -= 1
        p /= batch
        d_top = (p @ net.out.T) * (top > 0)
        where = found.argmax(axis=1)
        chosen = patches[np.arange(batch)[:, None], where]                      # batch x filters x patch
        d_filters = np.einsum("bf,bfp->pf", d_top, chosen) * mask
        d_patch = d_top[:, :, None] * net.filters.T[None]
        d_embed = np.zeros_like(net.embed)
        spots = x[np.arange(batch)[:, None, None], where[:, :, None] + np.arange(_WIDEST)]
        np.add.at(d_embed, spots.ravel(), d_patch.reshape(-1, EMBEDDED))
        d_embed[_PAD] = 0
        for w, g, m, v in zip(weights, (d_embed, d_filters, d_top.sum(0), top.T @ p, p.sum(0)), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def fit_language_model(labelled: DataFrame, sample: int = 4000, windows_per_text: int = 4) -> ByteNetwork | None:
    """Train on a sample of rows of (doc_id, text, lang).

    The sample holds about ``sample`` texts, and up to ``sample`` / 20 more of
    each language, so that rare languages are learned too.  Up to
    ``windows_per_text`` random windows of each text are used.  Rows without
    language or letter teach nothing; without any other row there is no model."""
    usable = labelled.filter("lang is not null").filter(F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    names = [r[0] for r in labelled.filter("lang is not null").select("lang").distinct().orderBy("lang").collect()]
    parts = [hashed_sample(usable, "doc_id", sample)]
    parts += [hashed_sample(usable.filter(F.col("lang") == name), "doc_id", sample // 20) for name in names]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        for batch in batches:
            cut, owner = cut_windows(*text_bytes(batch.column("text")))
            order = np.lexsort((rng.random(len(owner)), owner))
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            keep = order[rank < windows_per_text]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang").take(pa.array(owner[keep])),
                "window": pa.array([w.tobytes() for w in cut[keep]], pa.binary())})

    rows = [r for part in parts for r in part.mapInArrow(windows, "lang string, window binary").toArrow().to_pylist()]
    learned = sorted({r["lang"] for r in rows})
    if not learned:
        return None
    return train(np.stack([np.frombuffer(r["window"], np.int16) for r in rows]),
                 np.array([learned.index(r["lang"]) for r in rows]), learned)


def identify_languages(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """Predict the language of every text of (doc_id, text).

    Returns doc_id, lang_pred and score, the probability of that language.
    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text where there is no model.  Other columns are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield _predict(part, model)

    return (docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def _predict(part: pa.RecordBatch, model: ByteNetwork | None) -> pa.RecordBatch:
    names, best = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
    if model is not None:
        data, offsets = text_bytes(part.column("text"))
        total = np.zeros((part.num_rows, len(model.languages)))
        edges = np.searchsorted(np.cumsum(np.diff(offsets)), np.arange(0, len(data), 1 << 20), "left")
        for a, b in zip(np.unique(edges), [*np.unique(edges)[1:], part.num_rows]):    # texts of about 1 MB at a time
            windows, owner = cut_windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            for i in range(0, len(windows), 32):
                np.add.at(total, a + owner[i:i + 32], model.probabilities(windows[i:i + 32]))
        letters = part.column("letters").to_numpy(zero_copy_only=False)
        best = np.where(letters, total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9), 0.0)
        names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(total.argmax(axis=1).tolist(), letters)]
    return pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                       "score": pa.array(best, pa.float64())})
