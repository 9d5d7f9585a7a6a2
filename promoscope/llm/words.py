"""Vectorised word and shingle hashing over a column of texts.

All texts of a batch are hashed together with numpy.  A word is a maximal run
of bytes other than space and the control characters 9 to 13, so words never
split a UTF-8 character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240607)
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SEPARATORS = np.array([9, 10, 11, 12, 13, 32])
_BYTES[SEPARATORS] = 0
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_STEP = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[SEPARATORS] = False


def _power_table(base: int) -> np.ndarray:
    """base ** 0 .. base ** (_CHUNK - 1) modulo 2 ** 64."""
    table = np.full(_CHUNK, base, dtype=np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    return table


_POWERS, _INVERSES = _power_table(_STEP), _power_table(pow(_STEP, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's start offset (plus the end).

    Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return (np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray   # one 64-bit hash per word
    starts: np.ndarray   # byte offset of each word in the batch
    ends: np.ndarray
    bounds: np.ndarray   # words of text i are bounds[i]:bounds[i + 1]


def byte_runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that the table ``inside`` allows, within each text."""
    allowed = np.zeros(len(data) + 2, dtype=bool)
    allowed[1:-1] = inside[data]
    starts_at = allowed[1:-1] & ~allowed[:-2]
    ends_at = allowed[1:-1] & ~allowed[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts_at[edges] |= allowed[1:-1][edges]      # a run never goes on into the next text
    ends_at[edges - 1] |= allowed[1:-1][edges - 1]
    return np.flatnonzero(starts_at), np.flatnonzero(ends_at) + 1


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A polynomial hash of every run, computed chunk by chunk, so that long texts need no long tables."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for at in range(0, len(data), _CHUNK):
        first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + _CHUNK)
        if first == last:
            continue
        terms = values[data[at:at + _CHUNK]]
        terms *= _POWERS[:len(terms)]
        begins = np.maximum(starts[first:last] - at, 0)
        sums = np.add.reduceat(terms, begins) * _INVERSES[begins]
        if starts[first] < at:                     # goes on from the chunk before
            sums[:1] *= np.uint64(pow(_STEP, int(at - starts[first]), 2**64))
        out[first:last] += sums
    return out


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    starts, ends = byte_runs(data, offsets, _IS_WORD)
    hashes = mix(_hash_runs(data, starts, ends, _LOWER if lower else _BYTES) + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of ``k`` consecutive words (one entry per run, in order)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out *= np.uint64(_STEP)
        out += words[i:i + n]
    return mix(out + np.uint64(k))
