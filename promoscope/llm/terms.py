"""Terms of a column of texts, counted exactly and without a loop over words.

A term is a longest run of letters A-Z and characters outside ASCII, or of
these and digits.  Only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promoscope.llm.words import byte_runs, text_bytes

SLICE_BYTES = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True


@dataclass
class Terms:
    """The terms of a batch of texts, in order."""

    names: pa.Array         # distinct terms as UTF-8 bytes
    codes: np.ndarray       # for each term in the texts, its place in ``names``
    bounds: np.ndarray      # terms of text i are bounds[i]:bounds[i + 1]

    def per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text and term that occur together, by text, and how often they do."""
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        both, n = np.unique(text * max(len(self.names), 1) + self.codes, return_counts=True)
        return *np.divmod(both, max(len(self.names), 1)), n


def lowered_runs(texts: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts, starts and ends of their terms, and the terms' bounds by text."""
    data, offsets = text_bytes(texts)
    starts, ends = byte_runs(data, offsets, kind)
    return _LOWER[data], starts, ends, np.searchsorted(starts, offsets)


def split_terms(texts: pa.Array, kind: np.ndarray = LETTERS) -> Terms:
    """Find the terms of every text; null texts have none."""
    data, starts, ends, bounds = lowered_runs(texts, kind)
    joined = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=joined[1:])
    found = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(joined), pa.py_buffer(data[kind[data]])]).dictionary_encode()
    return Terms(found.dictionary, found.indices.to_numpy(), bounds)


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column ``text`` of each part has ``limit`` bytes at most, or one row."""
    for batch in batches:
        lengths = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = lengths[at - 1] if at else 0
            upto = max(int(np.searchsorted(lengths, before + limit, "right")), at + 1)
            yield batch.slice(at, upto - at)
            at = upto
