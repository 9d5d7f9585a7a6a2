"""Order MinHash fingerprints: document signatures that follow edit distance.

A text is cut into k-mers of code points.  Each k-mer is numbered by its
occurrence in the text, so repeats count.  The hash space of numbered k-mers is
divided into ``BINS`` parts; from each part the ``PICKS`` least hashes are
selected, put back into text order and hashed together.  Two texts agree in a
part when they share its least k-mers *and* have them in the same order, so
moved passages lower the likeness, as they raise the edit distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from promoscope.llm.words import mix

K, BINS, PICKS, DIGITS = 8, 64, 2, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = np.uint64(26)
_POWERS = {width: np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64)) for width in (1, 2, 4)}
_GOLDEN = np.uint64(0xD6E8FEB86659FD93)


def _numbered(mers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each k-mer with its occurrence number; also the place of each in the text."""
    mers = mix(mers) >> PLACE_BITS
    place = np.arange(len(mers), dtype=np.uint64)
    if len(mers) < 1 << int(PLACE_BITS):    # one plain sort of k-mer and place together
        both = np.sort(mers << PLACE_BITS | place)
        mers, place = both >> PLACE_BITS, both & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
    else:
        place = np.argsort(mers, kind="stable").astype(np.uint64)
        mers = mers[place]
    index = np.arange(len(mers))
    repeat = np.zeros(len(mers), dtype=bool)
    repeat[1:] = mers[1:] == mers[:-1]
    occurrence = index - np.maximum.accumulate(np.where(repeat, 0, index))
    return mix(mers + occurrence.astype(np.uint64) * _GOLDEN), place


def signature(text: str | None) -> np.ndarray:
    """``BINS`` values from 1 to 65535; 0 marks a part that no k-mer falls into."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(BINS, dtype=np.uint64)
    width, mers = 1, mix(codes + np.uint64(1))
    while width < K and len(mers) > width:      # double the width until k-mers have K code points
        mers = mers[:-width] * _POWERS[width] + mers[width:]
        width *= 2
    hashes, place = _numbered(mers)
    # the least hashes of each part lie far below this limit; without two in each part, look at all
    limit = min(1.0, 6 * BINS * PICKS / len(hashes))
    near = np.flatnonzero((hashes << np.uint64(6)) <= np.uint64(int(limit * (2**64 - 2**11))))
    for chosen in (near, np.arange(len(hashes))):
        order = chosen[np.argsort(hashes[chosen])]
        bounds = np.searchsorted(hashes[order] >> np.uint64(58), np.arange(BINS + 1, dtype=np.uint64))
        found = np.diff(bounds)
        if len(chosen) == len(hashes) or (found >= PICKS).all():
            break
    out = np.zeros(BINS, dtype=np.uint64)
    one, two = order[bounds[:-1][found == 1]], order[bounds[:-1][found > 1]]
    out[found == 1] = hashes[one]
    other = order[bounds[:-1][found > 1] + 1]
    early = np.where(place[two] < place[other], two, other)
    late = np.where(place[two] < place[other], other, two)
    out[found > 1] = hashes[early] * _STEP + hashes[late]
    out[found > 0] = mix(out[found > 0]) % np.uint64(65535) + np.uint64(1)
    return out


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The Order MinHash fingerprint of each text: ``BINS`` numbers of four hex digits.

    Equal texts have equal fingerprints.  Null and empty texts have only zeros."""
    return pd.Series([signature(t).astype(">u2").tobytes().hex() for t in texts], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common k-mers in common order, from 0 to 1.

    A part agrees when both of its picks do, so the estimate is the square root
    of the share of parts that agree.  Parts that are empty in both don't count; fingerprints of two empty texts
    have likeness 1, and null gives null."""
    def part(s: Column, i: Column) -> Column:
        return F.substr(s, i * DIGITS + 1, F.lit(DIGITS))

    empty = F.lit("0" * DIGITS)
    counts = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)), F.struct(F.lit(0).alias("same"), F.lit(0).alias("used")),
        lambda s, i: F.struct(
            (s["same"] + F.when((part(a, i) == part(b, i)) & (part(a, i) != empty), 1).otherwise(0)).alias("same"),
            (s["used"] + F.when((part(a, i) != empty) | (part(b, i) != empty), 1).otherwise(0)).alias("used")))
    return F.when(a == b, F.lit(1.0)).when(b.isNotNull() & a.isNotNull(), F.sqrt(counts["same"] / counts["used"]))
