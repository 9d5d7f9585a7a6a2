"""Texts squeezed for a shuffle.

A shuffle that carries whole texts is the largest cost of a job that only has
to bring neighbours together.  zstd halves it; Spark's own shuffle codec hardly
shrinks short texts.
"""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType


@F.pandas_udf(BinaryType())
def squeeze(texts: pd.Series) -> pd.Series:
    """Compress each text; null stays null."""
    pack = zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=True)
    return texts.map(lambda t: None if t is None else pack.compress(t.encode()))


@F.pandas_udf(StringType())
def expand(packed: pd.Series) -> pd.Series:
    """The texts that ``squeeze`` was given."""
    unpack = zstandard.ZstdDecompressor()
    return packed.map(lambda p: None if p is None else unpack.decompress(p).decode())
