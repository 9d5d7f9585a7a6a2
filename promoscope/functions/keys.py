"""Key construction: pipe-joined natural keys and hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for NULL inside a hashed surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def pipe_key(*parts: Column | str) -> Column:
    """Parts joined by ``|``; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(F.col(part) if isinstance(part, str) else part)
    return F.concat(*cols)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, NULL replaced, joined by ``-``."""
    texts = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"),
                        F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
