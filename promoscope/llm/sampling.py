"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows: those whose hashed key is least.

    Reruns choose the same rows, and only the key column is read to find them."""
    order = F.xxhash64(F.lit("sample"), F.col(key))
    last = rows.select(order.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    return rows.filter(order <= F.lit(last)) if last is not None else rows.limit(0)
