"""Catalog helpers: register input tables and find tables by name pattern."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.sources.tables import read_table


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Expose input tables of ``data_dir`` as temporary views under their names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def _like_to_glob(pattern: str) -> str:
    return pattern.replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")


def matching_tables(spark: SparkSession, pattern: str, exclude: str | None = None) -> list[str]:
    """Names of catalog tables and views matching a SQL LIKE pattern
    (case-insensitive), minus those matching ``exclude``."""
    names = sorted({t.name.lower() for t in spark.catalog.listTables()})
    keep = [n for n in names if fnmatch.fnmatchcase(n, _like_to_glob(pattern.lower()))]
    if exclude:
        keep = [n for n in keep if not fnmatch.fnmatchcase(n, _like_to_glob(exclude.lower()))]
    return keep


def scan_matching_tables(spark: SparkSession, pattern: str,
                         exclude: str | None = None) -> DataFrame:
    """One row per matching table: its lower-case name and its row count."""
    names = matching_tables(spark, pattern, exclude)
    if not names:
        return spark.createDataFrame([], "relation string, rows bigint")
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("relation"), "rows") for n in names]
    return reduce(lambda a, b: a.unionByName(b), counts)
