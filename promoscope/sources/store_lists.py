"""Store lists: per-retailer CSV files with an optional preamble.

Input is one row per file line.  Each file skips its retailer's preamble; the
next line is the header, whose names are trimmed.  Data lines become a list
of (name, value) cells, so files of one retailer whose columns come in a
different order still align by name, and no pivot shuffle is needed to reach
a named field.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.text import holding_folder
from promoscope.sources.block_reports import LINE_CSV_OPTIONS, parse_once
from promoscope.specs import STORE_LISTS, StoreListSpec

def _with_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """Parse ``line`` once into an array column ``fields``, as wide as the widest line."""
    width = df.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    ddl = ", ".join(f"c{i} string" for i in range(width))
    wide = parse_once(df, F.from_csv(F.col("line"), ddl, LINE_CSV_OPTIONS), keep)
    return wide.select(*keep, F.array(*[f"c{i}" for i in range(width)]).alias("fields"))


def parse_store_lists(lines: DataFrame,
                      specs: Mapping[str, StoreListSpec] = STORE_LISTS) -> DataFrame:
    """One row per store data line: ``retailer, source_file, row_no, cells``.

    ``cells`` is an array of ``struct<name, value>`` in header order; empty
    fields are NULL.  Lines with only empty fields and repeated header lines
    are dropped; files without a header line are skipped.
    """
    code = holding_folder(F.col("source_file"))
    skip = F.lit(0)
    for spec in specs.values():
        skip = F.when(code == spec.code, F.lit(spec.preamble_lines)).otherwise(skip)
    df = (lines.withColumn("retailer", code)
          .filter(F.col("retailer").isin(list(specs)))
          .withColumn("header_line", skip + 1)
          .filter(F.col("line_no") >= F.col("header_line")))

    parsed = _with_fields(df, ["retailer", "source_file", "line_no", "header_line"])
    headers = (parsed.filter(F.col("line_no") == F.col("header_line"))
               .select("source_file", F.transform("fields", lambda x: F.trim(x)).alias("names")))
    data = (parsed.filter(F.col("line_no") > F.col("header_line"))
            .select("retailer", "source_file", F.col("line_no").alias("row_no"), "fields"))

    cells = F.filter(
        F.zip_with("names", "fields",
                   lambda n, v: F.struct(n.alias("name"), v.alias("value"))),
        lambda c: c["name"].isNotNull())
    empty_only = F.forall("fields", lambda v: v.isNull() | (v == ""))
    repeats_header = F.forall("cells", lambda c: F.trim(c["value"]).eqNullSafe(c["name"]))
    joined = data.join(headers, "source_file", "inner").filter(~empty_only)
    return (parse_once(joined, F.struct(cells.alias("cells")),
                       ["retailer", "source_file", "row_no"])
            .filter(~repeats_header))


def cell(name: str, cells: str = "cells") -> Column:
    """The value of the named cell, NULL when the file has no such column."""
    return F.get(F.filter(cells, lambda c: c["name"] == F.lit(name)), 0)["value"]


def store_list_long(parsed: DataFrame) -> DataFrame:
    """One row per store row and header column: the long audit form."""
    return (parsed.select("retailer", "source_file", "row_no",
                          F.explode("cells").alias("cell"))
            .select("retailer", "source_file", "row_no",
                    F.col("cell.name").alias("column_name"),
                    F.col("cell.value").alias("value")))


def header_names(parsed: DataFrame, retailer: str) -> list[str]:
    """Distinct header names of one retailer's files, in first-seen order.

    The result is bounded by the number of columns in a store list.
    """
    rows = (parsed.filter(F.col("retailer") == retailer)
            .select(F.posexplode(F.transform("cells", lambda c: c["name"])).alias("pos", "name"))
            .groupBy("name").agg(F.min("pos").alias("pos"))
            .orderBy("pos", "name").collect())
    return [r["name"] for r in rows]


def store_list_wide(parsed: DataFrame, retailer: str, names: list[str]) -> DataFrame:
    """One retailer's store rows as a wide all-string table, aligned by name."""
    return (parsed.filter(F.col("retailer") == retailer)
            .select("source_file", "row_no", *[cell(n).alias(n) for n in names]))
