"""Block reports: multi-week CSV reports in which a marker line dates the rows below.

Input is one row per file line (``source_file, line_no, line, file_modified``).
Because line order is data, each data line takes the date of the nearest
earlier valid marker line of its file.

Scaling: a file is cut into splits of ``lines_per_split`` consecutive lines.
Dates are forward-filled inside each split with a window partitioned by
(file, split), so no single task ever sorts a whole huge file.  A tiny
per-split summary carries each split's last valid marker date (and whether
the file's header uses ``;``) to the following splits; it joins back on the
same (file, split) key, so the line table is shuffled exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.keys import pipe_key
from promoscope.functions.money import int_div
from promoscope.functions.text import extract_store_id, holding_folder, starts_with_any
from promoscope.specs import BLOCK_FIELDS, BLOCK_REPORTS, BlockReportSpec

DEFAULT_LINES_PER_SPLIT = 1 << 16

FIELDS_DDL = ", ".join(f"{name} string" for name in BLOCK_FIELDS)

RAW_BLOCK_COLUMNS = ("retail_group", "source_file", "line_no", "geography", "product",
                     "upc", "dollar_sales", "unit_sales", "week_date", "store_id",
                     "unique_id", "loaded_at", "file_modified")


def _by_code(code: Column, specs: Mapping[str, BlockReportSpec], value) -> Column:
    expr = None
    for spec in specs.values():
        branch = value(spec)
        expr = (F.when(code == spec.code, branch) if expr is None
                else expr.when(code == spec.code, branch))
    return expr


def _loaded_at(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


# CSV options for parsing one line: RFC 4180 doubled quotes, and a small
# parser buffer (the parser's default allocates megabytes for every line).
LINE_CSV_OPTIONS = {"escape": '"', "inputBufferSize": "4096"}


def parse_csv_fields(line: Column, semicolon: Column, ddl: str = FIELDS_DDL) -> Column:
    """Split a line as CSV with double-quote quoting on ``,`` or ``;``."""
    comma = F.from_csv(line, ddl, LINE_CSV_OPTIONS)
    semi = F.from_csv(line, ddl, {**LINE_CSV_OPTIONS, "sep": ";"})
    return F.when(semicolon, semi).otherwise(comma)


def parse_once(df: DataFrame, parsed: Column, keep: list[str]) -> DataFrame:
    """Expand a parsed struct into columns, evaluating the parser once per row.

    The struct is produced inside a one-row generator, so the optimizer cannot
    push later filters below it and copy the parser into every field reference.
    """
    return df.select(*keep, F.inline(F.array(parsed)))


def fill_block_dates(lines: DataFrame, specs: Mapping[str, BlockReportSpec] = BLOCK_REPORTS,
                     lines_per_split: int = DEFAULT_LINES_PER_SPLIT) -> DataFrame:
    """Add ``code``, ``week_date`` and ``semicolon`` to every line of the reports."""
    code = holding_folder(F.col("source_file"))
    def marker_date(spec: BlockReportSpec) -> Column:
        # Parse only marker lines: a failed date parse is costly per row.
        text = F.regexp_extract("line", spec.marker_regex, 1)
        return F.when(text != "", F.try_to_date(text, spec.marker_date_format))

    marker = _by_code(F.col("code"), specs, marker_date)
    df = (lines
          .withColumn("code", code)
          .filter(F.col("code").isin(list(specs)))
          .withColumn("split", int_div(F.col("line_no") - 1, F.lit(lines_per_split)))
          .withColumn("marker_date", marker))

    splits = df.groupBy("source_file", "split").agg(
        F.max_by("marker_date", F.when(F.col("marker_date").isNotNull(), F.col("line_no")))
        .alias("last_date"),
        F.max(F.col("line").startswith("Geography;").cast("int")).alias("semi"))
    earlier = (Window.partitionBy("source_file").orderBy("split")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = splits.select(
        "source_file", "split",
        F.last("last_date", ignorenulls=True).over(earlier).alias("carry_date"),
        (F.max("semi").over(Window.partitionBy("source_file")) == 1).alias("semicolon"))

    upto = (Window.partitionBy("source_file", "split").orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df
            .withColumn("local_date", F.last("marker_date", ignorenulls=True).over(upto))
            .join(carry, ["source_file", "split"], "inner")
            .withColumn("week_date", F.coalesce("local_date", "carry_date"))
            .drop("split", "marker_date", "local_date", "carry_date"))


def parse_block_reports(lines: DataFrame, loaded_at=None,
                        specs: Mapping[str, BlockReportSpec] = BLOCK_REPORTS,
                        lines_per_split: int = DEFAULT_LINES_PER_SPLIT) -> DataFrame:
    """Turn report lines into dated raw sales rows, one per kept data line.

    Keeps lines whose first three fields are non-empty and whose first field is
    neither ``Geography`` nor a label; drops all-zero rows where the retailer's
    loader does.  Text stays exactly as exported.
    """
    dated = fill_block_dates(lines, specs, lines_per_split)
    df = parse_once(dated, parse_csv_fields(F.col("line"), F.col("semicolon")),
                    ["source_file", "line_no", "code", "week_date", "file_modified"])

    def present(name: str) -> Column:
        value = F.col(name)
        return value.isNotNull() & (value != "")

    geography = F.col("geography")
    labels = _by_code(F.col("code"), specs, lambda s: starts_with_any(geography, s.label_prefixes))
    zero_rows = _by_code(F.col("code"), specs, lambda s: F.lit(s.drop_zero_rows))
    is_zero = F.coalesce((F.col("dollar_sales") == "0") & (F.col("unit_sales") == "0"),
                         F.lit(False))
    keep = (present("geography") & present("product") & present("upc")
            & (geography != "Geography") & ~labels & ~(zero_rows & is_zero))

    store_id = _by_code(F.col("code"), specs, lambda s: (
        extract_store_id(geography) if s.store_from_geography else F.lit(None).cast("string")))
    group = _by_code(F.col("code"), specs, lambda s: F.lit(s.retail_group))
    # The store in unique_id: the extracted store id, else the geography itself.
    store_key = _by_code(F.col("code"), specs, lambda s: F.col(
        "store_id" if s.store_from_geography else "geography"))
    return (df.filter(keep)
            .select(group.alias("retail_group"), "source_file", "line_no", "geography",
                    "product", "upc", "dollar_sales", "unit_sales", "week_date",
                    store_id.alias("store_id"), "code", "file_modified")
            .withColumn("unique_id", pipe_key(
                F.col("code"), F.col("upc"), store_key,
                F.date_format("week_date", "yyyy-MM-dd")))
            .withColumn("loaded_at", _loaded_at(loaded_at))
            .select(*RAW_BLOCK_COLUMNS))
