"""Flat weekly exports: one CSV data row per store, UPC and week.

``load_flat_export`` applies the loader rules to export rows (drop incomplete
and all-zero rows, stamp lineage) and keeps every original column, because
the fcl store dimension is derived from the raw fcl rows.  ``unify_flat_rows``
maps a retailer's raw rows onto the shared raw-sales column names.
``read_flat_export`` reads real CSV files into the export shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.keys import pipe_key
from promoscope.sources.block_reports import LINE_CSV_OPTIONS, parse_once
from promoscope.sources.files import read_records
from promoscope.specs import FlatExportSpec

RAW_FLAT_COLUMNS = ("retail_group", "source_file", "store", "product", "upc", "dollar_sales",
                    "unit_sales", "week_text", "promo_type", "promo_sales", "promo_units",
                    "unique_id", "loaded_at")


def _loaded_at(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def _optional(name: str | None) -> Column:
    return F.col(name) if name else F.lit(None).cast("string")


def load_flat_export(export: DataFrame, spec: FlatExportSpec, loaded_at=None) -> DataFrame:
    """Loader rules for one retailer's export rows.

    Drops rows missing store, product name or UPC, and rows whose dollars and
    units are both exactly ``'0'`` (``'0.00'`` survives).  Adds
    ``retail_group``, ``unique_id`` (code, UPC, store and week text joined by
    ``|``, plus the promotion type for fcl) and ``loaded_at``.
    """
    c = F.col
    zero = F.coalesce((c(spec.dollars) == "0") & (c(spec.units) == "0"), F.lit(False))
    parts = [F.lit(spec.code), c(spec.upc), c(spec.store), c(spec.week)]
    if spec.promo_type:
        parts.append(c(spec.promo_type))
    return (export
            .dropna(subset=[spec.store, spec.product, spec.upc])
            .filter(~zero)
            .withColumn("retail_group", F.lit(spec.retail_group))
            .withColumn("unique_id", pipe_key(*parts))
            .withColumn("loaded_at", _loaded_at(loaded_at)))


def unify_flat_rows(raw: DataFrame, spec: FlatExportSpec) -> DataFrame:
    """A retailer's loaded rows under the shared raw-sales column names."""
    c = F.col
    return raw.select(
        "retail_group", "source_file", c(spec.store).alias("store"),
        c(spec.product).alias("product"), c(spec.upc).alias("upc"),
        c(spec.dollars).alias("dollar_sales"), c(spec.units).alias("unit_sales"),
        c(spec.week).alias("week_text"), _optional(spec.promo_type).alias("promo_type"),
        _optional(spec.promo_sales).alias("promo_sales"),
        _optional(spec.promo_units).alias("promo_units"),
        "unique_id", "loaded_at", "file_modified")


def read_flat_export(spark: SparkSession, path: str, spec: FlatExportSpec) -> DataFrame:
    """Read every ``*.csv`` under ``path`` into the export table shape.

    Columns are named by position from the spec, all strings, header skipped;
    ``source_file`` and ``file_modified`` come from the file metadata.  Quoted
    fields may run over several lines.
    """
    return parse_flat_records(read_records(spark, path), spec)


def parse_flat_records(records: DataFrame, spec: FlatExportSpec) -> DataFrame:
    """The records of a retailer's CSV files (``read_records``) in the export table shape."""
    schema = ", ".join(f"`{name}` string" for name in spec.columns)
    rows = records.filter("line_no > 1 and line != ''")
    return parse_once(rows, F.from_csv("line", schema, LINE_CSV_OPTIONS), ["file_modified", "source_file"]) \
        .select(*spec.columns, "file_modified", "source_file")
