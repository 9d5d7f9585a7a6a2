"""Reload safety and restatements of raw sales.

A retailer may resend a file or restate earlier weeks in a later file.  Both
operators group raw rows by ``unique_id`` with aggregations only (no window
over the key), so a key that holds a large share of the rows, such as the
NULL key, is reduced map-side before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.money import round_amount, to_micros


def latest_per_unique_id(raw: DataFrame) -> DataFrame:
    """One raw row per ``unique_id``: the one from the latest delivered file.

    Ties go to the greatest source file, then the greatest line number (NULL
    for flat exports); rows still tied are identical.  All NULL unique_ids
    form one group.
    """
    pick = F.max(F.struct("file_modified", "source_file", "line_no", "retail_group",
                          "dollar_text", "unit_text"))
    return (raw.groupBy("unique_id").agg(pick.alias("r"))
            .select("unique_id", F.col("r.retail_group").alias("retail_group"),
                    F.col("r.source_file").alias("source_file"),
                    F.col("r.file_modified").alias("file_modified"),
                    F.col("r.dollar_text").alias("dollar_sales"),
                    F.col("r.unit_text").alias("unit_sales")))


def restated_values(typed: DataFrame) -> DataFrame:
    """Keys whose values changed when a later file restated them.

    ``typed`` is raw sales with converted ``dollar_sales``/``unit_sales`` and
    ``reject_reason``; rows that failed to convert are ignored.  Rows of one
    key in one file (one ``file_modified``) are summed; the earliest and the
    latest file's sums are compared.
    """
    rows = typed.filter(F.col("unique_id").isNotNull() & F.col("reject_reason").isNull())
    per_file = rows.groupBy("unique_id", "file_modified").agg(
        F.sum(to_micros(F.col("dollar_sales"))).alias("d"), F.sum("unit_sales").alias("u"))
    agg = per_file.groupBy("unique_id").agg(
        F.min("file_modified").alias("first_seen"), F.max("file_modified").alias("last_seen"),
        F.count(F.lit(1)).alias("_files"),
        F.min_by(F.struct("d", "u"), "file_modified").alias("_first"),
        F.max_by(F.struct("d", "u"), "file_modified").alias("_last"))
    same = (F.col("_first.d").eqNullSafe(F.col("_last.d"))
            & F.col("_first.u").eqNullSafe(F.col("_last.u")))
    return (agg.filter((F.col("_files") >= 2) & ~same)
            .select("unique_id", "first_seen", "last_seen",
                    ((F.col("_last.d") - F.col("_first.d")).cast("double") / F.lit(1e6))
                    .alias("dollar_change"),
                    (F.col("_last.u") - F.col("_first.u")).alias("unit_change")))


REPORTED = ("retail_group", "store_id", "upc_int", "week_end_date")    # what a sales row is about


def _checked(typed: DataFrame) -> DataFrame:
    """Sales rows with a complete key, and whether they come from the latest file about it (``valid``)."""
    rows = typed.filter(F.col("reject_reason").isNull()).dropna(subset=["store_id", "upc_int", "week_end_date"])
    latest = F.max(F.struct("file_modified", "source_file")).over(Window.partitionBy(*REPORTED))
    return rows.withColumn("valid", F.struct("file_modified", "source_file").eqNullSafe(latest))


def valid_sales(typed: DataFrame) -> DataFrame:
    """Sales without restated and repeated rows: each store, UPC and week as its latest file reports it."""
    return (_checked(typed).filter("valid")
            .select(*REPORTED, "unique_store_id", "upc_no", "product", "dollar_sales", "unit_sales", "promo_type").distinct()
            .drop("promo_type"))


def double_counted_sales(typed: DataFrame) -> DataFrame:
    """Per retail group and week, sales as loaded and as valid.

    Of the rows about one store, UPC and week, those of the latest file are
    valid, and equal ones among them count once.  Rows are shuffled by store,
    UPC and week, of which any file holds only a few.
    """
    zero = F.lit(0).cast("long")
    distinct = (_checked(typed).groupBy(*REPORTED, "valid", "product", "upc_no", "dollar_sales", "unit_sales", "promo_type")
                .agg(F.count("*").alias("n"))
                .withColumn("d", F.coalesce(to_micros(F.col("dollar_sales")), zero))
                .withColumn("u", F.coalesce("unit_sales", zero)))
    sums = distinct.groupBy("retail_group", "week_end_date").agg(
        F.sum(F.col("d") * F.col("n")).alias("loaded"), F.sum(F.when(F.col("valid"), F.col("d")).otherwise(zero)).alias("kept"),
        F.sum(F.col("u") * F.col("n")).alias("loaded_units"),
        F.sum(F.when(F.col("valid"), F.col("u")).otherwise(zero)).alias("valid_units"))
    return sums.select("retail_group", "week_end_date", round_amount(F.col("loaded")).alias("loaded_sales"),
                       round_amount(F.col("kept")).alias("valid_sales"), "loaded_units", "valid_units",
                       F.when(F.col("kept") != 0, F.col("loaded").cast("double") / F.col("kept") - 1).alias("excess_share"))
