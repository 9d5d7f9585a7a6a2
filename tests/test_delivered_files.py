"""Delivered files: folders of CSV files, wide store lists, late and repeated files."""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import functions as F
from promoscope.sources.store_lists import parse_store_lists, store_list_long
from promoscope.sources.tables import TABLE_SCHEMAS


def test_store_list_of_seventy_columns_keeps_them_all(spark):
    names = ["Store Number", *(f"Extra {i}" for i in range(69))]
    lines = [",".join(names), ",".join(str(i) for i in range(70))]
    table = spark.createDataFrame([("stores/pfg/PFG_Store_List_r01.csv", i + 1, text) for i, text in enumerate(lines)],
                                  "source_file string, line_no long, line string")
    assert store_list_long(parse_store_lists(table)).count() == 70


def _deliver(spark, landing: str, source_file: str, upcs: list[str], age_days: int) -> None:
    """Land one export file, modified ``age_days`` before 2026."""
    rows = [("2025-01-08", u, "Cola 2L", "17", "$5.00", "2", "$0.00", "0", source_file) for u in upcs]
    df = spark.createDataFrame(rows, ["week_end_date", "upc", "article_upc_description", "site_number", "sales", "units",
                                      "promo_sales", "promo_units", "source_file"])
    typed = spark.createDataFrame([], TABLE_SCHEMAS["lcl_export"]).unionByName(df, allowMissingColumns=True)
    folder = f"{landing}/lcl_export"
    typed.withColumn("file_modified", F.lit("2025-01-09").cast("timestamp")).coalesce(1).write.mode("append").parquet(folder)
    newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getctime)
    os.utime(newest, (1767225600 - age_days * 86400,) * 2)
