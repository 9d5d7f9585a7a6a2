"""The one-command run: repeatable, and failing when a retailer has no input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from promoscope.plans.pipeline import run_all_marts
from promoscope.sources.sinks import Warehouse
from table_checks import data_root

TABLES = ("report_lines", "store_list_lines", "fcl_export", "lcl_export", "metro_export", "product_master", "discount_banners", "retail_weeks")
SOURCE = os.path.join(data_root(), "sf0.001")


def _inputs_without(spark, folder, table: str, path: str) -> str:
    """Links to the input tables, where ``table`` lacks the rows of files under ``path``."""
    for name in TABLES:
        if name != table:
            os.symlink(os.path.join(SOURCE, f"{name}.parquet"), folder / f"{name}.parquet")
    (spark.read.parquet(os.path.join(SOURCE, f"{table}.parquet")).filter(~F.col("source_file").startswith(path))
     .write.parquet(str(folder / f"{table}.parquet")))
    return str(folder)


@pytest.mark.parametrize("table, path, message", [
    ("report_lines", "exports/pfg", "block report"), ("lcl_export", "exports/lcl", "lcl"), ("store_list_lines", "stores/metro", "metro")])
def test_missing_input_fails_the_run(spark, tmp_path, table, path, message):
    with pytest.raises(ValueError, match=message):
        run_all_marts(spark, _inputs_without(spark, tmp_path, table, path))


def test_a_second_run_gives_the_same_counts(spark):
    warehouse = Warehouse.for_run(spark, "test-run-twice")
    first = {r.table_name: r.rows for r in run_all_marts(spark, SOURCE, warehouse).collect()}
    assert first == {r.table_name: r.rows for r in run_all_marts(spark, SOURCE, warehouse).collect()}
    assert len(first) == 7 and all(first.values())
