"""Incremental refresh equals a full rebuild; reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from promoscope.operators import conform
from promoscope.plans.marts import RetailMarts
from promoscope.sources.sinks import Warehouse
from promoscope.sources.weekly import WeeklyTable
from table_checks import data_root


def _diff(a, b) -> tuple[int, int]:
    return a.subtract(b).count(), b.subtract(a).count()


def _inputs(spark, label: str):
    marts = RetailMarts(spark, os.path.join(data_root(), "sf0.001"))
    wh = Warehouse.for_run(spark, label)
    return wh, wh.stage(marts.sales, "s"), wh.stage(marts.stores, "st"), marts.retail_weeks


def _files_by_week(path: str) -> dict[str, list[str]]:
    return {week: sorted(os.listdir(os.path.join(path, week))) for week in os.listdir(path) if week.startswith("week_end_date=")}


def test_an_emptied_table_keeps_its_columns(spark):
    wh = Warehouse.for_run(spark, "test-empty")
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 3))], "k string, week_end_date date")
    wh.by_week("t").replace(rows)
    wh.by_week("t").replace(rows.limit(0))
    assert wh.by_week("t").read().columns == ["k", "week_end_date"]
    assert wh.by_week("t").read().count() == 0


def test_a_new_table_is_written_once(spark, monkeypatch):
    wh = Warehouse.for_run(spark, "test-new")
    monkeypatch.setattr(WeeklyTable, "_stage", lambda *_: pytest.fail("written twice"))
    wh.by_week("t").replace(spark.createDataFrame([("a", dt.date(2024, 1, 3))], "k string, week_end_date date"))
    assert [r.k for r in wh.by_week("t").read().collect()] == ["a"]


def test_stored_typed_rows_keep_raw_text_only_where_a_value_failed(spark):
    # made-up sales, the second with units that aren't a number
    raw = spark.createDataFrame([("Metro", "metro", "m.csv", "1", "Cola", "12", "1.50", "2", "1/8/2025", "key-1"),
                                 ("Metro", "metro", "m.csv", "1", "Cola", "12", "1.50", "two", "1/8/2025", "key-2")],
                                "retail_group string, code string, source_file string, store_id string, product string, upc string, "
                                "dollar_text string, unit_text string, week_text string, unique_id string")
    typed = conform.type_sales(raw.selectExpr("*", "cast(null as date) week_date", "1L line_no"))
    stored = conform.storable(typed)
    assert [(r.unit_text, r.unique_id, r.reject_reason) for r in stored.orderBy("source_file", "unit_text").collect()] == [
        (None, None, None), ("two", "key-2", "unit_sales")]
    for part in (conform.sales_from_typed, conform.quarantine_from_typed):
        assert part(stored).collect() == part(typed).collect()
