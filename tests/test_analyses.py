"""Analyses against their reference SQL and the laws they promise; reports over stored marts."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_root, duck

from promoscope.operators import assortment
from promoscope.operators.promo_effects import forecast_weekly_units
from promoscope.operators.restatements import valid_sales
from promoscope.plans import analyses, jobs, pipeline
from promoscope.plans.marts import marts_over
from promoscope.plans.reference_sql import REFERENCE_SQL
from promoscope.sources.sinks import Warehouse

COMPARED = ["assortment_matrix", "channel_price_gap", "weighted_distribution", "store_reporting_gaps", "leading_brands",
            "promo_events", "promo_calendar_coverage", "category_promo_readout", "spike_driven_promotions",
            "promo_event_uplift", "price_elasticity", "promo_clashes", "lost_distribution"]
RAW = ("report_lines", "store_list_lines", "fcl_export", "lcl_export", "metro_export")


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, small) -> Warehouse:
    """A warehouse that holds every mart of the smallest tables."""
    warehouse = Warehouse.for_run(spark, "test-stored")
    pipeline.run_all_marts(spark, small, warehouse)
    return warehouse


@pytest.mark.parametrize("name", COMPARED)
def test_analysis_matches_sql_without_reading_raw_tables(spark, small, stored, name):
    found = getattr(analyses, name)(spark, small, warehouse=stored)
    assert not [f for f in found.inputFiles() if any(f"/{table}.parquet" in f for table in RAW)]
    assert_same_rows(found, duck(small), REFERENCE_SQL[name])


def test_reports_read_stored_marts(spark, small, stored):
    for job in (jobs.promo_overview, jobs.points_of_distribution, jobs.banner_frequency, jobs.sequential_violations):
        assert not [f for f in job(spark, small, warehouse=stored).inputFiles() if f.endswith(".parquet") and small in f]
    assert_same_rows(jobs.promo_overview(spark, small, warehouse=stored), duck(small), REFERENCE_SQL["promo_overview"])


def test_double_counted_sales_matches_sql(spark, small):
    assert_same_rows(analyses.double_counted_sales(spark, small), duck(small), REFERENCE_SQL["double_counted_sales"])


def test_declared_amounts_add_up_to_promo_sales(spark, small, stored):
    def by_group(rows, amount) -> dict[str, float]:
        return {r[0]: round(r[1], 1) for r in rows.groupBy("retail_group").agg(F.sum(amount)).collect()}

    declared = by_group(analyses.declared_promo_agreement(spark, small, warehouse=stored), F.col("flagged_sales") + F.col("other_sales"))
    totals = by_group(marts_over(spark, small, stored).promo, F.col("dollar_sales"))
    assert len(declared) == 2 and all(abs(totals[group] - amount) < 0.2 for group, amount in declared.items())


def test_nothing_is_revised_after_the_last_file(spark, small):
    assert analyses.promo_revisions(spark, small, "2100-01-01 00:00:00+00:00").isEmpty()


def test_dashboard_totals_agree_and_stay(spark, small, stored):
    first = analyses.publish_dashboard(spark, small, stored).collect()
    assert len({r.total_sales for r in first if r.total_sales is not None}) == 1 and len(first) == 5
    assert analyses.publish_dashboard(spark, small, stored).collect() == first


def test_backfilled_table_equals_a_full_build(spark, small, stored):
    warehouse = Warehouse.for_run(spark, "test-backfill")
    changes = analyses.backfill_promotions(spark, small, "2025-03-01 00:00:00+00:00", warehouse=warehouse).collect()
    assert sum(r.new_rows for r in changes) > 0 and sum(r.changed_rows for r in changes) > 0
    full, filled = marts_over(spark, small, stored).promo, warehouse.by_week("promo").read()
    assert filled.exceptAll(full.select(*filled.columns)).isEmpty() and filled.count() == full.count()
    assert analyses.backfill_promotions(spark, small, "2025-03-01 00:00:00+00:00", warehouse=warehouse).isEmpty()


def test_corrected_promotions_ignore_a_file_that_is_sent_again(spark):
    def sold(source_file: str, day: int, dollars: float, week: str = "2025-01-08") -> tuple:
        return (None, dt.datetime(2025, 2, day), source_file, "g", "1", 7, dt.date.fromisoformat(week), "g|1", "007", "Cola", dollars, 2, None)
    columns = ("reject_reason string, file_modified timestamp, source_file string, retail_group string, store_id string, upc_int long, week_end_date date, "
               "unique_store_id string, upc_no string, product string, dollar_sales double, unit_sales long, promo_type string")
    rows = [sold("a", 1, 4.0), sold("b", 2, 6.0), sold("b", 2, 6.0), sold("a", 1, 5.0, "2025-01-15")]
    found = [valid_sales(spark.createDataFrame(r, columns)) for r in (rows, [*rows, sold("c", 3, 6.0)])]
    assert [sorted(r.dollar_sales for r in f.collect()) for f in found] == [[5.0, 6.0]] * 2


def test_forecast_beats_the_mean_and_sees_no_later_sales(spark, small, stored):
    promo = marts_over(spark, small, stored).promo
    found = analyses.forecast_weekly_units(spark, small, warehouse=stored).toPandas()
    rows = promo.toPandas().dropna(subset=["unit_sales"]).fillna({"banner": ""}).sort_values("week_index")
    first = sorted(r[0] for r in promo.select("week_end_date").distinct().collect())[-8]
    series = ["retail_group", "banner", "upc_no"]
    naive = rows[rows.week_end_date < first].groupby(series).tail(13).groupby(series).unit_sales.mean().rename("naive").reset_index()
    both = found.fillna({"banner": ""}).merge(naive, on=series)
    assert len(both) == len(found) == len(rows[rows.week_end_date >= first].merge(naive, on=series)) > 0
    errors = [(both[c] - both.unit_sales).abs().sum() for c in ("forecast_units", "naive")]
    assert found.forecast_units.notna().all() and errors[0] <= 0.9 * errors[1], errors
    other = promo.withColumn("unit_sales", F.when(F.col("week_end_date") >= F.lit(first), F.col("unit_sales") + 5).otherwise(F.col("unit_sales")))
    again = forecast_weekly_units(other).toPandas()
    order = [*series, "week_end_date"]
    assert (again.sort_values(order).forecast_units.round(6).values == found.sort_values(order).forecast_units.round(6).values).all()


def test_distribution_sorts_store_weeks_once_in_partitions_that_stay_small(spark, capsys):
    sales = spark.createDataFrame([("G", "G|1", "12", dt.date(2025, 1, 8), 2.0, 1)],
                                  "retail_group string, unique_store_id string, upc_no string, week_end_date date, dollar_sales double, unit_sales long")
    found = assortment.weighted_distribution(sales, spark.createDataFrame([("G|1", "B")], "unique_store_id string, banner string"))
    found.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Sort \[unique_store_id#\d+ ASC NULLS FIRST, week_end_date", plan)) == 1
    assert "REPARTITION_BY_NUM" in plan     # adaptive execution doesn't merge these
    assert [(r.stores_selling, r.distribution, r.weighted_distribution) for r in found.collect()] == [(1, 1.0, 1.0)]
