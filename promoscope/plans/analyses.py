"""Assortment, distribution and promotion analyses over the marts.

Every job takes ``(spark, data_dir)`` and an optional ``warehouse``.  Marts that
the warehouse holds are read from there, the others are built from raw tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.money import round_amount, to_micros
from promoscope.operators import approx, assortment, incremental, promo_effects, promo_history, reports, restatements
from promoscope.operators import promo as promo_ops
from promoscope.plans.jobs import promo_mart
from promoscope.plans.marts import RetailMarts, marts_over
from promoscope.sources.sinks import Warehouse


def assortment_matrix(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stores per retailer that sell each product."""
    return assortment.assortment_matrix(marts_over(spark, data_dir, warehouse).sales)


def channel_price_gap(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Prices of the same product in discount and conventional stores."""
    marts = marts_over(spark, data_dir, warehouse)
    return assortment.channel_price_gap(marts.sales, marts.stores)


def weighted_distribution(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Share of a banner's stores that sell a product, plain and by store sales."""
    marts = marts_over(spark, data_dir, warehouse)
    return assortment.weighted_distribution(marts.sales, marts.stores)


def store_reporting_gaps(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Runs of weeks in which a store sent no sales."""
    marts = marts_over(spark, data_dir, warehouse)
    return assortment.store_reporting_gaps(marts.sales, marts.retail_weeks)


def leading_brands(spark: SparkSession, data_dir: str, k: int = 5, condition: str | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """The ``k`` best-selling brands of each category, over sales that meet ``condition``."""
    marts = marts_over(spark, data_dir, warehouse)
    return assortment.leading_brands(marts.sales, marts.product, k, condition)


def promo_events(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Successive promotion weeks merged into events."""
    return promo_history.promo_events(marts_over(spark, data_dir, warehouse).promo)


def promo_calendar_coverage(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Weeks without sales inside each series, and the windows they stretch."""
    return promo_history.promo_calendar_coverage(marts_over(spark, data_dir, warehouse).promo)


def category_promo_readout(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Promotion sales and discount depth per product category."""
    marts = marts_over(spark, data_dir, warehouse)
    return promo_history.category_promo_readout(marts.promo, marts.product)


def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far re-sent and restated files inflate sales."""
    return restatements.double_counted_sales(RetailMarts(spark, data_dir).typed_sales)


def declared_promo_agreement(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Promotions that retailers declare against weeks flagged by price."""
    wh = warehouse or Warehouse.for_run(spark, "declared_promo_agreement")
    promo = wh.by_week("promo").read() if wh.by_week("promo").exists else promo_mart(spark, data_dir, warehouse=wh)
    marts = marts_over(spark, data_dir, wh)
    return promo_history.declared_promo_agreement(marts.typed_sales, marts.stores, marts.retail_weeks, promo)


def promo_revisions(spark: SparkSession, data_dir: str, published_at="2025-07-01 00:00:00+00:00",
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Promo rows that files delivered since ``published_at`` have changed.

    Sales are parsed and stored once; both promo tables are built from them.
    """
    wh = warehouse or Warehouse.for_run(spark, "promo_revisions")
    marts = RetailMarts(spark, data_dir)
    sales, stores = _dated_sales(marts, wh), wh.stage(marts.stores, "_stores")
    before = sales.filter(F.col("file_modified") < F.lit(published_at).cast("timestamp"))
    return promo_history.promo_revisions(promo_ops.promo_table(before, stores, marts.retail_weeks),
                                         promo_ops.promo_table(sales, stores, marts.retail_weeks))


def _dated_sales(marts: RetailMarts, wh: Warehouse) -> DataFrame:
    """Sales with the time of the file that they came from, parsed and stored once."""
    return wh.stage(marts.typed_sales.filter("reject_reason is null").select(
        "unique_store_id", "upc_no", "product", "week_end_date", "dollar_sales", "unit_sales", "file_modified"), "_dated_sales")


def publish_dashboard(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the dashboard's report tables from the stored promo mart.

    The mart is built first only where the warehouse has none.  Each report
    replaces its earlier table.  Returns the rows of every report and, where it
    covers all sales, their total.
    """
    wh = warehouse or Warehouse.for_run(spark, "publish_dashboard")
    if not wh.by_week("promo").exists:
        promo_mart(spark, data_dir, warehouse=wh)
    promo, weeks = wh.by_week("promo").read(), RetailMarts(spark, data_dir).retail_weeks
    written = {
        "promo_overview": (reports.promo_overview(promo), "total_sales"),
        "year_over_year": (reports.year_over_year(promo, weeks), "dollar_sales"),
        "banner_benchmark": (reports.banner_benchmark(promo), None),
        "weekly_trend": (reports.weekly_trend(promo), "dollar_sales"),
        "price_comparison": (reports.price_comparison(promo), None)}
    counts = []
    for name, (report, total) in written.items():
        stored = wh.stage(report, f"report_{name}")
        dollars = F.coalesce(F.sum(to_micros(F.col(total))), F.lit(0).cast("long")) if total else F.lit(None).cast("long")
        counts.append(stored.agg(F.count("*").alias("rows"), dollars.alias("d"))
                      .select(F.lit(name).alias("report"), "rows", round_amount(F.col("d")).alias("total_sales")))
    return reduce(DataFrame.unionByName, counts)


def dashboard_totals(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Promotion totals at nine levels of area and period that add up."""
    marts = marts_over(spark, data_dir, warehouse)
    return reports.dashboard_totals(marts.promo, marts.retail_weeks)


def distribution_by_period(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Points of distribution per month, quarter and year; stores the weekly summaries that they come from."""
    wh = warehouse or Warehouse.for_run(spark, "distribution_by_period")
    weekly = approx.weekly_distribution(marts_over(spark, data_dir, warehouse).sales)
    return approx.distribution_by_period(wh.stage(weekly, "weekly_distribution"))


def spike_driven_promotions(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Promotion weeks that owe their flag to one high-priced week."""
    return promo_effects.spike_driven_promotions(marts_over(spark, data_dir, warehouse).promo)


def promo_event_uplift(spark: SparkSession, data_dir: str, n: int = 4, warehouse: Warehouse | None = None) -> DataFrame:
    """Extra units and dollars of each promotion event over the ``n`` ordinary weeks before it."""
    return promo_effects.promo_event_uplift(marts_over(spark, data_dir, warehouse).promo, n)


def price_elasticity(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Reaction of units to price per retail group and subcategory."""
    marts = marts_over(spark, data_dir, warehouse)
    return promo_effects.price_elasticity(marts.promo, marts.product)


def promo_clashes(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Products that several retailers promote in the same week."""
    return promo_effects.promo_clashes(marts_over(spark, data_dir, warehouse).promo)


def lost_distribution(spark: SparkSession, data_dir: str, k: int = 100, weeks: int = 13,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """The ``k`` best-selling store-product pairs that have stopped selling."""
    return assortment.lost_distribution(marts_over(spark, data_dir, warehouse).sales, k, weeks)


def corrected_promotions(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The promo table from valid sales only, stored as ``promo_corrected``, beside the flag from all sales."""
    wh = warehouse or Warehouse.for_run(spark, "corrected_promotions")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    typed = wh.stage(marts.typed_sales.select("reject_reason", "file_modified", "source_file", *restatements.REPORTED, "unique_store_id",
                                              "upc_no", "product", "dollar_sales", "unit_sales", "promo_type"), "_typed_sales")
    every = promo_ops.promo_table(typed.filter("reject_reason is null"), marts.stores, marts.retail_weeks)
    valid = promo_ops.promo_table(restatements.valid_sales(typed), marts.stores, marts.retail_weeks)
    table = wh.by_week("promo_corrected")
    table.replace(promo_history.with_earlier_flag(valid, every), incremental.PROMO_CLUSTER)
    return table.read()


def backfill_promotions(spark: SparkSession, data_dir: str, loaded_until="2025-07-01 00:00:00+00:00",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the stored promo table up to date with all files delivered since ``loaded_until``.

    Without a stored table, it is first built from the files before.  Only weeks with
    new or changed rows are written; returns how many of each there are per week.
    """
    wh = warehouse or Warehouse.for_run(spark, "backfill_promotions")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    sales, table = _dated_sales(marts, wh), wh.by_week("promo")
    arrived = F.col("file_modified") >= F.lit(loaded_until).cast("timestamp")
    if not table.exists:
        table.replace(promo_ops.promo_table(sales.filter(~arrived), marts.stores, marts.retail_weeks), incremental.PROMO_CLUSTER)
    changes = wh.stage(incremental.backfill_changes(table.read(), sales, arrived, marts.stores, marts.retail_weeks), "_changes")
    incremental.upsert(table, changes.drop("is_new"), promo_ops.PROMO_KEY, incremental.PROMO_CLUSTER)
    return changes.groupBy("week_end_date").agg(F.count_if("is_new").alias("new_rows"), F.count_if(~F.col("is_new")).alias("changed_rows"))


def forecast_weekly_units(spark: SparkSession, data_dir: str, weeks: int = 8, warehouse: Warehouse | None = None) -> DataFrame:
    """Forecasts for the latest ``weeks`` weeks from the weeks before, beside the units really sold."""
    wh = warehouse or Warehouse.for_run(spark, "forecast_weekly_units")
    promo = wh.by_week("promo").read() if wh.by_week("promo").exists else promo_mart(spark, data_dir, warehouse=wh)
    return promo_effects.forecast_weekly_units(promo, weeks)
