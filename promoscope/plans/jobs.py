"""Mart, promotion, incremental and report jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters with
documented defaults and returns a DataFrame.  Jobs whose purpose is to
publish a table write it into a ``Warehouse`` (by default a fresh folder
under ``spark.checkpoint.dir``) and return it read back.  Reports and checks
read the marts that a given ``warehouse`` holds and parse raw tables only for
the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.keys import surrogate_key
from promoscope.functions.measures import haversine, url_host, url_parameter, url_path
from promoscope.functions.money import clean_currency, to_micros
from promoscope.functions.text import blank_to_null as blank_to_null_op
from promoscope.functions.text import holding_folder, select_except
from promoscope.operators import approx, calendars, conform, incremental, quality, reports
from promoscope.operators import promo as promo_ops
from promoscope.operators.reshape import most_frequent_values, top_values, union_tables, unpivot_columns
from promoscope.operators.restatements import latest_per_unique_id, restated_values
from promoscope.plans.marts import RetailMarts, marts_over
from promoscope.sources.catalog import register_tables, scan_matching_tables as scan_tables
from promoscope.sources.sinks import Warehouse
from promoscope.specs import PROMO_BUCKETS, PROVINCE_CODE_VALUES, REFRESH_WEEKS

# Reporting date used when a job needs an as-of time and none is given: the
# Monday after the last retail week of the input tables.
DEFAULT_AS_OF = "2026-01-05 00:00:00+00:00"


def _wh(spark: SparkSession, warehouse: Warehouse | None, label: str) -> Warehouse:
    return warehouse or Warehouse.for_run(spark, label)


# Marts ---------------------------------------------------------------------

def build_sales_mart(spark: SparkSession, data_dir: str,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Conform all raw sales; quarantine rows that fail to convert.

    Sales are published partitioned by week; the quarantine table keeps the
    raw text and the names of the failed fields.
    """
    wh = _wh(spark, warehouse, "build_sales_mart")
    marts = RetailMarts(spark, data_dir)
    typed = wh.stage(conform.storable(marts.typed_sales), "_typed_sales")
    wh.replace(conform.quarantine_from_typed(typed), "sales_quarantine")
    wh.publish(conform.sales_from_typed(typed), "sales", ["week_end_date"])
    return wh.read("sales", conform.SALES_COLUMNS)


def build_stores_mart(spark: SparkSession, data_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Five store lists plus fcl stores from its sales, with channel."""
    wh = _wh(spark, warehouse, "build_stores_mart")
    wh.replace(RetailMarts(spark, data_dir).stores, "stores")
    return wh.read("stores", conform.STORES_COLUMNS)


def build_product_mart(spark: SparkSession, data_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """The product dimension with a numeric UPC; repeated UPCs stay."""
    wh = _wh(spark, warehouse, "build_product_mart")
    wh.replace(RetailMarts(spark, data_dir).product, "product")
    return wh.read("product", conform.PRODUCT_COLUMNS)


def build_calendar(spark: SparkSession, data_dir: str, start=None, end=None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """The daily retail calendar; a bound not given is that of the retail weeks."""
    wh = _wh(spark, warehouse, "build_calendar")
    marts = RetailMarts(spark, data_dir)
    if start is not None or end is not None:
        first, last = marts.retail_weeks.agg(F.min("start_week"), F.max("end_week")).first()
        days = calendars.days_between(spark, start or first, end or last)
        cal = calendars.retail_calendar(days, marts.retail_weeks)
    else:
        cal = marts.calendar
    wh.replace(cal, "calendar")
    return wh.read("calendar", calendars.CALENDAR_COLUMNS)


def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined weekly aggregate inside the promo table, on its own."""
    return promo_ops.weekly_output(RetailMarts(spark, data_dir).weekly)


def promo_mart(spark: SparkSession, data_dir: str, frame: str = "rows",
               warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish the promo table (partitioned by week, sorted by
    banner and UPC).  The stores dimension is staged first so the planner
    broadcasts it only when its real size allows."""
    wh = _wh(spark, warehouse, "promo_mart")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    table = wh.by_week("promo")
    table.replace(marts.promo_table(frame), incremental.PROMO_CLUSTER)
    return table.read()


def promo_mart_week_frame(spark: SparkSession, data_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """The promo table with a 14-calendar-week reference window."""
    return promo_mart(spark, data_dir, "weeks",
                      warehouse or Warehouse.for_run(spark, "promo_mart_week_frame"))


def product_missing(spark: SparkSession, data_dir: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Sales rows whose UPC has no branded product (one row per joined row)."""
    wh = _wh(spark, warehouse, "product_missing")
    marts = RetailMarts(spark, data_dir)
    sales = marts.sales.select("product", "upc_no", "retail_group")
    product = marts.product.select(F.col("upc").alias("_upc"), "brand")
    joined = sales.join(product, sales["upc_no"] == product["_upc"], "left")
    missing = joined.filter(F.col("brand").isNull()).select(
        "product", "upc_no", "retail_group", F.col("brand").cast("string").alias("brand"))
    wh.replace(missing, "product_missing")
    return wh.read("product_missing", ["product", "upc_no", "retail_group", "brand"])


# Incremental ---------------------------------------------------------------

def refresh_promotions(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                       weeks: int = 16) -> DataFrame:
    """Refresh the stored promo table of ``warehouse`` from current sales.

    A given warehouse without a promo table gets it in full.  Without a
    warehouse, the table is first stored as it was ``weeks`` weeks before the
    latest sales of each retail group, and then brought up to date.
    """
    wh = _wh(spark, warehouse, "refresh_promotions")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    sales = wh.stage(marts.sales, "_sales")
    if warehouse is None:
        earlier = incremental.earlier_weeks(sales, incremental.group_spans(sales, weeks))
        incremental.refresh_promotions(wh.by_week("promo"), earlier, marts.stores, marts.retail_weeks)
    return incremental.refresh_promotions(wh.by_week("promo"), sales, marts.stores,
                                          marts.retail_weeks, weeks=weeks)


def weekly_refresh_replay(spark: SparkSession, data_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Replay history one sales week at a time through the refresh.

    Starting without a promo table, the refresh runs once per distinct sales
    week on the sales up to that week; the final table must equal a full
    build.  Sales are aggregated to weeks once and stored by week: a snapshot's
    weekly aggregate is the full one cut at its last week, so each refresh reads
    only the weeks that it recomputes.
    """
    wh = _wh(spark, warehouse, "weekly_refresh_replay")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    sales = wh.stage(marts.sales, "_sales")
    wh.publish(promo_ops.weekly_aggregate(sales, marts.stores, marts.retail_weeks), "_weekly", ["week_end_date"])
    weekly = wh.read("_weekly")
    # One row per retail group and week: bounded by groups x calendar weeks.
    group_weeks = (sales.filter(F.col("week_end_date").isNotNull() & F.col("retail_group").isNotNull())
                   .select("week_end_date", "retail_group").distinct().collect())
    delivered: dict[dt.date, list[str]] = {}
    for day, group in group_weeks:
        delivered.setdefault(day, []).append(group)
    table = wh.by_week("promo")
    spans: incremental.Spans = {}
    for day in sorted(delivered):
        spans |= {group: (day - dt.timedelta(weeks=REFRESH_WEEKS), day) for group in delivered[day]}
        incremental.refresh_from_weekly(table, weekly.filter(F.col("week_end_date") <= F.lit(day)), spans,
                                        restartable=False)
    return table.read()


def upsert_by_keys(spark: SparkSession, data_dir: str, target_before: str = "2025-01-01",
                   updates_from: str = "2024-10-01",
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Merge an update set into a stored promo table by key.

    Target: promo built on sales before ``target_before``.  Updates: promo on
    all sales, weeks from ``updates_from``.  Only touched week partitions are
    rewritten; a rerun gives the same table.
    """
    wh = _wh(spark, warehouse, "upsert_by_keys")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    sales = wh.stage(marts.sales, "_sales")
    target = promo_ops.promo_table(sales.filter(F.col("week_end_date") < F.lit(target_before)),
                                   marts.stores, marts.retail_weeks)
    table = wh.by_week("promo")
    table.replace(target, incremental.PROMO_CLUSTER)
    updates = promo_ops.promo_table(sales, marts.stores, marts.retail_weeks).filter(
        F.col("week_end_date") >= F.lit(updates_from))
    staged = wh.stage(updates, "_updates")
    incremental.upsert(table, staged, promo_ops.PROMO_KEY, incremental.PROMO_CLUSTER)
    return table.read()


# Raw-row jobs --------------------------------------------------------------

def dedupe_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per unique_id, from the most recently delivered file."""
    return latest_per_unique_id(RetailMarts(spark, data_dir).raw_sales)


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-UPC-weeks whose values changed in a later file, and by how much."""
    return restated_values(RetailMarts(spark, data_dir).typed_sales)


def source_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pass, warn or error per raw source by the age of its latest file."""
    marts = RetailMarts(spark, data_dir)
    frames = [marts.table("report_lines").select("source_file", "file_modified"),
              marts.table("store_list_lines").select("source_file", "file_modified")]
    frames += [marts.table(t).select("source_file", "file_modified")
               for t in ("fcl_export", "lcl_export", "metro_export")]
    files = frames[0]
    for df in frames[1:]:
        files = files.unionByName(df)
    kind = F.when(F.col("source_file").startswith("stores/"), F.lit("_stores")).otherwise(
        F.lit("_sales"))
    sources = files.withColumn("source", F.concat(holding_folder(F.col("source_file")), kind))
    return quality.source_freshness(sources, "file_modified", as_of, "source").select(
        "source", "latest_loaded_at", "age_hours", "status")


def normalize_load_times(spark: SparkSession, data_dir: str,
                         zone: str = "America/Toronto") -> DataFrame:
    """Each delivered file's time in local retail time, epoch seconds, nearest day."""
    marts = RetailMarts(spark, data_dir)
    names = ("report_lines", "store_list_lines", "fcl_export", "lcl_export", "metro_export")
    files = None
    for name in names:
        df = marts.table(name).select("source_file", "file_modified")
        files = df if files is None else files.unionByName(df)
    per_file = files.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    return calendars.normalize_timestamps(per_file, "file_modified", zone)


def safe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-promotion sales and units and promotion share of the lcl export."""
    lcl = RetailMarts(spark, data_dir).table("lcl_export")
    sales = to_micros(clean_currency(F.col("sales")).try_cast("decimal(24,6)"))
    promo_sales = to_micros(clean_currency(F.col("promo_sales")).try_cast("decimal(24,6)"))
    units = F.col("units").try_cast("long")
    promo_units = F.col("promo_units").try_cast("long")
    zero = F.lit(0).cast("long")
    return lcl.select(
        "source_file", F.col("site_number").alias("site"), "upc",
        F.col("week_end_date").alias("week_text"),
        ((F.coalesce(sales, zero) - F.coalesce(promo_sales, zero)).cast("double") / F.lit(1e6))
        .alias("non_promo_sales"),
        (F.coalesce(units, zero) - F.coalesce(promo_units, zero)).alias("non_promo_units"),
        F.when((sales != 0) & promo_sales.isNotNull(),
               promo_sales.cast("double") / sales.cast("double")).alias("promo_share"))


# Reports -------------------------------------------------------------------

def _promo(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return marts_over(spark, data_dir, warehouse).promo


def promo_overview(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.promo_overview(_promo(spark, data_dir, warehouse))


def year_over_year(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    marts = marts_over(spark, data_dir, warehouse)
    return reports.year_over_year(marts.promo, marts.retail_weeks)


def banner_benchmark(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.banner_benchmark(_promo(spark, data_dir, warehouse))


def weekly_trend(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.weekly_trend(_promo(spark, data_dir, warehouse))


def price_comparison(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.price_comparison(_promo(spark, data_dir, warehouse))


def promo_lift(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.promo_lift(_promo(spark, data_dir, warehouse))


def points_of_distribution(spark: SparkSession, data_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    return reports.points_of_distribution(marts_over(spark, data_dir, warehouse).sales)


def top_promoted_products(spark: SparkSession, data_dir: str, k: int = 20,
                          warehouse: Warehouse | None = None) -> DataFrame:
    return reports.top_promoted_products(_promo(spark, data_dir, warehouse), k)


def promo_depth_histogram(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 0.5,
                          n: int = 10, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.promo_depth_histogram(_promo(spark, data_dir, warehouse), lo, hi, n)


def pivot_bucket_counts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.pivot_bucket_counts(_promo(spark, data_dir, warehouse))


def orphan_sales(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    marts = marts_over(spark, data_dir, warehouse)
    return reports.orphan_sales(marts.sales, marts.stores, marts.retail_weeks)


def promo_by_fiscal_period(spark: SparkSession, data_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    marts = marts_over(spark, data_dir, warehouse)
    days = calendars.days_of_weeks(marts.retail_weeks, "date_day")
    periods = calendars.fiscal_periods(calendars.fiscal_years(days))
    return reports.promo_by_fiscal_period(marts.promo, periods)


def pod_count_approx(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return approx.pod_count_estimate(marts_over(spark, data_dir, warehouse).sales)


def price_quantiles_approx(spark: SparkSession, data_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    return approx.promo_price_quantiles(_promo(spark, data_dir, warehouse))


# Calendars -----------------------------------------------------------------

def date_spine(spark: SparkSession, data_dir: str, datepart: str = "day", start=None,
               end=None) -> DataFrame:
    """Period starts from ``start`` (default: first retail week start) up to
    ``end`` (default: the day after the last retail week), end excluded."""
    weeks = RetailMarts(spark, data_dir).retail_weeks
    bounds = calendars.retail_weeks_bounds(weeks)
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(end).cast("date"))
    return calendars.date_spine(bounds, datepart)


def _span_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.days_of_weeks(RetailMarts(spark, data_dir).retail_weeks, "date_day")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.date_dimension(_span_days(spark, data_dir))


def fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.fiscal_years(_span_days(spark, data_dir))


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendars.fiscal_periods(calendars.fiscal_years(_span_days(spark, data_dir)))


def _sales_dates(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return (marts_over(spark, data_dir, warehouse).sales.select("week_end_date")
            .filter(F.col("week_end_date").isNotNull()).distinct())


def sales_date_parts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return calendars.add_date_parts(_sales_dates(spark, data_dir, warehouse), "week_end_date")


def relative_periods(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF[:10],
                     warehouse: Warehouse | None = None) -> DataFrame:
    return calendars.add_relative_periods(_sales_dates(spark, data_dir, warehouse), "week_end_date", as_of)


# Keys, reshaping and enrichment --------------------------------------------

def sales_surrogate_keys(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """A hashed key per distinct store-UPC-week of sales, with its row count."""
    keys = ("retail_group", "store_id", "upc_no", "week_end_date")
    return (marts_over(spark, data_dir, warehouse).sales.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(*keys, surrogate_key(*keys).alias("sales_key"), "rows"))


def unpivot_store_attributes(spark: SparkSession, data_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    stores = marts_over(spark, data_dir, warehouse).stores
    return unpivot_columns(stores, ["unique_store_id"], field_name="field", value_name="value")


def union_flat_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    marts = RetailMarts(spark, data_dir)
    names = ("fcl_export", "lcl_export", "metro_export")
    return union_tables({n: marts.table(n) for n in names})


def scan_matching_tables(spark: SparkSession, data_dir: str, pattern: str = "%_export",
                         exclude: str | None = None) -> DataFrame:
    """Register the input tables as views, then count the matching ones."""
    register_tables(spark, data_dir, ("fcl_export", "lcl_export", "metro_export",
                                      "report_lines", "store_list_lines", "product_master",
                                      "discount_banners", "retail_weeks"))
    return scan_tables(spark, pattern, exclude)


def sales_select_except(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return select_except(marts_over(spark, data_dir, warehouse).sales,
                         ["UPC_INT", "Unique_Store_Id", "POD"], prefix="s_")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_to_null_op(RetailMarts(spark, data_dir).table("fcl_export"))


# Stand-in depot for the supplier distance report (Calgary, degrees).
DEPOT_LAT, DEPOT_LON = 51.05, -114.07


def supplier_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from stand-in supplier coordinates to the depot.

    Coordinates are derived from the supplier key: lat = 43 + (k mod 97) / 10,
    lon = -120 + (k mod 89) / 5.
    """
    sup = RetailMarts(spark, data_dir).table("supplier")
    k = F.col("s_suppkey")
    lat = F.lit(43.0) + F.pmod(k, F.lit(97)).cast("double") / F.lit(10.0)
    lon = F.lit(-120.0) + F.pmod(k, F.lit(89)).cast("double") / F.lit(5.0)
    return sup.select(k.alias("s_suppkey"), lat.alias("lat"), lon.alias("lon")).select(
        "s_suppkey", "lat", "lon",
        haversine(F.col("lat"), F.col("lon"), F.lit(DEPOT_LAT), F.lit(DEPOT_LON), "km")
        .alias("distance_km"))


def url_parts(spark: SparkSession, data_dir: str, parameter: str = "utm_source") -> DataFrame:
    pages = RetailMarts(spark, data_dir).table("pages")
    url = F.col("url")
    return pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                        url_parameter(url, parameter).alias(parameter))


def banner_frequency(spark: SparkSession, data_dir: str, k: int | None = None,
                     warehouse: Warehouse | None = None) -> DataFrame:
    freq = top_values(marts_over(spark, data_dir, warehouse).stores, "banner", k, count_name="stores")
    return freq.select("position", "banner", "stores")


def most_repeated_keys(spark: SparkSession, data_dir: str, k: int = 20, warehouse: Warehouse | None = None) -> DataFrame:
    """The ``k`` sales keys (store, UPC and week) that the most raw rows repeat, to trace files that are sent again and again."""
    wh = _wh(spark, warehouse, "most_repeated_keys")
    keys = wh.stage(RetailMarts(spark, data_dir).raw_sales.select("unique_id").filter("unique_id is not null"), "_sales_keys")
    return most_frequent_values(keys, "unique_id", k, count_name="raw_rows")


# Data-quality checks --------------------------------------------------------

def not_null_violations(spark: SparkSession, data_dir: str,
                        column: str = "unique_store_id",
                        warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_not_null(marts_over(spark, data_dir, warehouse).sales, column)


def unique_violations(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_unique(marts_over(spark, data_dir, warehouse).stores, "unique_store_id")


def accepted_values_violations(spark: SparkSession, data_dir: str,
                               warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_accepted_values(marts_over(spark, data_dir, warehouse).stores, "province",
                                         PROVINCE_CODE_VALUES)


def relationship_violations(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    marts = marts_over(spark, data_dir, warehouse)
    return quality.check_relationships(marts.sales, "unique_store_id", marts.stores,
                                       "unique_store_id").select("unique_store_id", "retail_group")


def composite_key_violations(spark: SparkSession, data_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_unique_combination(
        marts_over(spark, data_dir, warehouse).sales,
        ["retail_group", "store_id", "upc_no", "week_end_date"])


def expression_violations(spark: SparkSession, data_dir: str,
                          expression: str = "dollar_sales >= 0 and unit_sales >= 0",
                          warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_expression(marts_over(spark, data_dir, warehouse).sales, expression)


def range_violations(spark: SparkSession, data_dir: str, min_value: float = 0.0,
                     max_value: float = 100.0, warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_range(_promo(spark, data_dir, warehouse), "avg_price", min_value, max_value)


def at_least_one_violations(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_at_least_one(marts_over(spark, data_dir, warehouse).stores, "province",
                                      ["retail_group"])


def not_constant_violations(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_not_constant(marts_over(spark, data_dir, warehouse).stores, "banner",
                                      ["retail_group"])


def empty_string_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_empty_string(RetailMarts(spark, data_dir).table("fcl_export"),
                                          "address")


def null_proportion_violations(spark: SparkSession, data_dir: str, at_least: float = 0.99,
                               at_most: float = 1.0,
                               warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_not_null_proportion(marts_over(spark, data_dir, warehouse).product, "brand",
                                             at_least, at_most, ["category"])


# Banner spellings that normalization must have removed.
FORBIDDEN_BANNERS = ("NOFRILLS", "nofrills", "No Name Store", "FOOD BASICS", "food basics ")


def forbidden_values_violations(spark: SparkSession, data_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_not_accepted_values(marts_over(spark, data_dir, warehouse).stores, "banner",
                                             FORBIDDEN_BANNERS)


def recency_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF[:10],
                       interval_days: int = 14, warehouse: Warehouse | None = None) -> DataFrame:
    return quality.check_recency(marts_over(spark, data_dir, warehouse).sales, "week_end_date", as_of,
                                 interval_days, ["retail_group"])


def sequential_violations(spark: SparkSession, data_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    v = quality.check_sequential(_promo(spark, data_dir, warehouse), "week_index", 1,
                                 ["retail_group", "banner", "upc_no"])
    return v.select("retail_group", "banner", "upc_no", "week_index", "previous_week_index")


def range_overlap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    weeks = RetailMarts(spark, data_dir).retail_weeks.select(
        F.col("start_week").alias("lower_bound"),
        F.date_add("end_week", 1).alias("upper_bound"))
    return quality.check_exclusive_ranges(weeks, "lower_bound", "upper_bound",
                                          gaps="not_allowed").select(
        "lower_bound", "upper_bound", "next_lower_bound")


def rowcount_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    marts = RetailMarts(spark, data_dir)
    return quality.check_equal_rowcount(marts.raw_sales, marts.sales, ["retail_group"])


def fewer_rows_check(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    marts = marts_over(spark, data_dir, warehouse)
    return quality.check_fewer_rows(marts.promo, marts.sales, ["retail_group"])


def cardinality_equality(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    marts = marts_over(spark, data_dir, warehouse)
    return quality.check_cardinality(marts.sales, "unique_store_id", marts.stores,
                                     "unique_store_id")


def table_equality_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promo rows that differ between the row-based and the week-based reference window."""
    wh = Warehouse.for_run(spark, "table_equality_diff")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    marts.using(weekly=wh.stage(marts.weekly, "_weekly"))
    cols = ["retail_group", "banner", "upc_no", "week_end_date", "pct_off_bucket",
            "max_price_14w"]
    by_rows, by_weeks = (wh.stage(marts.promo_table(frame).select(*cols), f"_by_{frame}") for frame in ("rows", "weeks"))
    return quality.check_equality(by_rows, by_weeks, cols, {"max_price_14w": 2})


# The declared rule set of the marts.
MART_RULES = (
    *[quality.Rule("sales", "not_null", (c,)) for c in conform.SALES_COLUMNS if c != "upc_int"],
    *[quality.Rule("stores", "not_null", (c,)) for c in ("unique_store_id", "banner", "channel")],
    quality.Rule("product", "not_null", ("upc",)),
    *[quality.Rule("promo", "not_null", (c,)) for c in (*promo_ops.PROMO_KEY, "week_index")],
    quality.Rule("stores", "unique", ("unique_store_id",)),
    quality.Rule("product", "unique", ("upc",)),
    quality.Rule("calendar", "unique", ("date",)),
    quality.Rule("stores", "accepted_values", ("channel",), ("Discount", "Conventional")),
    quality.Rule("promo", "accepted_values", ("pct_off_bucket",), PROMO_BUCKETS),
    quality.Rule("sales", "relationships", ("unique_store_id",), parent_table="stores",
                 parent_field="unique_store_id"),
    quality.Rule("sales", "relationships", ("upc_no",), parent_table="product",
                 parent_field="upc"),
    quality.Rule("stores", "relationships", ("unique_store_id",), parent_table="sales",
                 parent_field="unique_store_id"),
    quality.Rule("promo", "relationships", ("week_end_date",), parent_table="calendar",
                 parent_field="week_end_date"),
    quality.Rule("promo", "unique_combination", ("retail_group", "banner", "upc_no", "week_index")),
    quality.Rule("sales", "expression", ("dollar_sales",), expression="dollar_sales >= 0"),
    quality.Rule("sales", "expression", ("unit_sales",), expression="unit_sales >= 0"),
    quality.Rule("promo", "expression", ("avg_price",), expression="avg_price >= 0"),
    quality.Rule("promo", "expression", ("pct_off",), expression="pct_off between 0 and 1"),
)


def quality_report(spark: SparkSession, data_dir: str,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Evaluate the declared rules on the marts and write the report."""
    wh = _wh(spark, warehouse, "quality_report")
    marts = RetailMarts(spark, data_dir, warehouse=wh)
    tables = {"sales": wh.stage(marts.sales, "_sales"), "stores": marts.stores,
              "product": wh.stage(marts.product, "_product"),
              "calendar": wh.stage(marts.calendar, "_calendar")}
    tables["promo"] = wh.stage(promo_ops.promo_table(tables["sales"], tables["stores"],
                                                     marts.retail_weeks), "_promo")
    wh.replace(quality.quality_report(tables, MART_RULES), "quality_report")
    return wh.read("quality_report", ["table_name", "check_name", "column_names", "failures"])


def as_of_date(value=DEFAULT_AS_OF) -> dt.date:
    return dt.date.fromisoformat(str(value)[:10])
