"""Promotion detection from price alone.

A week is a promotion week when its unit-weighted average price is at least
5% under the maximum average price of the series' current and 13 preceding
rows.  A series is one retail group, banner and UPC; it has one row per week,
so the window partitions stay small however large the sales fact grows.

Plan shape: sales -> join stores and retail weeks -> partial aggregate ->
exchange -> final aggregate -> exchange by series -> sort -> window.  Only
the weekly aggregate (far smaller than sales) crosses the second shuffle.

All price arithmetic is exact: dollar sums are integer micro-units, prices
integer cents, and every rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.money import (
    MICROS_PER_CENT, cents_to_amount, div_round_half_away, exact_ratio, round_amount, to_micros)
from promoscope.specs import PROMO_DEPTHS, PROMO_THRESHOLD_PCT, PROMO_WINDOW_ROWS, REGULAR

SERIES = ("retail_group", "banner", "upc_no")

WEEKLY_COLUMNS = ("retail_group", "banner", "upc_no", "product", "week_end_date", "week_index",
                  "dollar_sales", "unit_sales", "avg_price")

PROMO_COLUMNS = WEEKLY_COLUMNS + ("max_price_14w", "pct_off", "pct_off_bucket", "is_promo_week")

PROMO_KEY = ("retail_group", "banner", "upc_no", "week_end_date")


def week_index_lookup(retail_weeks: DataFrame) -> DataFrame:
    """Week-end date -> week index; one row per retail week, so it is broadcast."""
    return F.broadcast(retail_weeks.select(
        F.col("end_week").alias("week_end_date"),
        F.col("week_index").cast("long").alias("week_index")))


def weekly_aggregate(sales: DataFrame, stores: DataFrame, retail_weeks: DataFrame) -> DataFrame:
    """Join sales to stores and retail weeks and sum per series and week.

    Banner and retail group come from the store side; repeated store rows
    multiply.  Unknown stores and dates that are not a retail week end drop
    out (``orphan_sales`` reports them).  Output keeps exact integer columns:
    ``dollar_micros``, ``unit_sales`` and ``price_cents``.
    """
    s = sales.select("unique_store_id", "upc_no", "product", "week_end_date",
                     to_micros(F.col("dollar_sales")).alias("micros"), "unit_sales")
    st = stores.select("unique_store_id", "banner", "retail_group")
    joined = s.join(st, "unique_store_id", "inner").join(
        week_index_lookup(retail_weeks), "week_end_date", "inner")
    # Sums per product name first: that is a hash aggregate over all sales rows.
    # The least name is a string minimum, which sorts, but only the few sums.
    keys = [*SERIES, "week_end_date", "week_index"]
    by_name = joined.groupBy(*keys, "product").agg(
        F.sum("micros").alias("micros"), F.sum("unit_sales").alias("units"))
    agg = by_name.groupBy(*keys).agg(
        F.min("product").alias("product"),
        F.sum("micros").alias("dollar_micros"),
        F.sum("units").alias("unit_sales"))
    units = F.col("unit_sales")
    return agg.withColumn(
        "price_cents",
        F.when(units != 0, div_round_half_away(F.col("dollar_micros"),
                                               units * F.lit(MICROS_PER_CENT))))


def reference_price(weekly: DataFrame, rows: int = PROMO_WINDOW_ROWS,
                    frame: str = "rows") -> DataFrame:
    """Add ``max_cents``: the series' maximum price over the reference window.

    ``frame='rows'`` takes the current and ``rows - 1`` preceding rows of the
    series; ``frame='weeks'`` takes rows whose week index lies within
    ``rows - 1`` weeks before, so gaps in sales shorten the history.
    """
    w = Window.partitionBy(*SERIES).orderBy("week_index")
    if frame == "rows":
        w = w.rowsBetween(-(rows - 1), Window.currentRow)
    elif frame == "weeks":
        w = w.rangeBetween(-(rows - 1), Window.currentRow)
    else:
        raise ValueError(f"frame must be 'rows' or 'weeks', not {frame!r}")
    return weekly.withColumn("max_cents", F.max("price_cents").over(w))


def _ratio_at_least(p: Column, m: Column, pct: int) -> Column:
    """(m - p) / m >= pct / 100, exactly, for m != 0."""
    sign = F.when(m < 0, F.lit(-1)).otherwise(F.lit(1))
    return (m - p) * F.lit(100) * sign >= F.lit(pct) * F.abs(m)


def score_promotions(df: DataFrame, threshold_pct: int = PROMO_THRESHOLD_PCT,
                     depths=PROMO_DEPTHS) -> DataFrame:
    """Add ``pct_off``, ``pct_off_bucket`` and ``is_promo_week`` from the
    integer ``price_cents`` (p) and ``max_cents`` (m).

    ``is_promo_week`` is p <= (1 - threshold) m, NULL when p or m is NULL.
    ``pct_off`` is (m - p) / m rounded to 4 places, NULL when m is NULL or 0.
    The bucket is ``Regular`` unless the week is promoted and m != 0; then
    the unrounded ratio picks the deepest bucket it reaches.
    """
    p, m = F.col("price_cents"), F.col("max_cents")
    is_promo = F.when(p.isNotNull() & m.isNotNull(),
                      p * F.lit(100) <= m * F.lit(100 - threshold_pct))
    bucket = F.lit(REGULAR)
    for pct, label in sorted(depths):
        bucket = F.when(_ratio_at_least(p, m, pct), F.lit(label)).otherwise(bucket)
    return df.select(
        "*",
        F.when(m != 0, exact_ratio(m - p, m, 4)).alias("pct_off"),
        F.when(is_promo & (m != 0), bucket).otherwise(F.lit(REGULAR)).alias("pct_off_bucket"),
        is_promo.alias("is_promo_week"))


def weekly_output(weekly: DataFrame) -> DataFrame:
    """The weekly aggregate with output types (doubles rounded to 2 places)."""
    return weekly.select(
        *SERIES, "product", "week_end_date", "week_index",
        round_amount(F.col("dollar_micros")).alias("dollar_sales"), "unit_sales",
        cents_to_amount(F.col("price_cents")).alias("avg_price"))


def promo_output(scored: DataFrame) -> DataFrame:
    """Scored weeks in the promo table's columns and types."""
    return scored.select(
        *SERIES, "product", "week_end_date", "week_index",
        round_amount(F.col("dollar_micros")).alias("dollar_sales"), "unit_sales",
        cents_to_amount(F.col("price_cents")).alias("avg_price"),
        cents_to_amount(F.col("max_cents")).alias("max_price_14w"),
        "pct_off", "pct_off_bucket", "is_promo_week")


def promo_table(sales: DataFrame, stores: DataFrame, retail_weeks: DataFrame,
                frame: str = "rows", rows: int = PROMO_WINDOW_ROWS) -> DataFrame:
    """The promo table: one row per retail group, banner, UPC and week."""
    weekly = weekly_aggregate(sales, stores, retail_weeks)
    return promo_output(score_promotions(reference_price(weekly, rows, frame)))


def promo_to_exact(promo: DataFrame) -> DataFrame:
    """Stored promo rows back to exact integers (for incremental refresh)."""
    return promo.select(
        *SERIES, "product", "week_end_date", "week_index",
        to_micros(F.col("dollar_sales")).alias("dollar_micros"), "unit_sales",
        (to_micros(F.col("avg_price")) / F.lit(MICROS_PER_CENT)).cast("long").alias("price_cents"))
