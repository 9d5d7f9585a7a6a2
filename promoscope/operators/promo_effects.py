"""What promotions do: false flags, extra sales, reaction to price and clashes between retailers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.money import cents_to_amount, exact_ratio, int_div, to_micros
from promoscope.functions.text import digits_to_long
from promoscope.operators.promo import SERIES
from promoscope.specs import PROMO_THRESHOLD_PCT, PROMO_WINDOW_ROWS


def _cents(amount: str) -> Column:
    """An amount of whole cents as an integer."""
    return int_div(to_micros(F.col(amount)), F.lit(10_000))


def spike_driven_promotions(promo: DataFrame, rows: int = PROMO_WINDOW_ROWS,
                            threshold_pct: int = PROMO_THRESHOLD_PCT) -> DataFrame:
    """Promotion weeks that would not be flagged without the highest price of their reference window.

    Each row looks at the prices of at most ``rows`` weeks.  Where the highest
    price occurs twice, the second greatest is as high, so the week keeps its flag.
    """
    window = Window.partitionBy(*SERIES).orderBy("week_index").rowsBetween(-(rows - 1), Window.currentRow)
    price = F.when(F.col("avg_price").isNotNull(), F.struct(_cents("avg_price").alias("cents"), F.col("week_end_date").alias("week")))
    ranked = F.sort_array(F.collect_list(price).over(window), asc=False)
    second = F.get("_prices", F.lit(1))["cents"]
    rests_on_one = second.isNull() | (_cents("avg_price") * 100 > second * (100 - threshold_pct))
    return (promo.withColumn("_prices", ranked).filter(F.col("is_promo_week") & rests_on_one)
            .select(*SERIES, "week_end_date", "dollar_sales", "avg_price", "max_price_14w",
                    cents_to_amount(second).alias("second_price"), F.get("_prices", F.lit(0))["week"].alias("spike_week_end")))


def promo_event_uplift(promo: DataFrame, n: int = 4) -> DataFrame:
    """Units and dollars that each promotion event brought beyond the ``n`` last ordinary weeks before it.

    Ordinary weeks are not on promotion and have both units and dollars.  Sums over the
    last ``n`` of them are carried forward to the event, so a series is sorted but never
    joined with itself, and it crosses the network once.
    """
    ordinary = ~F.coalesce("is_promo_week", F.lit(False)) & F.col("unit_sales").isNotNull() & F.col("dollar_sales").isNotNull()
    rows = (promo.select(*SERIES, "week_index", "week_end_date", "unit_sales", _cents("dollar_sales").alias("cents"),
                         F.coalesce("is_promo_week", F.lit(False)).alias("promoted"), ordinary.alias("ordinary"))
            .repartition(*SERIES))
    last = Window.partitionBy(*SERIES, "ordinary").orderBy("week_index").rowsBetween(-(n - 1), Window.currentRow)
    sums = F.struct(F.count("*").over(last).alias("weeks"), F.sum("unit_sales").over(last).alias("units"), F.sum("cents").over(last).alias("cents"))
    before = Window.partitionBy(*SERIES).orderBy("week_index").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy(*SERIES, "promoted").orderBy("week_index")
    events = (rows.withColumn("_sums", sums).withColumn("_sums", F.when(F.col("ordinary"), F.col("_sums")))
              .withColumn("base", F.last("_sums", ignorenulls=True).over(before))
              .withColumn("run", F.col("week_index") - F.row_number().over(in_order))
              .filter("promoted").groupBy(*SERIES, "run")
              .agg(F.min("week_end_date").alias("first_week_end"), F.count("*").alias("weeks"),
                   F.min_by("base", "week_index").alias("base"), F.sum("unit_sales").alias("units"), F.sum("cents").alias("cents")))

    def extra(name: str, per_unit: int) -> Column:
        found = F.col("base.weeks")
        return exact_ratio(F.col(name) * found - F.col("weeks") * F.col(f"base.{name}"), found * per_unit, 4)

    return events.select(*SERIES, "first_week_end", "weeks", F.coalesce("base.weeks", F.lit(0).cast("long")).alias("baseline_weeks"),
                         extra("units", 1).alias("extra_units"), extra("cents", 100).alias("extra_sales"))


def _series_moves(promo: DataFrame) -> DataFrame:
    """Per series, how log price moves by itself (``xx``) and with log units (``xy``); NULL where the price stays."""
    price, units = F.ln("avg_price"), F.ln("unit_sales")
    moved = F.min("avg_price") != F.max("avg_price")
    return (promo.filter("avg_price > 0 and unit_sales > 0").groupBy(*SERIES)
            .agg(F.count("*").alias("n"), F.when(moved, F.covar_pop(price, units) * F.count("*")).alias("xy"),
                 F.when(moved, F.var_pop(price) * F.count("*")).alias("xx")))


def price_elasticity(promo: DataFrame, product: DataFrame) -> DataFrame:
    """How strongly units react to price, per retail group and product subcategory.

    The slope of log units over log price, from changes within each series alone.
    Series are summed up before the join with ``product``; a UPC with several product
    rows takes its least subcategory.
    """
    names = product.filter(F.col("upc").isNotNull()).groupBy(F.col("upc").alias("upc_no")).agg(F.min("subcategory").alias("subcategory"))
    return (_series_moves(promo).join(names, "upc_no", "left").groupBy("retail_group", "subcategory")
            .agg(F.count("*").alias("series"), F.sum("n").alias("weeks"), (F.sum("xy") / F.sum("xx")).alias("elasticity")))


def promo_clashes(promo: DataFrame) -> DataFrame:
    """Weeks in which at least two retail groups promote the same product, and who sells it cheapest.

    Products are told apart by the number in their UPC; UPCs that hold none are left out."""
    group = (promo.filter("is_promo_week").withColumn("upc_int", digits_to_long(F.col("upc_no"))).filter("upc_int is not null")
             .groupBy("upc_int", "week_end_date", "retail_group")
             .agg(F.min("avg_price").alias("low"), F.max("avg_price").alias("high"), F.sum("unit_sales").alias("units")))
    return (group.groupBy("upc_int", "week_end_date")
            .agg(F.count("retail_group").alias("retailers"), F.min("low").alias("lowest_price"), F.max("high").alias("highest_price"),
                 F.min(F.struct("low", "retail_group"))["retail_group"].alias("cheapest"), F.sum("units").alias("unit_sales"))
            .filter("retailers >= 2"))


def forecast_weekly_units(promo: DataFrame, weeks: int = 8, history: int = PROMO_WINDOW_ROWS - 1) -> DataFrame:
    """Forecast the units of the ``weeks`` latest weeks from earlier ones and the planned prices (``avg_price``).

    The mean of the last ``history`` earlier rows is scaled by what the planned price makes of
    demand, with the retail group's price elasticity in the earlier weeks.  Without a
    planned price the mean stands.  ``promo`` is read several times, so hand over a stored table.
    """
    latest = promo.select("week_end_date").distinct().orderBy(F.desc("week_end_date")).limit(weeks)
    held = F.col("week_end_date") >= F.lit(latest.agg(F.min("week_end_date")).first()[0])
    slopes = (_series_moves(promo.filter(~held)).groupBy("retail_group")      # one row for each retail group
              .agg(F.coalesce(F.sum("xy") / F.sum("xx"), F.lit(0.0)).alias("slope")))
    demand = F.when(F.col("avg_price") > 0, F.pow("avg_price", F.coalesce("slope", F.lit(0.0))))
    rows = (promo.filter("unit_sales is not null").join(F.broadcast(slopes), "retail_group", "left")
            .select(*SERIES, "week_index", "week_end_date", "unit_sales", demand.alias("demand"), held.alias("held")).repartition(*SERIES))
    last = Window.partitionBy(*SERIES, "held").orderBy("week_index").rowsBetween(-(history - 1), Window.currentRow)
    usual = F.struct(F.avg("unit_sales").over(last).alias("units"), F.avg("demand").over(last).alias("demand"))
    before = Window.partitionBy(*SERIES).orderBy("week_index")
    scaled = F.col("usual.units") * F.coalesce(F.col("demand") / F.col("usual.demand"), F.lit(1.0))
    return (rows.withColumn("usual", usual).withColumn("usual", F.when(~F.col("held"), F.col("usual")))
            .withColumn("usual", F.last("usual", ignorenulls=True).over(before))
            .filter("held and usual is not null").select(*SERIES, "week_end_date", "unit_sales", scaled.alias("forecast_units")))
