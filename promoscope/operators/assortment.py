"""What stores carry: assortment, distribution, prices by channel and reporting gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.money import round_amount, to_micros
from promoscope.specs import BLOCK_REPORTS, FLAT_EXPORTS

RETAILERS = {code: spec.retail_group for code, spec in {**BLOCK_REPORTS, **FLAT_EXPORTS}.items()}


def _dollars() -> Column:
    return F.coalesce(to_micros(F.col("dollar_sales")), F.lit(0).cast("long"))


def assortment_matrix(sales: DataFrame, groups: dict[str, str] = RETAILERS) -> DataFrame:
    """Per numeric UPC, how many stores of each retailer sold it (``groups``: column to retail group).

    Sales are reduced to one row per UPC and store first, so a product that
    every store sells costs one row per store, not one per sale.
    """
    per_store = (sales.filter(F.col("upc_int").isNotNull())
                 .groupBy("upc_int", "retail_group", "unique_store_id")
                 .agg(F.max(F.coalesce(F.col("unit_sales") > 0, F.lit(False))).alias("sold")))
    sold = F.col("sold") & F.col("unique_store_id").isNotNull()
    counts = per_store.groupBy("upc_int").agg(
        *[F.count_if(sold & (F.col("retail_group") == group)).alias(code) for code, group in groups.items()])
    carried = sum(((F.col(code) > 0).cast("int") for code in groups), F.lit(0))
    return counts.select("upc_int", *groups, carried.alias("retailers"))


def channel_price_gap(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Unit-weighted price of each UPC in discount and conventional stores.

    Only weeks in which both channels sold the UPC count.  A store that is
    listed more than once counts once in each of its channels.
    """
    channels = stores.select("unique_store_id", "channel").distinct()
    rows = (sales.select("unique_store_id", "upc_no", "week_end_date", to_micros(F.col("dollar_sales")).alias("d"),
                         F.col("unit_sales").alias("u"))
            .dropna(subset=["week_end_date", "d", "u"]).join(channels, "unique_store_id"))
    discount = F.col("channel") == "Discount"
    weeks = (rows.groupBy("upc_no", "week_end_date")
             .agg(F.sum(F.when(discount, F.col("d"))).alias("dd"), F.sum(F.when(discount, F.col("u"))).alias("du"),
                  F.sum(F.when(~discount, F.col("d"))).alias("cd"), F.sum(F.when(~discount, F.col("u"))).alias("cu"))
             .filter("du > 0 and cu > 0"))
    prices = weeks.groupBy("upc_no").agg(
        F.count("*").alias("weeks"),
        (F.sum("dd").cast("double") / F.sum("du") / 1e6).alias("discount_price"),
        (F.sum("cd").cast("double") / F.sum("cu") / 1e6).alias("conventional_price"))
    return prices.withColumn("price_gap", F.when(F.col("conventional_price") != 0,
                                                 1 - F.col("discount_price") / F.col("conventional_price")))


def weighted_distribution(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Share of a banner's active stores that sell a UPC in a week, plain and by store sales.

    Sales are shuffled once, by store and week; sums per UPC and totals per
    store both come from that partitioning and one sort.  A task holds its rows
    hashed and sorted at once, so small partitions aren't merged into large ones.
    """
    partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banners = stores.select("unique_store_id", "banner").distinct()
    store_week = Window.partitionBy("unique_store_id", "week_end_date").orderBy("upc_no")
    whole = store_week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    selling = (sales.filter(F.col("week_end_date").isNotNull() & F.col("unique_store_id").isNotNull())
               .select("retail_group", "unique_store_id", "upc_no", "week_end_date", _dollars().alias("d"), "unit_sales")
               .repartition(partitions, "unique_store_id", "week_end_date")
               .groupBy("retail_group", "unique_store_id", "upc_no", "week_end_date")
               .agg(F.sum("d").alias("d"), F.sum("unit_sales").alias("u"))
               .withColumn("store_total", F.sum("d").over(whole))
               .filter("u > 0")
               # the first UPC of a store and week stands for the store among the active ones
               .withColumn("first", F.row_number().over(store_week) == 1))
    counted = selling.join(banners, "unique_store_id").groupBy("retail_group", "banner", "upc_no", "week_end_date").agg(
        F.count("*").alias("stores_selling"), F.sum("store_total").alias("selling_total"),
        F.count_if("first").alias("active"), F.sum(F.when(F.col("first"), F.col("store_total"))).alias("active_total"))
    banner_week = Window.partitionBy("retail_group", "banner", "week_end_date")
    total = F.sum("active_total").over(banner_week)
    return counted.select(
        "retail_group", "banner", "upc_no", "week_end_date", "stores_selling",
        (F.col("stores_selling") / F.sum("active").over(banner_week)).alias("distribution"),
        F.when(total != 0, F.col("selling_total").cast("double") / total).alias("weighted_distribution"))


def store_reporting_gaps(sales: DataFrame, retail_weeks: DataFrame) -> DataFrame:
    """Runs of retail weeks without any sales row of a store that had reported before.

    The weeks looked at end with the last one that any store of the retail
    group reported; a run that reaches it is still open.
    """
    order = Window.orderBy("week_index")    # over the calendar: one row per retail week
    weeks = retail_weeks.select(F.col("end_week").alias("week_end_date"), F.col("week_index").cast("long").alias("week_index")) \
        .withColumn("week_before", F.lag("week_end_date").over(order)) \
        .withColumn("week_after", F.lead("week_end_date").over(order))
    reported = (sales.filter(F.col("unique_store_id").isNotNull()).select("retail_group", "unique_store_id", "week_end_date")
                .distinct().join(weeks, "week_end_date"))
    last = reported.groupBy("retail_group").agg(F.max("week_index").alias("last_index"), F.max("week_end_date").alias("last_week"))
    by_store = Window.partitionBy("retail_group", "unique_store_id").orderBy("week_index")
    following = (reported.withColumn("next_index", F.lead("week_index").over(by_store))
                 .withColumn("before_next", F.lead("week_before").over(by_store))
                 .join(last, "retail_group"))
    still_open = F.col("next_index").isNull()
    length = F.coalesce("next_index", F.col("last_index") + 1) - F.col("week_index") - 1
    return following.filter(length > 0).select(
        "retail_group", "unique_store_id", F.col("week_after").alias("first_missing"),
        F.when(still_open, F.col("last_week")).otherwise(F.col("before_next")).alias("last_missing"),
        length.alias("weeks"), still_open.alias("still_open"))


def leading_brands(sales: DataFrame, product: DataFrame, k: int = 5, condition: str | None = None) -> DataFrame:
    """The ``k`` brands with the highest dollar sales in each category.

    ``condition`` is an SQL condition on sales rows.  Where a UPC has several
    product rows, its least category and least brand count.  Products without
    a brand add to their category's total only.
    """
    rows = sales.filter(condition) if condition else sales
    named = (product.filter(F.col("upc").isNotNull()).groupBy(F.col("upc").alias("upc_no"))
             .agg(F.min("category").alias("category"), F.min("brand").alias("brand")).filter("category is not null"))
    per_brand = (rows.groupBy("upc_no").agg(F.sum(_dollars()).alias("d")).join(named, "upc_no")
                 .groupBy("category", "brand").agg(F.sum("d").alias("d")))
    # one row per brand from here on
    category = Window.partitionBy("category")
    total = F.sum("d").over(category)
    best = F.row_number().over(category.orderBy(F.col("brand").isNull(), F.col("d").desc(), "brand"))
    return (per_brand.withColumn("share", F.when(total != 0, F.col("d").cast("double") / total)).withColumn("rank", best)
            .filter(F.col("brand").isNotNull() & (F.col("rank") <= k))
            .select("category", "rank", "brand", round_amount(F.col("d")).alias("dollar_sales"), "share"))


def lost_distribution(sales: DataFrame, k: int = 100, weeks: int = 13) -> DataFrame:
    """The ``k`` store-product pairs with the highest sales that have stopped selling.

    A pair is lost when it sold in the ``weeks`` weeks before the retail group's latest
    ``weeks`` and not since, while its store still sells something else.  Sales are
    reduced to one row per pair before pairs and stores meet.
    """
    latest = sales.groupBy("retail_group").agg(F.max("week_end_date").alias("latest"))     # one row for each retail group
    age = F.datediff("latest", "week_end_date")
    recent, sold = age < 7 * weeks, F.coalesce(F.col("unit_sales") > 0, F.lit(False))
    pairs = (sales.dropna(subset=["unique_store_id", "upc_int"]).join(F.broadcast(latest), "retail_group")
             .filter(age < 14 * weeks).groupBy("retail_group", "unique_store_id", "upc_int")
             .agg(F.max(recent & sold).alias("sells"), F.sum(F.when(~recent, _dollars())).alias("d"),
                  F.sum(F.when(~recent, F.col("unit_sales"))).alias("lost_units"),
                  F.max(F.when(sold, F.col("week_end_date"))).alias("last_sold")))
    open_stores = pairs.filter("sells").select("retail_group", "unique_store_id").distinct()
    order = [F.desc("d"), F.col("unique_store_id"), F.col("upc_int")]
    top = (pairs.filter("not sells and lost_units > 0").join(open_stores, ["retail_group", "unique_store_id"], "left_semi")
           .withColumn("d", F.round(F.col("d") / 10_000).cast("long")).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "retail_group", "unique_store_id", "upc_int",
                      "last_sold", (F.col("d") / 100).alias("lost_sales"), "lost_units")
