"""Promotions over time: events, gaps, revisions, categories and declared promotions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.money import clean_currency, parse_amount, round_amount, to_micros
from promoscope.operators.promo import PROMO_COLUMNS, PROMO_KEY, SERIES, week_index_lookup
from promoscope.specs import PROMO_BUCKETS, PROMO_WINDOW_ROWS, RETAIL_GROUPS


def _zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0).cast("long"))


def _same(left: DataFrame, right: DataFrame, keys) -> Column:
    """Equal keys, NULL matching NULL; the key columns of ``right`` start with ``r_``."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[f"r_{k}"]) for k in keys))


def promo_events(promo: DataFrame) -> DataFrame:
    """Merge successive promotion weeks of a series into events.

    Within a run of weeks, the week index less the row number stays the same.
    """
    order = Window.partitionBy(*SERIES).orderBy("week_index")
    return (promo.filter("is_promo_week").withColumn("run", F.col("week_index") - F.row_number().over(order))
            .groupBy(*SERIES, "run")
            .agg(F.min("week_end_date").alias("first_week_end"), F.max("week_end_date").alias("last_week_end"),
                 F.count("*").alias("weeks"), F.min("avg_price").alias("lowest_price"),
                 F.max("pct_off").alias("deepest_pct_off"),
                 round_amount(F.sum(to_micros(F.col("dollar_sales")))).alias("dollar_sales"),
                 F.sum("unit_sales").alias("unit_sales"))
            .drop("run"))


def promo_calendar_coverage(promo: DataFrame, rows: int = PROMO_WINDOW_ROWS) -> DataFrame:
    """Weeks without sales inside each series, and how many reference windows they stretch.

    Retail weeks are numbered without gaps, so the missing weeks of a series
    are those between its first and last that it has no row for.
    """
    window = Window.partitionBy(*SERIES).orderBy("week_index").rowsBetween(-(rows - 1), Window.currentRow)
    return (promo.select(*SERIES, "week_index").withColumn("oldest", F.min("week_index").over(window))
            .groupBy(*SERIES)
            .agg(F.min("week_index").alias("first_week"), F.max("week_index").alias("last_week"),
                 F.count("*").alias("weeks_sold"),
                 F.count_if(F.col("oldest") < F.col("week_index") - (rows - 1)).alias("stretched_weeks"))
            .select(*SERIES, "first_week", "last_week", "weeks_sold",
                    (F.col("last_week") - F.col("first_week") + 1 - F.col("weeks_sold")).alias("missing_weeks"),
                    "stretched_weeks"))


def promo_revisions(published: DataFrame, current: DataFrame) -> DataFrame:
    """Published promo rows whose figures or flag differ from the current ones.

    The product name doesn't count; rows that are only in ``current`` are new.
    """
    new = current.select(*[F.col(c).alias(f"r_{c}") for c in PROMO_COLUMNS])
    both = published.join(new, _same(published, new, PROMO_KEY))
    compared = [c for c in PROMO_COLUMNS if c not in (*PROMO_KEY, "product")]
    change = _zero(to_micros(F.col("r_dollar_sales"))) - _zero(to_micros(F.col("dollar_sales")))
    shown = [F.col(f"{side}{c}").alias(f"{name}_{c}") for c in ("avg_price", "max_price_14w", "is_promo_week")
             for side, name in (("", "old"), ("r_", "new"))]
    return both.filter(~_same(both, both, compared)).select(
        *PROMO_KEY, *shown, round_amount(change).alias("dollar_change"),
        (_zero(F.col("r_unit_sales")) - _zero(F.col("unit_sales"))).alias("unit_change"))


def with_earlier_flag(promo: DataFrame, earlier: DataFrame) -> DataFrame:
    """Promo rows with the flag that another promo table has for them (``was_promo_week``)."""
    flags = earlier.select(*[F.col(c).alias(f"r_{c}") for c in PROMO_KEY], F.col("is_promo_week").alias("was_promo_week"))
    return promo.join(flags, _same(promo, flags, PROMO_KEY), "left").select(*PROMO_COLUMNS, "was_promo_week")


def category_promo_readout(promo: DataFrame, product: DataFrame) -> DataFrame:
    """Promotion sales and depth of discounts per retail group and product category.

    Promo rows are summed per UPC before the product join; a UPC with several
    product rows takes its least category.
    """
    m, flagged = to_micros(F.col("dollar_sales")), F.coalesce("is_promo_week", F.lit(False))
    reached = {"weeks_5_plus": PROMO_BUCKETS[1:], "weeks_10_plus": PROMO_BUCKETS[2:], "weeks_20_plus": PROMO_BUCKETS[3:]}
    per_upc = promo.groupBy("retail_group", "upc_no").agg(
        F.sum(m).alias("total"), F.sum(F.when(flagged, m)).alias("promoted"),
        *[F.count_if(F.col("pct_off_bucket").isin(*buckets)).alias(name) for name, buckets in reached.items()])
    categories = product.filter(F.col("upc").isNotNull()).groupBy(F.col("upc").alias("upc_no")).agg(F.min("category").alias("category"))
    sums = (per_upc.join(categories, "upc_no", "left").groupBy("retail_group", "category")
            .agg(_zero(F.sum("total")).alias("total"), _zero(F.sum("promoted")).alias("promoted"),
                 *[F.sum(name).alias(name) for name in reached]))
    return sums.select("retail_group", "category", round_amount(F.col("total")).alias("total_sales"),
                       round_amount(F.col("promoted")).alias("promo_sales"),
                       F.when(F.col("total") != 0, F.col("promoted").cast("double") / F.col("total")).alias("promo_share"),
                       *reached)


def declared_promo_agreement(typed: DataFrame, stores: DataFrame, retail_weeks: DataFrame, promo: DataFrame) -> DataFrame:
    """Dollars by the promotion type a retailer declares, against the weeks flagged by price.

    ``typed`` is converted sales with ``promo_type`` (one type for each row) and
    ``promo_sales`` (the part of a row's dollars sold on promotion).
    """
    dollars = _zero(to_micros(F.col("dollar_sales")))
    part = _zero(to_micros(parse_amount(clean_currency(F.col("promo_sales")))))
    split = F.col("retail_group") == RETAIL_GROUPS["lcl"]

    def amount(name: Column, value: Column) -> Column:
        return F.struct(name.alias("declared_type"), value.alias("amount"))

    declared = F.when(split, F.array(amount(F.lit("Promo"), part), amount(F.lit("Regular"), dollars - part))) \
        .otherwise(F.array(amount(F.col("promo_type"), dollars)))
    rows = (typed.filter(F.col("reject_reason").isNull() & F.col("retail_group").isin(RETAIL_GROUPS["fcl"], RETAIL_GROUPS["lcl"]))
            .select("unique_store_id", "upc_no", "week_end_date", F.inline(declared)))
    weekly = (rows.join(stores.select("unique_store_id", "banner", "retail_group"), "unique_store_id")
              .join(week_index_lookup(retail_weeks), "week_end_date")
              .groupBy(*PROMO_KEY, "declared_type").agg(F.sum("amount").alias("amount")))
    flags = promo.select(*[F.col(c).alias(f"r_{c}") for c in PROMO_KEY], "is_promo_week")
    flagged = F.coalesce("is_promo_week", F.lit(False))
    sums = (weekly.join(flags, _same(weekly, flags, PROMO_KEY), "left").groupBy("retail_group", "declared_type")
            .agg(_zero(F.sum(F.when(flagged, F.col("amount")))).alias("flagged"),
                 _zero(F.sum(F.when(~flagged, F.col("amount")))).alias("other")))
    total = F.col("flagged") + F.col("other")
    return sums.select("retail_group", "declared_type", round_amount(F.col("flagged")).alias("flagged_sales"),
                       round_amount(F.col("other")).alias("other_sales"),
                       F.when(total != 0, F.col("flagged").cast("double") / total).alias("flagged_share"))
