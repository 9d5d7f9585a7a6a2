"""Approximate aggregates for very large inputs.

Sketches keep a fixed-size state per group (HyperLogLog++ registers, a
quantile summary), so their partial aggregation is bounded however many rows
a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps every group within a
# 5% error with a wide margin.
POD_RSD = 0.01
# Groups whose estimate falls under this bound are counted exactly, so small
# counts (below 100) are always exact.
EXACT_BELOW = 200


def pod_count_estimate(sales: DataFrame, by: Sequence[str] = ("retail_group", "week_end_date"),
                       rsd: float = POD_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct selling pods per group, estimated with HyperLogLog++.

    One pass estimates every group.  Groups estimated under ``exact_below``
    are then counted exactly from their own rows only (a semi-join on the
    small set of small groups), so small counts carry no error.
    """
    selling = F.when(F.col("unit_sales") > 0, F.col("pod"))
    est = sales.groupBy(*by).agg(F.approx_count_distinct(selling, rsd).alias("_est"),
                                 F.count(F.lit(1)).alias("rows"))
    small = est.filter(F.col("_est") < exact_below).select(*by)
    on = reduce(lambda a, b: a & b, [sales[c].eqNullSafe(small[c]) for c in by])
    exact = (sales.join(small, on, "left_semi")
             .groupBy(*by).agg(F.count_distinct(selling).alias("_exact")))
    on2 = reduce(lambda a, b: a & b, [est[c].eqNullSafe(exact[c]) for c in by])
    return (est.join(exact, on2, "left")
            .select(*[est[c] for c in by],
                    F.coalesce(F.col("_exact"), F.col("_est")).alias("pods_estimate"), "rows"))


def promo_price_quantiles(promo: DataFrame, by: Sequence[str] = ("retail_group",),
                          accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile promotion-week price per group.

    The quantile summary returns observed prices whose rank error is at most
    ``n / accuracy``.
    """
    rows = promo.filter((F.col("is_promo_week") == F.lit(True)) & F.col("avg_price").isNotNull())
    q = F.percentile_approx("avg_price", [0.5, 0.9], accuracy)
    return (rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def weekly_distribution(sales: DataFrame, precision: int = 16) -> DataFrame:
    """One summary per retail group and week: a sketch of the points of distribution that sold.

    Sketches of 2^16 cells merge without loss; their standard error is 0.4%, and
    counts below a few thousand are exact."""
    sold = F.when(F.col("unit_sales") > 0, F.col("pod"))
    return (sales.filter("week_end_date is not null").groupBy("retail_group", "week_end_date")
            .agg(F.hll_sketch_agg(sold, precision).alias("pods")))


def distribution_by_period(weekly: DataFrame) -> DataFrame:
    """Points of distribution per month, quarter and year, from weekly summaries alone."""
    grains = F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("week_end_date", g).alias("period_start")) for g in ("month", "quarter", "year")))
    return (weekly.select("retail_group", "week_end_date", "pods", F.inline(grains))
            .groupBy("retail_group", "grain", "period_start")
            .agg(F.count_distinct("week_end_date").alias("weeks"), F.hll_sketch_estimate(F.hll_union_agg("pods")).alias("pods_estimate")))
