"""Hand-computed cases of the promotion rule (exact cents, 14-row window)."""

from __future__ import annotations

import datetime as dt

import pytest

from promoscope.operators import promo

# Made-up weekly sales of one series: (week_index, dollars, units).
SERIES = [(1, "34.00", 10), (2, "32.40", 10), (3, "32.30", 10), (4, "30.60", 10),
          (5, "27.20", 10), (6, "5.00", 0), (30, "30.00", 10)]


def _weeks(spark, n=40):
    start = dt.date(2024, 1, 3)
    return spark.createDataFrame(
        [(start + dt.timedelta(weeks=i), start + dt.timedelta(weeks=i, days=6), 202400 + i, i + 1)
         for i in range(n)], "start_week date, end_week date, week_no int, week_index int")


def _sales(spark, rows):
    start = dt.date(2024, 1, 3)
    data = [("Store 1", "Cola", "064100000001", float(d), u,
             start + dt.timedelta(weeks=w - 1, days=6), "Test Group", "Test Group|1", "p")
            for w, d, u in rows]
    return spark.createDataFrame(
        data, "store_id string, product string, upc_no string, dollar_sales double, "
              "unit_sales long, week_end_date date, retail_group string, "
              "unique_store_id string, pod string")


def _stores(spark):
    return spark.createDataFrame([("Test Group|1", "Banner", "Test Group")],
                                 "unique_store_id string, banner string, retail_group string")


def _table(spark, rows, frame="rows"):
    out = promo.promo_table(_sales(spark, rows), _stores(spark), _weeks(spark), frame=frame)
    return {r["week_index"]: r for r in out.collect()}


def test_series_buckets(spark):
    t = _table(spark, SERIES)
    expect = {1: (3.40, 3.40, 0.0, "Regular", False), 2: (3.24, 3.40, 0.0471, "Regular", False),
              3: (3.23, 3.40, 0.05, "5-10%", True), 4: (3.06, 3.40, 0.1, "10-20%", True),
              5: (2.72, 3.40, 0.2, "20%+", True), 6: (None, 3.40, None, "Regular", None),
              30: (3.00, 3.40, 0.1176, "10-20%", True)}
    for week, (p, m, pct, bucket, flag) in expect.items():
        r = t[week]
        assert (r["avg_price"], r["max_price_14w"], r["pct_off"], r["pct_off_bucket"],
                r["is_promo_week"]) == (p, m, pct, bucket, flag), week


def test_week_frame_forgets_after_a_gap(spark):
    t = _table(spark, SERIES, frame="weeks")
    assert t[30]["max_price_14w"] == 3.00
    assert t[30]["pct_off_bucket"] == "Regular"


def test_unit_weighted_price(spark):
    start = dt.date(2024, 1, 3) + dt.timedelta(days=6)
    sales = spark.createDataFrame(
        [("1", "Cola", "u", 4.00, 1, start, "G", "G|1", "p"),
         ("2", "Cola", "u", 18.00, 9, start, "G", "G|2", "p")],
        "store_id string, product string, upc_no string, dollar_sales double, unit_sales long, "
        "week_end_date date, retail_group string, unique_store_id string, pod string")
    stores = spark.createDataFrame([("G|1", "B", "G"), ("G|2", "B", "G")],
                                   "unique_store_id string, banner string, retail_group string")
    row = promo.promo_table(sales, stores, _weeks(spark)).collect()[0]
    assert row["avg_price"] == 2.20


def test_rounding_tie_goes_away_from_zero(spark):
    assert _table(spark, [(1, "2.01", 2)])[1]["avg_price"] == 1.01


def test_window_edge(spark):
    rows = [(1, "5.00", 1)] + [(w, "4.00", 1) for w in range(2, 16)]
    t = _table(spark, rows)
    assert t[14]["pct_off_bucket"] == "20%+"
    assert t[15]["pct_off_bucket"] == "Regular"


@pytest.mark.parametrize("p,m,flag,bucket", [(133, 140, True, "5-10%"), (323, 340, True, "5-10%"),
                                             (134, 140, False, "Regular")])
def test_exact_five_percent_boundary(spark, p, m, flag, bucket):
    """Exactly 5% under the reference price is a promotion, decided in cents."""
    t = _table(spark, [(1, f"{m / 100:.2f}", 1), (2, f"{p / 100:.2f}", 1)])
    assert (t[2]["is_promo_week"], t[2]["pct_off_bucket"]) == (flag, bucket)


def test_unknown_store_and_off_week_dates_drop_out(spark):
    start = dt.date(2024, 1, 3)
    sales = spark.createDataFrame(
        [("9", "Cola", "u", 4.0, 1, start + dt.timedelta(days=6), "G", "G|9", "p"),
         ("1", "Cola", "u", 4.0, 1, start + dt.timedelta(days=3), "G", "Test Group|1", "p")],
        "store_id string, product string, upc_no string, dollar_sales double, unit_sales long, "
        "week_end_date date, retail_group string, unique_store_id string, pod string")
    assert promo.promo_table(sales, _stores(spark), _weeks(spark)).count() == 0
