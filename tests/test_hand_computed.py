"""Small operators on tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from promoscope.functions.measures import safe_add, safe_divide, safe_subtract
from promoscope.functions.text import blank_to_null, select_except
from promoscope.operators import approx, calendars, conform, quality, reshape
from promoscope.sources.catalog import scan_matching_tables
from promoscope.sources.lookups import load_seed
from promoscope.sources.sinks import Warehouse


def rows(df, *order: str) -> list[tuple]:
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def day(month: int, number: int, year: int = 2024) -> dt.date:
    return dt.date(year, month, number)


def test_pivot_and_unpivot(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 3), ("b", "x", None)], "k string, c string, v int")
    assert rows(reshape.pivot_values(df, ["k"], "c", ["x", "y", "z"], then_value=F.col("v"), prefix="n_"), "k") == [("a", 2, 3, 0), ("b", None, 0, 0)]
    assert rows(reshape.pivot_values(df, [], "c", ["x"], agg="max")) == [(1,)]
    assert rows(reshape.unpivot_columns(df, ["k"], remove=["c"]), "k", "value") == [("a", "v", "2"), ("a", "v", "3"), ("b", "v", None)]


def test_union_top_values_and_first_rows(spark):
    a, b = spark.createDataFrame([(1, "x")], "i int, s string"), spark.createDataFrame([("7", 0.5)], "i string, d double")
    both = reshape.union_tables({"a": a, "b": b})
    assert both.columns == ["i", "s", "d", "source_relation"] and rows(both, "i") == [(1, "x", None, "a"), (7, None, 0.5, "b")]
    values = spark.createDataFrame([(v,) for v in ["q", "p", "p", None, "q", "r"]], "v string")
    assert rows(reshape.top_values(values, "v"), "position") == [(1, "p", 2), (2, "q", 2), (3, "r", 1), (4, None, 1)]
    assert rows(reshape.top_values(values, "v", 1)) == [(1, "p", 2)]
    assert rows(reshape.deduplicate(values.withColumn("n", F.lit(1)), ["n"], [F.desc("v")]).select("v")) == [("r",)]


@pytest.mark.parametrize("buckets", [4, 1 << 16])
def test_most_frequent_values_are_those_of_a_full_count(spark, buckets):
    df = spark.range(3000).selectExpr("case when id % 5 = 0 then 'hot' when id % 50 < 3 then null when id % 50 < 8 then concat('w', id % 50) "
                                      "else concat('r', id) end as v")
    for k in (1, 3, 40):
        assert rows(reshape.most_frequent_values(df, "v", k, buckets=buckets), "position") == rows(reshape.top_values(df, "v", k), "position")
    assert rows(reshape.most_frequent_values(df.filter("v = 'hot'"), "v", 3)) == [(1, "hot", 600)]
    assert reshape.most_frequent_values(df.limit(0), "v", 3).isEmpty()


def test_columns_and_blanks(spark):
    df = spark.createDataFrame([("", " ", 1)], "Name string, other string, n int")
    assert select_except(df, ["NAME"], prefix="p_").columns == ["p_other", "p_n"]
    assert rows(blank_to_null(df)) == [(None, " ", 1)]
    assert rows(conform.conform_product(spark.createDataFrame([("p", "0042", "v", None, "c", "s", "1", "L", "6")], "product string, upc string, vendor string, brand string, "
                "category string, subcategory string, item_size string, item_unit string, pack_qty string")))[0][:5] == ("p", "0042", 42, "v", None)


def test_safe_arithmetic(spark):
    x, y = F.col("x"), F.col("y")
    df = spark.createDataFrame([(3, None), (8, 0), (8, 2)], "x int, y int")
    assert rows(df.select(safe_add(x, y), safe_subtract(x, y), safe_divide(x, y))) == [(3, 3, None), (8, 8, None), (10, 6, 4.0)]


def test_seed_append_and_table_scan(spark, tmp_path):
    (tmp_path / "weeks.csv").write_text('no,name\n07,"a ""b"""\n')
    assert rows(load_seed(spark, str(tmp_path / "weeks.csv"), "no string, name string")) == [("07", 'a "b"')]
    warehouse = Warehouse.for_run(spark, "test-append")
    for _ in range(2):
        warehouse.append(spark.range(3), "t")
    assert warehouse.read("t").count() == 6
    for name in ("scan_one", "scan_two", "scan_old"):
        warehouse.read("t").createOrReplaceTempView(name)
    assert rows(scan_matching_tables(spark, "scan%", exclude="%old"), "relation") == [("scan_one", 6), ("scan_two", 6)]


def test_relative_periods_local_times_and_dimension(spark):
    found = rows(calendars.add_relative_periods(spark.createDataFrame([(day(2, 28),), (day(3, 9),)], "d date"), "d", "2024-03-13"), "d")
    assert found == [(day(2, 28), 14, 2, 1, False, True), (day(3, 9), 4, 1, 0, True, False)]
    times = spark.sql("select timestamp'2024-07-01 02:30:00+00:00' t")
    local = calendars.normalize_timestamps(times, "t", "America/Toronto").first()
    assert (local.local_time, local.epoch_seconds, local.nearest_day) == (dt.datetime(2024, 6, 30, 22, 30), 1719801000, day(7, 1))
    one = calendars.date_dimension(spark.createDataFrame([(day(2, 29),)], "date_day date")).first().asDict()
    assert one["date_day"] == day(2, 29) and day(2, 28, 2023) in one.values()


def test_freshness(spark):
    loads = spark.sql("select s, timestamp'2024-01-10 00:00:00' - make_dt_interval(0, h) t from values ('a', 24), ('b', 48), ('c', 49), ('a', 90) v(s, h)")
    found = quality.source_freshness(loads, "t", dt.datetime(2024, 1, 10), "s")
    assert rows(found.select("s", "age_hours", "status"), "s") == [("a", 24.0, "pass"), ("b", 48.0, "warn"), ("c", 49.0, "error")]


PROMO = [  # group, banner, upc, week, dollars, promoted, pct_off
    ("G", "A", "1", day(1, 3), 10.10, True, 0.2), ("G", "A", "2", day(1, 3), 30.30, False, 0.0),
    ("G", None, "1", day(1, 10), 5.0, True, 0.1), ("H", "B", "3", day(1, 4, 2023), 20.0, None, None), ("H", "B", "3", day(1, 3), 25.0, False, 0.0)]


@pytest.fixture(scope="module")
def promo(spark):
    return spark.createDataFrame([(*r, 1) for r in PROMO], "retail_group string, banner string, upc_no string, week_end_date date, "
                                 "dollar_sales double, is_promo_week boolean, pct_off double, unit_sales long")


@pytest.fixture(scope="module")
def weeks(spark):
    return spark.createDataFrame([(day(1, 4, 2023), 202301), (day(1, 3), 202401), (day(1, 10), 202402)], "end_week date, week_no int")


def test_distribution_from_weekly_sketches(spark):
    sales = spark.range(60_000).selectExpr("'G' retail_group", "date_add(date'2024-01-03', cast(id % 20 * 7 as int)) week_end_date",
                                           "concat('p', id % 7001) pod", "if(id % 7001 = 5, 0, 1) unit_sales")
    sales = sales.unionAll(sales).unionAll(spark.sql("select 'H', date'2024-05-01', null, 1 union all select 'H', date'2024-05-01', 'q', 2"))
    found = {tuple(r[:3]): tuple(r[3:]) for r in approx.distribution_by_period(approx.weekly_distribution(sales)).collect()}
    truth = (sales.filter("unit_sales > 0").groupBy("retail_group", F.trunc("week_end_date", "quarter").alias("q"))
             .agg(F.count_distinct("week_end_date"), F.count_distinct("pod")).collect())
    for group, quarter, n_weeks, pods in truth:
        weeks_found, estimate = found[group, "quarter", quarter]
        assert weeks_found == n_weeks and abs(estimate - pods) <= 0.02 * pods
    assert found["H", "year", day(1, 1)] == (1, 1)


def test_ungrouped_checks_equal_those_of_one_group(spark):
    rng = random.Random(9)
    steps = [None, None] + [n for i in range(400) for n in [i + (i > 200)] * (1 + (rng.random() < 0.05))]
    numbers = spark.createDataFrame([(n, 1) for n in steps], "n int, one int").repartition(5)
    found = quality.check_sequential(numbers, "n")
    expected = quality.check_sequential(numbers, "n", group_by=["one"])
    assert not found.isEmpty() and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()

    spans = [(i * 10, i * 10 + rng.choice([10, 10, 10, 9, 12])) for i in range(300)] + [(None, 4), (5, None), (50, 50)]
    ranges = spark.createDataFrame([(*s, 1) for s in spans], "lo int, hi int, one int").repartition(5)
    for gaps in ("allowed", "not_allowed", "required"):
        found = quality.check_exclusive_ranges(ranges, "lo", "hi", gaps=gaps)
        expected = quality.check_exclusive_ranges(ranges, "lo", "hi", ["one"], gaps)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_sequential_months(spark):
    dates = spark.createDataFrame([(day(1, 31),), (day(2, 29),), (day(4, 29),)], "d date")
    assert rows(quality.check_sequential(dates, "d", datepart="month")) == [(day(4, 29), day(2, 29))]
