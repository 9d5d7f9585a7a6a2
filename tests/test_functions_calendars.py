"""Column helpers and calendars against known values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promoscope.functions.keys import surrogate_key
from promoscope.functions.measures import haversine, url_host, url_parameter, url_path, width_bucket
from promoscope.functions.text import normalize_banner, province_code
from promoscope.operators import calendars


def test_surrogate_key(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    assert df.select(surrogate_key("x", "y", "z")).first()[0] == "7b193b3d33184464106f41ddf733783b"


def test_haversine_km(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "km")).first()[0]
    assert round(km) == 430


def test_width_bucket(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,)], "v double")
    got = [r[0] for r in df.select(width_bucket(F.col("v"), 200000, 600000, 4)).collect()]
    assert got == [0, 3, 5]


def test_url_parts(spark):
    # Made-up URLs, with and without a scheme.
    df = spark.createDataFrame([("https://www.example.com/a/b?utm_source=feed&x=1#top",),
                                ("example.org?q=1",), ("android-app://host.example/path",), (None,)],
                               "url string")
    rows = df.select(url_host(F.col("url")), url_path(F.col("url")),
                     url_parameter(F.col("url"), "utm_source")).collect()
    assert tuple(rows[0]) == ("www.example.com", "a/b", "feed")
    assert tuple(rows[1]) == ("example.org", "", None)
    assert rows[2][0] == "host.example"
    assert tuple(rows[3]) == (None, None, None)


def test_banner_and_province(spark):
    df = spark.createDataFrame([("FOOD BASICS", "YUKON"), ("No Name Store", "Yukon"), (None, None),
                                ("food basics ", "QUEBEC")], "b string, p string")
    rows = df.select(normalize_banner(F.col("b")), province_code(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("Food Basics", "YT"), ("no name", None), (None, None),
                                        ("food basics ", "QC")]


def test_date_parts_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.date(2020, 11, 29),)], "d date")
    r = calendars.add_date_parts(df, "d").first()
    assert (r["day_of_week"], r["iso_day_of_week"], r["day_of_year"], r["iso_week_of_year"],
            r["iso_week_start"]) == (1, 7, 334, 48, dt.date(2020, 11, 23))
    assert r["week_start"] == dt.date(2020, 11, 29) and r["day_name"] == "Sun"


def test_date_spine_excludes_end(spark):
    bounds = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2018, 1, 10))], "start date, end date")
    assert calendars.date_spine(bounds, "day").count() == 9
    empty = spark.createDataFrame([(dt.date(2018, 1, 10), dt.date(2018, 1, 1))], "start date, end date")
    assert calendars.date_spine(empty, "day").count() == 0
    months = [r[0] for r in calendars.date_spine(
        spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 4, 1))], "start date, end date"),
        "month").collect()]
    assert months == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)]


def test_retail_week_rule(spark):
    days = spark.createDataFrame([(dt.date(2020, 1, 5),)], "date date")
    assert calendars.retail_calendar(days).first()["week_end_date"] == dt.date(2020, 1, 8)
    assert calendars.retail_calendar(days, week_rule="same_week_thursday").first()[
        "week_end_date"] == dt.date(2020, 1, 15)


def test_fiscal_years_close_on_nearest_saturday(spark):
    days = calendars.days_between(spark, "2021-12-30", "2025-12-31", "date_day")
    fy = calendars.fiscal_years(days)
    ends = {r[0]: r[1] for r in fy.groupBy("fiscal_year_number").agg(
        F.max("fiscal_year_end_date")).collect()}
    assert ends == {2022: dt.date(2023, 12, 30), 2023: dt.date(2024, 12, 28),
                    2024: dt.date(2026, 1, 3)}
    periods = calendars.fiscal_periods(fy)
    w53 = periods.filter("fiscal_week_of_year = 53").select("fiscal_period_number").distinct()
    assert [r[0] for r in w53.collect()] == [12]
    first = periods.filter("fiscal_week_of_year = 5").first()
    assert (first["fiscal_period_number"], first["fiscal_week_of_period"]) == (2, 1)
