"""Calendars: the daily retail calendar, date spines, a general date
dimension and 52/53-week fiscal years with 4-5-4 periods.

Calendars are generated by Spark from a date range (``sequence`` + ``explode``
or ``spark.range``); they are bounded by the span of days, never by the size
of the fact tables, so joining them is a broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("date", "year", "month", "day", "weekday", "quarter", "is_weekend",
                    "month_name", "month_year", "week_start", "week_end_date", "w_no",
                    "week_index")


def days_between(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (literal dates)."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    n = (end_d - start_d).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(name))


def days_of_weeks(retail_weeks: DataFrame, name: str = "date") -> DataFrame:
    """One row per day from the first start_week to the last end_week."""
    bounds = retail_weeks.agg(F.min("start_week").alias("lo"), F.max("end_week").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(name))


def thursday_on_or_before(d: Column) -> Column:
    """Start of the Thursday-to-Wednesday retail week containing ``d``."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) - 5, F.lit(7)))


def retail_calendar(days: DataFrame, retail_weeks: DataFrame | None = None,
                    week_rule: str = "containing") -> DataFrame:
    """Date parts, weekend flag, labels and the Thursday-to-Wednesday week.

    ``weekday`` is 1 = Sunday .. 7 = Saturday.  ``week_rule='containing'``
    starts the week on the Thursday on or before the date;
    ``'same_week_thursday'`` keeps the signed-modulo rule under which Sunday to
    Wednesday map to the following Thursday.  Week number and index come
    from the retail week whose end_week equals the week end (left join).
    """
    d = F.col("date")
    if week_rule == "containing":
        start = thursday_on_or_before(d)
    elif week_rule == "same_week_thursday":
        start = F.date_sub(d, (F.dayofweek(d) - 5) % 7)
    else:
        raise ValueError(f"unknown week_rule {week_rule!r}")
    cal = days.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("weekday"),
        F.quarter(d).alias("quarter"), F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM/yy").alias("month_year"),
        start.alias("week_start"), F.date_add(start, 6).alias("week_end_date"))
    if retail_weeks is None:
        return cal.select("*", F.lit(None).cast("int").alias("w_no"),
                          F.lit(None).cast("int").alias("week_index"))
    weeks = F.broadcast(retail_weeks.select(
        F.col("end_week").alias("week_end_date"), F.col("week_no").cast("int").alias("w_no"),
        F.col("week_index").cast("int").alias("week_index")))
    return cal.join(weeks, "week_end_date", "left").select(*CALENDAR_COLUMNS)


# Date spines -----------------------------------------------------------------

_STEPS = {"day": "1 day", "week": "7 days", "month": "1 month"}


def date_spine(bounds: DataFrame, datepart: str = "day", start: str = "start",
               end: str = "end") -> DataFrame:
    """One row per period start from ``start`` while strictly before ``end``.

    ``bounds`` holds one row with the two dates; an empty or inverted range
    gives no rows.  Period k starts at ``start + k * datepart``.
    """
    if datepart not in _STEPS:
        raise ValueError(f"datepart must be one of {sorted(_STEPS)}")
    lo, hi = F.col(start), F.col(end)
    last = F.date_sub(hi, 1)
    seq = F.when(lo < hi, F.sequence(lo, last, F.expr(f"interval {_STEPS[datepart]}")))
    return bounds.select(F.explode(seq).alias("period_start"))


def retail_weeks_bounds(retail_weeks: DataFrame) -> DataFrame:
    """First start_week and the day after the last end_week, as one row."""
    return retail_weeks.agg(F.min("start_week").alias("start"),
                            F.date_add(F.max("end_week"), 1).alias("end"))


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """The integers 1..n as ``generated_number``."""
    if n <= 0:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


# Date parts ------------------------------------------------------------------

def sunday_on_or_before(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def monday_on_or_before(d: Column) -> Column:
    return F.date_sub(d, F.weekday(d))


def sunday_week_of_year(d: Column) -> Column:
    """Number of Sundays from January 1 up to ``d`` (0 before the first)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def add_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Standard date parts of ``column``: names, weekday numbers (Sunday- and
    ISO-based), day of month and year, Sunday weeks and ISO weeks."""
    d = F.col(column)
    week_start = sunday_on_or_before(d)
    iso_start = monday_on_or_before(d)
    return df.select(
        "*", F.date_format(d, "EEE").alias("day_name"), F.date_format(d, "MMM").alias("month_name"),
        F.dayofweek(d).alias("day_of_week"), (F.weekday(d) + 1).alias("iso_day_of_week"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start"), F.date_add(week_start, 6).alias("week_end"),
        sunday_week_of_year(d).alias("week_of_year"),
        iso_start.alias("iso_week_start"), F.date_add(iso_start, 6).alias("iso_week_end"),
        F.weekofyear(d).alias("iso_week_of_year"))


def add_relative_periods(df: DataFrame, column: str, as_of) -> DataFrame:
    """Days, Sunday-weeks and months from ``column`` to ``as_of``, with flags
    for the Sunday-to-Saturday week and the calendar month before ``as_of``."""
    d = F.col(column)
    a = F.lit(as_of).cast("date")
    a_week = sunday_on_or_before(a)
    return df.select(
        "*", F.datediff(a, d).alias("days_since"),
        (F.datediff(a_week, sunday_on_or_before(d)) / 7).cast("int").alias("weeks_since"),
        ((F.year(a) - F.year(d)) * 12 + F.month(a) - F.month(d)).alias("months_since"),
        ((d >= F.date_sub(a_week, 7)) & (d < a_week)).alias("in_last_week"),
        (F.trunc(d, "month") == F.add_months(F.trunc(a, "month"), -1)).alias("in_last_month"))


def normalize_timestamps(df: DataFrame, column: str, zone: str) -> DataFrame:
    """Wall-clock time in ``zone`` (zone-less), epoch seconds and nearest day."""
    ts = F.col(column)
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return df.select(
        "*", local.alias("local_time"), F.unix_seconds(ts).alias("epoch_seconds"),
        F.to_date(local + F.expr("interval 12 hours")).alias("nearest_day"))


# General date dimension ------------------------------------------------------

def date_dimension(days: DataFrame, column: str = "date_day") -> DataFrame:
    """Day, Sunday-week, ISO-week, month, quarter and year attributes of each
    day, with prior-year dates by calendar (-1 year) and by weekday (-364 days)."""
    d = F.col(column)
    week_start = sunday_on_or_before(d)
    iso_start = monday_on_or_before(d)
    month_start = F.trunc(d, "month")
    quarter_start = F.trunc(d, "quarter")
    year_start = F.trunc(d, "year")
    return days.select(
        d.alias("date_day"), F.add_months(d, -12).alias("prior_year_date"),
        F.date_sub(d, 364).alias("prior_year_over_year_date"),
        F.dayofweek(d).alias("day_of_week"), (F.weekday(d) + 1).alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start_date"), F.date_add(week_start, 6).alias("week_end_date"),
        iso_start.alias("iso_week_start_date"), F.date_add(iso_start, 6).alias("iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"), F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"), month_start.alias("month_start_date"),
        F.last_day(d).alias("month_end_date"), F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"), year_start.alias("year_start_date"),
        F.date_sub(F.add_months(year_start, 12), 1).alias("year_end_date"))


# Fiscal years and periods ----------------------------------------------------

def fiscal_years(days: DataFrame, column: str = "date_day", year_end_month: int = 12,
                 week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """52/53-week fiscal years ending on the week-end nearest the close of
    ``year_end_month``.

    Weeks start on ``week_start_day`` (1 = Sunday) and must start inside the
    given days.  For each year Y, of the weeks starting in the closing month,
    the one whose last day is nearest the month's end closes fiscal year
    ``Y - shift_year``; a fiscal year runs from the day after the previous
    close.  The first year has no previous close and is dropped.  Every
    intermediate table is bounded by the number of weeks in the span.
    """
    d = F.col(column)
    starts = (days.filter(F.dayofweek(d) == week_start_day)
              .select(d.alias("week_start_date"), F.date_add(d, 6).alias("week_end_date")))
    closing = (starts.filter(F.month("week_start_date") == year_end_month)
               .select((F.year("week_start_date") - shift_year).alias("fiscal_year_number"),
                       "week_end_date",
                       F.abs(F.datediff("week_end_date", F.last_day("week_start_date")))
                       .alias("_dist"))
               .groupBy("fiscal_year_number")
               .agg(F.min_by("week_end_date", "_dist").alias("fiscal_year_end_date")))
    ordered = Window.orderBy("fiscal_year_end_date")
    years = (closing.withColumn("fiscal_year_start_date",
                                F.date_add(F.lag("fiscal_year_end_date").over(ordered), 1))
             .filter(F.col("fiscal_year_start_date").isNotNull()))
    year_weeks = F.broadcast(years.select(
        "fiscal_year_number", "fiscal_year_start_date", "fiscal_year_end_date",
        F.explode(F.sequence("fiscal_year_start_date", "fiscal_year_end_date",
                             F.expr("interval 7 days"))).alias("week_start_date")))
    known_weeks = F.broadcast(starts.select("week_start_date"))
    offset = F.pmod(F.dayofweek(d) - week_start_day, F.lit(7))
    return (days.select(d.alias("date_day"), F.date_sub(d, offset).alias("week_start_date"))
            .join(known_weeks, "week_start_date", "inner")
            .join(year_weeks, "week_start_date", "inner")
            .select("date_day", "fiscal_year_number", "fiscal_year_start_date",
                    "fiscal_year_end_date", "week_start_date",
                    F.date_add("week_start_date", 6).alias("week_end_date"),
                    (F.datediff("week_start_date", "fiscal_year_start_date") / 7 + 1)
                    .cast("int").alias("fiscal_week_of_year")))


def fiscal_periods(fiscal_days: DataFrame) -> DataFrame:
    """4-5-4 periods inside 13-week quarters; week 53 joins period 12.

    ``fiscal_week_of_period`` is the dense rank of the fiscal week among the
    weeks of that period number over all years, computed on the small table
    of distinct (period, week) pairs.
    """
    w = F.col("fiscal_week_of_year")
    quarter = F.least((F.floor((w - 1) / 13)).cast("int"), F.lit(3))
    r = F.pmod(w - 1, F.lit(13))
    period_of_quarter = (F.when(w == 53, F.lit(3)).when(r <= 3, F.lit(1))
                         .when(r <= 8, F.lit(2)).otherwise(F.lit(3)))
    base = fiscal_days.select(
        "date_day", "fiscal_year_number", "fiscal_week_of_year",
        (quarter * 3 + period_of_quarter).alias("fiscal_period_number"),
        (quarter + 1).alias("fiscal_quarter_number"),
        period_of_quarter.alias("period_of_quarter"))
    ranks = (base.select("fiscal_period_number", "fiscal_week_of_year").distinct()
             .withColumn("fiscal_week_of_period", F.dense_rank().over(
                 Window.partitionBy("fiscal_period_number").orderBy("fiscal_week_of_year"))))
    return base.join(F.broadcast(ranks), ["fiscal_period_number", "fiscal_week_of_year"]).select(
        "date_day", "fiscal_year_number", "fiscal_week_of_year", "fiscal_period_number",
        "fiscal_quarter_number", "period_of_quarter",
        F.col("fiscal_week_of_period").cast("int").alias("fiscal_week_of_period"))
