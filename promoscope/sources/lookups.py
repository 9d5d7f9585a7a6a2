"""Lookups: discount banners and retail weeks, with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ("kind", "banner", "start_week", "end_week", "week_no", "week_index")


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup CSV with a header and declared column types."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def typed_retail_weeks(retail_weeks: DataFrame) -> DataFrame:
    return retail_weeks.select(
        F.col("start_week").cast("date").alias("start_week"),
        F.col("end_week").cast("date").alias("end_week"),
        F.col("week_no").cast("int").alias("week_no"),
        F.col("week_index").cast("int").alias("week_index"))


def lookups_long(discount_banners: DataFrame, retail_weeks: DataFrame) -> DataFrame:
    """Both lookups in one long table: ``week`` rows and distinct ``banner`` rows."""
    weeks = typed_retail_weeks(retail_weeks).select(
        F.lit("week").alias("kind"), F.lit(None).cast("string").alias("banner"),
        "start_week", "end_week", "week_no", "week_index")
    banners = (discount_banners.select(F.col("discount_banner").alias("banner")).distinct()
               .select(F.lit("banner").alias("kind"), "banner",
                       F.lit(None).cast("date").alias("start_week"),
                       F.lit(None).cast("date").alias("end_week"),
                       F.lit(None).cast("int").alias("week_no"),
                       F.lit(None).cast("int").alias("week_index")))
    return weeks.unionByName(banners)
