"""The whole pipeline in one run: raw inputs to marts, checks and counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.operators import conform, incremental, quality
from promoscope.plans import ingest
from promoscope.plans.jobs import MART_RULES
from promoscope.plans.marts import DEFAULT_LOADED_AT, RetailMarts
from promoscope.sources.sinks import Warehouse
from promoscope.specs import BLOCK_REPORTS, FLAT_EXPORTS

MART_TABLES = ("sales", "stores", "product", "calendar", "promo", "product_missing",
               "quality_report")


def run_all_marts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                  loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Load all raw inputs, build every mart, run the checks, count the tables.

    The ingest jobs fill the raw tables, which are new in every run, so running
    twice over the same inputs gives the same tables.  Each layer is written and
    read back before the next one uses it, so a lost executor costs only the layer
    being written.  A retailer without input, or any other failure, fails the run.
    """
    wh = warehouse or Warehouse.for_run(spark, "run_all_marts")
    raw = Warehouse.for_run(spark, "raw")
    ingest.ingest_block_reports(spark, data_dir, raw, loaded_at)
    ingest.ingest_flat_exports(spark, data_dir, raw, loaded_at)
    ingest.ingest_store_lists(spark, data_dir, raw)
    ingest.load_lookups(spark, data_dir, wh)
    marts = RetailMarts(spark, data_dir, loaded_at).using(
        raw_block=conform.union_all(raw.read(ingest.raw_table_name(code)) for code in BLOCK_REPORTS),
        raw_flat={code: raw.read(ingest.raw_table_name(code)) for code in FLAT_EXPORTS},
        store_rows=raw.read(ingest.STORE_ROWS), retail_weeks=wh.read("retail_weeks"))

    # Marts.
    typed = wh.stage(conform.storable(marts.typed_sales), "_typed_sales")
    wh.replace(conform.quarantine_from_typed(typed), "sales_quarantine")
    wh.publish(conform.sales_from_typed(typed), "sales", ["week_end_date"])
    wh.replace(marts.stores_unstaged.select(*conform.STORES_COLUMNS), "stores")
    wh.replace(marts.product, "product")
    wh.replace(marts.calendar, "calendar")
    tables = {name: wh.read(name) for name in ("sales", "stores", "product", "calendar")}
    marts.using(sales=tables["sales"], stores=tables["stores"], product=tables["product"])
    promo = wh.by_week("promo")
    promo.replace(marts.promo, incremental.PROMO_CLUSTER)
    tables["promo"] = promo.read()

    sales = tables["sales"].select("product", "upc_no", "retail_group")
    product = tables["product"].select(F.col("upc").alias("_upc"), "brand")
    missing = (sales.join(product, sales["upc_no"] == product["_upc"], "left")
               .filter(F.col("brand").isNull())
               .select("product", "upc_no", "retail_group", F.col("brand").cast("string")))
    wh.replace(missing, "product_missing")
    wh.replace(quality.quality_report(tables, MART_RULES), "quality_report")

    tables |= {name: wh.read(name) for name in ("product_missing", "quality_report")}
    counts = [tables[name].agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in MART_TABLES]
    return reduce(lambda a, b: a.unionByName(b), counts)
