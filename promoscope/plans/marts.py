"""The retail marts composed from a folder of input tables.

``RetailMarts`` builds each table once per instance as a lazy DataFrame:
raw rows -> conformed sales, stores, product and calendar -> promo.  When a
``Warehouse`` is given, the stores dimension is written there first, so the
planner sees its real size and broadcasts it only when it is small enough
(``spark.sql.autoBroadcastJoinThreshold``); otherwise the join is a
sort-merge join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from promoscope.operators import calendars, conform, promo
from promoscope.sources.block_reports import parse_block_reports
from promoscope.sources.flat_exports import load_flat_export, unify_flat_rows
from promoscope.sources.lookups import typed_retail_weeks
from promoscope.sources.sinks import Warehouse
from promoscope.sources.store_lists import parse_store_lists
from promoscope.sources.tables import read_table
from promoscope.specs import FLAT_EXPORTS

# Load time stamped on raw rows when the caller gives none, so that reruns
# over the same inputs give identical tables.
DEFAULT_LOADED_AT = "2026-01-05 00:00:00+00:00"


class RetailMarts:
    """Lazily built marts over the input tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, loaded_at=DEFAULT_LOADED_AT,
                 warehouse: Warehouse | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_at = loaded_at
        self.warehouse = warehouse

    def using(self, **tables: DataFrame) -> RetailMarts:
        """Use already built tables (e.g. read back from a warehouse) in place
        of computing them, for the named layers such as ``sales`` or ``stores``."""
        for name, df in tables.items():
            self.__dict__[name] = df
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # raw layer
    @cached_property
    def raw_block(self) -> DataFrame:
        """Block-report rows of ccl, pfg and sobeys (``ingest_block_reports``)."""
        return parse_block_reports(self.table("report_lines"), self.loaded_at)

    @cached_property
    def raw_flat(self) -> dict[str, DataFrame]:
        """Loaded rows of each flat export, all original columns kept."""
        return {code: load_flat_export(self.table(spec.table), spec, self.loaded_at)
                for code, spec in FLAT_EXPORTS.items()}

    @cached_property
    def raw_flat_unified(self) -> DataFrame:
        """The three flat exports' loaded rows in one shape (``ingest_flat_exports``)."""
        return conform.union_all(unify_flat_rows(self.raw_flat[code], spec)
                                 for code, spec in FLAT_EXPORTS.items())

    @cached_property
    def raw_sales(self) -> DataFrame:
        """All six retailers' raw rows in the shared raw-sales shape."""
        flat = [conform.unify_flat_raw(unify_flat_rows(self.raw_flat[code], spec), code)
                for code, spec in FLAT_EXPORTS.items()]
        return conform.union_all([conform.unify_block_rows(self.raw_block), *flat])

    # conformed layer
    @cached_property
    def typed_sales(self) -> DataFrame:
        return conform.type_sales(self.raw_sales)

    @cached_property
    def sales(self) -> DataFrame:
        return conform.sales_from_typed(self.typed_sales)

    @cached_property
    def quarantine(self) -> DataFrame:
        return conform.quarantine_from_typed(self.typed_sales)

    @cached_property
    def store_rows(self) -> DataFrame:
        """Parsed store-list rows (cells by header name)."""
        return parse_store_lists(self.table("store_list_lines"))

    @cached_property
    def stores_unstaged(self) -> DataFrame:
        listed = conform.conform_store_lists(self.store_rows)
        derived = conform.stores_from_sales(self.raw_flat["fcl"])
        return conform.classify_channel(listed.unionByName(derived),
                                        self.table("discount_banners"))

    @cached_property
    def stores(self) -> DataFrame:
        df = self.stores_unstaged.select(*conform.STORES_COLUMNS)
        if self.warehouse is not None:
            return self.warehouse.stage(df, "stores")
        return df

    @cached_property
    def product(self) -> DataFrame:
        return conform.conform_product(self.table("product_master"))

    @cached_property
    def retail_weeks(self) -> DataFrame:
        return typed_retail_weeks(self.table("retail_weeks"))

    @cached_property
    def calendar(self) -> DataFrame:
        weeks = self.retail_weeks
        return calendars.retail_calendar(calendars.days_of_weeks(weeks), weeks)

    # promotion layer
    @cached_property
    def weekly(self) -> DataFrame:
        return promo.weekly_aggregate(self.sales, self.stores, self.retail_weeks)

    def promo_table(self, frame: str = "rows") -> DataFrame:
        scored = promo.score_promotions(promo.reference_price(self.weekly, frame=frame))
        return promo.promo_output(scored)

    @cached_property
    def promo(self) -> DataFrame:
        return self.promo_table("rows")


def marts_over(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> RetailMarts:
    """Marts that ``warehouse`` holds are read from there; the others are built from raw tables."""
    marts = RetailMarts(spark, data_dir)
    if warehouse is None:
        return marts
    columns = {"sales": conform.SALES_COLUMNS, "stores": conform.STORES_COLUMNS, "product": conform.PRODUCT_COLUMNS}
    stored = {name: warehouse.find(name) for name in columns}
    promo_weeks = warehouse.by_week("promo")
    return marts.using(**{name: table.select(*columns[name]) for name, table in stored.items() if table is not None},
                       **({"promo": promo_weeks.read()} if promo_weeks.exists else {}))
