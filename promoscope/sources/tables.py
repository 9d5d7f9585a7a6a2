"""Declared schemas of the input tables and a reader for a folder of them.

Every read names its schema, so nothing is inferred and a column whose
physical type drifts fails loudly instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "source_file string, line_no bigint, line string, file_modified timestamp"

_FCL = ("week_end_date string, major_department_name string, upc string, "
        "product_name string, store_number string, store_name string, address string, "
        "city string, province string, postal_code string, dollar_sales string, "
        "unit_sales string, promotion_type_code string, promotion_type_name string, "
        "file_modified timestamp, source_file string")
_LCL = ("promo_year string, promo_year_week string, week_end_date string, "
        "article_upc_description string, upc string, site_number string, sales string, "
        "units string, promo_sales string, promo_units string, file_modified timestamp, "
        "source_file string")
_METRO = ("week_end_date string, store_no string, product string, dollar_sales string, "
          "unit_sales string, upc_id string, geography string, file_modified timestamp, "
          "source_file string")

TABLE_SCHEMAS = {
    "report_lines": LINES_SCHEMA,
    "store_list_lines": LINES_SCHEMA,
    "fcl_export": _FCL,
    "lcl_export": _LCL,
    "metro_export": _METRO,
    "product_master": ("product string, upc string, vendor string, brand string, "
                       "category string, subcategory string, item_size string, "
                       "item_unit string, pack_qty string"),
    "discount_banners": "discount_banner string",
    "retail_weeks": "start_week date, end_week date, week_no int, week_index int",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
