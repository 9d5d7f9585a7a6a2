"""Conform raw retailer rows into the shared sales, stores and product tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.keys import pipe_key
from promoscope.functions.money import clean_currency, parse_amount
from promoscope.functions.text import digits_to_long, normalize_banner, holding_folder, province_code
from promoscope.sources.store_lists import cell
from promoscope.specs import FCL_BANNER, FLAT_EXPORTS, RETAIL_GROUPS, STORE_LISTS, StoreListSpec

SALES_COLUMNS = ("store_id", "product", "upc_no", "upc_int", "dollar_sales", "unit_sales",
                 "week_end_date", "retail_group", "unique_store_id", "pod")

QUARANTINE_COLUMNS = ("retail_group", "source_file", "line_no", "store_id", "product", "upc",
                      "dollar_text", "unit_text", "week_text", "week_date", "unique_id", "reject_reason")

STORES_COLUMNS = ("store_name", "store_id", "banner", "province", "retail_group",
                  "unique_store_id", "channel")

PRODUCT_COLUMNS = ("product", "upc", "upc_int", "vendor", "brand", "category", "subcategory",
                   "item_size", "item_unit", "pack_qty")

# Shared raw-sales shape that every retailer's loaded rows map onto.
RAW_SALES_COLUMNS = ("retail_group", "code", "source_file", "line_no", "file_modified",
                     "store_id", "product", "upc", "dollar_text", "unit_text", "week_text",
                     "week_date", "unique_id", "promo_type", "promo_sales")


def unify_block_rows(raw_block: DataFrame) -> DataFrame:
    """Block-report raw rows in the shared raw-sales shape.

    The store is the geography for ccl and pfg and the extracted id for sobeys.
    """
    return raw_block.select(
        "retail_group", holding_folder(F.col("source_file")).alias("code"), "source_file",
        "line_no", "file_modified",
        F.coalesce("store_id", F.when(F.col("retail_group") != RETAIL_GROUPS["sobeys"],
                                      F.col("geography"))).alias("store_id"),
        "product", "upc", F.col("dollar_sales").alias("dollar_text"),
        F.col("unit_sales").alias("unit_text"),
        F.lit(None).cast("string").alias("week_text"), "week_date", "unique_id",
        F.lit(None).cast("string").alias("promo_type"), F.lit(None).cast("string").alias("promo_sales"))


def unify_flat_raw(unified_flat: DataFrame, code: str) -> DataFrame:
    """Flat-export rows (``unify_flat_rows`` shape) in the shared raw-sales shape."""
    return unified_flat.select(
        "retail_group", F.lit(code).alias("code"), "source_file",
        F.lit(None).cast("long").alias("line_no"), "file_modified",
        F.col("store").alias("store_id"), "product", "upc",
        F.col("dollar_sales").alias("dollar_text"), F.col("unit_sales").alias("unit_text"),
        "week_text", F.lit(None).cast("date").alias("week_date"), "unique_id", "promo_type",
        "promo_sales")


def _flat_week(code: Column, text: Column) -> Column:
    expr = F.lit(None).cast("date")
    for spec in FLAT_EXPORTS.values():
        expr = F.when(code == spec.code, F.try_to_date(text, spec.week_format)).otherwise(expr)
    return expr


def type_sales(raw: DataFrame) -> DataFrame:
    """Cast raw sales text to typed sales columns and explain failed casts.

    Adds the ``SALES_COLUMNS`` plus ``reject_reason``: NULL when every
    non-NULL upc, dollar, unit and date text converted, else the names of the
    fields that did not.
    """
    code = F.col("code")
    dollars_text = F.when(code == "lcl", clean_currency(F.col("dollar_text"))).otherwise(
        F.col("dollar_text"))
    dollars = parse_amount(dollars_text)
    units = F.col("unit_text").try_cast("long")
    week = F.coalesce(F.col("week_date"), _flat_week(code, F.col("week_text")))
    unique_store_id = pipe_key("retail_group", "store_id")
    # converted in a step of their own, so that the reason reads values and doesn't convert again
    converted = raw.select(
        "*",
        F.col("upc").alias("upc_no"), digits_to_long(F.col("upc")).alias("upc_int"),
        dollars.alias("dollar_sales"), units.alias("unit_sales"),
        week.alias("week_end_date"), unique_store_id.alias("unique_store_id"),
        pipe_key(unique_store_id, F.col("upc")).alias("pod"))
    texts = {"upc": "upc_int", "dollar_text": "dollar_sales", "unit_text": "unit_sales", "week_text": "week_end_date"}
    failed = {text: F.col(text).isNotNull() & F.col(value).isNull() for text, value in texts.items()}
    names = [F.when(failed[text], F.lit("upc" if text == "upc" else value)) for text, value in texts.items()]
    any_failed = reduce(lambda a, b: a | b, failed.values())
    return converted.select("*", F.when(any_failed, F.concat_ws(",", *names)).alias("reject_reason"))


def storable(typed: DataFrame) -> DataFrame:
    """Typed rows as they are stored once for both sales and quarantine.

    Every row names its file.  Only rows that failed keep their raw text, so a stored row is
    little larger than a sales row.
    """
    rejected = F.col("reject_reason").isNotNull()
    whole = (*SALES_COLUMNS, "source_file", "reject_reason")
    raw = [F.when(rejected, F.col(name)).alias(name) for name in QUARANTINE_COLUMNS if name not in whole]
    return typed.select(*whole, *raw)


def sales_from_typed(typed: DataFrame) -> DataFrame:
    """The sales fact: every typed row whose values all converted."""
    return typed.filter(F.col("reject_reason").isNull()).select(*SALES_COLUMNS)


def quarantine_from_typed(typed: DataFrame) -> DataFrame:
    """Rows held back from sales, with their raw text and the failed fields."""
    return typed.filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _store_field(specs: Mapping[str, StoreListSpec], value) -> Column:
    expr = None
    for spec in specs.values():
        branch = value(spec)
        cond = F.col("retailer") == spec.code
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def _banner(spec: StoreListSpec) -> Column:
    banner = cell(spec.banner)
    return normalize_banner(banner) if spec.normalize_banner else banner


def _province(spec: StoreListSpec) -> Column:
    if spec.province_constant is not None:
        return F.lit(spec.province_constant)
    value = cell(spec.province)
    return province_code(value) if spec.province_from_name else value


def conform_store_lists(parsed: DataFrame,
                        specs: Mapping[str, StoreListSpec] = STORE_LISTS) -> DataFrame:
    """Store-list rows (``parse_store_lists``) in the stores shape, no channel."""
    group = _store_field(specs, lambda s: F.lit(s.retail_group))
    store_id = _store_field(specs, lambda s: cell(s.store_id))
    return parsed.select(
        _store_field(specs, lambda s: cell(s.name)).alias("store_name"),
        store_id.alias("store_id"),
        _store_field(specs, _banner).alias("banner"),
        _store_field(specs, _province).alias("province"),
        group.alias("retail_group"),
        pipe_key(group, store_id).alias("unique_store_id"))


def stores_from_sales(raw_fcl: DataFrame, store: str = "store_number", name: str = "store_name",
                      province: str = "province", banner: str = FCL_BANNER,
                      retail_group: str = RETAIL_GROUPS["fcl"]) -> DataFrame:
    """Derive a store dimension from a retailer's raw sales rows.

    One row per store: the trimmed name and upper-cased trimmed province of the
    store's row with the least (name, province), NULLs last, so a store's
    fields always come from one row.
    """
    n = F.trim(F.col(name))
    p = F.upper(F.trim(F.col(province)))
    pick = F.min(F.struct(n.isNull().alias("n_null"), n.alias("n"),
                          p.isNull().alias("p_null"), p.alias("p")))
    return (raw_fcl.groupBy(F.col(store).alias("store_id"))
            .agg(pick.alias("s"))
            .select(F.col("s.n").alias("store_name"), "store_id",
                    F.lit(banner).alias("banner"), F.col("s.p").alias("province"),
                    F.lit(retail_group).alias("retail_group"),
                    pipe_key(F.lit(retail_group), F.col("store_id")).alias("unique_store_id")))


def classify_channel(stores: DataFrame, discount_banners: DataFrame,
                     banner_column: str = "discount_banner") -> DataFrame:
    """``Discount`` when the banner exactly equals a discount banner, else
    ``Conventional`` (NULL banners too).  Never changes the row count.

    The lookup is a short list of banner names, so it is broadcast.
    """
    lookup = F.broadcast(discount_banners.select(F.col(banner_column).alias("_db"))
                         .filter(F.col("_db").isNotNull()).distinct())
    joined = stores.join(lookup, stores["banner"] == lookup["_db"], "left")
    return joined.select(
        *[F.col(c) for c in stores.columns],
        F.when(F.col("_db").isNotNull(), F.lit("Discount"))
        .otherwise(F.lit("Conventional")).alias("channel"))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform_product(product_master: DataFrame) -> DataFrame:
    """The product dimension: master rows as text plus a numeric UPC."""
    return product_master.select(
        "product", "upc", digits_to_long(F.col("upc")).alias("upc_int"), "vendor", "brand",
        "category", "subcategory", "item_size", "item_unit", "pack_qty")
