"""Retailer specifications.

A retailer is a small frozen description of where its fields live; the
pipeline itself is written once and parameterised by these specs, so adding a
retailer means adding a spec, not copying a job.
"""

from __future__ import annotations

from dataclasses import dataclass

# Retailer code -> retail group name written on every row of that retailer.
RETAIL_GROUPS = {
    "ccl": "Calgary Coop",
    "fcl": "Federated Coop",
    "lcl": "Loblaw",
    "metro": "Metro",
    "pfg": "Pattison Food Group",
    "sobeys": "Sobeys",
}


@dataclass(frozen=True)
class BlockReportSpec:
    """A multi-week block report: a marker line dates the rows below it."""

    code: str
    marker_regex: str
    marker_date_format: str
    label_prefixes: tuple[str, ...]
    drop_zero_rows: bool
    store_from_geography: bool

    @property
    def retail_group(self) -> str:
        return RETAIL_GROUPS[self.code]


# Label lines that are not data, matched on the start of the first field.
_LABELS = ("Product & Geography Sales Metrics", "Brand", "Sobeys Brand",
           "Sales Organizations", "Sobeys Sales Organizations", "Vendor")

BLOCK_REPORTS = {
    "ccl": BlockReportSpec("ccl", r"Time:Week Ending (\d{2}-\d{2}-\d{2})", "MM-dd-yy",
                           _LABELS + ("Time:Week Ending",), True, False),
    "pfg": BlockReportSpec("pfg", r"Time:Week Ending (\d{2}-\d{2}-\d{2})", "MM-dd-yy",
                           _LABELS + ("Time:Week Ending",), True, False),
    "sobeys": BlockReportSpec("sobeys", r"Time:Promo Week Ending (\d{6})", "MMddyy",
                              _LABELS + ("Time:Promo Week Ending",), False, True),
}

# Fields of a block report data line, in file order.
BLOCK_FIELDS = ("geography", "product", "upc", "dollar_sales", "unit_sales")


@dataclass(frozen=True)
class FlatExportSpec:
    """A flat weekly export: one CSV data row per store, UPC and week."""

    code: str
    table: str
    columns: tuple[str, ...]
    store: str
    product: str
    upc: str
    dollars: str
    units: str
    week: str
    week_format: str
    money_text: bool = False
    promo_type: str | None = None
    promo_sales: str | None = None
    promo_units: str | None = None

    @property
    def retail_group(self) -> str:
        return RETAIL_GROUPS[self.code]


FLAT_EXPORTS = {
    "fcl": FlatExportSpec(
        "fcl", "fcl_export",
        ("week_end_date", "major_department_name", "upc", "product_name", "store_number",
         "store_name", "address", "city", "province", "postal_code", "dollar_sales",
         "unit_sales", "promotion_type_code", "promotion_type_name"),
        store="store_number", product="product_name", upc="upc", dollars="dollar_sales",
        units="unit_sales", week="week_end_date", week_format="yyyy-MM-dd",
        promo_type="promotion_type_name"),
    "lcl": FlatExportSpec(
        "lcl", "lcl_export",
        ("promo_year", "promo_year_week", "week_end_date", "article_upc_description", "upc",
         "site_number", "sales", "units", "promo_sales", "promo_units"),
        store="site_number", product="article_upc_description", upc="upc", dollars="sales",
        units="units", week="week_end_date", week_format="yyyy-MM-dd", money_text=True,
        promo_sales="promo_sales", promo_units="promo_units"),
    "metro": FlatExportSpec(
        "metro", "metro_export",
        ("week_end_date", "store_no", "product", "dollar_sales", "unit_sales", "upc_id",
         "geography"),
        store="store_no", product="product", upc="upc_id", dollars="dollar_sales",
        units="unit_sales", week="week_end_date", week_format="M/d/yyyy"),
}


@dataclass(frozen=True)
class StoreListSpec:
    """Where a store list keeps a store's name, id, banner and province."""

    code: str
    preamble_lines: int
    name: str
    store_id: str
    banner: str
    province: str | None
    province_constant: str | None = None
    province_from_name: bool = False
    normalize_banner: bool = False

    @property
    def retail_group(self) -> str:
        return RETAIL_GROUPS[self.code]


STORE_LISTS = {
    "ccl": StoreListSpec("ccl", 3, "Geography", "Store Number", "Division Name", None,
                         province_constant="AB"),
    "pfg": StoreListSpec("pfg", 0, "Store Name", "Store Number", "Banner Name",
                         "Province Name", province_from_name=True),
    "sobeys": StoreListSpec("sobeys", 7, "Geography", "Store No", "Banners Name",
                            "Province Name"),
    "lcl": StoreListSpec("lcl", 0, "Store Name", "Store No", "Store Banner", "Prv",
                         normalize_banner=True),
    "metro": StoreListSpec("metro", 0, "Store Name", "Operational Site",
                           "Banner Description", "Province", normalize_banner=True),
}

# fcl publishes no store list; its stores come from its sales under this banner.
FCL_BANNER = "Federated Coop"

# Upper-case province and territory names -> two-letter postal codes.
PROVINCE_CODES = {
    "ALBERTA": "AB",
    "BRITISH COLUMBIA": "BC",
    "MANITOBA": "MB",
    "NEW BRUNSWICK": "NB",
    "NEWFOUNDLAND AND LABRADOR": "NL",
    "NORTHWEST TERRITORIES": "NT",
    "NOVA SCOTIA": "NS",
    "NUNAVUT": "NU",
    "ONTARIO": "ON",
    "PRINCE EDWARD ISLAND": "PE",
    "QUEBEC": "QC",
    "SASKATCHEWAN": "SK",
    "YUKON": "YT",
}

# Lower-cased banner spellings -> canonical banner (lcl and metro store lists).
BANNER_ALIASES = {
    "nofrills": "NoFrills",
    "no name store": "no name",
    "food basics": "Food Basics",
}

# Promotion rule defaults: a week is promoted at 5% or more under the
# 14-row rolling maximum price; depth buckets start at 5%, 10% and 20%.
PROMO_WINDOW_ROWS = 14
PROMO_THRESHOLD_PCT = 5
PROMO_DEPTHS = ((20, "20%+"), (10, "10-20%"), (5, "5-10%"))
REGULAR = "Regular"
PROMO_BUCKETS = (REGULAR, "5-10%", "10-20%", "20%+")

# The incremental refresh recomputes the latest 16 weeks (17 week-ends).
REFRESH_WEEKS = 16

# Source freshness limits, in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48

# Two-letter province and territory codes accepted in the stores dimension.
PROVINCE_CODE_VALUES = ("AB", "BC", "MB", "NB", "NL", "NS", "ON", "PE", "QC", "SK",
                        "YT", "NT", "NU")
