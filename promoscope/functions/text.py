"""Text helpers for raw exports: ids, banners, provinces and blank fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from promoscope.specs import BANNER_ALIASES, PROVINCE_CODES


def holding_folder(path: Column) -> Column:
    """The name of the folder that holds a file (NULL for a bare file name).

    Delivered files lie in one folder per retailer, whatever leads to it."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def extract_store_id(geography: Column) -> Column:
    """Digits after ``Store `` (``Store 000123 - Town`` -> ``000123``), else NULL."""
    return F.nullif(F.regexp_extract(geography, r"Store (\d+)", 1), F.lit(""))


def literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def normalize_banner(banner: Column, aliases: Mapping[str, str] = BANNER_ALIASES) -> Column:
    """Case-insensitive banner aliases; other spellings pass through untouched."""
    return F.coalesce(F.try_element_at(literal_map(aliases), F.lower(banner)), banner)


def province_code(name: Column, codes: Mapping[str, str] = PROVINCE_CODES) -> Column:
    """Exact upper-case province name -> two-letter code; anything else NULL."""
    return F.try_element_at(literal_map(codes), name)


def digits_to_long(text: Column) -> Column:
    """All-digit text as a 64-bit integer; NULL when not all digits or too large."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    condition = F.lit(False)
    for prefix in prefixes:
        condition = condition | text.startswith(prefix)
    return condition


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn exactly-empty strings into NULL in every string column."""
    return df.select([
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def select_except(df: DataFrame, exclude: Iterable[str] = (), prefix: str = "",
                  suffix: str = "") -> DataFrame:
    """All columns but ``exclude`` (matched case-insensitively), renamed."""
    dropped = {name.lower() for name in exclude}
    return df.select([F.col(f"`{name}`").alias(f"{prefix}{name}{suffix}")
                      for name in df.columns if name.lower() not in dropped])
