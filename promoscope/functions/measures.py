"""Row-level measures: null-safe arithmetic, buckets, distances and URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def safe_add(*values: Column) -> Column:
    """Sum that counts NULL as 0."""
    total = F.lit(0)
    for v in values:
        total = total + F.coalesce(v, F.lit(0))
    return total


def safe_subtract(first: Column, *rest: Column) -> Column:
    """Difference that counts NULL as 0."""
    out = F.coalesce(first, F.lit(0))
    for v in rest:
        out = out - F.coalesce(v, F.lit(0))
    return out


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.when(denominator != 0, numerator / denominator)


def width_bucket(value: Column, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket of ``value``: 0 below ``lo``, ``n + 1`` at or above ``hi``."""
    inner = F.floor((value - F.lit(lo)) / F.lit((hi - lo) / n)) + F.lit(1)
    return (F.when(value < lo, F.lit(0)).when(value >= hi, F.lit(n + 1))
            .otherwise(inner)).cast("int")


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              unit: str = "mi") -> Column:
    """Great-circle distance with a 3961-mile radius; ``unit='km'`` converts."""
    r1, r2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(r1) * F.cos(r2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    if unit == "km":
        return miles * F.lit(KM_PER_MILE)
    if unit != "mi":
        raise ValueError("unit must be 'mi' or 'km'")
    return miles


def url_host(url: Column) -> Column:
    """Host by plain string rules: schemes removed, text before ``/`` then ``?``."""
    s = url
    for scheme in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    return F.substring_index(F.substring_index(s, "/", 1), "?", 1)


def url_path(url: Column) -> Column:
    """Path without the leading ``/`` and query; a fragment stays."""
    s = F.replace(F.replace(url, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    slash = F.instr(s, "/")
    query = F.instr(s, "?")
    p = F.when(slash > 0, slash).when(query > 0, query - 1).otherwise(F.lit(-1))
    tail = F.right(s, F.length(s) - p)
    return F.substring_index(tail, "?", 1)


def url_parameter(url: Column, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(url, f"{name}=([^&]*)", 1), F.lit(""))
