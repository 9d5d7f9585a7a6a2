"""Reshaping: pivot, unpivot, union over a column superset, top values and
first-row-per-key deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}


def pivot_values(df: DataFrame, group_by: Sequence[str], column: str, values: Iterable,
                 agg: str = "sum", then_value=1, else_value=0, prefix: str = "",
                 suffix: str = "", names: Mapping | None = None) -> DataFrame:
    """One conditional aggregate per listed value of ``column``.

    Each output column aggregates ``then_value`` where ``column`` equals the
    value and ``else_value`` elsewhere, so an absent value gives
    ``agg(else_value)`` rather than NULL.  Values are listed, so no pass over
    the data is needed to discover them.
    """
    func = _AGGS[agg]
    then_col = then_value if isinstance(then_value, Column) else F.lit(then_value)
    else_col = else_value if isinstance(else_value, Column) else F.lit(else_value)
    outs = []
    for v in values:
        name = (names or {}).get(v, f"{prefix}{v}{suffix}")
        outs.append(func(F.when(F.col(column) == F.lit(v), then_col).otherwise(else_col))
                    .alias(name))
    return df.groupBy(*group_by).agg(*outs)


def unpivot_columns(df: DataFrame, id_columns: Sequence[str], remove: Sequence[str] = (),
                    field_name: str = "field_name", value_name: str = "value",
                    cast_to: str = "string") -> DataFrame:
    """Wide to long: one row per id row and remaining column; NULLs are kept."""
    skip = set(id_columns) | set(remove)
    value_cols = [c for c in df.columns if c not in skip]
    typed = df.select(*id_columns, *[F.col(c).cast(cast_to).alias(c) for c in value_cols])
    return typed.unpivot(list(id_columns), value_cols, field_name, value_name)


def union_tables(frames: Mapping[str, DataFrame], source_column_name: str = "source_relation",
                 include: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
                 column_override: Mapping[str, str] | None = None) -> DataFrame:
    """Stack tables over the union of their columns, tagging each row's source.

    Columns keep their first-appearance order and the type of the first table
    that has them (unless overridden); a table lacking a column gives NULL.
    """
    if include and exclude:
        raise ValueError("pass include or exclude, not both")
    order: list[str] = []
    types: dict[str, object] = {}
    for df in frames.values():
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = f.dataType
    if include:
        order = [c for c in order if c in include]
    if exclude:
        order = [c for c in order if c not in exclude]
    override = column_override or {}
    parts = []
    for name, df in frames.items():
        cols = [(F.col(c) if c in df.columns else F.lit(None))
                .cast(override.get(c, types[c])).alias(c) for c in order]
        parts.append(df.select(*cols, F.lit(name).alias(source_column_name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_values(df: DataFrame, column: str, max_records: int | None = None,
               count_name: str = "n", position_name: str = "position") -> DataFrame:
    """Distinct values by row count (descending; ties by value, NULL last).

    With ``max_records`` only the first positions are kept; the top-k is taken
    per task before the final merge, so no task sees more than k rows per
    input partition.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc_nulls_last()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
    return counts.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                         .alias(position_name), column, count_name)


def most_frequent_values(df: DataFrame, column: str, k: int, count_name: str = "n", position_name: str = "position",
                         buckets: int = 1 << 16) -> DataFrame:
    """``top_values`` with ``k`` positions, for columns with very many different values.

    Values are first counted together, by hash bucket.  No value occurs more often than its
    bucket has rows, so once ``k`` values of the fullest buckets are counted, buckets with fewer
    rows than the least of them are left out; only the others' values are shuffled.
    The result is exact.  ``df`` is read three times, so hand over a stored table.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")
    sizes = df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).collect()     # one row for each bucket

    def top_of(chosen: list[int]) -> DataFrame:
        few = df.sparkSession.createDataFrame([(b,) for b in chosen], "_bucket int")
        return top_values(df.join(F.broadcast(few), bucket == F.col("_bucket"), "left_semi"), column, k, count_name, position_name)

    fullest = [r["bucket"] for r in sorted(sizes, key=lambda r: -r["n"])[:k]]
    found, least = top_of(fullest).agg(F.count("*"), F.min(count_name)).first()
    return top_of([r["bucket"] for r in sizes if found < k or r["n"] >= least])


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by`` (NULL keys form their own group)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
